"""Layer and model tests that run without Spark."""

import numpy as np
import pytest

from samplerounds.networks import architectures
from samplerounds.networks.layers import MaxPool, ReLU
from samplerounds.networks.model import Model, ModelError, Network
from tests.support import brute_force as brute
from tests.support.frames import make_samples_with_ids, make_small_model, get_tensors


def as_arrays(samples):
    return (
        np.array([sample[column] for sample in samples])
        for column in ("pixels", "label")
    )


def test_default_network_has_expected_parameter_count():
    assert architectures.build_digit_network().size == 421_642


def test_seed_determines_initial_parameters():
    assert np.array_equal(make_small_model(1).params, make_small_model(1).params)
    assert not np.isin(make_small_model(1).params, make_small_model(2).params).any()


def test_black_and_white_pixels_are_standardised():
    standardised = make_small_model().outputs(
        np.array([[0] * 784, [255] * 784]), "image"
    )
    np.testing.assert_allclose(np.unique(standardised), [-0.4242, 2.8215], atol=1e-4)


@pytest.mark.parametrize("n_samples", [1, 16, 17, 150])
def test_logits_and_gradient_are_independent_of_tiling(n_samples):
    model = make_small_model()
    samples = make_samples_with_ids(n_samples)
    inputs, labels = as_arrays(samples)
    logits = brute.forward(get_tensors(model), samples)["logits"]
    np.testing.assert_allclose(model.outputs(inputs).T, logits, atol=1e-13)

    gradient_sum = np.zeros_like(model.params)
    assert model.add_gradient(inputs, labels, gradient_sum) == model.measure(
        inputs, labels
    )
    actual = model.network.tensors(gradient_sum / n_samples)
    for name, expected in brute.gradient(get_tensors(model), samples).items():
        np.testing.assert_allclose(actual[name], expected, atol=1e-13)


@pytest.mark.parametrize(
    "network",
    [
        architectures.build_digit_network(2, 3, 8),
        architectures.build_batch_norm_digit_network(2, 2, 3, 8),
        architectures.build_linear_network("pixels", 784),
    ],
)
def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(3)
    model = Model.random(network, 1)
    inputs = rng.uniform(0, 255, (20, 784))
    labels = np.arange(20) % 10

    def compute_loss(delta):
        return (
            model.shifted(delta)
            .add_gradient(inputs, labels, np.zeros(network.size))
            .loss_sum
        )

    gradient = np.zeros(network.size)
    model.shifted(0.0).add_gradient(inputs, labels, gradient)
    for span in network.spans.values():
        direction = np.zeros(network.size)
        direction[span] = rng.normal(size=span.stop - span.start)
        finite_diff = (
            compute_loss(1e-8 * direction) - compute_loss(-1e-8 * direction)
        ) / 2e-8
        assert gradient @ direction == pytest.approx(finite_diff, rel=1e-4, abs=1e-5)


@pytest.mark.parametrize(
    ("block", "winner"),
    [
        ([[1, 1], [1, 1]], (0, 0)),
        ([[0, 1], [1, 0]], (0, 1)),
        ([[0, 0], [1, 1]], (1, 0)),
    ],
)
def test_max_pool_routes_gradient_to_first_maximum_on_ties(block, winner):
    pool = MaxPool("pool")
    pooled, cache = pool.forward(
        np.array(block, float).T.reshape(2, 1, 2, 1), {}, training=True
    )
    gradient = pool.backward(np.ones_like(pooled), cache, {}).reshape(2, 2).T
    assert gradient[winner] == gradient.sum() == 1


def test_running_statistics_update_only_during_training():
    model = Model.random(architectures.build_batch_norm_digit_network(2, 2, 2, 4), 0)
    inputs, labels = as_arrays(make_samples_with_ids(8))
    model.measure(inputs, labels)
    assert not get_tensors(model)["norm1.running_mean"].any()
    model.add_gradient(inputs, labels, np.zeros_like(model.params))
    assert get_tensors(model)["norm1.running_mean"].all()


def test_loss_is_finite_for_large_logits():
    model = Model(
        architectures.build_linear_network("x", 1, classes=2), np.array([1e6, -1e6])
    )
    assert model.measure(np.ones((2, 1)), np.array([0, 1])).loss_sum == 2e6


def test_rejects_duplicate_layer_names():
    with pytest.raises(ModelError):
        Network((ReLU("same"), ReLU("same")))
