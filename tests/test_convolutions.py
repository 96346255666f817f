"""Tests for convolution fast paths against a reference implementation, using synthetic images."""

import tracemalloc

import numpy as np
import pytest

from samplerounds.networks import architectures, winograd
from samplerounds.networks.image_block import ImageBlock
from samplerounds.networks.layers import Conv, MaxPool, ReLU
from samplerounds.networks.model import Model
from tests.support import batch_norm
from tests.support import brute_force as brute
from tests.support.frames import get_tensors

WIDE_NETWORK = architectures.build_digit_network(8, 64, 8)


def strokes(n_samples):
    """Generate a black, a white and a noise image, followed by black images with noise patches."""
    rng = np.random.default_rng(0)
    images = np.zeros((n_samples, 28, 28), int)
    images[1], images[2] = 255, rng.integers(1, 256, (28, 28))
    for image, (row, column) in zip(images[3:], rng.integers(0, 21, (n_samples, 2))):
        image[row : row + 8, column : column + 8] = rng.integers(0, 256, (8, 8))
    inputs = images.reshape(n_samples, -1)
    labels = np.arange(n_samples) % 10
    return inputs, labels, [{"pixels": x, "label": y} for x, y in zip(inputs, labels)]


def spy_on_layer_passes(monkeypatch, *layer_types):
    """Return a set that records the names of layers of these types as they run unfused."""
    layer_names = set()
    for layer_type in layer_types:

        def spy_forward(layer, x, weights, training, forward=layer_type.forward):
            layer_names.add(layer.name)
            return forward(layer, x, weights, training)

        monkeypatch.setattr(layer_type, "forward", spy_forward)
    return layer_names


@pytest.mark.parametrize("weights", ["random", "one tap", "no bias"])
def test_wide_convolutions_match_reference_logits_gradients_and_tie_breaking(weights):
    model, (inputs, labels, samples) = Model.random(WIDE_NETWORK, 2), strokes(131)
    tensors = get_tensors(model)
    if weights == "one tap":
        tensors["conv2.weight"].reshape(64, 8, 9)[..., 1:] = 0
    if weights == "no bias":
        tensors["conv1.bias"][:], tensors["conv2.bias"][:] = -1, 0
    logits = brute.forward(tensors, samples)["logits"]
    np.testing.assert_allclose(model.outputs(inputs).T, logits, rtol=0, atol=1e-13)
    np.testing.assert_allclose(
        model.in_single_precision().outputs(inputs).T, logits, atol=1e-5
    )

    gradient_sum = np.zeros_like(model.params)
    model.add_gradient(inputs, labels, gradient_sum)
    actual = WIDE_NETWORK.tensors(gradient_sum / len(inputs))
    for name, expected in brute.gradient(tensors, samples).items():
        np.testing.assert_allclose(
            actual[name], expected, rtol=0, atol=1e-13, err_msg=name
        )


def test_batch_norm_convolutions_match_reference_loss_and_statistics():
    base_model, (inputs, labels, samples) = Model.random(WIDE_NETWORK, 2), strokes(12)
    model = base_model.extended_to(architectures.with_batch_norm(WIDE_NETWORK), 0)
    expected = batch_norm.forward(
        batch_norm.add_batch_norm_tensors(get_tensors(base_model)),
        samples,
        training=True,
    )
    loss = model.add_gradient(inputs, labels, np.zeros_like(model.params)).loss_sum
    assert loss == pytest.approx(
        -np.log(expected["chances"][range(12), labels]).sum(), rel=1e-13
    )
    for block in batch_norm.BLOCKS:
        variance = 0.9 + 0.1 * expected[block][1].var(batch_norm.REDUCTION_AXES, ddof=1)
        np.testing.assert_allclose(
            get_tensors(model)[f"conv{block}_norm.running_var"], variance
        )


def test_wide_convolution_uses_under_a_fifth_of_direct_multiplications():
    weights = {"weight": np.ones((4, 8, 3, 3)), "bias": np.ones(4)}
    _, cache = Conv("conv", 8, 4).forward(
        np.ones((14, 8, 14, 1)), weights, training=True
    )
    assert (
        isinstance(cache, winograd.TransformedInput)
        and cache.inputs.size < 14 * 14 * 9 * 8 / 5
    )


def test_blank_windows_are_computed_once_for_all_samples():
    images = np.zeros((28, 1, 28, 50))
    images[10, 0, 10, 7] = 1
    weights = {"conv": {"weight": np.ones((2, 1, 3, 3)), "bias": np.ones(2)}}
    _, (windows, *_) = ImageBlock("block").forward(images, weights, training=True)
    assert windows.patches.shape[-1] == 14 * 14 + 4


def test_fast_path_preserves_single_precision_accuracy():
    model, (inputs, _, _) = Model.random(
        WIDE_NETWORK, 2
    ).in_single_precision(), strokes(20)
    expected = Model(WIDE_NETWORK, model.params.astype(float)).outputs(inputs, "conv2")
    assert np.std(model.outputs(inputs, "conv2") - expected) < 3e-7 * np.std(expected)


@pytest.mark.parametrize("n_samples", [7, 24, 70])
def test_pooling_and_relu_are_fused_with_convolutions(monkeypatch, n_samples):
    model, (inputs, labels, samples) = Model.random(WIDE_NETWORK, 2), strokes(n_samples)
    gradient_sum = np.zeros_like(model.params)
    unfused_layers = spy_on_layer_passes(monkeypatch, MaxPool, ReLU)
    assert model.add_gradient(inputs, labels, gradient_sum) == model.measure(
        inputs, labels
    )
    assert unfused_layers == {"hidden"}
    actual = WIDE_NETWORK.tensors(gradient_sum / n_samples)
    for name, expected in brute.gradient(get_tensors(model), samples).items():
        np.testing.assert_allclose(
            actual[name], expected, rtol=0, atol=1e-13, err_msg=name
        )


def test_single_precision_evaluation_uses_same_fast_path_as_training(monkeypatch):
    model, (inputs, labels, _) = Model.random(
        WIDE_NETWORK, 2
    ).in_single_precision(), strokes(40)
    unfused_layers = spy_on_layer_passes(monkeypatch, Conv)
    metrics = model.measure(inputs, labels)
    assert not unfused_layers
    assert metrics == model.add_gradient(inputs, labels, np.zeros_like(model.params))
    expected = Model(WIDE_NETWORK, model.params.astype(float)).measure(inputs, labels)
    assert metrics.correct == expected.correct
    assert metrics.loss_sum == pytest.approx(expected.loss_sum, rel=1e-6)


def test_kernels_are_shared_across_tiles_but_not_across_passes(monkeypatch):
    def spy_backward(strips, cache, backward=winograd.slopes_from_strips):
        used_kernels.append((cache.kernels.forward, cache.kernels.backward))
        return backward(strips, cache)

    model, (inputs, labels, samples), used_kernels = (
        Model.random(WIDE_NETWORK, 2),
        strokes(70),
        [],
    )
    monkeypatch.setattr(winograd, "slopes_from_strips", spy_backward)
    model.add_gradient(inputs, labels, np.zeros_like(model.params))
    assert (
        len(used_kernels) == 3
        and len({tuple(map(id, kernels)) for kernels in used_kernels}) == 1
    )

    model.params[:], gradient_sum = Model.random(WIDE_NETWORK, 3).params, np.zeros_like(
        model.params
    )
    model.add_gradient(inputs, labels, gradient_sum)
    actual = WIDE_NETWORK.tensors(gradient_sum / len(inputs))
    for name, expected in brute.gradient(get_tensors(model), samples).items():
        np.testing.assert_allclose(
            actual[name], expected, rtol=0, atol=1e-13, err_msg=name
        )


@pytest.mark.parametrize("widths", [(8, 16, 8), (8, 64, 8), (12, 5, 8)])
@pytest.mark.parametrize("images", ["strokes", "blank", "noise", "strokes on grey"])
def test_large_batch_gradient_matches_reference_across_image_patterns(widths, images):
    model = Model.random(architectures.build_digit_network(*widths), 2)
    inputs, labels, samples = strokes(259 if images == "strokes" else 129)
    if images == "blank":
        inputs[:] = 0
    if images == "noise":
        inputs[:] = np.random.default_rng(1).integers(0, 256, inputs.shape)
    if images == "strokes on grey":
        inputs.clip(40, out=inputs)
    gradient_sum = np.zeros_like(model.params)
    metrics = model.add_gradient(inputs, labels, gradient_sum)
    assert metrics == model.measure(inputs, labels)
    assert metrics.mean_loss == pytest.approx(
        brute.evaluate_model(get_tensors(model), samples)[1], rel=1e-13
    )
    actual = model.network.tensors(gradient_sum / len(inputs))
    for name, expected in brute.gradient(get_tensors(model), samples).items():
        np.testing.assert_allclose(
            actual[name], expected, rtol=0, atol=1e-13, err_msg=name
        )


def test_large_batch_does_not_cache_feature_maps_for_backward_pass():
    model = Model.random(architectures.build_digit_network(32, 8, 8), 2)
    inputs, labels, _ = strokes(128)
    tracemalloc.start()
    try:
        # Run twice because the first pass in a process also warms up the allocator.
        for _ in range(2):
            tracemalloc.reset_peak()
            model.add_gradient(inputs, labels, np.zeros_like(model.params))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * model.outputs(inputs, "block1").nbytes
