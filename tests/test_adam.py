"""Tests for the in-place Adam optimiser."""

import numpy as np

from samplerounds.networks import adam


def test_in_place_updates_match_adam_formulas():
    rng = np.random.default_rng(0)
    params = np.zeros(40_000)
    expected = 0.0
    m = 0.0
    v = 0.0
    optimiser = adam.AdamOptimiser(params, learning_rate=0.01)
    for step_no, n_samples in enumerate([32, 32, 5], start=1):
        gradient = rng.normal(size=len(params)) * rng.choice([0, 1e-9, 1], len(params))
        optimiser.gradient_sum += n_samples * gradient
        optimiser.step(n_samples)
        m = adam.first_moment(m, gradient)
        v = adam.second_moment(v, gradient)
        expected += adam.step(m, v, step_no, 0.01)
        np.testing.assert_allclose(params, expected, rtol=0, atol=1e-16)
