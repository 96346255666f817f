"""The Adam update (Kingma and Ba, 2015), for both Spark columns and NumPy arrays."""

import numpy as np

# Decay rates of the two moment estimates, and the guard against division by zero.
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-8

_UPDATE_BLOCK_SIZE = 16_384


def first_moment(previous, gradient):
    """Return the updated exponential moving average of the gradient."""
    return BETA_1 * previous + (1 - BETA_1) * gradient


def second_moment(previous, gradient):
    """Return the updated exponential moving average of the squared gradient."""
    return BETA_2 * previous + (1 - BETA_2) * gradient * gradient


def step(m, v, step_no: int, learning_rate: float):
    """Return the bias-corrected parameter update at 1-based ``step_no``, given both moments."""
    rms = (v / (1 - BETA_2**step_no)) ** 0.5
    return -learning_rate / (1 - BETA_1**step_no) * m / (rms + EPSILON)


def compute_first_step(gradient_sum, magnitude, n_samples, learning_rate: float):
    """Return the first update, where the bias corrections cancel: -rate * g / (|g| + epsilon).

    Takes the gradient summed over samples and its absolute value, to avoid an extra division.
    """
    return -learning_rate * gradient_sum / (magnitude + EPSILON * n_samples)


class AdamOptimiser:
    """Applies Adam updates in place, one cache-sized block of the parameter vector at a time."""

    def __init__(self, params: np.ndarray, learning_rate: float):
        self.gradient_sum = np.zeros_like(params)
        self.n_steps = 0
        self._learning_rate = learning_rate
        vectors = (
            params,
            self.gradient_sum,
            np.zeros_like(params),
            np.zeros_like(params),
        )
        starts = range(0, len(params), _UPDATE_BLOCK_SIZE)
        self._stretches = [
            [v[start : start + _UPDATE_BLOCK_SIZE] for v in vectors] for start in starts
        ]

    def step(self, n_samples: int) -> None:
        """Update the parameters from ``gradient_sum``, summed over ``n_samples``, then zero it."""
        self.n_steps += 1
        # The moments are stored without their 1 - beta factors, which are folded into these scalars.
        rms_scale = ((1 - BETA_2) / (1 - BETA_2**self.n_steps)) ** 0.5
        step_size = (
            self._learning_rate * (1 - BETA_1) / (1 - BETA_1**self.n_steps) / rms_scale
        )
        for params, buffer, m, v in self._stretches:
            buffer *= 1 / n_samples
            m *= BETA_1
            m += buffer
            v *= BETA_2
            v += np.square(buffer, out=buffer)
            np.sqrt(v, out=buffer)
            buffer += EPSILON / rms_scale
            np.divide(m, buffer, out=buffer)
            buffer *= step_size
            params -= buffer
            buffer.fill(0)
