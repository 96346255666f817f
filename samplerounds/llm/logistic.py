"""Utilities for training the small classifiers on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from samplerounds.networks import adam

_CALIBRATION_STEPS = 1000


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser that updates a list of parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters = parameters
        self._moments = [(0.0, 0.0)] * len(parameters)
        self._n_steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Perform a single optimisation step."""
        self._n_steps += 1
        self._moments = [
            (adam.first_moment(m, gradient), adam.second_moment(v, gradient))
            for (m, v), gradient in zip(self._moments, gradients)
        ]
        for parameter, (m, v) in zip(self._parameters, self._moments):
            parameter += adam.step(m, v, self._n_steps, learning_rate)


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) on held-out logits and return the slope and intercept.

    Targets are smoothed away from 0 and 1 so that perfectly separable classes give a finite slope.
    """
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.array([1.0, 0.0])
    optimiser = Adam([coefficients])
    for step in range(_CALIBRATION_STEPS):
        gradient = inputs.T @ (sigmoid(inputs @ coefficients) - targets)
        optimiser.step([gradient], 0.05 * (1 - step / _CALIBRATION_STEPS))
    return float(coefficients[0]), float(coefficients[1])
