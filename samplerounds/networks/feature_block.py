"""A fused layer for a network's last convolution, max pooling, ReLU and flattening.

Feature maps and their gradients are computed in micro-batches of a few samples, and consumed while
they are still in the CPU cache.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from samplerounds.networks import winograd
from samplerounds.networks.layers import (
    Layer,
    from_cell_layout,
    to_cell_layout,
    max_with_masks,
)
from samplerounds.networks.memory import empty_aligned, items_fitting_cache


def _pooling_window_cells(cells: np.ndarray) -> list[np.ndarray]:
    """Return views of each 2 x 2 window's four cells, row by row, for maps in cell layout."""
    return [cells[column::2, row::2] for row in (0, 1) for column in (0, 1)]


@dataclass(frozen=True)
class FeatureBlock(Layer):
    """Runtime replacement for the layers it fuses; never part of a stored network.

    Its weights and gradients are those of the convolution. An instance is valid for one pass over
    any number of samples, during which the weight must still match ``kernels``.
    """

    kernels: winograd.Kernels

    def forward(self, x, weights, training):
        (width, _, height, n_samples), kernels, bias = (
            x.shape,
            self.kernels,
            weights["bias"],
        )
        micro_batch_size = math.gcd(
            n_samples, items_fitting_cache(width * height * bias.nbytes)
        )
        strips, points = winograd.convolve_to_strips(
            to_cell_layout(x), kernels, bias, n_samples // micro_batch_size
        )
        maps = empty_aligned((width, height, micro_batch_size, len(bias)), x.dtype)
        masks = []
        features = np.empty(
            (len(strips), micro_batch_size, len(bias), height // 2, width // 2), x.dtype
        )
        for batch_strips, batch_features in zip(strips, features):
            winograd.strips_to_maps(maps, batch_strips)
            pooled, batch_masks = max_with_masks(
                _pooling_window_cells(maps), training, rectify=True
            )
            batch_features[:] = pooled.transpose(2, 3, 1, 0)
            masks.append(batch_masks)
        return features.reshape(n_samples, -1).T, (
            points,
            masks,
            features.shape,
            maps.shape,
        )

    def propagate(self, grad_output, cache, weights, gradient):
        points, masks, feature_shape, map_shape = cache
        batch_grads = grad_output.T.reshape(feature_shape).transpose(0, 4, 3, 1, 2)
        grad_maps = empty_aligned(map_shape, grad_output.dtype)
        grad_pooled = empty_aligned(batch_grads.shape[1:], grad_output.dtype)
        grad_strips = winograd.empty_strips(len(batch_grads), grad_maps)
        for batch_strips, batch_grad, batch_masks in zip(
            grad_strips, batch_grads, masks
        ):
            grad_pooled[:] = batch_grad
            for grad_corner, mask in zip(_pooling_window_cells(grad_maps), batch_masks):
                grad_corner[:] = mask
                grad_corner *= grad_pooled
            winograd.strips_to_maps_backward(batch_strips, grad_maps)
        grad_input, grad_weight, grad_bias = winograd.slopes_from_strips(
            grad_strips, points
        )
        gradient["weight"] += grad_weight
        gradient["bias"] += grad_bias
        return from_cell_layout(grad_input)
