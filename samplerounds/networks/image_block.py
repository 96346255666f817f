"""A fused layer for a network's first convolution and pooling, with optional batch norm and ReLU.

The intermediate feature maps are by far the largest in a network, and are never materialised here.
Each pooled cell depends on a 4 x 4 pixel window. Blank windows, which contain only the minimum
pixel value, are computed once for all samples, and normalisation is folded into the kernels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from samplerounds.networks.layers import (
    BatchNorm,
    Layer,
    from_cell_layout,
    to_cell_layout,
    max_with_masks,
)
from samplerounds.networks.memory import empty_aligned, items_fitting_cache


class _Windows(NamedTuple):
    """The windows to compute: one shared blank window per pooled cell, then all non-blank windows.

    ``patches`` has axes (pooling window corner, tap, window); its last tap is 1, for the bias.
    ``is_blank`` has axes (pooled cell, sample); ``drawn`` holds the flat indices where it is false.
    """

    patches: np.ndarray
    is_blank: np.ndarray
    drawn: np.ndarray

    @classmethod
    def of(cls, images: np.ndarray) -> _Windows:
        width, height, n_samples = images.shape
        padded = np.zeros((width + 2, height + 2, n_samples + 1), images.dtype)
        padded[1:-1, 1:-1, :-1], padded[1:-1, 1:-1, -1] = images, images.min()
        is_blank = padded[..., :-1] == padded[..., -1:]
        for _ in ("columns", "rows"):
            pairs = is_blank[0::2] & is_blank[1::2]
            is_blank = (pairs[:-1] & pairs[1:]).swapaxes(0, 1)
        is_blank = is_blank.reshape(-1, n_samples)
        non_blank_idx = np.flatnonzero(~is_blank)

        offsets = np.arange(0, padded.size, n_samples + 1).reshape(
            width + 2, height + 2
        )
        origins = offsets[:-2:2, :-2:2].ravel()
        starts = np.hstack(
            [
                origins + n_samples,
                (origins[:, None] + np.arange(n_samples)).take(non_blank_idx),
            ]
        )
        pixels = np.empty((4, 4, len(starts)), images.dtype)
        for row, column in np.ndindex(4, 4):
            shifted = padded.ravel()[offsets[column, row] :]
            shifted.take(starts, out=pixels[row, column], mode="clip")
        patches = np.empty((4, 10, len(starts)), images.dtype)
        for patch, (row, column) in zip(patches, np.ndindex(2, 2)):
            patch[:-1].reshape(3, 3, -1)[:] = pixels[row : row + 3, column : column + 3]
        patches[:, -1] = 1
        return cls(patches, is_blank, non_blank_idx)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand one row per window to one row per (pooled cell, sample)."""
        n_cells, n_samples = self.is_blank.shape
        window_idx = np.arange(n_cells).repeat(n_samples)
        window_idx[self.drawn] = np.arange(n_cells, len(values))
        return values.take(window_idx, axis=0)

    def gathered(self, values: np.ndarray) -> np.ndarray:
        """Sum the (pooled cell, sample) rows into one row per window."""
        by_sample = values.reshape(*self.is_blank.shape, -1)
        sums = empty_aligned((self.patches.shape[-1], values.shape[1]), values.dtype)
        blank, non_blank = np.vsplit(sums, [len(by_sample)])
        np.matmul(
            self.is_blank[:, None].astype(values.dtype), by_sample, out=blank[:, None]
        )
        values.take(self.drawn, axis=0, out=non_blank, mode="clip")
        return sums

    def moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and covariance of the nine taps over all cells and samples."""
        counts = np.hstack([self.is_blank.sum(axis=1), np.ones(len(self.drawn))])
        window_weights = (counts / (4 * self.is_blank.size)).astype(self.patches.dtype)
        mean = (self.patches[:, :-1] @ window_weights).sum(axis=0)
        centred = self.patches[:, :-1] - mean[:, None]
        return mean, (centred * window_weights @ centred.mT).sum(axis=0)


@dataclass(frozen=True)
class ImageBlock(Layer):
    """Runtime replacement for the layers it fuses; never part of a stored network.

    It uses those layers' weights and gradients, under the keys ``conv`` and ``norm``.
    """

    norm: BatchNorm | None = None
    rectify: bool = False

    def forward(self, x, weights, training):
        width, _, height, n_samples = x.shape
        windows, norm_stats = _Windows.of(x[:, 0]), None
        kernels = weights["conv"]["weight"].reshape(-1, 9).T
        bias = weights["conv"]["bias"]
        if self.norm:
            norm = weights["norm"]
            mean = norm["running_mean"]
            variance = norm["running_var"]
            if training:
                tap_mean, covariance = windows.moments()
                tap_output_cov = covariance @ kernels
                mean = tap_mean @ kernels + bias
                variance = (kernels * tap_output_cov).sum(axis=0).clip(0)
                self.norm.follow(norm, mean, variance, x.size)
            std = np.sqrt(variance + self.norm.epsilon)
            gain = norm["weight"] / std
            if training:
                norm_stats = tap_mean, kernels / std, tap_output_cov / std, gain
            kernels = kernels * gain
            bias = (bias - mean) * gain + norm["bias"]
        pooled, masks = self._pooled(
            windows.patches.mT, np.vstack([kernels, bias]), training
        )
        cells = windows.spread(pooled).reshape(width // 2, height // 2, n_samples, -1)
        return from_cell_layout(cells), (windows, masks, norm_stats)

    def _pooled(
        self, patches: np.ndarray, weight_matrix: np.ndarray, training: bool
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Convolve the patches and pool them with ``max_with_masks``, in cache-sized chunks."""
        pooled = empty_aligned(
            (patches.shape[1], weight_matrix.shape[1]), patches.dtype
        )
        masks = np.empty((4, *pooled.shape), np.uint8) if training else None
        chunk_size = items_fitting_cache(4 * pooled[0].nbytes)
        for start in range(0, len(pooled), chunk_size):
            chunk = slice(start, start + chunk_size)
            corners = empty_aligned((4, *pooled[chunk].shape), pooled.dtype)
            np.matmul(patches[:, chunk], weight_matrix, out=corners)
            pooled[chunk], chunk_masks = max_with_masks(corners, training, self.rectify)
            if training:
                np.stack(chunk_masks, out=masks[:, chunk])
        return pooled, masks

    def add_gradient(self, grad_output, cache, gradient):
        windows, masks, norm_stats = cache
        grad_output = windows.gathered(
            to_cell_layout(grad_output).reshape(-1, grad_output.shape[1])
        )
        grad_matrix = 0
        grad_corner = empty_aligned(grad_output.shape, grad_output.dtype)
        for patch, mask in zip(windows.patches, masks):
            grad_corner[:] = mask
            grad_corner *= grad_output
            grad_matrix += patch @ grad_corner
        grad_kernels = grad_matrix[:-1]
        grad_bias = grad_matrix[-1]
        if self.norm:
            tap_mean, kernels, tap_output_cov, gain = norm_stats
            grad_centred = grad_kernels - np.outer(tap_mean, grad_bias)
            grad_scale = (grad_centred * kernels).sum(axis=0)
            grad_kernels = gain * (grad_centred - grad_scale * tap_output_cov)
            gradient["norm"]["weight"] += grad_scale
        gradient["norm" if self.norm else "conv"]["bias"] += grad_bias
        gradient["conv"]["weight"] += grad_kernels.T.reshape(-1, 1, 3, 3)
