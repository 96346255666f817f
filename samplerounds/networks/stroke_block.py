"""The standard network's two convolution, pooling and ReLU stages, fused for large batches.

Large batches are memory-bound, so feature maps are materialised one micro-batch at a time, in
reusable buffers that fit the CPU cache. Dense feature maps are not saved for the backward pass,
which visits only stroke cells (those whose receptive field contains foreground pixels). Blank
cells of the same type have identical values, so only the sum of their gradients is needed.

A cell is a spatial position between the two convolutions, indexed in (sample, row, column) order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from samplerounds.constants import IMAGE_SIZE
from samplerounds.networks import winograd
from samplerounds.networks.layers import Layer, Tensors, max_with_masks
from samplerounds.networks.memory import empty_aligned, items_fitting_cache

_ROWS = IMAGE_SIZE // 2
_CELLS = _ROWS**2
# Blank cells differ only in which image edges they touch, giving nine cell types.
_N_CELL_TYPES = 9
_EDGES = np.digitize(np.arange(_ROWS), [1, _ROWS - 1])
_CELL_TYPES = (3 * _EDGES[:, None] + _EDGES).ravel()
# Approximate size of a micro-batch's working set, as a multiple of its feature map size.
_WORKING_SET_FACTOR = 4
# Gradients gathered around stroke cells share the CPU cache with the kernels and their gradient.
_GATHER_BUFFER_BYTES = 240 << 10


@dataclass(frozen=True)
class StrokeBlock(Layer):
    """Fused layer that replaces both convolution stages at runtime; it is never serialised.

    The weights and gradients of the two convolutions are keyed by ``first`` and ``second``.
    """

    def forward(self, x, weights, training):
        windows, stroke_indices = _extract_windows(x[:, 0].T)
        cells, first_masks = _first_conv_pool(windows, weights["first"], training)
        features, second_masks = _second_conv_pool(
            cells, stroke_indices, x.shape[-1], weights["second"], training
        )
        return features.T, (
            windows,
            first_masks,
            cells,
            stroke_indices,
            second_masks,
            weights["second"],
        )

    def add_gradient(self, grad_output, saved, gradient):
        windows, first_masks, *second_saved = saved
        grad_cells = _second_backward(grad_output.T, *second_saved, gradient["second"])
        _first_backward(grad_cells, windows, first_masks, gradient["first"])


def _extract_windows(images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one window per blank cell type and per stroke cell, and the stroke cell indices.

    Each window is a flattened 4 x 4 pixel patch followed by two ones; the last multiplies the bias.
    """
    padded = np.zeros((len(images) + 2, IMAGE_SIZE + 2, IMAGE_SIZE + 2))
    padded[0, 1:-1, 1:-1], padded[1:-1, 1:-1, 1:-1], padded[-1] = (
        images.min(),
        images,
        1,
    )
    foreground = (padded[1:-1] != padded[0]).view(np.uint16)
    foreground = foreground[:, 0::2] | foreground[:, 1::2]
    foreground = foreground[:, :-1] | foreground[:, 1:]
    stroke_indices = np.flatnonzero((foreground[..., :-1] | foreground[..., 1:]) != 0)

    pair_indices = np.arange(padded[0].size // 2).reshape(IMAGE_SIZE + 2, -1)
    origins = pair_indices[:-2:2, :-1].ravel()
    starts = (
        pair_indices.size * np.arange(1, len(images) + 1)[:, None] + origins
    ).take(stroke_indices)
    starts = np.hstack([origins[np.unique(_CELL_TYPES, return_index=True)[1]], starts])
    # Out-of-range indices are clipped to the last pixel pair, which contains ones.
    indices = starts[:, None] + np.append(pair_indices[:4, :2], padded.size)
    return (
        padded.reshape(-1, 2).take(indices, 0, mode="clip").reshape(len(indices), -1),
        stroke_indices,
    )


def _stretches(cells: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a slice per chunk of cells, with a shared scratch buffer for the pooling corners."""
    chunk_size = items_fitting_cache(_WORKING_SET_FACTOR * 4 * cells[0].nbytes)
    buffer = empty_aligned((4 * chunk_size, cells.shape[1]), cells.dtype)
    for start in range(0, len(cells), chunk_size):
        n = min(chunk_size, len(cells) - start)
        yield slice(start, start + n), buffer[: 4 * n].reshape(4, n, -1)


def _iter_tap_views(matrices: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a view of the 3 x 3 kernel taps within each pooling corner's window matrix."""
    for matrix, (row, column) in zip(matrices, np.ndindex(2, 2)):
        yield matrix[:16].reshape(4, 4, -1)[row : row + 3, column : column + 3]


def _first_conv_pool(
    windows: np.ndarray, weights: Tensors, training: bool
) -> tuple[np.ndarray, list]:
    """Return an activation row per window plus a final zero row, and each chunk's argmax masks."""
    kernels = np.zeros((4, windows.shape[1], len(weights["bias"])))
    kernels[:, -1] = weights["bias"]
    for taps in _iter_tap_views(kernels):
        taps[:] = weights["weight"][:, 0].transpose(1, 2, 0)
    cells = empty_aligned((len(windows) + 1, kernels.shape[-1]), windows.dtype)
    masks = []
    cells[-1] = 0
    for chunk, corners in _stretches(cells[:-1]):
        np.matmul(windows[chunk], kernels, out=corners)
        cells[chunk], chunk_masks = max_with_masks(corners, training, rectify=True)
        masks.append(chunk_masks)
    return cells, masks


def _unpool(
    grad_output: np.ndarray, masks: list[np.ndarray], corners: np.ndarray
) -> None:
    for corner, mask in zip(corners, masks):
        corner[:] = mask
        corner *= grad_output


def _first_backward(
    grad_output: np.ndarray, windows: np.ndarray, masks: list, gradient: Tensors
) -> None:
    grad_kernels = 0
    for (chunk, corners), chunk_masks in zip(_stretches(grad_output), masks):
        _unpool(grad_output[chunk], chunk_masks, corners)
        grad_kernels += windows[chunk].T @ corners
    gradient["weight"][:, 0] += sum(_iter_tap_views(grad_kernels)).transpose(2, 0, 1)
    gradient["bias"] += grad_kernels[:, -1].sum(axis=0)


def _cache_batch_size(weights: Tensors) -> int:
    return items_fitting_cache(_WORKING_SET_FACTOR * _CELLS * weights["bias"].nbytes)


def _order_by_corner(indices: np.ndarray) -> np.ndarray:
    """Flatten (sample, row, column) indices into (corner, sample, pooling window) order."""
    return (
        indices.reshape(-1, _ROWS // 2, 2, _ROWS // 2, 2)
        .transpose(2, 4, 0, 1, 3)
        .ravel()
    )


def _second_conv_pool(
    cells: np.ndarray,
    stroke_indices: np.ndarray,
    n_samples: int,
    weights: Tensors,
    training: bool,
) -> tuple[np.ndarray, list]:
    """Return one feature row per sample, and each micro-batch's argmax masks.

    The Winograd transform is applied only along the row axis, so the kernels also fit in cache.
    Feature maps have shape (row, sample, column, channel), with a zero column before each sample.
    """
    (out_channels, in_channels, *_), batch_size, dtype = (
        weights["weight"].shape,
        _cache_batch_size(weights),
        cells.dtype,
    )
    n_batches = -(-n_samples // batch_size)
    width = batch_size * (_ROWS + 1)
    cell_indices = np.tile(_CELL_TYPES, n_batches * batch_size)
    cell_indices[stroke_indices] = np.arange(_N_CELL_TYPES, len(cells) - 1)
    gather_indices = np.full((n_batches, _ROWS, batch_size, _ROWS + 1), len(cells) - 1)
    gather_indices[..., 1:] = cell_indices.reshape(
        n_batches, batch_size, _ROWS, _ROWS
    ).swapaxes(1, 2)
    corner_order = _order_by_corner(
        np.arange(_ROWS * width).reshape(_ROWS, batch_size, -1)[..., :-1].swapaxes(0, 1)
    )

    input_transform, kernel_transform, output_transform = winograd.build_1d_transforms(
        _ROWS, dtype
    )
    n_points = len(kernel_transform)
    n_positions = len(input_transform) * width
    kernels = empty_aligned((n_points, 1, 3 * in_channels, out_channels), dtype)
    kernel_rows = weights["weight"].transpose(2, 3, 1, 0).reshape(3, -1)
    np.matmul(kernel_transform, kernel_rows, out=kernels.reshape(n_points, -1))
    bias = np.tile(weights["bias"], width)

    # Double buffering: each step reads from one buffer and writes to the other.
    buffer_a, buffer_b = (
        empty_aligned(((n_positions + 2) * max(in_channels, out_channels),), dtype)
        for _ in range(2)
    )
    feature_maps = np.ndarray((*gather_indices.shape[1:], in_channels), dtype, buffer_a)
    transformed = np.ndarray((n_positions + 2, in_channels), dtype, buffer_b)
    products = np.ndarray(
        (n_points, len(input_transform) // n_points, width * out_channels),
        dtype,
        buffer_a,
    )
    convolved = np.ndarray(
        (products.shape[1], len(output_transform), width * out_channels),
        dtype,
        buffer_b,
    )
    corners = np.ndarray((len(corner_order), out_channels), dtype, buffer_a)
    # Three-column patches overlap, but taking every third one gives a contiguous matrix.
    patches = sliding_window_view(transformed.ravel(), 3 * in_channels)[::in_channels]
    patches = patches.reshape(n_points, -1, 3, 3 * in_channels).swapaxes(1, 2)
    patch_products = products.reshape(n_points, -1, 3, out_channels).swapaxes(1, 2)

    features = np.empty((n_batches, batch_size, out_channels, _CELLS // 4))
    masks = []
    for batch_indices, batch_features in zip(gather_indices, features):
        cells.take(batch_indices, 0, feature_maps, "clip")
        np.matmul(
            input_transform,
            feature_maps.reshape(_ROWS, -1),
            out=transformed[:-2].reshape(len(input_transform), -1),
        )
        transformed[-2:] = 0
        np.matmul(patches, kernels, out=patch_products)
        products[0] += bias
        np.matmul(output_transform, products.swapaxes(0, 1), out=convolved)
        convolved.reshape(-1, out_channels).take(corner_order, 0, corners, "clip")
        pooled, batch_masks = max_with_masks(
            corners.reshape(4, -1), training, rectify=True
        )
        batch_features[:] = pooled.reshape(batch_size, -1, out_channels).mT
        masks.append(batch_masks)
    return features.reshape(n_batches * batch_size, -1)[:n_samples], masks


@cache
def _output_indices(batch_size: int) -> np.ndarray:
    """Map each input cell and kernel tap to its output index, in ``_order_by_corner`` order.

    Out-of-bounds positions map to a sentinel one past the last valid index.
    """
    indices = np.argsort(_order_by_corner(np.arange(batch_size * _CELLS))).reshape(
        batch_size, _ROWS, _ROWS
    )
    padded = np.pad(indices, ((0, 0), (1, 1), (1, 1)), constant_values=indices.size)
    return sliding_window_view(padded, (3, 3), (1, 2))[..., ::-1, ::-1].reshape(-1, 9)


@cache
def _output_masks_by_cell_type() -> np.ndarray:
    """Return masks of a sample's output cells that each cell type and kernel tap contributes to."""
    masks = np.zeros((_N_CELL_TYPES, 9, _CELLS + 1))
    masks[_CELL_TYPES[:, None], np.arange(9), _output_indices(1)] = 1
    return masks[..., :-1]


def _second_backward(
    grad_output: np.ndarray,
    cells: np.ndarray,
    stroke_indices: np.ndarray,
    masks: list,
    weights: Tensors,
    gradient: Tensors,
) -> np.ndarray:
    """Accumulate the second convolution's gradient and return the input gradient per window.

    Each sample's feature maps are treated as a blank-image baseline plus deltas at stroke cells.
    """
    (out_channels, in_channels, *_), batch_size, dtype = (
        weights["weight"].shape,
        _cache_batch_size(weights),
        cells.dtype,
    )
    kernels = empty_aligned((9 * out_channels, in_channels), dtype)
    kernels[:] = weights["weight"].transpose(2, 3, 0, 1).reshape(kernels.shape)
    cell_types = np.tile(_CELL_TYPES, len(grad_output))[stroke_indices]
    local_indices = stroke_indices % (batch_size * _CELLS)
    batch_offsets = np.searchsorted(
        stroke_indices, batch_size * _CELLS * np.arange(len(masks) + 1)
    ).tolist()

    grad_pooled = empty_aligned((batch_size, _CELLS // 4, out_channels), dtype)
    grad_conv = empty_aligned((batch_size * _CELLS + 1, out_channels), dtype)
    corners, grad_conv[-1] = grad_conv[:-1].reshape(4, -1), 0
    gather_buffer = empty_aligned(
        (max(1, _GATHER_BUFFER_BYTES // (9 * grad_conv[0].nbytes)), 9, out_channels),
        dtype,
    )
    grad_cells = empty_aligned((len(cells) - 1, in_channels), dtype)
    grad_kernels, partial_grad = (
        empty_aligned(kernels.T.shape, dtype) for _ in range(2)
    )
    grad_conv_sum = empty_aligned((4, grad_pooled[0].size), dtype)
    grad_kernels[:] = grad_conv_sum[:] = 0
    stroke_cells = cells[_N_CELL_TYPES:]
    grad_strokes = grad_cells[_N_CELL_TYPES:]
    for i, (start, stop) in enumerate(pairwise(batch_offsets)):
        batch_grad = grad_output[i * batch_size : (i + 1) * batch_size]
        grad_pooled[: len(batch_grad)] = batch_grad.reshape(
            len(batch_grad), out_channels, -1
        ).mT
        grad_pooled[len(batch_grad) :] = 0
        _unpool(grad_pooled.ravel(), masks[i], corners)
        for sample_grad in corners.reshape(4, batch_size, -1).swapaxes(0, 1):
            grad_conv_sum += sample_grad
        for chunk in _split_range(start, stop, len(gather_buffer)):
            indices = _output_indices(batch_size).take(local_indices[chunk], 0)
            neighbour_grads = grad_conv.take(
                indices, 0, gather_buffer[: len(indices)], "clip"
            ).reshape(len(indices), -1)
            np.matmul(neighbour_grads, kernels, out=grad_strokes[chunk])
            deltas = stroke_cells[chunk] - cells.take(cell_types[chunk], 0)
            grad_kernels += np.matmul(deltas.T, neighbour_grads, out=partial_grad)

    neighbour_grads = (
        _output_masks_by_cell_type() @ grad_conv_sum.reshape(_CELLS, out_channels)
    ).reshape(_N_CELL_TYPES, -1)
    grad_cells[:_N_CELL_TYPES] = (
        neighbour_grads @ kernels
        - np.eye(_N_CELL_TYPES).take(cell_types, 0).T @ grad_strokes
    )
    grad_kernels += cells[:_N_CELL_TYPES].T @ neighbour_grads
    gradient["weight"] += grad_kernels.reshape(
        in_channels, 3, 3, out_channels
    ).transpose(3, 0, 1, 2)
    gradient["bias"] += grad_conv_sum.reshape(_CELLS, out_channels).sum(axis=0)
    return grad_cells


def _split_range(start: int, stop: int, max_size: int) -> Iterator[slice]:
    """Split the range into as few slices as possible, each at most ``max_size`` long."""
    length = stop - start
    n_chunks = -(-length // max_size)
    for i in range(n_chunks):
        yield slice(
            start + length * i // n_chunks, start + length * (i + 1) // n_chunks
        )
