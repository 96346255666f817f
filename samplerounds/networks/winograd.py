"""Convolution with 3 x 3 kernels using Winograd's minimal filtering (Lavin and Gray, 2016).

Feature maps are split into square patches (tiles). Patches and kernels are treated as polynomials
and transformed to a few interpolation points, at each of which the convolution is one matrix
product over the channels. A patch of 7 x 7 cells needs 81 such products instead of 441. The result
matches direct convolution up to rounding error.

Feature maps are contiguous, with axes (column, row, sample, channel). Strips are the intermediate
form in which only the column axis is in the Winograd domain. They are split into equally sized
sub-batches (lots), with axes (sub-batch, column point, column patch, row, sample, channel).
"""

from __future__ import annotations

from functools import cache, cached_property
from typing import NamedTuple

import numpy as np

from samplerounds.networks.memory import empty_aligned

# Larger patches need fewer multiplications but lose precision. These sizes lose about two digits.
_PATCH_SIDE = {"float32": 5, "float64": 7}


class _AxisTransforms(NamedTuple):
    """Input and output transform matrices for one axis, plus the 2D kernel transform."""

    from_cells: np.ndarray
    patches: list[tuple[slice, np.ndarray]]
    from_taps: np.ndarray

    @property
    def shape(self) -> tuple[int, int]:
        """The number of interpolation points and the number of patches."""
        return len(self.from_cells) // len(self.patches), len(self.patches)


@cache
def _build_axis_transforms(n_cells: int, dtype: np.dtype) -> _AxisTransforms:
    side = _PATCH_SIDE[dtype.name]
    # Interpolation points are tangents of evenly spaced angles, as fractions; the first is 1 / 1.
    angles = np.pi * (1 / 4 + np.arange(side + 2)[:, None] / (side + 2))
    numerators = np.sqrt(2) * np.sin(angles)
    denominators = np.sqrt(2) * np.cos(angles)
    numerators[0] = denominators[0] = 1

    def vandermonde(n: int) -> np.ndarray:
        return numerators ** np.arange(n) * denominators ** np.arange(n)[::-1]

    starts = range(0, n_cells, side)
    padded = np.zeros((side + 2, len(starts), len(starts) * side + 2))
    patches = []
    for patch, start in enumerate(starts):
        padded[:, patch, start : start + side + 2] = np.linalg.inv(
            vandermonde(side + 2)
        ).T
        to_cells = np.ascontiguousarray(vandermonde(side).T[: n_cells - start], dtype)
        patches.append((slice(start, start + side), to_cells))
    from_cells = padded[:, :, 1 : n_cells + 1].reshape(-1, n_cells)
    return _AxisTransforms(
        from_cells.astype(dtype),
        patches,
        np.kron(vandermonde(3), vandermonde(3)).astype(dtype),
    )


def build_1d_transforms(
    n_cells: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the 1D transform matrices for the full input, a 3-tap kernel and one output patch."""
    transforms = _build_axis_transforms(n_cells, dtype)
    (n_points, _), (_, to_cells) = transforms.shape, transforms.patches[0]
    return transforms.from_cells, transforms.from_taps[:n_points, :3], to_cells


class Kernels:
    """Kernel weights in the Winograd domain, transformed once and reused across convolutions."""

    def __init__(self, weight: np.ndarray):
        self._weight = weight

    @cached_property
    def forward(self) -> np.ndarray:
        """Forward-pass kernels, with axes (column point, row point, input, output)."""
        (out_channels, in_channels, *_), dtype = self._weight.shape, self._weight.dtype
        transforms = _build_axis_transforms(_PATCH_SIDE[dtype.name], dtype)
        n_points, _ = transforms.shape
        kernels = transforms.from_taps.reshape(
            n_points, n_points, 9
        ) @ self._weight.T.reshape(9, -1)
        return kernels.reshape(n_points, n_points, in_channels, out_channels)

    @cached_property
    def backward(self) -> np.ndarray:
        """Backward-pass kernels, with axes (column point, row point, output, input)."""
        # C order is faster, but changes the summation order enough to affect float32 results.
        return np.asarray(
            self.forward.mT, order="C" if self._weight.dtype == np.float64 else "K"
        )


class TransformedInput(NamedTuple):
    """A convolution's Winograd-domain input and kernels, saved for the backward pass."""

    inputs: np.ndarray
    kernels: Kernels
    columns: int


def convolve(
    maps: np.ndarray, weight: np.ndarray, bias: np.ndarray
) -> tuple[np.ndarray, TransformedInput]:
    """Return the convolved feature maps and the state needed by ``convolve_backward``."""
    (sub_batch,), kept = convolve_to_strips(maps, Kernels(weight), bias, n_lots=1)
    convolved = empty_aligned((*maps.shape[:-1], len(weight)), maps.dtype)
    strips_to_maps(convolved, sub_batch)
    return convolved, kept


def convolve_backward(
    grad_output: np.ndarray, kept: TransformedInput
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the loss gradients for the input maps, weight and bias, given the output gradient."""
    grad_strips = empty_strips(1, grad_output)
    strips_to_maps_backward(grad_strips[0], grad_output)
    return slopes_from_strips(grad_strips, kept)


def empty_strips(n_lots: int, maps: np.ndarray) -> np.ndarray:
    """Allocate uninitialised strips for ``n_lots`` sub-batches, each sized for ``maps``."""
    return empty_aligned(
        (n_lots, *_build_axis_transforms(len(maps), maps.dtype).shape, *maps.shape[1:]),
        maps.dtype,
    )


def strips_to_maps(maps: np.ndarray, sub_batch: np.ndarray) -> None:
    """Apply the final output transform to one sub-batch of strips, writing into ``maps``."""
    for patch, (cells, to_cells) in enumerate(
        _build_axis_transforms(len(maps), maps.dtype).patches
    ):
        columns = maps.reshape(len(maps), -1)[cells]
        np.matmul(
            to_cells, sub_batch[:, patch].reshape(len(sub_batch), -1), out=columns
        )


def strips_to_maps_backward(
    grad_sub_batch: np.ndarray, grad_output: np.ndarray
) -> None:
    """Backpropagate through ``strips_to_maps``, writing the gradient into ``grad_sub_batch``."""
    for patch, (cells, to_cells) in enumerate(
        _build_axis_transforms(len(grad_output), grad_output.dtype).patches
    ):
        columns = grad_output.reshape(len(grad_output), -1)[cells]
        np.matmul(
            to_cells.T,
            columns,
            out=grad_sub_batch[:, patch].reshape(len(grad_sub_batch), -1),
        )


def convolve_to_strips(
    maps: np.ndarray, kernels: Kernels, bias: np.ndarray, n_lots: int
) -> tuple[np.ndarray, TransformedInput]:
    """Convolve without the final output transform. ``n_lots`` must divide the number of samples.

    Column points are processed one at a time so that their values stay in the CPU cache.
    """
    (n_cols, n_rows, n_samples, in_channels), out_channels, dtype = (
        maps.shape,
        len(bias),
        maps.dtype,
    )
    col_axis = _build_axis_transforms(n_cols, dtype)
    row_axis = _build_axis_transforms(n_rows, dtype)
    (n_points, n_col_patches), n_row_patches = col_axis.shape, len(row_axis.patches)

    strips = empty_aligned((*col_axis.shape, n_rows, n_samples * in_channels), dtype)
    by_column = strips.reshape(n_points * n_col_patches, n_rows, -1)
    np.matmul(col_axis.from_cells, _view_by_row(maps), out=_view_by_row(by_column))
    transformed = empty_aligned(
        (n_points, n_points, n_row_patches * n_col_patches * n_samples, in_channels),
        dtype,
    )
    products = empty_aligned((*transformed.shape[1:-1], out_channels), dtype)
    by_patch = np.moveaxis(
        products.reshape(*row_axis.shape, n_col_patches, n_lots, -1), 0, -2
    )
    results = empty_aligned(
        (n_lots, *col_axis.shape, n_rows, n_samples // n_lots, out_channels), dtype
    )
    for strip, values, point_kernels, result in zip(
        strips, transformed, kernels.forward, _view_by_point(results)
    ):
        by_strip = values.reshape(n_points * n_row_patches, n_col_patches, -1).swapaxes(
            0, 1
        )
        np.matmul(row_axis.from_cells, strip, out=by_strip)
        np.matmul(values, point_kernels, out=products)
        for patch, (cells, to_cells) in zip(by_patch, row_axis.patches):
            np.matmul(to_cells, patch, out=result[:, :, cells])
    # All powers of the first point are 1, so a bias added there applies to every output cell.
    _view_by_point(results)[0] += np.tile(bias, n_samples // n_lots)
    return results, TransformedInput(transformed, kernels, n_cols)


def slopes_from_strips(
    grad_strips: np.ndarray, kept: TransformedInput
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the same gradients as ``convolve_backward``, given the output strips' gradient."""
    (n_lots, n_points, n_col_patches, n_rows, lot_size, out_channels), dtype = (
        grad_strips.shape,
        grad_strips.dtype,
    )
    n_samples = n_lots * lot_size
    in_channels = kept.inputs.shape[-1]
    col_axis = _build_axis_transforms(kept.columns, dtype)
    row_axis = _build_axis_transforms(n_rows, dtype)
    grad_bias = (
        grad_strips[:, 0].sum(axis=(1, 2)).reshape(n_samples, out_channels).sum(axis=0)
    )

    grad_kernels = empty_aligned((n_points, n_points, out_channels, in_channels), dtype)
    grad_products = empty_aligned((*kept.inputs.shape[1:-1], out_channels), dtype)
    by_patch = np.moveaxis(
        grad_products.reshape(*row_axis.shape, n_col_patches, n_lots, -1), 0, -2
    )
    grad_values = empty_aligned(kept.inputs.shape[1:], dtype)
    by_strip = grad_values.reshape(
        len(row_axis.from_cells), n_col_patches, -1
    ).swapaxes(0, 1)
    grad_input_strips = empty_aligned(
        (*col_axis.shape, n_rows, n_samples * in_channels), dtype
    )
    for point, grad_strip in enumerate(_view_by_point(grad_strips)):
        for patch, (cells, to_cells) in zip(by_patch, row_axis.patches):
            np.matmul(to_cells.T, grad_strip[:, :, cells], out=patch)
        np.matmul(grad_products.mT, kept.inputs[point], out=grad_kernels[point])
        np.matmul(grad_products, kept.kernels.backward[point], out=grad_values)
        np.matmul(row_axis.from_cells.T, by_strip, out=grad_input_strips[point])

    grad_maps = empty_aligned((kept.columns, n_rows, n_samples, in_channels), dtype)
    by_column = grad_input_strips.reshape(n_points * n_col_patches, n_rows, -1)
    np.matmul(
        col_axis.from_cells.T, _view_by_row(by_column), out=_view_by_row(grad_maps)
    )
    grad_weight = col_axis.from_taps.T @ grad_kernels.reshape(n_points**2, -1)
    return (
        grad_maps,
        grad_weight.reshape(3, 3, out_channels, in_channels).mT.T,
        grad_bias,
    )


def _view_by_row(maps: np.ndarray) -> np.ndarray:
    """Return a view with one matrix per row, each small enough to multiply without copying."""
    return maps.reshape(*maps.shape[:2], -1).swapaxes(0, 1)


def _view_by_point(strips: np.ndarray) -> np.ndarray:
    """Return a view with axes (column point, column patch, sub-batch, row, sample * channel)."""
    return np.moveaxis(strips.reshape(*strips.shape[:-2], -1), 0, 2)
