"""Neural network layers.

Layers are stateless: each declares its tensors and receives them as ``weights`` on every call.
The last axis is the batch axis, and feature maps have shape (column, channel, row, sample). They
are usually stored in cell layout, the channels-last order (column, row, sample, channel), where
convolution reduces to a few large matrix multiplications and pooling reads long contiguous ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from numpy.lib.stride_tricks import as_strided

from samplerounds.constants import GREY_MEAN, GREY_STD, MAX_GREY, IMAGE_SIZE
from samplerounds.networks import winograd

Tensors = dict[str, np.ndarray]

# Minimum number of input channels for Winograd convolution to outweigh its transform overhead.
_MIN_WINOGRAD_CHANNELS = 8
# Differences below this fraction of the largest value are treated as rounding error.
_TIE_TOLERANCE = 2.0**-41


@dataclass(frozen=True)
class Layer:
    """Base layer. Override ``forward`` and ``backward``, plus the rest if it has parameters."""

    name: str
    uses_batch_statistics: ClassVar[bool] = False

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the tensor shapes, keyed by tensor name within the layer."""
        return {}

    def initialise(self, weights: Tensors, rng: np.random.Generator) -> None:
        """Initialise all tensors in place, uniformly within +/- 1/sqrt(fan_in)."""
        for tensor in weights.values():
            bound = 1 / math.sqrt(weights["weight"][0].size)
            tensor[...] = rng.uniform(-bound, bound, tensor.shape)

    def forward(
        self, x: np.ndarray, weights: Tensors, training: bool
    ) -> tuple[np.ndarray, object]:
        """Return the output and any state saved for the backward pass."""
        raise NotImplementedError

    def add_gradient(self, grad_output: np.ndarray, saved, gradient: Tensors) -> None:
        """Accumulate parameter gradients, given the loss gradient with respect to the output."""

    def backward(self, grad_output: np.ndarray, saved, weights: Tensors) -> np.ndarray:
        """Return the loss gradient with respect to the input."""
        raise NotImplementedError

    def propagate(
        self, grad_output: np.ndarray, saved, weights: Tensors, gradient: Tensors
    ) -> np.ndarray:
        """Run ``add_gradient`` and ``backward``. Override this if they can share computation."""
        self.add_gradient(grad_output, saved, gradient)
        return self.backward(grad_output, saved, weights)


@dataclass(frozen=True)
class GreyImage(Layer):
    """Input layer that scales and standardises raw pixels into a single-channel feature map.

    Preprocessing here lets Spark cache and shuffle two bytes per pixel instead of eight.
    """

    side: int = IMAGE_SIZE
    mean: float = GREY_MEAN
    std: float = GREY_STD

    def forward(self, x, weights, training):
        normalised = (x / MAX_GREY - self.mean) / self.std
        return normalised.reshape(self.side, 1, self.side, -1).swapaxes(0, 2), None


def to_cell_layout(feature_maps: np.ndarray) -> np.ndarray:
    """Convert feature maps to contiguous (column, row, sample, channel); usually zero-copy."""
    return np.ascontiguousarray(feature_maps.transpose(0, 2, 3, 1))


def from_cell_layout(cells: np.ndarray) -> np.ndarray:
    """Invert ``to_cell_layout``. Always returns a view."""
    return cells.transpose(0, 3, 1, 2)


def _allocate_padded_maps(
    columns: int, *other_dims: int, dtype: np.dtype
) -> np.ndarray:
    """Allocate uninitialised feature maps with one column of zero padding on each side."""
    padded = np.empty((columns + 2, *other_dims), dtype)
    padded[0] = padded[-1] = 0
    return padded


def _column_triples(padded: np.ndarray) -> np.ndarray:
    """Return a view of three-column sliding windows, concatenated along the channel axis."""
    columns, channels, *other_dims = padded.shape
    return as_strided(padded, (columns - 2, 3 * channels, *other_dims), padded.strides)


@dataclass(frozen=True)
class Conv(Layer):
    """3 x 3 convolution with stride 1 and zero padding that preserves the spatial size.

    Each input patch spans three columns, each holding the channels of three rows and a constant 1
    for the bias. Only the row shifts are copied, since adjacent column windows overlap in memory.

    Inputs with many channels use ``winograd`` instead, except where its rounding error matters:
    in single-precision inference, or with a zero bias, which must leave blank cells at exactly 0.
    """

    inputs: int
    outputs: int

    def shapes(self):
        return {"weight": (self.outputs, self.inputs, 3, 3), "bias": (self.outputs,)}

    def suits_winograd(self, weights: Tensors) -> bool:
        """Return whether there are enough channels for Winograd to be faster and no bias is 0."""
        return self.inputs >= _MIN_WINOGRAD_CHANNELS and bool(weights["bias"].all())

    def forward(self, x, weights, training):
        if (training or x.dtype == np.float64) and self.suits_winograd(weights):
            cells, transformed_input = winograd.convolve(
                to_cell_layout(x), weights["weight"], weights["bias"]
            )
            return from_cell_layout(cells), transformed_input
        columns, channels, rows, n_samples = x.shape
        shifted = _allocate_padded_maps(
            columns, 3 * channels + 1, rows, n_samples, dtype=x.dtype
        )
        above, centre, below = (
            shifted[1:-1, i * channels : (i + 1) * channels] for i in range(3)
        )
        above[:, :, 1:], centre[:], below[:, :, :-1] = x[:, :, :-1], x, x[:, :, 1:]
        above[:, :, 0], below[:, :, -1], shifted[:, -1] = 0, 0, 1
        patches = _column_triples(shifted)

        kernels = np.zeros((self.outputs, 3, 3 * channels + 1), x.dtype)
        kernels[:, :, :-1] = (
            weights["weight"].swapaxes(1, 3).reshape(self.outputs, 3, -1)
        )
        kernels[:, 0, -1] = weights["bias"]
        output = np.empty((columns, self.outputs, rows, n_samples), x.dtype)
        cell_patches = patches.swapaxes(1, 2)
        np.matmul(
            kernels.reshape(self.outputs, -1), cell_patches, out=output.swapaxes(1, 2)
        )
        return output, patches

    def add_gradient(self, grad_output, saved, gradient):
        if isinstance(saved, winograd.TransformedInput):
            self.propagate(grad_output, saved, {}, gradient)
            return
        grad_flat, patches = (
            array.reshape(*array.shape[:2], -1) for array in (grad_output, saved)
        )
        grad_kernels = (
            (grad_flat @ patches.swapaxes(1, 2))
            .sum(axis=0)
            .reshape(self.outputs, 3, -1)
        )
        gradient["weight"] += (
            grad_kernels[:, :, :-1].reshape(self.outputs, 3, 3, -1).swapaxes(1, 3)
        )
        gradient["bias"] += grad_kernels[:, 0, -1]

    def backward(self, grad_output, saved, weights):
        if isinstance(saved, winograd.TransformedInput):
            return from_cell_layout(
                winograd.convolve_backward(to_cell_layout(grad_output), saved)[0]
            )
        columns, channels, rows, n_samples = grad_output.shape
        padded = _allocate_padded_maps(
            columns, channels, rows * n_samples, dtype=grad_output.dtype
        )
        padded[1:-1] = grad_output.reshape(columns, channels, -1)
        kernels = (
            weights["weight"][..., ::-1]
            .transpose(2, 1, 3, 0)
            .reshape(3 * self.inputs, -1)
        )
        shifted = (kernels @ _column_triples(padded)).reshape(
            columns, 3, -1, rows, n_samples
        )
        above, centre, below = shifted.swapaxes(0, 1)
        centre[:, :, :-1] += above[:, :, 1:]
        centre[:, :, 1:] += below[:, :, :-1]
        return centre

    def propagate(self, grad_output, saved, weights, gradient):
        if not isinstance(saved, winograd.TransformedInput):
            return super().propagate(grad_output, saved, weights, gradient)
        grad_input, grad_weight, grad_bias = winograd.convolve_backward(
            to_cell_layout(grad_output), saved
        )
        gradient["weight"] += grad_weight
        gradient["bias"] += grad_bias
        return from_cell_layout(grad_input)


def _pool_corners(feature_maps: np.ndarray) -> list[np.ndarray]:
    """Return one view per corner of the 2 x 2 pooling windows, in row-major order."""
    return [feature_maps[column::2, :, row::2] for row in (0, 1) for column in (0, 1)]


def max_with_masks(
    corners: Sequence[np.ndarray], training: bool, rectify: bool = False
) -> tuple[np.ndarray, list[np.ndarray] | None]:
    """Return the element-wise maximum of the corners and, in training, an argmax mask for each.

    Values within rounding error count as ties, which resolve to the first corner. With ``rectify``,
    ReLU is applied too: a non-positive maximum becomes 0 and is not set in any mask.
    """
    maxima = np.maximum(corners[0], corners[1])
    for corner in corners[2:]:
        np.maximum(maxima, corner, out=maxima)
    if rectify:
        # np.maximum uses SIMD instructions with an array operand, but not with a scalar.
        np.maximum(maxima, np.zeros(maxima.shape, maxima.dtype), out=maxima)
    if not training:
        return maxima, None
    threshold = maxima - _TIE_TOLERANCE * abs(maxima.max())
    masks, unassigned = [], maxima > 0 if rectify else np.ones_like(maxima, bool)
    for corner in corners[:-1]:
        masks.append((corner >= threshold) & unassigned)
        unassigned ^= masks[-1]
    return maxima, [mask.view(np.uint8) for mask in (*masks, unassigned)]


@dataclass(frozen=True)
class MaxPool(Layer):
    """2 x 2 max pooling. On ties, the first cell in row-major order receives the gradient."""

    def forward(self, x, weights, training):
        return max_with_masks(_pool_corners(x), training)

    def backward(self, grad_output, saved, weights):
        columns, channels, rows, n_samples = grad_output.shape
        grad_input = from_cell_layout(
            np.empty((2 * columns, 2 * rows, n_samples, channels), grad_output.dtype)
        )
        for corner, mask in zip(_pool_corners(grad_input), saved):
            np.multiply(grad_output, mask, out=corner)
        return grad_input


@dataclass(frozen=True)
class ReLU(Layer):
    """Rectified linear unit, max(x, 0). The gradient at 0 is 0."""

    def forward(self, x, weights, training):
        return np.maximum(x, 0), (x > 0).view(np.uint8) if training else None

    def backward(self, grad_output, saved, weights):
        return grad_output * saved


@dataclass(frozen=True)
class Flatten(Layer):
    """Flatten feature maps into one vector per sample, in (channel, row, column) order."""

    def forward(self, x, weights, training):
        channels_first = np.moveaxis(x, 0, 2)
        return channels_first.reshape(-1, x.shape[-1]), channels_first.shape

    def backward(self, grad_output, saved, weights):
        return from_cell_layout(
            to_cell_layout(np.moveaxis(grad_output.reshape(saved), 2, 0))
        )


@dataclass(frozen=True)
class Dense(Layer):
    """A fully connected layer."""

    inputs: int
    outputs: int
    bias: bool = True

    def shapes(self):
        bias = {"bias": (self.outputs,)} if self.bias else {}
        return {"weight": (self.outputs, self.inputs), **bias}

    def forward(self, x, weights, training):
        product = weights["weight"] @ x
        return (product + weights["bias"][:, None] if self.bias else product), x

    def add_gradient(self, grad_output, saved, gradient):
        gradient["weight"] += grad_output @ saved.T
        if self.bias:
            gradient["bias"] += grad_output.sum(axis=1)

    def backward(self, grad_output, saved, weights):
        return np.matmul(weights["weight"].T, grad_output, out=np.empty_like(saved))


@dataclass(frozen=True)
class BatchNorm(Layer):
    """Batch normalisation of feature maps (Ioffe and Szegedy, 2015).

    The running statistics are non-trainable tensors, so they are averaged across shards and
    stored with the rest of the model. Training batches are normalised by their biased variance,
    while the running variance tracks the unbiased estimate.
    """

    channels: int
    momentum: float = 0.1
    epsilon: float = 1e-5
    uses_batch_statistics: ClassVar[bool] = True

    def shapes(self):
        return dict.fromkeys(
            ("weight", "bias", "running_mean", "running_var"), (self.channels,)
        )

    def initialise(self, weights, rng):
        weights["weight"][:] = weights["running_var"][:] = 1

    def follow(
        self, weights: Tensors, mean: np.ndarray, variance: np.ndarray, n: int
    ) -> None:
        """Update the running statistics from a batch with ``n`` values per channel."""
        weights["running_mean"] += self.momentum * (mean - weights["running_mean"])
        unbiased_var = variance * n / max(1, n - 1)
        weights["running_var"] += self.momentum * (
            unbiased_var - weights["running_var"]
        )

    def forward(self, x, weights, training):
        cells = to_cell_layout(x)
        n_samples = x.shape[-1]
        n = x.size // self.channels
        mean = _channel_sums(cells) / n if training else weights["running_mean"]
        centred = cells - np.tile(mean, (n_samples, 1))
        variance = (
            _channel_sums(centred, centred) / n if training else weights["running_var"]
        )
        if training:
            self.follow(weights, mean, variance, n)
        std = np.sqrt(variance + self.epsilon)
        scaled = centred * np.tile(weights["weight"] / std, (n_samples, 1))
        scaled += np.tile(weights["bias"], (n_samples, 1))
        return from_cell_layout(scaled), (centred, std)

    def add_gradient(self, grad_output, saved, gradient):
        (centred, std), grad_output = saved, to_cell_layout(grad_output)
        gradient["weight"] += _channel_sums(grad_output, centred) / std
        gradient["bias"] += _channel_sums(grad_output)

    def backward(self, grad_output, saved, weights):
        return self.propagate(grad_output, saved, weights, {"weight": 0, "bias": 0})

    def propagate(self, grad_output, saved, weights, gradient):
        (centred, std), n_samples, n = (
            saved,
            grad_output.shape[-1],
            grad_output.size // self.channels,
        )
        batch_gradient = {"weight": 0, "bias": 0}
        self.add_gradient(grad_output, saved, batch_gradient)
        for name, values in batch_gradient.items():
            gradient[name] += values
        grad_input = centred * np.tile(
            -batch_gradient["weight"] / (n * std), (n_samples, 1)
        )
        grad_input += to_cell_layout(grad_output)
        grad_input -= np.tile(batch_gradient["bias"] / n, (n_samples, 1))
        grad_input *= np.tile(weights["weight"] / std, (n_samples, 1))
        return from_cell_layout(grad_input)


def _channel_sums(*factors: np.ndarray) -> np.ndarray:
    """Return the per-channel sum of the element-wise product of arrays in cell layout."""
    return np.einsum(",".join(["crsn"] * len(factors)) + "->sn", *factors).sum(axis=0)
