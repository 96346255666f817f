"""Predefined network architectures."""

from __future__ import annotations

from collections.abc import Mapping

from samplerounds.constants import N_CLASSES, IMAGE_SIZE
from samplerounds.networks.layers import (
    BatchNorm,
    Conv,
    Dense,
    Flatten,
    GreyImage,
    MaxPool,
    ReLU,
)
from samplerounds.networks.model import ModelError, Network

_CELLS_AFTER_POOLING = (IMAGE_SIZE // 4) ** 2


def build_digit_network(
    conv1_channels: int = 32, conv2_channels: int = 64, hidden_size: int = 128
) -> Network:
    """Build the standard classifier: two convolution/ReLU/pooling blocks, then two dense layers.

    ReLU and max pooling commute, in both values and gradients, so each block pools first and
    applies ReLU to only a quarter of the cells.
    """
    return Network(
        (
            GreyImage("image"),
            Conv("conv1", 1, conv1_channels),
            MaxPool("pool1"),
            ReLU("block1"),
            Conv("conv2", conv1_channels, conv2_channels),
            MaxPool("pool2"),
            ReLU("block2"),
            Flatten("flat"),
            Dense("fc1", conv2_channels * _CELLS_AFTER_POOLING, hidden_size),
            ReLU("hidden"),
            Dense("fc2", hidden_size, N_CLASSES),
        )
    )


def build_digit_network_from_shapes(shapes: Mapping[str, tuple[int, ...]]) -> Network:
    """Build the standard classifier, inferring layer widths from the stored tensor shapes."""
    weight_shapes = [
        shapes.get(f"{layer}.weight") for layer in ("conv1", "conv2", "fc1")
    ]
    if not all(weight_shapes):
        raise ModelError(
            "missing tensors: the weights of conv1, conv2 and fc1 are needed"
        )
    return build_digit_network(*(shape[0] for shape in weight_shapes))


def with_batch_norm(network: Network) -> Network:
    """Return a copy of the network with batch normalisation directly after each convolution."""
    layers = []
    for layer in network.layers:
        layers.append(layer)
        if isinstance(layer, Conv):
            layers.append(BatchNorm(f"{layer.name}_norm", layer.outputs))
    return Network(tuple(layers), network.input_column)


def build_batch_norm_digit_network(
    conv1_channels: int = 8,
    conv2_channels: int = 16,
    conv3_channels: int = 32,
    hidden_size: int = 64,
) -> Network:
    """Build a deeper classifier with three convolutions, each followed by batch normalisation."""
    return Network(
        (
            GreyImage("image"),
            Conv("conv1", 1, conv1_channels),
            BatchNorm("norm1", conv1_channels),
            MaxPool("pool1"),
            ReLU("block1"),
            Conv("conv2", conv1_channels, conv2_channels),
            BatchNorm("norm2", conv2_channels),
            MaxPool("pool2"),
            ReLU("block2"),
            Conv("conv3", conv2_channels, conv3_channels),
            BatchNorm("norm3", conv3_channels),
            ReLU("block3"),
            Flatten("flat"),
            Dense("fc1", conv3_channels * _CELLS_AFTER_POOLING, hidden_size),
            ReLU("hidden"),
            Dense("fc2", hidden_size, N_CLASSES),
        )
    )


def build_linear_network(
    input_column: str, n_features: int, classes: int = N_CLASSES
) -> Network:
    """Build a softmax regression without a bias term over a column of precomputed features."""
    return Network((Dense("linear", n_features, classes, bias=False),), input_column)
