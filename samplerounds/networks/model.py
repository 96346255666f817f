"""Network architectures, and models that pair a network with a flat parameter vector."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, astuple, dataclass, fields
from functools import cache, cached_property
from itertools import product, repeat
from typing import NamedTuple

import numpy as np

from samplerounds.constants import IMAGE_SIZE
from samplerounds.networks.feature_block import FeatureBlock
from samplerounds.networks.image_block import ImageBlock
from samplerounds.networks.layers import (
    BatchNorm,
    Conv,
    Flatten,
    GreyImage,
    Layer,
    MaxPool,
    ReLU,
    Tensors,
)
from samplerounds.networks.stroke_block import StrokeBlock
from samplerounds.networks.winograd import Kernels

# Feature maps are large, so they are computed in tiles of samples that fit the CPU cache:
# _TILE_BYTES per cell of the map with the most channels, assuming at least _MIN_CHANNELS.
# Dense layers have large weights instead, so they process a block of several tiles at once.
_TILE_BYTES = 16 << 10
_MIN_CHANNELS = 16
_TILES_PER_BLOCK = 4
_NUMPY_BUFFER_SIZE = 512
_MMAP_THRESHOLD_BYTES = 31 << 20
# Minimum batch size for ``StrokeBlock``, which targets large passes rather than mini-batch steps.
_STROKE_BLOCK_MIN_SAMPLES = 128
# ``StrokeBlock`` does its own micro-batching, so a block of this many samples is a single tile.
_STROKE_TILE_SIZE = 256


class ModelError(ValueError):
    """Raised when a network definition or its tensors are invalid."""


@dataclass(frozen=True)
class Tally:
    """Additive counts and sums that can be aggregated across batches, tasks and shards."""

    n_samples: int = 0
    correct: int = 0
    loss_sum: float = 0.0
    n_steps: int = 0

    @classmethod
    def of(cls, record: Mapping) -> Tally:
        """Build the totals from a row with one column per field."""
        return cls(*(record[field.name] for field in fields(cls)))

    def __add__(self, other: Tally) -> Tally:
        return Tally(*(a + b for a, b in zip(astuple(self), astuple(other))))

    @property
    def accuracy(self) -> float:
        """The fraction of correct predictions, or 0 if there are no samples."""
        return self.correct / self.n_samples if self.n_samples else 0.0

    @property
    def mean_loss(self) -> float | None:
        """The mean cross-entropy loss, or None if there are no samples."""
        return self.loss_sum / self.n_samples if self.n_samples else None


def _iter_subclasses(base: type) -> Iterator[type]:
    for subclass in base.__subclasses__():
        yield subclass
        yield from _iter_subclasses(subclass)


@dataclass(frozen=True)
class Network:
    """A sequence of layers that maps the array in ``input_column`` to logits."""

    layers: tuple[Layer, ...]
    input_column: str = "pixels"

    def __post_init__(self):
        if len({layer.name for layer in self.layers}) != len(self.layers):
            raise ModelError("the layers of a network need distinct names")

    def to_json(self) -> str:
        """Serialise the input column and each layer's ``kind`` and settings to JSON."""
        layers = [
            {"kind": type(layer).__name__, **asdict(layer)} for layer in self.layers
        ]
        return json.dumps({"input_column": self.input_column, "layers": layers})

    @classmethod
    def from_json(cls, text: str) -> Network:
        """Deserialise the output of ``to_json``. Custom layer classes must be imported first."""
        config = json.loads(text)
        layer_classes = {
            subclass.__name__: subclass for subclass in _iter_subclasses(Layer)
        }
        try:
            layers = tuple(
                layer_classes[layer.pop("kind")](**layer)
                for layer in config.pop("layers")
            )
            return cls(layers, **config)
        except (KeyError, TypeError) as error:
            raise ModelError(f"unknown layer or setting: {error}") from error

    @cached_property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The tensor shapes, keyed by ``layer.tensor``, in parameter vector order."""
        return {
            f"{layer.name}.{name}": shape
            for layer in self.layers
            for name, shape in layer.shapes().items()
        }

    @cached_property
    def spans(self) -> dict[str, slice]:
        """Each tensor's slice of the parameter vector."""
        spans, start = {}, 0
        for name, shape in self.shapes.items():
            spans[name] = slice(start, start + math.prod(shape))
            start = spans[name].stop
        return spans

    @property
    def size(self) -> int:
        """The number of parameters."""
        return sum(map(math.prod, self.shapes.values()))

    @property
    def uses_batch_statistics(self) -> bool:
        """Whether a sample's output depends on the rest of its batch during training."""
        return any(layer.uses_batch_statistics for layer in self.layers)

    def tensors(self, vector: np.ndarray) -> Tensors:
        """Return views of a flat parameter or gradient vector, keyed by tensor name."""
        return {
            name: vector[span].reshape(self.shapes[name])
            for name, span in self.spans.items()
        }

    def by_layer(self, vector: np.ndarray) -> list[Tensors]:
        """Return the tensor views of ``vector``, grouped into one dict per layer."""
        views = self.tensors(vector)
        return [
            {name: views[f"{layer.name}.{name}"] for name in layer.shapes()}
            for layer in self.layers
        ]


class _Stage(NamedTuple):
    layer: Layer
    weights: Tensors
    gradient: Tensors
    is_first_trained: bool


def _layer_types(stages: list[_Stage]) -> list[type]:
    return [type(stage.layer) for stage in stages]


def _fuse_image_block(stages: list[_Stage]) -> list[_Stage]:
    """Fuse an ``ImageBlock`` starting at the first trainable stage, if the layers match."""
    start = next(
        (i for i, stage in enumerate(stages) if stage.is_first_trained), len(stages)
    )
    for norm, relu in product(([], [BatchNorm]), ([ReLU], [])):
        pattern = [Conv, *norm, MaxPool, *relu]
        block = stages[start : start + len(pattern)]
        rest = stages[start + len(pattern) :]
        if _layer_types(block) == pattern and block[0].layer.inputs == 1:
            layer = ImageBlock(
                block[-1].layer.name, block[1].layer if norm else None, bool(relu)
            )
            trainable_stages = dict(zip(("conv", "norm"), block[: 1 + len(norm)]))
            weights = {name: stage.weights for name, stage in trainable_stages.items()}
            gradient = {
                name: stage.gradient for name, stage in trainable_stages.items()
            }
            return [*stages[:start], _Stage(layer, weights, gradient, True), *rest]
    return stages


def _fuse_feature_block(stages: list[_Stage]) -> list[_Stage]:
    """Fuse the last four stages into a ``FeatureBlock``, if they are eligible."""
    rest, block = stages[:-4], stages[-4:]
    if _layer_types(block) != [Conv, MaxPool, ReLU, Flatten]:
        return stages
    conv = block[0]
    if conv.is_first_trained or not conv.layer.suits_winograd(conv.weights):
        return stages
    layer = FeatureBlock(block[-1].layer.name, Kernels(conv.weights["weight"]))
    return [*rest, conv._replace(layer=layer)]


def _fuse_stages(stages: list[_Stage]) -> list[_Stage]:
    return _fuse_feature_block(_fuse_image_block(stages))


def _fuse_stages_for_batch(stages: list[_Stage], n_samples: int) -> list[_Stage]:
    """Like ``_fuse_stages``, but use ``StrokeBlock`` for large batches on the standard network."""
    if n_samples < _STROKE_BLOCK_MIN_SAMPLES or _layer_types(stages) != [
        GreyImage,
        *[Conv, MaxPool, ReLU] * 2,
        Flatten,
    ]:
        return _fuse_stages(stages)
    image, conv1, _, _, conv2, _, _, flatten = stages
    is_float64 = conv1.weights["weight"].dtype == np.float64
    if not (
        is_float64
        and image.layer.side == IMAGE_SIZE
        and conv2.layer.suits_winograd(conv2.weights)
    ):
        return _fuse_stages(stages)
    weights = {"first": conv1.weights, "second": conv2.weights}
    gradient = {"first": conv1.gradient, "second": conv2.gradient}
    return [image, _Stage(StrokeBlock(flatten.layer.name), weights, gradient, True)]


@cache
def _raise_mmap_threshold() -> None:
    """Allocate and free a large block so glibc reuses smaller ones instead of calling mmap."""
    np.empty(_MMAP_THRESHOLD_BYTES, np.uint8)


@contextmanager
def _small_numpy_buffer() -> Iterator[None]:
    """Temporarily shrink the ufunc buffer so NumPy processes feature map slices without copying."""
    _raise_mmap_threshold()
    with np.errstate():
        np.setbufsize(_NUMPY_BUFFER_SIZE)
        yield


def _forward(
    stages: list[_Stage], x: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Run the forward pass. If ``tape`` is given, use training mode and record backprop state."""
    for stage in stages:
        x, saved = stage.layer.forward(x, stage.weights, training=tape is not None)
        if tape is not None:
            tape.append((stage, saved))
    return x


def _backward(tape: list, grad: np.ndarray) -> np.ndarray | None:
    """Accumulate parameter gradients and return the input gradient, or None if it is not needed."""
    while tape:
        stage, saved = tape.pop()
        if stage.is_first_trained:
            stage.layer.add_gradient(grad, saved, stage.gradient)
            return None
        grad = stage.layer.propagate(grad, saved, stage.weights, stage.gradient)
    return grad


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted_logits = logits - logits.max(axis=0)
    return shifted_logits - np.log(np.exp(shifted_logits).sum(axis=0))


def _compute_metric_totals(logits: np.ndarray, labels: np.ndarray) -> Tally:
    losses = -_log_softmax(logits)[labels, np.arange(len(labels))]
    correct = np.count_nonzero(logits.argmax(axis=0) == labels)
    return Tally(len(labels), int(correct), float(losses.sum(dtype=np.float64)))


@dataclass(frozen=True, eq=False)
class Model:
    """A network and its parameters. Computation uses the dtype of ``params``."""

    network: Network
    params: np.ndarray

    @classmethod
    def random(cls, network: Network, seed: int) -> Model:
        """Create a randomly initialised model, deterministic for a given seed."""
        params = np.zeros(network.size)
        rng = np.random.default_rng(seed)
        for layer, weights in zip(network.layers, network.by_layer(params)):
            layer.initialise(weights, rng)
        return cls(network, params)

    @classmethod
    def from_tensors(cls, network: Network, tensors: Tensors) -> Model:
        """Build a float64 model. Tensor names and shapes must match the network exactly."""
        shapes = {name: tensor.shape for name, tensor in tensors.items()}
        if shapes != network.shapes:
            mismatched = sorted(
                {name for name, _ in shapes.items() ^ network.shapes.items()}, key=str
            )
            raise ModelError(f"missing, extra or misshapen tensors: {mismatched}")
        params = np.concatenate(
            [tensors[name].ravel() for name in network.shapes], dtype=float
        )
        if not np.isfinite(params).all():
            raise ModelError("some parameters are null, NaN or infinite")
        return cls(network, params)

    def extended_to(self, network: Network, seed: int) -> Model:
        """Return a model for a larger network, reusing these tensors and initialising new ones."""
        initial_tensors = network.tensors(Model.random(network, seed).params)
        return Model.from_tensors(
            network, initial_tensors | self.network.tensors(self.params)
        )

    def in_single_precision(self) -> Model:
        """Return a float32 copy, which is about twice as fast with seven significant digits."""
        return Model(self.network, self.params.astype(np.float32))

    def shifted(self, delta: np.ndarray | float) -> Model:
        """Return a new model with ``delta`` added to the parameters."""
        return Model(
            self.network, (self.params + delta).astype(self.params.dtype, copy=False)
        )

    def distance_to(self, other: Model) -> float:
        """Return the Euclidean distance between the two parameter vectors."""
        return math.sqrt(np.square(self.params - other.params).sum())

    def outputs(self, inputs: np.ndarray, layer: str | None = None) -> np.ndarray:
        """Return the named layer's output (the logits by default) for the rows of ``inputs``."""
        feature_stages, head_stages = self._stages(last=layer)
        # Fusion changes the summation order, which would visibly affect float32 outputs.
        if self.params.dtype == np.float64:
            feature_stages = _fuse_stages(feature_stages)
        return self._outputs(inputs, feature_stages, head_stages)

    @_small_numpy_buffer()
    def _outputs(
        self,
        inputs: np.ndarray,
        feature_stages: list[_Stage],
        head_stages: list[_Stage],
    ) -> np.ndarray:
        block_outputs = (
            _forward(
                head_stages,
                np.concatenate([_forward(feature_stages, x) for x in tiles], -1),
            )
            for _, tiles in self._blocks(inputs, feature_stages)
        )
        return np.concatenate(list(block_outputs), -1)

    def activations(self, inputs: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        """Yield each layer's name and output, one tile of rows at a time."""
        feature_stages, head_stages = self._stages()
        for _, tiles in self._blocks(inputs, feature_stages):
            for x in tiles:
                for stage in feature_stages + head_stages:
                    x = _forward([stage], x)
                    yield stage.layer.name, x

    def measure(self, inputs: np.ndarray, labels: np.ndarray) -> Tally:
        """Evaluate the model on the samples, using the same fused layers as training."""
        feature_stages, head_stages = self._stages()
        return _compute_metric_totals(
            self._outputs(
                inputs, _fuse_stages_for_batch(feature_stages, len(inputs)), head_stages
            ),
            labels,
        )

    @_small_numpy_buffer()
    def add_gradient(
        self, inputs: np.ndarray, labels: np.ndarray, gradient: np.ndarray
    ) -> Tally:
        """Accumulate the gradient of the summed loss into ``gradient`` and return the metrics."""
        feature_stages, head_stages = self._stages(gradient)
        feature_stages, logits = _fuse_stages_for_batch(feature_stages, len(inputs)), []
        for rows, tiles in self._blocks(
            inputs, feature_stages, self.network.uses_batch_statistics
        ):
            tile_tapes, head_tape = [[] for _ in tiles], []
            features = [
                _forward(feature_stages, x, tape) for x, tape in zip(tiles, tile_tapes)
            ]
            logits.append(_forward(head_stages, np.hstack(features), head_tape))
            grad = np.exp(_log_softmax(logits[-1]))
            grad[labels[rows], np.arange(grad.shape[1])] -= 1
            grad = _backward(head_tape, grad)
            if grad is not None:
                tile_ends = np.cumsum([x.shape[1] for x in tiles])
                for tape, tile_grad in zip(tile_tapes, np.hsplit(grad, tile_ends)):
                    _backward(tape, tile_grad)
        return _compute_metric_totals(np.hstack(logits), labels)

    def _stages(
        self, gradient: np.ndarray | None = None, last: str | None = None
    ) -> tuple[list[_Stage], list[_Stage]]:
        """Build the stages through ``last``, split into the feature extractor and the head."""
        layers = self.network.layers
        by_layer = self.network.by_layer
        first_trainable = next(layer for layer in layers if layer.shapes())
        gradients = repeat({}) if gradient is None else by_layer(gradient)
        stages = [
            _Stage(layer, weights, layer_gradient, layer is first_trainable)
            for layer, weights, layer_gradient in zip(
                layers, by_layer(self.params), gradients
            )
        ]
        if last:
            del stages[[layer.name for layer in layers].index(last) + 1 :]
        split = next(
            (i for i, layer in enumerate(layers, 1) if isinstance(layer, Flatten)), 0
        )
        return stages[:split], stages[split:]

    def _blocks(
        self, inputs: np.ndarray, feature_stages: list[_Stage], full_batch: bool = False
    ) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """Yield each block's row slice and its tiles, with samples along the last axis."""
        channel_counts = [
            layer.outputs for layer in self.network.layers if isinstance(layer, Conv)
        ]
        cell_bytes = self.params.itemsize * max([_MIN_CHANNELS, *channel_counts])
        tile_size = (
            len(inputs)
            if full_batch or not feature_stages
            else max(1, _TILE_BYTES // cell_bytes)
        )
        block_size = tile_size * _TILES_PER_BLOCK
        if StrokeBlock in _layer_types(feature_stages):
            tile_size = block_size = _STROKE_TILE_SIZE
        for start in range(0, len(inputs), block_size):
            stop = min(start + block_size, len(inputs))
            tiles = [
                inputs[offset : offset + tile_size].T
                for offset in range(start, stop, tile_size)
            ]
            yield slice(start, stop), [
                np.ascontiguousarray(x, self.params.dtype) for x in tiles
            ]
