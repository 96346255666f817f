"""Distribute model parameters to tasks via broadcasts or files, and return them as slice rows.

A vector with one value per parameter (a gradient or a model delta) is split into slices, each a
row keyed by ``tensor`` and ``first_idx``. This lets many reducers sum one large vector in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    flatten,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    zip_with,
)
from pyspark.sql.types import StructType

from samplerounds import runtime
from samplerounds.arrow_batches import Batches, runs
from samplerounds.functions.numbers import integer_divide
from samplerounds.networks.model import Model, Network
from samplerounds.operators.sharding import ShardedSamples
from samplerounds.sources.tables import iter_record_batches

SLICE_LENGTH = 16_384
SLICE_KEYS = ("tensor", "first_idx")
SLICES_SCHEMA = "tensor string, first_idx int, vals array<double>"

# Each task needs a complete model, so there is no fallback for networks larger than this.
_MAX_BROADCAST_BYTES = 1 << 30
_PARTITIONS_PER_LANE = 64
_SLICES_PER_READ = 64
# Approximate broadcast size of one (key, partition ID) pair.
_BYTES_PER_ASSIGNMENT = 128

ModelsWithSamples = Iterable[tuple[Model, Batches]]


def vector_to_slices(network: Network, vector: np.ndarray) -> dict[str, pa.Array]:
    """Split a vector into slices, returned as Arrow columns. No slice crosses a tensor boundary."""
    names, first_indexes, offsets = zip(
        *(
            (name, offset - span.start, offset)
            for name, span in network.spans.items()
            for offset in range(span.start, span.stop, SLICE_LENGTH)
        )
    )
    bounds = pa.array([*offsets, network.size], pa.int32())
    return {
        "tensor": pa.array(names),
        "first_idx": pa.array(first_indexes, pa.int32()),
        "vals": pa.ListArray.from_arrays(bounds, vector.astype(float, copy=False)),
    }


def model_to_slices(spark: SparkSession, model: Model) -> DataFrame:
    """Return a model's parameters as slice rows, each with the ``shape`` of its tensor."""
    columns = vector_to_slices(model.network, model.params)
    shapes = [model.network.shapes[name] for name in columns["tensor"].to_pylist()]
    columns["shape"] = pa.array(shapes, pa.list_(pa.int32()))
    return spark.createDataFrame(pa.table(columns))


def slices_to_vector(network: Network, slices: Batches) -> np.ndarray:
    """Reassemble a vector from slice rows, filling missing slices with zeros."""
    vector = np.zeros(network.size)
    for batch in slices:
        names, first_indexes = (batch[key].to_pylist() for key in SLICE_KEYS)
        for name, first_idx, vals in zip(names, first_indexes, batch["vals"]):
            start = network.spans[name].start + first_idx
            vector[start : start + len(vals)] = vals.values.to_numpy()
    return vector


def explode_parameters(
    slices: DataFrame, keys: Sequence[str], **arrays: str
) -> DataFrame:
    """Explode slices into one row per key and parameter (``tensor``, ``idx``).

    ``arrays`` maps each output column name to its source array column.
    """
    values = arrays_zip(*(col(source).alias(name) for name, source in arrays.items()))
    exploded = slices.select(
        *keys, *SLICE_KEYS, posexplode(values).alias("offset", "values")
    )
    idx = (col("first_idx") + col("offset")).alias("idx")
    return exploded.select(*keys, "tensor", idx, "values.*")


def _check_broadcast_size(models: Sequence[Model]) -> None:
    n_bytes = sum(model.params.nbytes for model in models)
    if n_bytes > _MAX_BROADCAST_BYTES:
        raise ValueError(f"{n_bytes} bytes of parameters are too many to broadcast")


class BroadcastModels:
    """Models broadcast to all tasks, available until the enclosing ``ScratchScope`` exits.

    Their size depends on their networks, not on the data.
    """

    def __init__(self, spark: SparkSession, models: Sequence[Model]):
        _check_broadcast_size(models)
        self._networks = [model.network for model in models]
        self._params = runtime.broadcast(spark, [model.params for model in models])

    def __getitem__(self, index: int) -> Model:
        return Model(self._networks[index], self._params.value[index])


@dataclass(frozen=True, eq=False)
class ModelVariants:
    """One model per value of ``keys``, stored as slice rows of its delta from a base model.

    ``count`` is an upper bound on the number of models. It may grow with the data.
    """

    base: Model
    keys: tuple[str, ...]
    shifts: DataFrame
    count: int

    def fit_broadcast(self) -> bool:
        """Return whether all the models together fit within the broadcast budget."""
        return self.count <= models_per_broadcast(self.base.network)

    def collect(self) -> dict[tuple, Model]:
        """Collect the models to the driver by key; raise if they exceed the broadcast budget."""
        if not self.fit_broadcast():
            raise ValueError(f"{self.count} models are too many to collect")
        table = self.shifts.select(*self.keys, *SLICE_KEYS, "vals").toArrow()
        sorted_batches = table.sort_by(
            [(key, "ascending") for key in self.keys]
        ).to_batches()
        return {
            key: _build_variant(self.base, slices)
            for key, slices in runs(sorted_batches, self.keys)
        }

    def tensors(self) -> DataFrame:
        """Return one row per model and tensor: the keys, ``tensor``, ``shape`` and ``vals``."""
        base = model_to_slices(self.shifts.sparkSession, self.base).withColumnRenamed(
            "vals", "base"
        )
        values = zip_with("base", "vals", lambda param, delta: param + delta).alias(
            "vals"
        )
        sorted_slices = sort_array(collect_list(struct("first_idx", values)))
        _check_broadcast_size([self.base])
        return (
            self.shifts.join(broadcast(base), list(SLICE_KEYS))
            .groupBy(*self.keys, "tensor", "shape")
            .agg(flatten(sorted_slices["vals"]).alias("vals"))
        )


def models_per_broadcast(network: Network) -> int:
    """Return how many float64 models of a network fit the broadcast budget (at least 1)."""
    return max(1, runtime.BROADCAST_BUDGET // (8 * network.size))


def map_with_models(
    shards: ShardedSamples,
    models: Model | ModelVariants,
    task_fn: Callable[[ModelsWithSamples], Batches],
    schema: StructType,
) -> DataFrame:
    """Apply ``task_fn`` to each partition's samples, paired with their models.

    Samples are not shuffled. Models are broadcast if they fit the budget. Otherwise each partition
    reads a file containing only the models it needs, holding one in memory at a time.
    """
    rows = shards.rows
    spark = shards.rows.sparkSession
    if isinstance(models, Model):
        pair_fn = partial(
            _pair_with_broadcast_models, BroadcastModels(spark, [models]), {(): 0}, ()
        )
    elif models.fit_broadcast():
        models_by_key = models.collect()
        index_by_key = {key: index for index, key in enumerate(models_by_key)}
        pair_fn = partial(
            _pair_with_broadcast_models,
            BroadcastModels(spark, list(models_by_key.values())),
            index_by_key,
            models.keys,
        )
    else:
        if not shards.contiguous:
            rows = rows.sortWithinPartitions(*shards.keys)
        rows = rows.withColumn("_part", spark_partition_id())
        folder = _write_models_by_partition(rows, models)
        pair_fn = partial(
            _pair_with_stored_models,
            BroadcastModels(spark, [models.base]),
            folder,
            models.keys,
        )
    return runtime.map_batches(rows, lambda batches: task_fn(pair_fn(batches)), schema)


def _build_variant(base: Model, delta_slices: Batches) -> Model:
    return base.shifted(slices_to_vector(base.network, delta_slices))


def _pair_with_broadcast_models(
    models: BroadcastModels, index_by_key: dict, keys: Sequence[str], batches: Batches
) -> Iterator[tuple[Model, Batches]]:
    for key, samples in runs(batches, keys):
        yield models[index_by_key[key]], samples


def _pair_with_stored_models(
    base: BroadcastModels, folder: str, keys: Sequence[str], batches: Batches
) -> Iterator[tuple[Model, Batches]]:
    for (partition_id,), partition_batches in runs(batches, ["_part"]):
        deltas = runs(
            iter_record_batches(f"{folder}/_part={partition_id}", _SLICES_PER_READ),
            keys,
        )
        for (key, samples), (stored_key, slices) in zip(
            runs(partition_batches, keys), deltas, strict=True
        ):
            if key != stored_key:
                raise ValueError(f"there is no model for {key}")
            yield _build_variant(base[0], slices), samples


def _write_models_by_partition(samples: DataFrame, models: ModelVariants) -> str:
    """Write the model slices needed by each ``_part``, sorted by key, and return the path.

    If any model is needed by many partitions, slices are replicated in two stages, first to groups
    of partitions (lanes), so that no single task handles the whole fan-out. Otherwise they are
    replicated map-side and shuffled once, provided the model-to-partition assignments are small
    enough to broadcast.
    """
    keys = list(models.keys)
    folder = runtime.temporary_path(samples.sparkSession)
    lane = integer_divide(col("_part"), _PARTITIONS_PER_LANE).alias("_lane")
    assignments = runtime.checkpoint_frame(
        samples.select(*keys, "_part", lane).distinct()
    )
    n_assignments, max_fanout = (
        assignments.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    deltas = models.shifts.select(*keys, *SLICE_KEYS, "vals")
    if (max_fanout or 0) > _PARTITIONS_PER_LANE:
        lane_deltas = assignments.select(*keys, "_lane").distinct().join(deltas, keys)
        replicated = assignments.join(lane_deltas, [*keys, "_lane"])
    else:
        can_broadcast = (
            n_assignments or 0
        ) * _BYTES_PER_ASSIGNMENT <= runtime.BROADCAST_BUDGET
        replicated = deltas.join(
            broadcast(assignments) if can_broadcast else assignments, keys
        )
    sorted_slices = replicated.repartition("_part").sortWithinPartitions("_part", *keys)
    sorted_slices.write.partitionBy("_part").parquet(folder)
    return folder
