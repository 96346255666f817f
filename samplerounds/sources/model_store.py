"""Model storage in tables with one row per tensor: ``tensor``, ``shape`` and ``vals``."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    posexplode,
    sequence,
    size,
    sqrt,
    substring_index,
    transform,
)

from samplerounds import runtime
from samplerounds.functions.arrays import n_values
from samplerounds.functions.numbers import null_to_zero, uniform
from samplerounds.networks.architectures import build_digit_network_from_shapes
from samplerounds.networks.model import Model, ModelError, Network
from samplerounds.sources.commits import (
    COMMIT_COLUMN,
    CommitTable,
    KeyedTable,
    to_parquet_bytes,
    from_parquet_bytes,
)

STORED_MODELS_SCHEMA = "model_name string, tensor string, shape array<int>, vals array<double>, network string"


def model_to_tensor_rows(model: Model) -> pa.Table:
    """Convert a model to an Arrow table with one row per tensor, in double precision."""
    network = model.network
    offsets = pa.array([0, *(span.stop for span in network.spans.values())], pa.int32())
    return pa.table(
        {
            "tensor": list(network.shapes),
            "shape": pa.array(list(network.shapes.values()), pa.list_(pa.int32())),
            "vals": pa.ListArray.from_arrays(offsets, model.params.astype(float)),
        }
    )


def model_from_rows(rows: pa.Table, network: Network | None = None) -> Model:
    """Build a model from tensor rows.

    Uses ``network`` if given, then the stored network, then a standard one inferred from the
    shapes. Raises ``ModelError`` for missing, extra or duplicate tensors and for invalid shapes.
    """
    if (
        network is None
        and "network" in rows.column_names
        and rows["network"][0].is_valid
    ):
        network = Network.from_json(rows["network"][0].as_py())
    tensors = {}
    names = rows["tensor"].to_pylist()
    shapes = rows["shape"].to_pylist()
    for name, shape, vals in zip(names, shapes, rows["vals"]):
        if name in tensors:
            raise ModelError(f"repeated tensor {name}")
        has_valid_shape = shape is not None and all(
            n is not None and n > 0 for n in shape
        )
        if not has_valid_shape or not vals.is_valid or len(vals) != math.prod(shape):
            raise ModelError(f"misshapen tensor {name}")
        tensors[name] = vals.values.to_numpy(zero_copy_only=False).reshape(shape)
    network = network or build_digit_network_from_shapes(
        {name: t.shape for name, t in tensors.items()}
    )
    return Model.from_tensors(network, tensors)


def load_model(models: DataFrame, name: str, network: Network | None = None) -> Model:
    """Load and validate one model by name from a models table."""
    rows = models.filter(col("model_name") == name).toArrow()
    if not rows.num_rows:
        raise ModelError(f"there is no model named {name!r}")
    return model_from_rows(rows, network)


def load_models(models: DataFrame) -> Iterator[tuple[str, Model]]:
    """Yield ``(name, model)`` per standard model, in batches that fit the broadcast budget."""
    bytes_by_model = dict(
        models.groupBy("model_name")
        .agg(8 * null_to_zero(F.sum(n_values("shape"))))
        .collect()
    )
    for names in runtime.batch_by_broadcast_budget(
        sorted(bytes_by_model), bytes_by_model.get
    ):
        rows = models.filter(col("model_name").isin(names)).toArrow()
        for name in names:
            yield name, model_from_rows(rows.filter(pc.equal(rows["model_name"], name)))


def load_network(models: DataFrame, name: str) -> Network:
    """Infer the named model's standard network from its tensor shapes alone."""
    shapes = (
        models.filter(col("model_name") == name).select("tensor", "shape").collect()
    )
    return build_digit_network_from_shapes(dict(shapes))


def generate_random_tensors(
    spark: SparkSession, network: Network, seed: int
) -> DataFrame:
    """Generate random initial tensors in Spark for a network of convolutional and dense layers.

    Values are uniform within +/- 1/sqrt(fan_in). Each is derived from a hash of the seed, tensor
    name and element index, so the result is the same on any cluster.
    """
    shapes = [
        {"tensor": name, "shape": shape} for name, shape in network.shapes.items()
    ]
    layer_window = Window.partitionBy(substring_index("tensor", ".", 1))
    bound = 1 / sqrt(F.max(n_values("shape") / col("shape")[0]).over(layer_window))
    values = transform(
        sequence(lit(0), n_values("shape") - 1),
        lambda idx: (2 * uniform(lit(seed), "tensor", idx) - 1) * col("bound"),
    )
    tensors = runtime.create_small_frame(
        spark, shapes, "tensor string, shape array<int>"
    )
    return tensors.withColumn("bound", bound).select(
        "tensor", "shape", values.alias("vals")
    )


def explode_parameters(tensors: DataFrame) -> DataFrame:
    """Explode tensors into one row per parameter: ``tensor``, index ``idx`` and value ``param``."""
    return tensors.select("tensor", posexplode("vals").alias("idx", "param"))


def compute_tensor_checksums(tensors: DataFrame) -> DataFrame:
    """Replace ``vals`` with its length, absolute sum and position-weighted absolute sum."""
    abs_values = transform("vals", lambda value: F.abs(value))
    weighted_values = transform("vals", lambda value, idx: (idx + 1) * F.abs(value))
    sums = {
        name: aggregate(terms, lit(0.0), lambda acc, x: acc + x)
        for name, terms in (("abs_sum", abs_values), ("weighted_sum", weighted_values))
    }
    return tensors.withColumns({"n_values": size("vals").cast("long"), **sums}).drop(
        "vals"
    )


class ModelStore:
    """Stores models and their network definitions by name. Saving replaces a model atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, STORED_MODELS_SCHEMA, ["model_name"])

    def save(self, name: str, model: Model) -> None:
        """Upsert one model."""
        rows = model_to_tensor_rows(model)
        for column, value in (
            ("model_name", name),
            ("network", model.network.to_json()),
        ):
            rows = rows.append_column(column, pa.repeat(value, rows.num_rows))
        self._table.upsert(rows)

    def save_all(self, models: DataFrame, network: Network | None = None) -> None:
        """Upsert a DataFrame of models that share ``network``, or standard models if omitted."""
        network_json = lit(network and network.to_json()).cast("string")
        values = col("vals").cast("array<double>")
        self._table.upsert(
            models.withColumns({"vals": values, "network": network_json})
        )

    def tensors(self, name: str | None = None) -> DataFrame:
        """Return the tensor rows of the named model, or of all models by default."""
        df = self._table.current().drop("network")
        return df if name is None else df.filter(col("model_name") == name)

    def checked_tensors(self, network: Network | None = None) -> DataFrame:
        """Return all tensor rows, validated on executors as in ``load``. Invalid models raise."""

        def validate_model(rows: pa.Table) -> pa.Table:
            model_from_rows(rows, network)
            return rows

        runtime.ship_package(self._table.spark)
        by_model = self._table.current().groupBy("model_name")
        return by_model.applyInArrow(validate_model, STORED_MODELS_SCHEMA).drop(
            "network"
        )

    def load(self, name: str, network: Network | None = None) -> Model:
        """Load one model and validate its tensors against its network."""
        return load_model(self._table.current(), name, network)


class ModelCheckpointLog:
    """Stores a metrics row and a model checkpoint for each step of a training job.

    Both are committed atomically, so a partially written step is ignored.
    """

    _MODEL = "model.parquet"

    def __init__(
        self, spark: SparkSession, path: str, metrics_schema: str, start: Model
    ):
        self._table = CommitTable(spark, path, metrics_schema)
        self._start = start

    def last_step(self) -> int | None:
        """Return the latest committed step, or ``None`` if the log is empty."""
        next_step = self._table.next_commit()
        return next_step - 1 if next_step else None

    def store(self, step: int, metrics: dict, model: Model) -> None:
        """Commit a step's metrics and model. No-op if the step is already committed."""
        self._table.append_record(
            metrics, step, {self._MODEL: to_parquet_bytes(model_to_tensor_rows(model))}
        )

    def record(self, step: int) -> dict:
        """Return the metrics of a committed step."""
        return self._table.record(step)

    def model(self, step: int | None = None) -> Model:
        """Load a step's checkpoint. Defaults to the latest, or the initial model if none exists."""
        step = self.last_step() if step is None else step
        if step is None:
            return self._start
        content = self._table.attachment(step, self._MODEL)
        if content is None:
            raise ModelError(f"no model is stored for step {step}")
        network = self._start.network
        dtype = self._start.params.dtype
        checkpoint = model_from_rows(from_parquet_bytes(content), network)
        return Model(network, checkpoint.params.astype(dtype))

    def metrics(self) -> DataFrame:
        """Return the metrics of all committed steps."""
        return self._table.read().drop(COMMIT_COLUMN)
