"""Spark runtime helpers for shared storage, partition sizing and shipping code to executors."""

from __future__ import annotations

import gc
import io
import math
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cached_property
from pathlib import Path
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samplerounds.sources import files
from samplerounds.sources.tables import write_table

# Maximum broadcast size in bytes for unbounded data. Larger data needs a different strategy.
BROADCAST_BUDGET = 64 << 20
_MIN_CORE_UTILISATION = 0.8

Item = TypeVar("Item")

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()
_active_scratch: ContextVar[ScratchScope | None] = ContextVar(
    "open_scratch", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="samplerounds-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return files.qualify_path(spark, shared_dir)


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{get_shared_dir(spark)}/samplerounds/{prefix}-{uuid.uuid4().hex}"


class ScratchScope:
    """Context manager that releases temporary resources on exit.

    It owns the tables written by ``store`` and everything that ``checkpoint_frame``,
    ``temporary_path`` and ``broadcast`` create inside the block. Tables are written to a new
    subdirectory of the shared directory, so they truncate lineage and survive executor loss.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.on_exit = ExitStack()

    def __enter__(self) -> ScratchScope:
        self.on_exit.callback(_active_scratch.reset, _active_scratch.set(self))
        return self

    def __exit__(self, *exc_info) -> None:
        self.on_exit.close()

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the rows to a scratch table and return a DataFrame backed by it."""
        return write_table(rows, self.new_path())

    @cached_property
    def _folder(self) -> str:
        scratch_dir = new_work_dir(self._spark, "scratch")
        hadoop_fs, hadoop_path = files.resolve_hadoop_path(self._spark, scratch_dir)
        hadoop_fs.mkdirs(hadoop_path)
        self.on_exit.callback(hadoop_fs.delete, hadoop_path, True)
        return scratch_dir


def checkpoint_frame(rows: DataFrame) -> DataFrame:
    """Compute the rows once and keep them in the shared folder, safe from the loss of executors."""
    if scratch := _active_scratch.get():
        return scratch.store(rows)
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Compute the rows once, into a table in the shared folder that outlasts any ``Scratch``."""
    return write_table(rows, new_work_dir(rows.sparkSession, prefix))


def temporary_path(spark: SparkSession) -> str:
    """A free path in the shared folder, for files that tasks are about to read."""
    scratch = _active_scratch.get()
    return scratch.new_path() if scratch else new_work_dir(spark, "temporary")


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value to all executors. The caller is responsible for checking its size."""
    ship_package(spark)
    broadcast_var = spark.sparkContext.broadcast(value)
    if scratch := _active_scratch.get():
        scratch.on_exit.callback(broadcast_var.destroy)
    return broadcast_var


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark cleans up the shuffle files of finished jobs."""
    gc.collect()
    spark._jvm.System.gc()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **overrides}.items():
        # Also copy non-Spark settings, such as file system options.
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a batch or streaming DataFrame from another session to ``spark``."""
    view_name = f"shared_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def task_count(rows: DataFrame) -> int:
    """Return a scan's partition count, rounded to a positive multiple of the core count."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return n_cores * max(1, round(rows.rdd.getNumPartitions() / n_cores))


def saturates_cores(rows: DataFrame) -> bool:
    """Check whether a scan's splits saturate the cores, counting idle cores in the last wave."""
    n_splits = rows.rdd.getNumPartitions()
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return n_splits >= max(
        n_cores, _MIN_CORE_UTILISATION * n_cores * math.ceil(n_splits / n_cores)
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a batch scan evenly across the cores, unless it already saturates them."""
    return (
        rows
        if rows.isStreaming or saturates_cores(rows)
        else rows.repartition(task_count(rows))
    )


def batch_by_broadcast_budget(
    items: Iterable[Item], size_fn: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Yield batches of items that fit ``BROADCAST_BUDGET``. An oversized item is batched alone."""
    batch, batch_bytes = [], 0
    for item in items:
        if batch and batch_bytes + size_fn(item) > BROADCAST_BUDGET:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += size_fn(item)
    if batch:
        yield batch


def struct_type(*parts: str | StructType) -> StructType:
    """Concatenate DDL strings and StructTypes into a single schema with all columns nullable."""
    schemas = (
        StructType.fromDDL(part) if isinstance(part, str) else part for part in parts
    )
    return StructType([field for schema in schemas for field in schema]).toNullable()


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema to an Arrow schema."""
    return to_arrow_schema(struct_type(schema))


def create_small_frame(
    spark: SparkSession, records: list[dict], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or metrics, that needs no Python worker."""
    schema = struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema(schema)), schema
    )


def map_batches(rows: DataFrame, task: Callable, schema: str | StructType) -> DataFrame:
    """Ship this package to the executors, then apply ``task`` with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(task, schema)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` has already shipped it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{new_work_dir(spark, 'code')}.zip"
        files.upload(spark, zip_path, buffer.getvalue())
        sc.addPyFile(quote(zip_path, safe=":/@"))
        _shipped_app_ids.add(sc.applicationId)
