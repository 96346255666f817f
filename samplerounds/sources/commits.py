"""Parquet tables with atomic, idempotent commits.

A table is a directory of ``commit=N`` partitions. Each partition is published by a single rename
and is never modified or deleted. Writing an existing commit number is a no-op, so a micro-batch or
round can safely be replayed. Each table supports one writer at a time.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import LongType, StructField, StructType

from samplerounds.runtime import (
    arrow_schema,
    rebind_to_session,
    clone_session,
    create_small_frame,
    struct_type,
)
from samplerounds.sources import files

COMMIT_COLUMN = "commit"
_SMALL_FILE_NAME = "rows.parquet"
# Per-file overhead that Spark adds when packing files into input partitions.
_OPEN_COST_BYTES = 4 << 20


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialise a small Arrow table to Parquet bytes."""
    buffer = io.BytesIO()
    pq.write_table(table, buffer, use_dictionary=False)
    return buffer.getvalue()


def from_parquet_bytes(content: bytes) -> pa.Table:
    """Deserialise Parquet bytes into an Arrow table."""
    return pq.read_table(pa.BufferReader(content))


class CommitTable:
    """A Parquet table stored as a sequence of numbered commits."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.schema = struct_type(schema)
        self._next: int | None = None

    def folder(self, commit: int) -> str:
        """Return the partition directory for a commit."""
        return f"{self.path}/{COMMIT_COLUMN}={commit}"

    def commits(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        return files.list_partition_values(self.path, COMMIT_COLUMN)

    def has(self, commit: int) -> bool:
        """Check whether the given commit has completed."""
        return files.exists(self.folder(commit))

    def next_commit(self) -> int:
        """Return the highest commit number plus one, or 0 if empty. Lists the table only once."""
        if self._next is None:
            self._next = max(self.commits(), default=-1) + 1
        while self.has(self._next):
            self._next += 1
        return self._next

    def append(
        self,
        rows: DataFrame | pa.Table,
        commit: int | None = None,
        rows_per_file: int = 0,
        attachments: Mapping[str, bytes] | None = None,
    ) -> None:
        """Write rows as the given commit (default: the next one). No-op if the commit exists.

        Attachments are small sidecar files, committed with the rows but excluded from table reads.
        """
        commit = self.next_commit() if commit is None else commit
        if self.has(commit):
            return
        with files.staged_folder(self.spark, self.folder(commit)) as staging_dir:
            rows = rows.select(self.schema.names)
            if isinstance(rows, pa.Table):
                files.write_file(
                    f"{staging_dir}/{_SMALL_FILE_NAME}", to_parquet_bytes(rows)
                )
            else:
                rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    staging_dir
                )
            for name, content in (attachments or {}).items():
                files.write_file(f"{staging_dir}/_{name}", content)
        if self._next is not None:
            self._next = max(self._next, commit + 1)

    def replace(self, rows: DataFrame, rows_per_file: int = 0) -> None:
        """Overwrite the table with a single commit. If writing the rows fails, it is unchanged.

        Previous commits are renamed to ``_retired-*``, which readers ignore. Deleting them is left
        to the table's owner.
        """
        old_commits = self.commits()
        with files.staged_folder(
            self.spark, self.folder(max(old_commits, default=-1) + 1)
        ) as staging_dir:
            rows = rows.select(self.schema.names)
            rows.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)
            for commit in old_commits:
                retired_dir = f"{self.path}/_retired-{commit}-{uuid.uuid4().hex}"
                files.move_folder(self.spark, self.folder(commit), retired_dir)
        self._next = None

    def append_record(
        self, record: dict, commit: int, attachments: Mapping[str, bytes] | None = None
    ) -> None:
        """Commit a single row, such as a round's metrics, without running a Spark job."""
        table = pa.Table.from_pylist([record], arrow_schema(self.schema))
        self.append(table, commit, attachments=attachments)

    def record(self, commit: int) -> dict:
        """Read the row written by ``append_record`` for the given commit."""
        return from_parquet_bytes(
            files.read_file(f"{self.folder(commit)}/{_SMALL_FILE_NAME}")
        ).to_pylist()[0]

    def attachment(self, commit: int, name: str) -> bytes | None:
        """Read a commit's attachment, or return None if it does not exist."""
        return files.read_file(f"{self.folder(commit)}/_{name}")

    def read(self, commits: Iterable[int] | None = None) -> DataFrame:
        """Read the given commits (default: all), including the ``commit`` partition column."""
        schema = StructType([*self.schema, StructField(COMMIT_COLUMN, LongType())])
        commit_dirs = [
            self.folder(n) for n in (self.commits() if commits is None else commits)
        ]
        if not commit_dirs:
            return create_small_frame(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*commit_dirs)
        )

    def latest(self) -> DataFrame:
        """Read the latest commit, for tables where each commit is a full snapshot."""
        return self.read(range(self.next_commit())[-1:]).drop(COMMIT_COLUMN)

    def stream(
        self, files_per_trigger: int | None = None, files_per_task: int | None = None
    ) -> DataFrame:
        """Stream the table. Without ``files_per_trigger``, micro-batches contain whole commits.

        ``files_per_task`` caps the partition size, so larger micro-batches use more tasks.
        """
        files.make_folder(self.path)
        session = self.spark
        if files_per_task:
            split_conf = {
                "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
                "spark.sql.files.maxPartitionBytes": files_per_task * _OPEN_COST_BYTES,
            }
            session = clone_session(self.spark, split_conf)
        reader = session.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        # A commit may have been in an outbox for a long time, so never skip files based on age.
        stream_df = reader.option("maxFileAge", "36500d").parquet(self.path)
        return rebind_to_session(self.spark, stream_df) if files_per_task else stream_df


class CompactingLog(CommitTable):
    """A log of narrow rows that a long-running job appends to at each step and reads in full.

    Compaction is tiered: every ``FAN_IN``-th commit merges in those since the previous compaction,
    and likewise at each higher tier. The number of commits a read opens is therefore logarithmic
    in the number of steps.
    """

    FAN_IN = 8

    def add(self, rows: DataFrame, commit: int) -> None:
        """Append a step's rows unless the commit already exists. Commit numbers must increase."""
        to_compact = self._covering(commit + 1 - self._span(commit), commit)
        rows = rows.select(self.schema.names)
        self.append(
            (
                rows.union(self.read(to_compact).drop(COMMIT_COLUMN))
                if to_compact
                else rows
            ),
            commit,
        )

    def before(self, commit: int) -> DataFrame:
        """Return the rows of all steps before ``commit``, each exactly once."""
        return self.read(self._covering(0, commit)).drop(COMMIT_COLUMN)

    def _span(self, commit: int) -> int:
        span = 1
        while (commit + 1) % (span * self.FAN_IN) == 0:
            span *= self.FAN_IN
        return span

    def _covering(self, start: int, end: int) -> list[int]:
        commits = []
        while end > start:
            if self.has(end - 1):
                commits.append(end - 1)
                end -= self._span(end - 1)
            else:
                end -= 1
        return commits


class KeyedTable(CommitTable):
    """A merge-on-read table. A key may have several rows, and an upsert replaces all of them.

    Upserts write only the changes, and reads select the latest rows per key. Every
    ``SNAPSHOT_EVERY``-th commit is a full snapshot, so a read needs at most that many commits.
    With a ``version`` column, the highest version takes precedence over late-arriving lower ones.
    """

    SNAPSHOT_EVERY = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        version: str = COMMIT_COLUMN,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.version = version

    def upsert(self, rows: DataFrame | pa.Table, commit: int | None = None) -> None:
        """Insert or replace rows by key. No-op if the commit exists."""
        commit = self.next_commit() if commit is None else commit
        if commit and commit % self.SNAPSHOT_EVERY == 0:
            if isinstance(rows, pa.Table):
                rows = self.spark.createDataFrame(rows)
            changes_df = rows.select(
                *self.schema.names, lit(commit).alias(COMMIT_COLUMN)
            )
            rows = self._newest(self.read(self._live_commits()).unionByName(changes_df))
        self.append(rows, commit)

    def current(self) -> DataFrame:
        """Return the latest rows for each key."""
        commits = self._live_commits()
        df = self.read(commits)
        return (self._newest(df) if len(commits) > 1 else df).drop(COMMIT_COLUMN)

    def _live_commits(self) -> list[int]:
        commits = []
        for commit in filter(self.has, reversed(range(self.next_commit()))):
            commits.append(commit)
            if commit % self.SNAPSHOT_EVERY == 0:
                break
        return commits

    def _newest(self, rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(
            desc(self.version), desc(COMMIT_COLUMN)
        )
        return (
            rows.withColumn("_age", rank().over(window)).filter("_age = 1").drop("_age")
        )
