"""Receivers that split a stream of rows into consecutive fixed-size chunks.

Each micro-batch is ranked by its sort keys, after any rows buffered from earlier batches. A single
shuffle colocates the rows of each full chunk, and the chunks are written in parallel. The
remainder, smaller than a chunk, is then committed with the progress counters. A restart resumes
from that commit without losing or duplicating rows.
"""

from __future__ import annotations

import json
import logging
import posixpath
import time
from abc import abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from samplerounds.operators.preparation import (
    split_valid_rejected,
    with_rejection_reason,
)
from samplerounds.operators.ranking import assign_batches, rank_in_batches
from samplerounds.runtime import arrow_schema, cached, struct_type
from samplerounds.sources import files
from samplerounds.sources.chunk_folders import (
    LISTING_SCHEMA,
    move_aside_chunks,
    write_chunk_files,
)
from samplerounds.sources.commits import CommitTable, CompactingLog
from samplerounds.sources.tables import ARRIVAL_ORDER, ARRIVALS_SCHEMA
from samplerounds.streaming.micro_batches import StreamingJob

logger = logging.getLogger(__name__)

_PROGRESS_FILE = "progress.json"
_CHUNK_POSITION_SCHEMA = "chunk_no long, pos int"


@dataclass(frozen=True)
class _Progress:
    chunk_size: int
    next_chunk_no: int = 0
    n_left_over: int = 0
    last_batch_id: int = -1


@dataclass(frozen=True)
class _Step:
    number: int
    is_final: bool
    epoch_second: int


class Receiver(StreamingJob):
    """Base receiver; subclasses define which rows are accepted and how chunks are stored.

    Rows are ordered by batch, then by ``order``. If a sender may resend rows, set ``identity`` to
    the deduplication key columns, such as a delivery number and a position within it. A row is then
    dropped if and only if its key has already been seen, even when deliveries are split differently
    or arrive out of order. Rows with a null key column are never deduplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        row_schema: str | StructType,
        chunk_size: int,
        order: Sequence[str],
        identity: Sequence[str],
    ):
        super().__init__(spark, job_dir)
        self.chunk_size = chunk_size
        self._order = order
        self._identity = list(identity)
        buffer_schema = struct_type(row_schema, _CHUNK_POSITION_SCHEMA)
        self._left_over = CommitTable(spark, f"{job_dir}/left_over", buffer_schema)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        step, progress = self._restore()
        if step == 0:
            self._start_afresh()
            self._commit(None, progress, step)
        if progress.chunk_size != self.chunk_size:
            raise ValueError(
                "a receiver must be restarted with the chunk size it began with"
            )
        if files.exists(self._intent(step, is_final=True)):
            self.shut_down()
        return super().start(stream, **trigger)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        step, progress = self._restore()
        if batch_id <= progress.last_batch_id:
            return
        size = self.chunk_size
        columns = self._left_over.schema.names
        with self._accepted(self._without_repeats(batch, step), step) as df:
            # Buffered rows use their ``pos`` as the sort key, so they precede all new rows.
            df = df.withColumn("_turn", lit(size))
            if progress.n_left_over:
                buffered_df = self._left_over.latest().withColumnRenamed("pos", "_turn")
                df = df.unionByName(
                    buffered_df.drop("chunk_no"), allowMissingColumns=True
                )
            ranked_df, n_rows = rank_in_batches(df, ["_turn", *self._order], size)
            rank = col("rank") + progress.next_chunk_no * size
            chunked_df = assign_batches(
                ranked_df.withColumn("rank", rank), size, "chunk_no"
            )

            n_chunks, n_buffered = divmod(n_rows, size)
            if n_chunks:
                full_chunks = chunked_df.filter("NOT is_short").select(columns)
                self._write(full_chunks, self._begin(step, is_final=False))
            progress = _Progress(
                size, progress.next_chunk_no + n_chunks, n_buffered, batch_id
            )
            self._commit(
                chunked_df.filter("is_short") if n_buffered else None, progress, step
            )

    def shut_down(self) -> None:
        """Flush buffered rows as a final partial chunk. Call after the query has stopped."""
        step, progress = self._restore()
        if files.exists(self._intent(step, is_final=False)):
            raise RuntimeError(
                "a batch is unfinished; restart the query before shutting down"
            )
        if progress.n_left_over:
            buffered_df = (
                self._left_over.latest().coalesce(1).sortWithinPartitions("pos")
            )
            self._write(buffered_df, self._begin(step, is_final=True))
            final_progress = replace(
                progress, next_chunk_no=progress.next_chunk_no + 1, n_left_over=0
            )
            self._commit(None, final_progress, step)

    def _start_afresh(self) -> None:
        """Run one-time setup before the first rows of a new ``job_dir`` are processed."""

    @contextmanager
    def _accepted(self, batch: DataFrame, step: int) -> Iterator[DataFrame]:
        """Yield the rows of a batch to include in chunks."""
        yield batch

    @abstractmethod
    def _write(self, chunks: DataFrame, step: _Step) -> None:
        """Write a step's chunks, each contiguous and sorted. A failed step is retried."""

    def _intent(self, step: int, is_final: bool) -> str:
        return f"{self.job_dir}/begun/{step}.{'final' if is_final else 'batch'}"

    def _begin(self, step: int, is_final: bool) -> _Step:
        """Record a step's write intent and first-attempt time so that retries are deterministic."""
        intent_path = self._intent(step, is_final)
        if not files.exists(intent_path):
            files.write_file(intent_path, b"%d" % time.time())
        return _Step(step, is_final, int(files.read_file(intent_path)))

    def _without_repeats(self, batch: DataFrame, step: int) -> DataFrame:
        """Deduplicate a batch and record new keys. Shuffles full rows only if it has duplicates."""
        key_cols = self._identity
        if not key_cols:
            return batch
        keys = batch.select(key_cols).dropna()
        key_log = CompactingLog(self.spark, f"{self.job_dir}/taken", keys.schema)
        n_keys, min_key, max_key = keys.agg(
            count("*"), F.min(key_cols[0]), F.max(key_cols[0])
        ).first()
        # The range filter is pushed down, so the scan skips files using min/max statistics.
        seen_keys = key_log.before(step).filter(
            col(key_cols[0]).between(lit(min_key), lit(max_key))
        )
        with cached(keys.distinct().join(seen_keys, key_cols, "anti")) as new_keys:
            key_log.add(new_keys, step)
            if new_keys.count() == n_keys:
                return batch
        has_key = reduce(and_, (col(name).isNotNull() for name in key_cols))
        deduped_df = (
            batch.filter(has_key)
            .dropDuplicates(key_cols)
            .join(seen_keys, key_cols, "anti")
        )
        return deduped_df.unionByName(batch.filter(~has_key))

    def _restore(self) -> tuple[int, _Progress]:
        """Return the next step number and the last committed progress."""
        step = self._left_over.next_commit()
        if step == 0:
            return step, _Progress(self.chunk_size)
        return step, _Progress(
            **json.loads(self._left_over.attachment(step - 1, _PROGRESS_FILE))
        )

    def _commit(
        self, buffered_rows: DataFrame | None, progress: _Progress, step: int
    ) -> None:
        if buffered_rows is None:
            buffered_rows = arrow_schema(self._left_over.schema).empty_table()
        attachments = {_PROGRESS_FILE: json.dumps(asdict(progress)).encode()}
        self._left_over.append(buffered_rows, step, attachments=attachments)
        logger.info(
            "%d chunks written, %d rows wait",
            progress.next_chunk_no,
            progress.n_left_over,
        )


class TableReceiver(Receiver):
    """Writes all rows, without validation, to the ``chunks`` table: one Parquet file per chunk."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        chunk_size: int = 1000,
        schema: str | StructType = ARRIVALS_SCHEMA,
        order: Sequence[str] = ARRIVAL_ORDER,
        identity: Sequence[str] = (),
    ):
        super().__init__(spark, job_dir, schema, chunk_size, order, identity)
        chunks_schema = struct_type(schema, _CHUNK_POSITION_SCHEMA, "is_final boolean")
        self.chunks = CommitTable(spark, f"{job_dir}/chunks", chunks_schema)

    def _write(self, chunks: DataFrame, step: _Step) -> None:
        output_df = chunks.withColumn("is_final", lit(step.is_final))
        self.chunks.append(output_df, step.number, rows_per_file=self.chunk_size)


class FileReceiver(Receiver):
    """Writes valid samples as compressed chunk files in ``chunk_dir`` for the trainer.

    A fresh start moves existing chunks out of that directory. Invalid rows go to ``quarantine``.
    The ``written`` table lists a step's files once all are complete; a trainer can stream from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        chunk_dir: str,
        chunk_size: int = 1000,
        schema: str | StructType = ARRIVALS_SCHEMA,
        order: Sequence[str] = ARRIVAL_ORDER,
        identity: Sequence[str] = (),
    ):
        sample_schema = "pixels array<smallint>, label int"
        super().__init__(spark, job_dir, sample_schema, chunk_size, order, identity)
        self.root, self.folder = posixpath.split(files.qualify_path(spark, chunk_dir))
        quarantine_schema = struct_type(schema, "reason string")
        self.quarantine = CommitTable(spark, f"{job_dir}/quarantine", quarantine_schema)
        self.written = CommitTable(spark, f"{job_dir}/written", LISTING_SCHEMA)

    def _start_afresh(self) -> None:
        move_aside_chunks(self.spark, self.root, self.folder)

    @contextmanager
    def _accepted(self, batch: DataFrame, step: int) -> Iterator[DataFrame]:
        with cached(with_rejection_reason(batch)) as validated_df:
            valid_df, rejected_df = split_valid_rejected(validated_df)
            self.quarantine.append(rejected_df, step)
            yield valid_df.select(*self._order, "pixels", "label")

    def _write(self, chunks: DataFrame, step: _Step) -> None:
        output_df = chunks.withColumn("folder", lit(self.folder))
        listing = write_chunk_files(
            output_df, self.root, self.chunk_size, step.epoch_second
        )
        self.written.append(listing, step.number)
