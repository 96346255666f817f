"""Expose chunk directories as a stream of manifests, each a Parquet file listing new chunks.

New chunks are found by anti-joining a directory listing with all earlier manifests, so discovery
does not depend on file age or on holding every path in memory. Spark handles rate limiting:
``maxFilesPerTrigger`` admits one manifest per micro-batch, and the trigger sets the interval.
"""

from __future__ import annotations

import re
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from samplerounds.operators import chunks
from samplerounds.operators.preparation import with_features
from samplerounds.operators.ranking import rank_in_batches
from samplerounds.runtime import ScratchScope, cached
from samplerounds.sources import files
from samplerounds.sources.chunk_folders import LISTING_SCHEMA, open_chunks, scan_folders
from samplerounds.sources.commits import CommitTable, CompactingLog
from samplerounds.streaming.micro_batches import StreamingJob, running

_LAST_TIMESTAMP_FILE = "last-stamp"


class ChunkFeed:
    """A streaming source of chunk listing rows that publishes each path at most once.

    If ``files_per_delivery`` is set, a micro-batch has at most that many chunks, oldest first.
    Otherwise it has all chunks published since the previous batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, files_per_delivery: int | None = None
    ):
        self.spark = spark
        self._limit = files_per_delivery
        self._notices = CommitTable(spark, f"{path}/notices", LISTING_SCHEMA)
        self._announced = CompactingLog(spark, f"{path}/announced", "file_path string")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the published chunks."""
        return self._notices.stream(files_per_trigger=1 if self._limit else None)

    def announce(self, listing: DataFrame) -> None:
        """Atomically publish manifests for the new chunks in ``listing``."""
        commit = self._notices.next_commit()
        for prior_commit in range(self._announced.next_commit(), commit):
            self._announced.add(self._notices.read([prior_commit]), prior_commit)
        with ScratchScope(self.spark) as scratch:
            new_chunks = scratch.store(
                listing.join(self._announced.before(commit), "file_path", "anti")
            )
            if new_chunks.isEmpty():
                return
            if self._limit:
                self._publish_in_order(new_chunks, commit)
            else:
                self._notices.append(new_chunks, commit)

    def work_off(self, job: StreamingJob, interval: float = 0.0) -> None:
        """Start or resume a job, process all published chunks, then stop it.

        Micro-batches trigger at most once every ``interval`` seconds.
        """
        with running(self._start(job, interval)):
            pass

    def follow(
        self, root: str, job: StreamingJob, stop_event: Event, interval: float = 10.0
    ) -> None:
        """Poll ``root`` for new chunks and run a job on them until ``stop_event`` is set.

        Directory scans and micro-batches each start at most once every ``interval`` seconds.
        """
        with running(self._start(job, interval)) as query:
            while query.isActive and not stop_event.is_set():
                self.announce(scan_folders(self.spark, root))
                stop_event.wait(interval)

    def _start(self, job: StreamingJob, interval: float) -> StreamingQuery:
        return job.start(
            self.stream(), processingTime=f"{round(1000 * interval)} milliseconds"
        )

    def _publish_in_order(self, new_chunks: DataFrame, commit: int) -> None:
        """Write manifests with mtimes one second apart, since Spark reads files in mtime order."""
        ranked_df = rank_in_batches(
            new_chunks, ["modified_at", "file_path"], self._limit
        ).rows
        mtime = int(self._notices.attachment(commit - 1, _LAST_TIMESTAMP_FILE) or 0)
        with files.staged_folder(
            self.spark, self._notices.folder(commit)
        ) as staging_dir:
            manifest_df = ranked_df.select(self._notices.schema.names)
            manifest_df.write.option("maxRecordsPerFile", self._limit).parquet(
                staging_dir
            )
            names = (entry.base_name for entry in files.list_folder(staging_dir))
            for name in sorted(
                (n for n in names if n.startswith("part-")), key=_extract_numbers
            ):
                mtime += 1
                files.set_modification_time(self.spark, f"{staging_dir}/{name}", mtime)
            files.write_file(f"{staging_dir}/_{_LAST_TIMESTAMP_FILE}", b"%d" % mtime)


def _extract_numbers(name: str) -> list[int]:
    return [int(digits) for digits in re.findall("[0-9]+", name)]


class ChunkCopier(StreamingJob):
    """Reads each published chunk once and appends all its raw samples to ``samples``.

    ``reports`` gets one row per chunk, including unreadable ones. Both tables use the micro-batch
    ID as the commit number.
    """

    SAMPLES = chunks.CHUNK_SAMPLES_SCHEMA

    def __init__(self, spark: SparkSession, job_dir: str, root: str):
        super().__init__(spark, job_dir)
        self._root = root
        self.samples = CommitTable(spark, f"{job_dir}/samples", self.SAMPLES)
        self.reports = CommitTable(
            spark, f"{job_dir}/chunks", chunks.CHUNK_REPORTS_SCHEMA
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.reports.has(batch_id):
            return
        with cached(open_chunks(batch, self._root)) as decoded_chunks:
            self.samples.append(self.samples_of(decoded_chunks), batch_id)
            self.reports.append(chunks.chunk_reports(decoded_chunks), batch_id)

    def samples_of(self, decoded_chunks: DataFrame) -> DataFrame:
        """Extract the sample rows to store from the decoded chunks."""
        return chunks.chunk_samples(decoded_chunks)


class ChunkLoader(ChunkCopier):
    """A ``ChunkCopier`` that stores only valid samples, with standardised features."""

    SAMPLES = "file_path string, pos int, label int, features array<float>"

    def samples_of(self, decoded_chunks: DataFrame) -> DataFrame:
        return with_features(chunks.valid_chunk_samples(decoded_chunks))
