"""Base class and query lifecycle helper for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from samplerounds.runtime import ScratchScope
from samplerounds.sources import files


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``job_dir``.

    After a failure, Spark replays the last micro-batch with the same ID. Jobs commit their output
    under that ID for exactly-once writes. DataFrame checkpoints and broadcasts created during a
    batch are released when it ends.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.job_dir = files.qualify_path(spark, job_dir)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        Keyword arguments are passed to ``DataStreamWriter.trigger``, e.g. ``availableNow=True`` or
        ``processingTime="5 seconds"``. By default, batches run as soon as data is available.
        """
        writer = (
            self.transform(stream)
            .writeStream.foreachBatch(self._run)
            .outputMode("update")
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.job_dir}/checkpoint").start()

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Returns it unchanged by default."""
        return stream

    @abstractmethod
    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Write the results of one micro-batch. Must be idempotent."""

    def _run(self, batch: DataFrame, batch_id: int) -> None:
        with ScratchScope(self.spark):
            self.handle(batch, batch_id)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Keep a query running during a ``with`` block, then process remaining data and stop it."""
    try:
        yield query
        query.processAllAvailable()
    finally:
        query.stop()
