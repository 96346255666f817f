"""Replay stored rows through a streaming job, with one micro-batch per delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, unix_micros
from pyspark.sql.types import StructType

from samplerounds.functions.numbers import integer_divide
from samplerounds.runtime import spread
from samplerounds.sources import files
from samplerounds.sources.commits import CommitTable
from samplerounds.streaming.micro_batches import StreamingJob, running

DELIVERY_COLUMN = "delivery"
_POST_COLUMN = "post"
# Spark cannot split a row group, and sizes splits by compressed bytes. Small files parallelise a
# delivery across all cores, and each task decompresses only a few, regardless of delivery size.
_ROWS_PER_FILE = 5000
_FILES_PER_TASK = 3


class ReplaySource:
    """A streaming source that replays historical data in predefined batches (deliveries).

    Rows are queued in ``path/outbox``. Each delivery moves to the source directory, ``path/inbox``,
    in a single rename once the query has processed the previous one. A delivery can therefore have
    any number of files, and batch boundaries do not depend on modification times or timing. Pending
    deliveries survive a restart.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self._inbox = CommitTable(spark, f"{path}/inbox", schema)
        self._outbox = files.qualify_path(spark, f"{path}/outbox")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the delivered rows."""
        return self._inbox.stream(files_per_task=_FILES_PER_TASK)

    def post(self, df: DataFrame, delivery_no: Column) -> None:
        """Enqueue rows after all pending deliveries, by ascending integer ``delivery_no``."""
        post_no = (
            max(files.list_partition_values(self._outbox, _POST_COLUMN), default=-1) + 1
        )
        deliveries_df = df.select(
            *self._inbox.schema.names, delivery_no.alias(DELIVERY_COLUMN)
        )
        with files.staged_folder(
            self.spark, f"{self._outbox}/{_POST_COLUMN}={post_no}"
        ) as staging_dir:
            writer = deliveries_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
            writer.partitionBy(DELIVERY_COLUMN).parquet(staging_dir)

    def run(self, job: StreamingJob) -> None:
        """Start or resume a job on this source, process all pending deliveries, then stop it."""
        with running(job.start(self.stream())) as query:
            for delivery_dir in self._waiting():
                query.processAllAvailable()
                files.move_folder(
                    self.spark,
                    delivery_dir,
                    self._inbox.folder(self._inbox.next_commit()),
                )

    def _waiting(self) -> list[str]:
        post_numbers = files.list_partition_values(self._outbox, _POST_COLUMN)
        post_dirs = [
            f"{self._outbox}/{_POST_COLUMN}={post_no}" for post_no in post_numbers
        ]
        return [
            f"{post_dir}/{DELIVERY_COLUMN}={delivery_no}"
            for post_dir in post_dirs
            for delivery_no in files.list_partition_values(post_dir, DELIVERY_COLUMN)
        ]


def assign_time_bucket(df: DataFrame, column: str, n_buckets: int) -> Column:
    """Return each row's zero-based bucket among ``n_buckets`` equal parts of the time range.

    A timestamp on a boundary falls in the earlier bucket.
    """
    micros = unix_micros(column)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).first()
    if min_micros == max_micros:
        return lit(0).cast("long")
    return integer_divide(
        greatest((micros - min_micros) * n_buckets - 1, lit(0)), max_micros - min_micros
    )


def replay(
    df: DataFrame, time_column: str, job: StreamingJob, n_deliveries: int = 3
) -> None:
    """Replay a table through a streaming job, one time bucket per delivery, then stop the job."""
    source = ReplaySource(df.sparkSession, f"{job.job_dir}/replay", df.schema)
    source.post(spread(df), assign_time_bucket(df, time_column, n_deliveries))
    source.run(job)
