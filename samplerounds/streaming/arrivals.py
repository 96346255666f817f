"""Streaming jobs over incoming samples. None of them drops late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from samplerounds.functions.images import get_image_error
from samplerounds.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    period_start,
)
from samplerounds.networks.model import Model
from samplerounds.operators import preparation
from samplerounds.operators.evaluation import accuracy_by
from samplerounds.operators.inference import predict, predict_labelled
from samplerounds.runtime import cached, rebind_to_session, clone_session, spread
from samplerounds.sources.commits import CommitTable, KeyedTable, CompactingLog
from samplerounds.sources.tables import ARRIVALS_SCHEMA
from samplerounds.streaming.micro_batches import StreamingJob

REJECTED_SCHEMA = f"{ARRIVALS_SCHEMA}, reason string"
PREPARED_SCHEMA = "arrival_id long, sender_id long, received_at timestamp, label int, features array<float>"
PREDICTIONS_SCHEMA = (
    "arrival_id long, sender_id long, prediction int, confidence double"
)
INGEST_RATES_SCHEMA = "minute_start timestamp, n_samples long, n_connections long, samples_per_second double"
HOURLY_ACCURACY_SCHEMA = (
    "hour_start timestamp, n_samples long, correct long, accuracy double"
)
_VALIDATION_METRICS = ("n_received", "n_valid", "n_bad_image", "n_bad_label")


class SamplePreprocessor(StreamingJob):
    """Appends valid samples to ``prepared`` and invalid ones to ``quarantine``, and counts both."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.prepared = CommitTable(spark, f"{job_dir}/prepared", PREPARED_SCHEMA)
        self.quarantine = CommitTable(spark, f"{job_dir}/quarantine", REJECTED_SCHEMA)
        counts_schema = ", ".join(
            f"{column} long" for column in ("sender_id", *_VALIDATION_METRICS)
        )
        self._counts = CommitTable(spark, f"{job_dir}/counts", counts_schema)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with cached(preparation.with_rejection_reason(batch)) as validated_df:
            valid_df, rejected_df = preparation.split_valid_rejected(validated_df)
            self.prepared.append(preparation.with_features(valid_df), batch_id)
            self.quarantine.append(rejected_df, batch_id)
            self._counts.append(
                preparation.count_validation_outcomes(validated_df, "sender_id"),
                batch_id,
            )

    def sender_totals(self) -> DataFrame:
        """Return cumulative validation counts and the ``reject_rate`` for each sender."""
        sums = [F.sum(column).alias(column) for column in _VALIDATION_METRICS]
        totals = self._counts.read().groupBy("sender_id").agg(*sums)
        n_rejected = col("n_bad_image") + col("n_bad_label")
        return totals.withColumn("reject_rate", n_rejected / col("n_received"))


class Predictor(StreamingJob):
    """Appends predicted digits to ``predictions`` and invalid images to ``quarantine``."""

    def __init__(self, spark: SparkSession, job_dir: str, model: Model):
        super().__init__(spark, job_dir)
        self._model = model
        self.predictions = CommitTable(
            spark, f"{job_dir}/predictions", PREDICTIONS_SCHEMA
        )
        self.quarantine = CommitTable(spark, f"{job_dir}/quarantine", REJECTED_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            spread(batch).withColumn("reason", get_image_error())
        ) as validated_df:
            is_valid = col("reason").isNull()
            images = validated_df.filter(is_valid).select(
                "arrival_id", "sender_id", "pixels"
            )
            self.predictions.append(predict(images, self._model), batch_id)
            self.quarantine.append(validated_df.filter(~is_valid), batch_id)


class AccuracyMonitor(StreamingJob):
    """Tracks model accuracy by UTC hour of send time in the ``hours`` table.

    Uses a streaming aggregation without a watermark. The state is one small row per hour, stored
    in ``state_partitions`` files per batch. The query runs in a cloned session with that setting.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, model: Model, state_partitions: int = 8
    ):
        super().__init__(spark, job_dir)
        self._model = model
        self._state_partitions = state_partitions
        self.hours = KeyedTable(
            spark, f"{job_dir}/hours", HOURLY_ACCURACY_SCHEMA, ["hour_start"]
        )

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        query_session = clone_session(
            self.spark, {"spark.sql.shuffle.partitions": self._state_partitions}
        )
        return super().start(rebind_to_session(query_session, stream), **trigger)

    def transform(self, stream: DataFrame) -> DataFrame:
        hour = period_start(coalesce("sent_at", "received_at"), SECONDS_PER_HOUR).alias(
            "hour_start"
        )
        samples = preparation.valid_samples(stream).select(hour, "label", "pixels")
        return accuracy_by(predict_labelled(samples, self._model), "hour_start")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.hours.has(batch_id):
            # Force evaluation: Spark only updates the aggregation state if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            self.hours.upsert(batch, batch_id)


class RateMonitor(StreamingJob):
    """Tracks sample and distinct connection counts by UTC arrival minute in the ``minutes`` table.

    Exact distinct counts need every (minute, connection) pair, and that set is unbounded. Pairs
    are stored in a compacting log, from which each batch recomputes only the affected minutes.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        pairs_schema = "minute_no long, connection_id long, count long"
        self._pairs = CompactingLog(spark, f"{job_dir}/connections", pairs_schema)
        self.minutes = KeyedTable(
            spark, f"{job_dir}/minutes", INGEST_RATES_SCHEMA, ["minute_start"]
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        minute_no = floor(unix_seconds("received_at") / SECONDS_PER_MINUTE).alias(
            "minute_no"
        )
        self._pairs.add(batch.groupBy(minute_no, "connection_id").count(), batch_id)

        affected_minutes = batch.select(minute_no).distinct()
        min_minute, max_minute = affected_minutes.agg(
            F.min("minute_no"), F.max("minute_no")
        ).first()
        # The range filter is pushed down, so the scan skips files using min/max statistics.
        in_range = col("minute_no").between(lit(min_minute), lit(max_minute))
        pairs_in_range = self._pairs.before(batch_id + 1).filter(in_range)
        metrics = pairs_in_range.groupBy("minute_no").agg(
            timestamp_seconds(col("minute_no") * SECONDS_PER_MINUTE).alias(
                "minute_start"
            ),
            F.sum("count").alias("n_samples"),
            count_distinct("connection_id").alias("n_connections"),
            (F.sum("count") / SECONDS_PER_MINUTE).alias("samples_per_second"),
        )
        self.minutes.upsert(metrics.join(affected_minutes, "minute_no"), batch_id)
