"""Streaming jobs for samples and chunk files, run to completion by replaying historical data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from samplerounds.functions.numbers import null_to_zero
from samplerounds.functions.times import epoch_day
from samplerounds.operators.chunks import summarise_chunks
from samplerounds.queries.inputs import stored_model
from samplerounds.queries.validity_sql import (
    IS_VALID_IMAGE,
    IS_VALID_LABEL_TEXT,
    PIXEL_SUM,
    VALID_ARRIVALS,
)
from samplerounds.runtime import new_work_dir, spread
from samplerounds.sources.chunk_folders import (
    LISTING_SCHEMA,
    open_chunks,
    restore_chunks,
    scan_folders,
)
from samplerounds.sources.commits import COMMIT_COLUMN
from samplerounds.sources.tables import read_table
from samplerounds.streaming.arrivals import (
    AccuracyMonitor,
    Predictor,
    SamplePreprocessor,
    RateMonitor,
)
from samplerounds.streaming.chunk_feed import ChunkCopier, ChunkFeed, ChunkLoader
from samplerounds.streaming.deliveries import ReplaySource, replay, assign_time_bucket
from samplerounds.streaming.micro_batches import StreamingJob, running
from samplerounds.streaming.receiver import FileReceiver
from samplerounds.streaming.trainer import StreamTrainer


def _replay_arrivals(data_dir: str, job: StreamingJob) -> None:
    replay(read_table(job.spark, data_dir, "sample_arrivals"), "received_at", job)


def _create_file_receiver(spark: SparkSession) -> FileReceiver:
    job_dir = new_work_dir(spark, "receiver")
    return FileReceiver(spark, job_dir, f"{job_dir}/chunks", chunk_size=1000)


def _summarise_written_chunks(receiver: FileReceiver) -> DataFrame:
    return summarise_chunks(open_chunks(receiver.written.read(), receiver.root)).drop(
        "folder"
    )


def receive_into_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sample stream to chunk files of 1000 rows and summarise each file.

    Invalid samples are quarantined. Rows that do not fill a chunk are buffered until the next
    micro-batch, and flushed as the final chunk at shutdown.
    """
    receiver = _create_file_receiver(spark)
    _replay_arrivals(data_dir, receiver)
    receiver.shut_down()
    return _summarise_written_chunks(receiver).drop("labels")


RECEIVED_CHUNKS_SQL = f"""
    SELECT place // 1000 AS chunk_no, count(*) AS n_samples, count(*) < 1000 AS is_final,
        {PIXEL_SUM} AS pixel_sum, sum(label)::BIGINT AS label_sum
    FROM (
        SELECT *, row_number() OVER (ORDER BY received_at, arrival_id) - 1 AS place
        FROM ({VALID_ARRIVALS})
    ) GROUP BY ALL
"""


def receive_after_shutdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each half of the history in a separate session and summarise the 500-row chunks.

    Both sessions write to one directory and flush any remaining rows as a final chunk. The second
    resumes from persisted state only, continues the chunk numbering and leaves existing files intact.
    """
    arrivals = read_table(spark, data_dir, "sample_arrivals")
    job_dir = new_work_dir(spark, "receiver")
    time_bucket = assign_time_bucket(arrivals, "received_at", 2)
    for session in (0, 1):
        source = ReplaySource(spark, f"{job_dir}/feed", arrivals.schema)
        receiver = FileReceiver(spark, job_dir, f"{job_dir}/chunks", chunk_size=500)
        source.post(spread(arrivals.filter(time_bucket == session)), lit(session))
        source.run(receiver)
        receiver.shut_down()
    return _summarise_written_chunks(receiver).drop("label_sum")


SESSION_CHUNKS_SQL = f"""
    WITH span AS (
        SELECT epoch_us(min(received_at)) + epoch_us(max(received_at)) AS twice_midpoint
        FROM sample_arrivals
    ),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY session ORDER BY received_at, arrival_id) AS place
        FROM (
            SELECT *, 2 * epoch_us(received_at) > twice_midpoint AS session
            FROM ({VALID_ARRIVALS}), span
        )
    )
    SELECT row_number() OVER (ORDER BY session, min(place)) - 1 AS chunk_no, count(*) AS n_samples,
        count(*) < 500 AS is_final, list(label ORDER BY place) AS labels, {PIXEL_SUM} AS pixel_sum
    FROM placed GROUP BY session, (place - 1) // 500
"""


def stream_prepare_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess samples as they arrive and return the valid and rejected counts per sender.

    The reject rate, split into image and label failures, gives early warning of a faulty sender.
    """
    preprocessor = SamplePreprocessor(spark, new_work_dir(spark, "preparer"))
    _replay_arrivals(data_dir, preprocessor)
    return preprocessor.sender_totals()


SENDER_OUTCOMES_SQL = f"""
    SELECT sender_id, count(*) AS n_received, count(*) FILTER (image_ok AND label_ok) AS n_valid,
        count(*) FILTER (NOT image_ok) AS n_bad_image,
        count(*) FILTER (image_ok AND NOT label_ok) AS n_bad_label,
        (n_bad_image + n_bad_label) / n_received AS reject_rate
    FROM (
        SELECT sender_id, {IS_VALID_IMAGE} AS image_ok, {IS_VALID_LABEL_TEXT} AS label_ok
        FROM sample_arrivals
    ) GROUP BY sender_id
"""


def stream_ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the receiver's throughput: samples and connections per minute.

    Stored metrics are updated when late data arrives. Distinct connection counts are exact.
    """
    monitor = RateMonitor(spark, new_work_dir(spark, "rate-monitor"))
    arrivals = read_table(spark, data_dir, "sample_arrivals")
    replay(arrivals.select("received_at", "connection_id"), "received_at", monitor)
    return monitor.minutes.current()


INGEST_RATE_SQL = """
    SELECT to_timestamp(floor(epoch(received_at) / 60) * 60) AS minute_start,
        count(*) AS n_samples, count(DISTINCT connection_id) AS n_connections,
        count(*) / 60 AS samples_per_second
    FROM sample_arrivals GROUP BY ALL
"""


def stream_predict_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the digit for each image as it arrives and return the predictions table.

    Labels are not required. Images that the network does not support are quarantined.
    """
    model = stored_model(spark, data_dir, "full_saved")
    predictor = Predictor(spark, new_work_dir(spark, "predictor"), model)
    _replay_arrivals(data_dir, predictor)
    return predictor.predictions.read().drop(COMMIT_COLUMN)


def stream_hourly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved model's accuracy on the stream in hourly event-time windows.

    Falling accuracy indicates data drift. Event time is the send time, falling back to the receive
    time when missing.
    """
    model = stored_model(spark, data_dir, "full_saved")
    monitor = AccuracyMonitor(spark, new_work_dir(spark, "accuracy-monitor"), model)
    _replay_arrivals(data_dir, monitor)
    return monitor.hours.current()


def stream_new_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each new chunk into the prepared table exactly once and return per-file load metrics.

    The newer half of the history arrives first, and the older half after a restart.
    """
    archive = read_table(spark, data_dir, "chunk_files")
    root = new_work_dir(spark, "chunk-folders")
    job_dir = new_work_dir(spark, "loader")
    is_newer = assign_time_bucket(archive, "modified_at", 2) == 1
    for incoming_chunks in (archive.filter(is_newer), archive.filter(~is_newer)):
        restore_chunks(incoming_chunks, root)
        source = ChunkFeed(spark, f"{job_dir}/feed")
        loader = ChunkLoader(spark, job_dir, root)
        source.announce(scan_folders(spark, root))
        source.work_off(loader)
    samples_by_file = loader.samples.read().groupBy("file_path")
    load_metrics = samples_by_file.agg(
        count("*").alias("n_loaded"), F.sum("label").alias("label_sum")
    )
    return (
        loader.reports.read()
        .join(load_metrics, "file_path", "left")
        .select(
            "file_path",
            col("problem").isNull().alias("readable"),
            null_to_zero("n_loaded").alias("n_loaded"),
            col("n_invalid").alias("n_rejected"),
            null_to_zero("label_sum").alias("label_sum"),
        )
    )


def stream_rate_limited_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all chunks, oldest first, and report which micro-batch processed each one.

    Each micro-batch is limited to a fifth of the files, so a large backlog cannot monopolise the
    cluster and a single failure cannot lose all progress.
    """
    root = new_work_dir(spark, "chunk-folders")
    job_dir = new_work_dir(spark, "backfill")
    backlog = restore_chunks(read_table(spark, data_dir, "chunk_files"), root)
    source = ChunkFeed(spark, f"{job_dir}/feed", max(1, math.ceil(backlog.count() / 5)))
    copier = ChunkCopier(spark, job_dir, root)
    source.announce(backlog)
    source.work_off(copier, interval=0.5)
    n_samples = (col("n_valid") + col("n_invalid")).alias("n_samples")
    return copier.reports.read().select(
        "file_path", n_samples, col(COMMIT_COLUMN).alias("delivery_no")
    )


def stream_train_new_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one incremental round on each day's new chunks and report accuracy before and after.

    The cost of a round depends only on the new data. Accuracy before the round is measured on
    samples that the model has not seen.
    """
    root = new_work_dir(spark, "chunk-folders")
    job_dir = new_work_dir(spark, "trainer")
    trainer = StreamTrainer(
        spark, job_dir, root, stored_model(spark, data_dir, "full_start")
    )
    chunk_listing = restore_chunks(read_table(spark, data_dir, "chunk_files"), root)
    source = ReplaySource(spark, f"{job_dir}/feed", LISTING_SCHEMA)
    source.post(chunk_listing, epoch_day("modified_at"))
    source.run(trainer)
    trainer.save()
    columns = (
        "file_date",
        "n_samples",
        "accuracy_before",
        "accuracy_after",
        "loss_after",
    )
    return trainer.log.metrics().select(*columns)


def stream_ingest_while_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the receiver and trainer concurrently, training each round on newly written chunks.

    Training does not wait for the stream to end. The assignment of chunks to rounds depends on
    timing, but each chunk is processed exactly once.
    """
    receiver = _create_file_receiver(spark)
    initial_model = stored_model(spark, data_dir, "full_start")
    trainer = StreamTrainer(
        spark, new_work_dir(spark, "trainer"), receiver.root, initial_model
    )
    with running(trainer.start(receiver.written.stream())):
        _replay_arrivals(data_dir, receiver)
        receiver.shut_down()
    trainer.save()
    round_metrics = trainer.log.metrics().withColumnRenamed("loss_after", "mean_loss")
    return round_metrics.select(
        "round_no", "first_chunk", "last_chunk", "n_samples", "mean_loss"
    )
