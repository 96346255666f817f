"""Queries that split samples into send batches, chunks and shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from samplerounds.functions.images import pixel_sum
from samplerounds.operators.batching import batch_bounds, chunk_spans, stack_samples
from samplerounds.operators.ranking import assign_batches, rank_within, take_first
from samplerounds.operators.sharding import compare_sharding_schemes, assign_round_robin
from samplerounds.plans.chunking import backfill_chunk_table, send_batches
from samplerounds.queries.inputs import read_valid_samples
from samplerounds.queries.validity_sql import (
    PIXEL_SUM,
    STANDARDISED_PIXELS,
    VALID_ARRIVALS,
    VALID_TRAIN_SAMPLES,
)
from samplerounds.runtime import new_work_dir
from samplerounds.settings import DEFAULT_SHARDS
from samplerounds.sources.tables import (
    ARRIVAL_ORDER,
    DATASET_ORDER,
    read_table,
    write_table,
)

_DATASET_RANK = "row_number() OVER (ORDER BY sample_id) - 1"
_ARRIVAL_RANK = "row_number() OVER (ORDER BY received_at, arrival_id) - 1"


def send_dataset_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full dataset to a landing folder in batches of 500 and summarise the batches.

    Rows are written in id order, without validation or changes. Returns one row per batch with its
    id range and a checksum, for reconciliation against the data that a receiver ingested.
    """
    batch_size = 500
    samples = read_table(spark, data_dir, "train_samples")
    landing = send_batches(samples, new_work_dir(spark, "landing"), batch_size)
    batches = landing.read().groupBy("batch_no")
    n_samples, first_id, last_id = batch_bounds("sample_id", "id")
    sent_before = (col("batch_no") * batch_size).alias("sent_before")
    return batches.agg(
        n_samples, sent_before, first_id, last_id, F.sum(pixel_sum()).alias("pixel_sum")
    )


SENT_BATCHES_SQL = f"""
    SELECT place // 500 AS batch_no, count(*) AS n_samples, min(place) AS sent_before,
        min(sample_id) AS first_id, max(sample_id) AS last_id, {PIXEL_SUM} AS pixel_sum
    FROM (SELECT *, {_DATASET_RANK} AS place FROM train_samples) GROUP BY ALL
"""


def take_first_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1000 samples of the dataset, in batches of 100 for a limited send.

    Used to smoke-test a new receiver. A smaller dataset is returned in full.
    """
    first_samples = take_first(
        read_table(spark, data_dir, "train_samples"), DATASET_ORDER, 1000
    )
    batches = assign_batches(first_samples.withColumn("place", col("rank")), 100)
    return batches.select(
        "sample_id", "place", "batch_no", "height", "width", "pixels", "label"
    )


FIRST_SAMPLES_SQL = f"""
    SELECT sample_id, place, place // 100 AS batch_no, height, width, pixels, label
    FROM (SELECT *, {_DATASET_RANK} AS place FROM train_samples) WHERE place < 1000
"""


def sender_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sender's samples into batches of 100, in arrival order, for replay.

    Returns one row per sender and batch, with its first and last message. To handle skew, a very
    large sender is ranked across multiple tasks.
    """
    arrivals = read_table(spark, data_dir, "sample_arrivals").select(
        "sender_id", *ARRIVAL_ORDER
    )
    batches = assign_batches(rank_within(arrivals, "sender_id", ARRIVAL_ORDER), 100)
    return batches.groupBy("sender_id", "batch_no").agg(*batch_bounds("arrival_id"))


SENDER_BATCHES_SQL = """
    SELECT sender_id, place // 100 AS batch_no, count(*) AS n_samples,
        arg_min(arrival_id, place) AS first_arrival_id,
        arg_max(arrival_id, place) AS last_arrival_id
    FROM (
        SELECT sender_id, arrival_id,
            row_number() OVER (PARTITION BY sender_id ORDER BY received_at, arrival_id) - 1 AS place
        FROM sample_arrivals
    ) GROUP BY ALL
"""


def write_chunk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all received samples as chunks of exactly 500 and return the stored samples.

    This is the batch equivalent of a receiver's incremental output: all rows, unvalidated and in
    arrival order. Only the last chunk may be partial.
    """
    arrivals = read_table(spark, data_dir, "sample_arrivals")
    stored = backfill_chunk_table(
        arrivals, ARRIVAL_ORDER, new_work_dir(spark, "chunk-table"), 500
    )
    n_pixels = array_size("pixels").alias("n_pixels")
    return stored.select("chunk_no", "pos", "arrival_id", "label", n_pixels, "is_final")


CHUNK_TABLE_SQL = f"""
    SELECT place // 500 AS chunk_no, (place % 500)::INTEGER AS pos, arrival_id, label,
        len(pixels)::INTEGER AS n_pixels,
        count(*) OVER (PARTITION BY place // 500) < 500 AS is_final
    FROM (SELECT *, {_ARRIVAL_RANK} AS place FROM sample_arrivals)
"""


def connection_chunk_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each connection to the chunks of 1000 that contain its samples.

    Chunks can span connections, so use this to find the files affected by a faulty send. Returns
    one row per connection and chunk, with the sample count and position range.
    """
    arrivals = read_table(spark, data_dir, "sample_arrivals")
    return chunk_spans(arrivals, "connection_id", ARRIVAL_ORDER, 1000)


CONNECTION_SPANS_SQL = f"""
    SELECT connection_id, place // 1000 AS chunk_no, count(*) AS n_samples,
        min(place % 1000)::INTEGER AS first_pos, max(place % 1000)::INTEGER AS last_pos
    FROM (SELECT connection_id, {_ARRIVAL_RANK} AS place FROM sample_arrivals) GROUP BY ALL
"""


def stack_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the dataset's valid samples into dense, standardised batches of 1000 with labels.

    Returns one row per batch, with samples in id order, for consumers of [n, 1, 28, 28] tensors.
    """
    return stack_samples(read_valid_samples(spark, data_dir, "train_samples"), 1000)


STACKED_BATCHES_SQL = f"""
    SELECT place // 1000 AS batch_no, [count(*)::INTEGER, 1, 28, 28] AS shape,
        list(sample_id ORDER BY place) AS sample_ids, list(label ORDER BY place) AS labels,
        flatten(list({STANDARDISED_PIXELS} ORDER BY place)) AS features
    FROM (SELECT *, {_DATASET_RANK} AS place FROM ({VALID_TRAIN_SAMPLES})) GROUP BY batch_no
"""


def deal_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid samples round-robin to 12 shards, write them by shard, and list them.

    Unlike sharding by id modulo, round-robin gives balanced shards even if the ids have gaps.
    """
    sharded = assign_round_robin(
        read_valid_samples(spark, data_dir, "train_samples"),
        DATASET_ORDER,
        DEFAULT_SHARDS,
    )
    sorted_samples = sharded.sortWithinPartitions("shard", "pos")
    stored = write_table(sorted_samples, new_work_dir(spark, "shards"), "shard")
    return stored.select("sample_id", "shard", "pos", "label")


ROUND_ROBIN_SHARDS_SQL = f"""
    SELECT sample_id, (place % 12)::INTEGER AS shard, place // 12 AS pos, label
    FROM (SELECT *, {_DATASET_RANK} AS place FROM ({VALID_TRAIN_SAMPLES}))
"""


def shard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sizes and label counts of 12 shards of received samples, keyed by message or sender.

    Shards are weighted equally in the average, so skewed sizes or labels bias the model. A
    relative size of 1 corresponds to an even split.
    """
    schemes = {"arrival": "arrival_id", "sender": "sender_id"}
    return compare_sharding_schemes(
        read_valid_samples(spark, data_dir, "sample_arrivals"), schemes, DEFAULT_SHARDS
    )


_LABEL_COUNTS = ", ".join(f"count(*) FILTER (label = {label})" for label in range(10))
SHARD_STATS_SQL = f"""
    WITH valid AS ({VALID_ARRIVALS}),
    placed AS (
        SELECT label, unnest(['arrival', 'sender']) AS scheme,
            (unnest([arrival_id, sender_id]) % 12 + 12) % 12 AS shard
        FROM valid
    ),
    shards AS (SELECT unnest(['arrival', 'sender']) AS scheme, range AS shard FROM range(12))
    SELECT scheme, shard::INTEGER AS shard, count(label) AS n_samples,
        [{_LABEL_COUNTS}] AS label_counts,
        12 * count(label) / (SELECT nullif(count(*), 0) FROM valid) AS relative_size
    FROM shards LEFT JOIN placed USING (scheme, shard) GROUP BY scheme, shard
"""
