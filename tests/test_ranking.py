"""Tests for ranking and fixed-size batching across many partitions, with skew and duplicates."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from samplerounds.operators import key_ranges, ranking
from samplerounds.plans.chunking import backfill_chunk_table, send_batches
from samplerounds.sources.commits import CommitTable
from tests.support.failures import simulate_executor_loss

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_shuffled_ids(spark, n, column="sample_id"):
    return spark.range(0, n, numPartitions=16).select(
        (col("id") * 7919 % n * 3).alias(column)
    )


def read_column_per_file(folder, column):
    return sorted(
        pq.ParquetFile(f).read()[column].to_pylist() for f in folder.glob("*.parquet")
    )


def test_ranks_are_contiguous_after_executor_loss(spark):
    ranked_df, n_rows = ranking.rank_rows(
        make_shuffled_ids(spark, 10_000), ["sample_id"]
    )
    simulate_executor_loss(spark)
    assert n_rows == 10_000
    assert sorted(ranked_df.collect()) == [(3 * rank, rank) for rank in range(10_000)]


def test_hot_key_is_ranked_across_multiple_partitions(spark):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("key")
    ranked_df = ranking.rank_rows(
        spark.range(0, 4000, numPartitions=16).select(key), ["key"]
    ).rows
    duplicates = (
        ranked_df.filter("key = -1")
        .select("rank", spark_partition_id().alias("task"))
        .collect()
    )
    assert sorted(row.rank for row in duplicates) == list(range(2000))
    assert len({row.task for row in duplicates}) >= 3


@pytest.mark.parametrize("few_splits", [0, 100])
@pytest.mark.parametrize(
    "key",
    [
        "id",
        "id div 3",
        "if(id % 3 = 0, 500, id)",
        "nullif(id % 4, 0)",
        "timestamp_micros(id % 99)",
    ],
)
def test_ranking_wide_rows_keeps_each_batch_in_one_partition(
    spark, monkeypatch, few_splits, key
):
    monkeypatch.setattr(key_ranges, "FEW_SPLITS", few_splits)
    df = spark.range(0, 1003, numPartitions=8).selectExpr(
        f"{key} AS key", "id % 2 AS content"
    )
    ranked_df, n_rows = ranking.rank_in_batches(df, ["key"], size=10)
    simulate_executor_loss(spark)
    actual = ranked_df.withColumn("task", spark_partition_id()).collect()

    assert [row.rank for row in actual] == list(range(n_rows))
    assert [row.key for row in actual] == [
        row.key for row in df.orderBy("key").collect()
    ]
    assert Counter(row[:2] for row in actual) == Counter(map(tuple, df.collect()))
    assert [row.rank for row in actual if row.is_short] == [1000, 1001, 1002]
    assert len({(row.rank // 10, row.task) for row in actual}) == 101
    assert max(Counter(row.task for row in actual).values()) <= 130


def test_ranks_restart_per_group_regardless_of_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_BLOCK_ROWS", 7)
    df = make_shuffled_ids(spark, 600, "id").withColumn(
        "group", least(col("id") % 50, lit(20))
    )
    ranked_rows = sorted(ranking.rank_within(df, "group", ["id"]).collect())
    assert len(ranked_rows) == 600
    for group in range(21):
        ranks = [row.rank for row in ranked_rows if row.group == group]
        assert ranks == list(range(len(ranks)))


@pytest.mark.parametrize("n", [5, 500, 10**9])
def test_take_first_returns_up_to_n_rows(spark, n):
    result_df = ranking.take_first(make_shuffled_ids(spark, 100), ["sample_id"], n)
    assert sorted(result_df.collect()) == [
        (3 * rank, rank) for rank in range(min(n, 100))
    ]


def test_send_writes_one_file_per_batch(spark, tmp_path):
    send_batches(make_shuffled_ids(spark, 500), tmp_path, batch_size=10, limit=205)
    ids = list(range(0, 3 * 205, 3))
    expected = [ids[start : start + 10] for start in range(0, 205, 10)]
    assert [
        ids for ids in read_column_per_file(tmp_path / "commit=0", "sample_id") if ids
    ] == expected


def test_failed_send_commits_no_rows(spark, tmp_path):
    failing_df = make_shuffled_ids(spark, 50).withColumn(
        "label", 1 / (col("sample_id") - 30)
    )
    with pytest.raises(PySparkException):
        send_batches(failing_df, tmp_path, batch_size=10)
    assert CommitTable(spark, tmp_path, failing_df.schema).read().count() == 0


def test_backfill_overwrites_existing_chunks(spark, tmp_path):
    backfill_chunk_table(make_shuffled_ids(spark, 300), ["sample_id"], tmp_path, 10)
    stored_df = backfill_chunk_table(
        make_shuffled_ids(spark, 40), ["sample_id"], tmp_path, 20
    )
    assert sorted(stored_df.collect()) == [
        (3 * n, n // 20, n % 20, False) for n in range(40)
    ]
    chunks = [
        chunk_nos
        for chunk_nos in read_column_per_file(tmp_path / "commit=1", "chunk_no")
        if chunk_nos
    ]
    assert chunks == [[0] * 20, [1] * 20]
    assert spark.read.parquet(str(tmp_path)).count() == 40
    assert CommitTable(spark, tmp_path, stored_df.schema).read().count() == 40


def test_failed_backfill_preserves_existing_chunks(spark, tmp_path):
    backfill_chunk_table(make_shuffled_ids(spark, 30), ["sample_id"], tmp_path, 10)
    failing_df = make_shuffled_ids(spark, 50).withColumn(
        "label", 1 / (col("sample_id") - 30)
    )
    with pytest.raises(PySparkException):
        backfill_chunk_table(failing_df, ["sample_id"], tmp_path, 10)
    assert spark.read.parquet(str(tmp_path)).count() == 30
