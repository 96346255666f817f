"""Test hash tree balance, key movement after layout changes, and slot assignment."""

import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from samplerounds.llm.queries import document_shards
from samplerounds.llm.shard_tree import (
    Shard,
    build_uniform_layout,
    assign_shards,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    is_jvm_only_plan,
    write_corpus,
)
from tests.support.frames import get_physical_plan

N_KEYS = 24_000


def compute_shard_assignments(spark, *layouts):
    shard_cols = (
        shard_for_key(col("id"), layout).alias(str(n))
        for n, layout in enumerate(layouts)
    )
    return [
        column.to_pylist()
        for column in spark.range(N_KEYS).select(*shard_cols).toArrow()
    ]


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    assert {(row.shard, row.slot) for row in rows} == expected


@pytest.mark.parametrize("n_shards", [1, 10, 12, 15, 24])
def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark, n_shards):
    before, after = compute_shard_assignments(
        spark, build_uniform_layout(n_shards), build_uniform_layout(n_shards + 1)
    )
    assert all(new in (old, n_shards) for old, new in zip(before, after))
    expected_counts = dict.fromkeys(range(n_shards + 1), N_KEYS / (n_shards + 1))
    assert Counter(after) == pytest.approx(expected_counts, rel=0.12)


def test_keys_move_only_within_reweighted_subtree(spark):
    layout = build_uniform_layout(16)
    reweighted = [
        replace(layout[0], weight=1.5),
        replace(layout[1], weight=0.5),
        *layout[2:],
    ]
    before, after = compute_shard_assignments(spark, layout, reweighted)
    moves = [(old, new) for old, new in zip(before, after) if old != new]
    assert {layout[shard].rack for move in moves for shard in move} == {"rack-0"}
    expected_counts = {shard.number: shard.weight * N_KEYS / 16 for shard in reweighted}
    assert Counter(after) == pytest.approx(expected_counts, rel=0.12)


def test_hot_key_slot_assignment_is_distributed_across_tasks(
    spark, many_partitions, capsys
):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'hot', string(id)) source"
    )
    sharded_df = assign_shards(docs, build_uniform_layout(6), key="source")
    plan = get_physical_plan(sharded_df, capsys)
    rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert_contiguous_slots(rows)
    assert max(Counter(row.task for row in rows).values()) < 800
    assert is_jvm_only_plan(plan) and "SinglePartition" not in plan


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (None, "b"), (None, None), (-(2**63), "")]
    )
    sharded_df = assign_shards(docs.withColumn("slot", lit(9)), build_uniform_layout(3))
    write_shards(sharded_df, f"{tmp_path}/s")
    rows = spark.read.parquet(f"{tmp_path}/s").collect()
    assert_contiguous_slots(rows)
    assert len(rows) == 5 and len({(row.doc_id, row.shard) for row in rows}) == 3
    assert preserves_extra_columns(rows)
    assert assign_shards(docs.limit(0), build_uniform_layout(3)).collect() == []


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "b", 0.0)], [Shard(0, "a", "b")] * 2]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), layout)


def test_query_reports_size_and_checksum_per_document(spark, tmp_path):
    docs = [
        {"doc_id": n, "text": text} for n, text in enumerate([None, "", "né" * 100_000])
    ]
    rows = sorted(
        document_shards(spark, write_corpus(tmp_path, documents=docs)).collect()
    )
    checksum = zlib.crc32("né".encode() * 100_000)
    assert [row[1:4] for row in rows] == [
        (8, 0, "key"),
        (8, 0, "key"),
        (300_008, checksum, "key"),
    ]
    assert all(
        row.shard in range(24) and row.grown_shard in (row.shard, 24) for row in rows
    )
