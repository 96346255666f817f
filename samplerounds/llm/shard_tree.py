"""Shard documents by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score, with its weight as the rate,
from a hash of the key and the child's name. The child with the lowest score is selected. Changing
weights therefore only moves rows into or out of the subtrees whose weights changed.

A shard that is reserved but not yet active is *vacant*. Its subtree's score is penalised by the
amount that the best active shard there scores above it. Activating it moves a proportional share
of rows from every other shard and moves no other rows, wherever it is in the tree.

The implementation uses only column expressions, whose size is independent of the size of the tree.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    get,
    lit,
    log,
    row_number,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from samplerounds.functions.arrays import array_literal
from samplerounds.functions.numbers import uniform
from samplerounds.llm.columns import let
from samplerounds.runtime import shuffle_partitions

# The leaf and top levels of the tree; racks are level 1.
_SHARD, _REGION = 0, 2
_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree, which receives rows in proportion to its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    vacant: bool = False


def build_uniform_layout(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Fill racks and regions with equal-weight shards, padding the last region with vacant ones."""
    per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            n,
            f"region-{n // per_region}",
            f"rack-{n // shards_per_rack}",
            vacant=n >= n_shards,
        )
        for n in range(math.ceil(n_shards / per_region) * per_region)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for ``key``. Null keys are also assigned a shard."""
    if all(shard.vacant for shard in layout):
        raise ValueError("the layout has no shard")
    if not all(0 < shard.weight < math.inf for shard in layout):
        raise ValueError("weights must be positive; mark a shard vacant to empty it")
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("two shards have the same number")

    def hash_score(node: Column) -> Column:
        return -log(uniform(key, node["name"], lit(seed))) / node["weight"]

    def adjusted_score(node: Column, level: int) -> Column:
        """Return the node's hash score plus the penalty for vacant shards in its subtree."""
        if level == _SHARD:
            penalty = lit(math.inf)
        else:
            best_active = array_min(
                transform(node["children"], lambda c: adjusted_score(c, level - 1))
            )
            penalty = best_active - array_min(transform(node["children"], hash_score))
        return hash_score(node) + when(node["has_vacancy"], penalty).otherwise(0.0)

    def select_shard(nodes: Column, level: int) -> Column:
        scores = transform(
            nodes, lambda node, i: struct(adjusted_score(node, level), i.alias("at"))
        )
        best_node = get(nodes, array_min(scores)["at"])
        if level == _SHARD:
            return best_node["number"]
        return let(
            best_node["children"], lambda children: select_shard(children, level - 1)
        )

    regions = array_literal(_build_tree_nodes(layout, _REGION), _nodes_type(_REGION))
    return let(regions, lambda nodes: select_shard(nodes, _REGION))


def assign_shards(
    docs: DataFrame, layout: Sequence[Shard], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard``, based on the ``key`` column, and ``slot``, a gapless 0-based index per shard.

    Slots are ordered by a hash of ``doc_id``, which randomises each shard for training. The leading
    bits of that hash split a shard into buckets that are numbered in parallel, so large shards and
    hot keys do not cause task skew. Full rows are shuffled once; bucket sizes need only the ids.

    All rows and their other columns are preserved. Rows with duplicate or null ids get consecutive
    slots in an unspecified order. Empty input produces empty output.
    """
    n_buckets = _BUCKETS_PER_TASK * shuffle_partitions(docs.sparkSession)
    sort_key = xxhash64("doc_id", lit(seed))
    bucketed = docs.select(
        shard_for_key(col(key), layout, seed).alias("shard"),
        shiftright(sort_key, 64 - n_buckets.bit_length()).alias("bucket"),
        sort_key.alias("order"),
        struct("*").alias("row"),
    )
    bucket_sizes = bucketed.groupBy("shard", "bucket").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("bucket")
    ) - col("count")
    bucket_window = Window.partitionBy("shard", "bucket").orderBy("order", "row.doc_id")
    input_cols = [
        col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return bucketed.join(
        bucket_sizes.select("shard", "bucket", bucket_offset.alias("before")),
        ["shard", "bucket"],
    ).select(
        *input_cols,
        "shard",
        (col("before") + row_number().over(bucket_window) - 1).alias("slot"),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write documents as Parquet, partitioned by ``shard`` and sorted by ``slot`` in each file."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _build_tree_nodes(shards: Sequence[Shard], level: int) -> list[dict]:
    def node_path(shard: Shard) -> tuple:
        return (shard.region, shard.rack, shard.number)[: _REGION + 1 - level]

    nodes = []
    for name, group in groupby(sorted(shards, key=node_path), key=node_path):
        leaves = list(group)
        payload = (
            {"children": _build_tree_nodes(leaves, level - 1)}
            if level
            else {"number": leaves[0].number}
        )
        nodes.append(
            {
                "name": json.dumps(name),
                "weight": math.fsum(leaf.weight for leaf in leaves),
                "has_vacancy": any(leaf.vacant for leaf in leaves),
                **payload,
            }
        )
    return nodes


def _nodes_type(level: int) -> str:
    payload_field = f"children: {_nodes_type(level - 1)}" if level else "number: int"
    return f"array<struct<name: string, weight: double, has_vacancy: boolean, {payload_field}>>"
