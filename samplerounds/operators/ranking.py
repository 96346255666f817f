"""Assign consecutive ranks and fixed-size batches without moving a table or group to one task."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from samplerounds.functions.arrays import array_literal, count_at_most
from samplerounds.functions.numbers import integer_divide
from samplerounds.operators.key_ranges import compute_key_ranges
from samplerounds.runtime import checkpoint_frame, create_small_frame, task_count

# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33
# Number of consecutive ranks that share a join key, regardless of group size.
_BLOCK_ROWS = 10_000
# Up to this many rows, a top-k merged in a single task is cheaper than a full sort.
_TOP_K_ROWS = 100_000


class Ranking(NamedTuple):
    """A DataFrame with a zero-based ``rank`` column, and its row count."""

    rows: DataFrame
    n_rows: int


def rank_rows(rows: DataFrame, order: Sequence[str]) -> Ranking:
    """Rank narrow rows by the ``order`` columns, giving ties consecutive ranks.

    Rows are range-partitioned, numbered within each partition, then offset by the sizes of the
    preceding partitions. The source partition ID is the last partitioning key, so heavily
    duplicated rows can still span several ranges. A checkpoint fixes the sampled range bounds.
    """
    partitioned_df = checkpoint_frame(
        rows.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order, "_source")
        .sortWithinPartitions(*order)
        .select(*rows.columns, monotonically_increasing_id().alias("_id"))
    ).withColumn("_range", shiftright("_id", _ROW_BITS))

    # One record per shuffle partition, which bounds both the collect and the broadcast.
    offsets, n_rows = [], 0
    for partition_id, size in sorted(
        partitioned_df.groupBy("_range").count().collect()
    ):
        offsets.append(
            {
                "_range": partition_id,
                "_correction": n_rows - (partition_id << _ROW_BITS),
            }
        )
        n_rows += size
    offsets_df = create_small_frame(
        rows.sparkSession, offsets, "_range long, _correction long"
    )
    rank = (col("_id") + col("_correction")).alias("rank")
    ranked_df = partitioned_df.join(broadcast(offsets_df), "_range").select(
        *rows.columns, rank
    )
    return Ranking(ranked_df, n_rows)


def rank_in_batches(rows: DataFrame, order: Sequence[str], size: int = 1) -> Ranking:
    """Rank wide rows and co-locate each batch of ``size`` consecutive ranks in sorted order.

    Only the keys are sorted to find the boundaries; full rows are shuffled once and never
    persisted. Writing with at most ``size`` records per file produces one file per batch. The
    ``is_short`` column flags an incomplete final batch; filters on it are pushed below the shuffle.
    The input must be deterministic across reads.
    """
    ranked_df, n_rows = _rank_in_ranges(rows, order, size)
    return Ranking(ranked_df.drop("_range"), n_rows)


def aggregate_batches(
    rows: DataFrame, order: Sequence[str], size: int, *aggregates: Column
) -> DataFrame:
    """Return one row per ``batch_no``, with aggregates over its rows and their ``pos``.

    Reuses the partitioning of ``rank_in_batches``, so no additional shuffle is needed.
    """
    batched_df = assign_batches(_rank_in_ranges(rows, order, size).rows, size)
    return batched_df.groupBy("_range", "batch_no").agg(*aggregates).drop("_range")


def _rank_in_ranges(rows: DataFrame, order: Sequence[str], size: int) -> Ranking:
    """Rank rows like ``rank_in_batches``, but keep the ``_range`` partitioning column."""
    _check_batch_size(size)
    ranges = compute_key_ranges(rows, order, task_count(rows), size)
    n_rows, stride = ranges.n_rows, ranges.stride
    n_in_full_batches = n_rows - n_rows % size
    range_starts = sorted(
        {*range(0, n_rows, stride), n_in_full_batches} - {n_rows} | {0}
    )

    def get_range_id(rank: Column) -> Column:
        return (
            count_at_most(
                array_literal(range_starts, "array<long>"), rank, len(range_starts)
            )
            - 1
        )

    def get_rank_offset(start: int) -> int:
        bound = ranges.bounds[
            bisect_right(ranges.bounds, start, key=lambda b: b.first) - 1
        ]
        return start if bound.end - bound.first > stride else bound.first

    # Small groups of duplicates that span a boundary are replicated to both ranges, then filtered
    # by rank. Hot keys larger than a range are split so each range receives only its own rows.
    located_df = ranges.located(rows)
    first_rank = col("_first")
    count = col("_count")
    target_range = explode(
        sequence(get_range_id(first_rank), get_range_id(first_rank + count - 1))
    ).alias("_range")
    tiebreaker = when(count > 1, xxhash64(*rows.columns)).alias("_tie")
    if any(bound.end - bound.first > stride for bound in ranges.bounds):
        hot_keys_df = _collapse_duplicates(
            located_df.filter(count > stride).select("*", tiebreaker)
        )
        expanded_df = _expand_duplicates_by_range(
            hot_keys_df.select("*", target_range), [*range_starts, n_rows]
        )
        routed_df = located_df.filter(count <= stride).select(
            *rows.columns, tiebreaker, target_range
        )
        routed_df = routed_df.union(expanded_df.select(routed_df.columns))
    else:
        routed_df = located_df.select(*rows.columns, tiebreaker, target_range)

    range_id = col("_range")
    offsets = array_literal(
        [get_rank_offset(start) for start in range_starts if n_rows], "array<long>"
    )
    row_number = F.row_number().over(
        Window.partitionBy(range_id).orderBy(*order, "_tie")
    )
    boundaries = array_literal([*range_starts, n_rows], "array<long>")
    is_short = (get(boundaries, range_id) >= n_in_full_batches).alias("is_short")
    ranked_df = (
        routed_df.repartitionById(len(range_starts), range_id)
        .withColumn("rank", get(offsets, range_id) + row_number - 1)
        .filter(
            col("rank").between(
                get(boundaries, range_id), get(boundaries, range_id + 1) - 1
            )
        )
        .select(*rows.columns, "rank", is_short, range_id)
    )
    return Ranking(ranked_df, n_rows)


def _collapse_duplicates(hot_keys_df: DataFrame) -> DataFrame:
    """Deduplicate rows, narrowing ``_first`` and ``_count`` to the ranks each row represents."""
    running_window = (
        Window.partitionBy("_first")
        .orderBy("_tie")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_rank = col("_first") + F.sum("_copies").over(running_window) - col("_copies")
    counts_df = hot_keys_df.groupBy(*hot_keys_df.columns).agg(
        F.count("*").alias("_copies")
    )
    return counts_df.withColumns({"_first": first_rank, "_count": col("_copies")})


def _expand_duplicates_by_range(
    counts_df: DataFrame, boundaries: list[int]
) -> DataFrame:
    """Replicate each row once per rank it has within its ``_range``, using one task per range."""
    start, end = (
        get(array_literal(boundaries, "array<long>"), col("_range") + n) for n in (0, 1)
    )
    first_rank = col("_first")
    n_in_range = least(end, first_rank + col("_count")) - greatest(start, first_rank)
    copies = explode(array_repeat(lit(0), n_in_range.cast("int")))
    return counts_df.repartitionById(len(boundaries) - 1, "_range").withColumn(
        "_copy", copies
    )


def rank_within(rows: DataFrame, group_col: str, order: Sequence[str]) -> DataFrame:
    """Add a zero-based ``rank`` within each value of ``group_col``, which must be non-null.

    This is the global rank minus the group's minimum rank. The join key includes a block of
    consecutive ranks, so a skewed group is spread across many tasks.
    """
    ranked_df = rank_rows(rows, [group_col, *order]).rows
    ranked_df = ranked_df.withColumn("_block", integer_divide(col("rank"), _BLOCK_ROWS))
    min_ranks_df = (
        ranked_df.groupBy(group_col, "_block")
        .agg(F.min("rank").alias("_first"))
        .withColumn("_first", F.min("_first").over(Window.partitionBy(group_col)))
    )
    rank = (col("rank") - col("_first")).alias("rank")
    return ranked_df.join(min_ranks_df, [group_col, "_block"]).select(
        *rows.columns, rank
    )


def take_first(
    rows: DataFrame, order: Sequence[str], n: int, size: int = 1
) -> DataFrame:
    """Return up to the first ``n`` rows with their ``rank``, co-locating each batch of ``size``."""
    if n > _TOP_K_ROWS:
        return (
            rank_in_batches(rows, order, size)
            .rows.filter(col("rank") < n)
            .drop("is_short")
        )
    row_number = F.row_number().over(Window.orderBy(*order)).cast("long")
    return rows.orderBy(*order).limit(n).withColumn("rank", row_number - 1)


def assign_batches(
    ranked_df: DataFrame, size: int, number: str = "batch_no"
) -> DataFrame:
    """Replace ``rank`` with a batch number and the row's ``pos`` within its batch of ``size``."""
    _check_batch_size(size)
    rank = col("rank")
    batch_cols = {number: integer_divide(rank, size), "pos": (rank % size).cast("int")}
    return ranked_df.withColumns(batch_cols).drop("rank")


def _check_batch_size(size: int) -> None:
    if size < 1:
        raise ValueError(f"the size of a batch must be positive, not {size}")
