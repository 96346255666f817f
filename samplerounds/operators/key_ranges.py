"""Range partitioning with exact ranks, computed from the key columns alone.

There is at most one boundary key per range. A column expression uses these few keys to assign each
row to its range, so wide rows can be partitioned in a single shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from samplerounds.functions.arrays import array_literal, count_at_most
from samplerounds.functions.numbers import integer_divide
from samplerounds.runtime import ScratchScope, create_small_frame

# With at most this many input splits, keys are ranked in a single task, which saves several jobs.
FEW_SPLITS = 12


class RangeBound(NamedTuple):
    """A boundary key whose rows have ranks from ``first`` (inclusive) to ``end`` (exclusive)."""

    key: dict
    first: int
    end: int


class KeyRanges(NamedTuple):
    """Ranges of ``stride`` ranks each, with their start keys in ascending order in ``bounds``."""

    key: Column
    key_type: str
    n_rows: int
    stride: int
    bounds: list[RangeBound]

    def located(self, rows: DataFrame) -> DataFrame:
        """Add ``_first`` and ``_count`` to locate each row by rank.

        A boundary key gets its first rank and row count. Any other row gets a representative rank
        within its range and a count of 1.
        """
        bounds_type = f"array<struct<key: {self.key_type}, first: long, end: long>>"
        bounds = array_literal([bound._asdict() for bound in self.bounds], bounds_type)
        lower_bound = get(
            bounds, count_at_most(bounds["key"], self.key, len(self.bounds)) - 1
        )
        is_bound = col("_bound.key") == self.key
        first = "_bound.first"
        end = "_bound.end"
        ranks = {
            "_first": coalesce(when(is_bound, col(first)), col(end) - 1, lit(0)),
            "_count": when(is_bound, col(end) - col(first)).otherwise(1),
        }
        return rows.withColumn("_bound", lower_bound).withColumns(ranks).drop("_bound")


def compute_key_ranges(
    rows: DataFrame,
    order: Sequence[str],
    n_ranges: int,
    unit: int = 1,
    max_rows: int | None = None,
) -> KeyRanges:
    """Compute up to ``n_ranges`` equal ranges over ``order``, sized in multiples of ``unit`` rows.

    The first key of a trailing partial unit is also a boundary. If a range would exceed
    ``max_rows``, the smallest multiple of ``n_ranges`` that avoids this is used instead.
    """
    key = struct(
        *(_to_json_safe(rows, name).alias(f"k{i}") for i, name in enumerate(order))
    )
    counts = rows.groupBy(key.alias("key")).count()
    first, total = col("first"), col("total")
    end = first + col("count")
    range_multiplier = (
        integer_divide(total - 1, n_ranges * max_rows) + 1 if max_rows else 1
    )
    divisor = range_multiplier * n_ranges * unit
    stride = integer_divide(total + divisor - 1, divisor) * unit
    starts_range = first + pmod(-first, stride) < end
    starts_remainder = (total - total % unit).between(first, end - 1)
    with ScratchScope(rows.sparkSession) as scratch:
        is_small = rows.rdd.getNumPartitions() <= FEW_SPLITS
        ranked = (
            _rank_keys_single_partition(counts)
            if is_small
            else _rank_keys_distributed(counts, scratch)
        )
        boundary_rows = (
            ranked.filter(starts_range | starts_remainder)
            .select(first, end, to_json("key"), total, stride.alias("stride"))
            .collect()
        )
    bounds = [
        RangeBound(json.loads(key_json), start, stop)
        for start, stop, key_json, *_ in sorted(boundary_rows)
    ]
    sizes = (
        (boundary_rows[0].total, boundary_rows[0].stride)
        if boundary_rows
        else (0, unit)
    )
    return KeyRanges(key, counts.schema["key"].dataType.simpleString(), *sizes, bounds)


def _to_json_safe(rows: DataFrame, name: str) -> Column:
    """Return the column in a form that preserves sort order and round-trips through JSON."""
    return (
        unix_micros(name)
        if rows.schema[name].dataType == TimestampType()
        else col(name)
    )


def _rows_before(window: WindowSpec) -> Column:
    return F.sum("count").over(window.orderBy("key")) - col("count")


def _rank_keys_single_partition(counts: DataFrame) -> DataFrame:
    """Add each key's ``first`` rank and the ``total`` row count, using a single partition."""
    window = Window.partitionBy("part")
    coalesced = counts.coalesce(1).withColumn("part", spark_partition_id())
    return coalesced.withColumns(
        {"first": _rows_before(window), "total": F.sum("count").over(window)}
    )


def _rank_keys_distributed(counts: DataFrame, scratch: ScratchScope) -> DataFrame:
    """Add each key's ``first`` rank and the ``total`` row count, for any number of keys.

    The range partitions are materialised so that their sampled boundaries stay fixed.
    """
    range_partitioned = counts.repartitionByRange("key")
    materialised = scratch.store(
        range_partitioned.withColumn("part", spark_partition_id())
    )
    # One record per shuffle partition, which bounds both the collect and the broadcast.
    offsets, total = [], 0
    for partition_id, n_rows in sorted(
        materialised.groupBy("part").sum("count").collect()
    ):
        offsets.append({"part": partition_id, "offset": total})
        total += n_rows
    offsets_df = create_small_frame(
        counts.sparkSession, offsets, "part int, offset long"
    )
    first = col("offset") + _rows_before(Window.partitionBy("part"))
    return materialised.join(broadcast(offsets_df), "part").withColumns(
        {"first": first, "total": lit(total).cast("long")}
    )
