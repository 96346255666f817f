"""Assign samples to shards and partition the shards across the cluster.

A shard is a value of the ``shard`` column, not a Spark partition. The training method determines
the number of shards, while the data volume determines the number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from samplerounds.constants import N_CLASSES
from samplerounds.functions.numbers import null_to_zero, get_shard_id, integer_divide
from samplerounds.operators.key_ranges import compute_key_ranges
from samplerounds.operators.preparation import with_packed_pixels
from samplerounds.operators.ranking import rank_in_batches
from samplerounds.runtime import task_count
from samplerounds.settings import TrainingSettings

IS_EARLIER = "_is_earlier"

_FEW_SHARDS_THRESHOLD = 16
# With at least this many task waves, differences in input split size average out.
_MANY_WAVES_THRESHOLD = 4
# A partition that exceeds its target row count by this factor is a straggler.
_STRAGGLER_FACTOR = 2
# Images decompress to many times their stored size, so input splits do not bound partition size.
_ROWS_PER_PARTITION = 50_000
# Two primes in the golden ratio. Multiples of the first, modulo the second, are evenly distributed.
_LEAP, _CYCLE = 618_031, 1_000_003


@dataclass(frozen=True, eq=False)
class ShardedSamples:
    """Samples range-partitioned by shard and cached for repeated training passes.

    Each distinct value of the ``groups`` columns has its own ``n_shards`` shards and its own model.
    If ``order`` is set, each shard is in a single partition, sorted by those columns.
    ``contiguous`` means rows of different shards are not interleaved, and ``even`` means partition
    sizes are not significantly skewed. ``facts`` holds sample statistics that are included in each
    round's metrics. When samples were appended to ``earlier`` ones, the ``IS_EARLIER`` column flags
    the earlier rows.
    """

    rows: DataFrame
    n_shards: int
    n_partitions: int
    groups: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    contiguous: bool = True
    even: bool = True
    facts: dict = field(default_factory=dict)
    earlier: ShardedSamples | None = field(default=None, repr=False)

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that uniquely identify a shard."""
        return (*self.groups, "shard")

    def sizes(self) -> list[int]:
        """Return the sample count of each shard from 0 to ``n_shards - 1``."""
        counts = dict(self.rows.groupBy("shard").count().collect())
        return [counts.get(shard, 0) for shard in range(self.n_shards)]

    def balanced_rows(self) -> DataFrame:
        """Return the samples in evenly sized partitions, for passes that ignore shards."""
        return self.rows if self.even else self.rows.repartition(self.n_partitions)

    def packed(self) -> ShardedSamples:
        """Replace the cached valid images with their ``with_packed_pixels`` equivalent."""
        self.release()
        return replace(self, rows=with_packed_pixels(self.rows).persist())

    def followed_by(self, other: ShardedSamples) -> ShardedSamples:
        """Append more samples for the same shards without repartitioning."""
        if self.order or other.order:
            raise ValueError("ordered shards have to be laid out again")
        existing_df = self.rows.withColumn(IS_EARLIER, lit(True))
        new_df = other.rows.withColumn(IS_EARLIER, lit(False))
        rows = existing_df.union(new_df)
        n_partitions = self.n_partitions + other.n_partitions
        return replace(
            self, rows=rows, n_partitions=n_partitions, contiguous=False, earlier=self
        )

    def merged_into(self, n_shards: int) -> ShardedSamples:
        """Remap the cached rows to fewer shards. ``n_shards`` must divide the current count."""
        if self.n_shards == n_shards:
            return self
        if self.n_shards % n_shards:
            raise ValueError(f"{self.n_shards} shards cannot be merged into {n_shards}")
        rows = self.rows.withColumn("shard", get_shard_id("shard", n_shards))
        return replace(self, rows=rows, n_shards=n_shards, order=(), contiguous=False)

    def repeated(self, epochs: int) -> ShardedSamples:
        """Repeat each sorted shard ``epochs`` times consecutively, adding an ``epoch`` column.

        Spark's sort can spill to disk, so tasks need not buffer a shard to iterate over it again.
        """
        if not self.order:
            raise ValueError(
                "small batches need samples that are laid out with an order"
            )
        order = ("epoch", *self.order)
        rows = self.rows.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
        if epochs > 1:
            rows = rows.sortWithinPartitions(*self.keys, *order)
        return replace(self, rows=rows, order=order)

    def release(self) -> None:
        """Unpersist the cached rows."""
        self.rows.unpersist()

    def __enter__(self) -> ShardedSamples:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()


def partition_and_cache(
    samples: DataFrame,
    n_shards: int,
    groups: Sequence[str] = (),
    order: Column | str | None = None,
    census: DataFrame | None = None,
) -> ShardedSamples:
    """Range-partition samples evenly by ``shard`` in a single shuffle, and cache them.

    Range bounds come from the key counts of ``census``, which defaults to the samples. If the
    samples were filtered on their pixels, pass the unfiltered table: its key distribution is close
    enough, and the pixels are then read only once.

    Without ``order``, a shard may span any number of partitions, so large shards are split across
    tasks and small ones share a task. Shards are split by row position in the source partition,
    which also spreads heavily duplicated rows. Source partitions are first sorted by content hash
    to keep positions deterministic across task retries. With ``order``, each shard stays in one
    partition and is sorted by ``order``.
    """
    census = samples if census is None else census
    keys = [*groups, "shard"]
    n_tasks = task_count(census)
    ranges = compute_key_ranges(census, keys, n_tasks, max_rows=_ROWS_PER_PARTITION)
    n_partitions = max(n_tasks, math.ceil(ranges.n_rows / ranges.stride))
    content_hash = xxhash64(*samples.columns)
    located_df = ranges.located(
        samples.withColumns({"shard": _required_shard(), "_content": content_hash})
    )
    rank, count = col("_first"), col("_count")
    if order is None:
        modulus = least(count, lit(_CYCLE))
        salt = monotonically_increasing_id() % modulus * _LEAP % modulus
        located_df = located_df.sortWithinPartitions("_content")
        sort_by = ()
        rank = rank + integer_divide(salt * count, modulus)
        is_balanced = True
    else:
        located_df = located_df.withColumn(
            "_order", col(order) if isinstance(order, str) else order
        )
        sort_by = ("_order", "_content")
        is_balanced = all(
            b.end - b.first <= _STRAGGLER_FACTOR * ranges.stride for b in ranges.bounds
        )
    rows = (
        located_df.withColumn("_range", integer_divide(rank, ranges.stride).cast("int"))
        .repartitionById(n_partitions, "_range")
        .sortWithinPartitions(*keys, *sort_by)
        .select(*samples.columns, *sort_by)
    )
    return ShardedSamples(
        rows.persist(), n_shards, n_partitions, tuple(groups), sort_by, even=is_balanced
    )


def shard_by_key(
    samples: DataFrame,
    key: Column | str,
    settings: TrainingSettings,
    groups: Sequence[str] = (),
    census: DataFrame | None = None,
) -> ShardedSamples:
    """Shard by an integer key modulo the number of shards; small batches follow the key's order."""
    n_shards = settings.shards_for(samples.count() if settings.samples_per_shard else 0)
    sharded_df, reference_df = (
        df.withColumn("shard", get_shard_id(key, n_shards))
        for df in (samples, samples if census is None else census)
    )
    return partition_and_cache(
        sharded_df, n_shards, groups, key if settings.batch_size else None, reference_df
    )


def shard_round_robin(
    samples: DataFrame, order: Sequence[str], settings: TrainingSettings
) -> ShardedSamples:
    """Deal the samples to equally large shards by their rank, which small batches follow too."""
    ranked_df, n_samples = rank_in_batches(samples, order)
    resolved_settings = replace(
        settings, shards=settings.shards_for(n_samples), samples_per_shard=None
    )
    reference_df = samples.sparkSession.range(
        0, n_samples, 1, task_count(samples)
    ).toDF("rank")
    return shard_by_key(
        ranked_df.drop("is_short"), "rank", resolved_settings, census=reference_df
    )


def shard_for_one_pass(
    samples: DataFrame,
    key: Column | str,
    n_shards: int,
    census: DataFrame | None = None,
) -> ShardedSamples:
    """Shard like ``shard_by_key`` for one full-batch pass, reusing a large scan's partitions.

    Each task then emits one vector per shard. With few shards this is much less data than its
    samples, so the samples need not be shuffled or cached.
    """
    n_splits = samples.rdd.getNumPartitions()
    n_waves = n_splits / samples.sparkSession.sparkContext.defaultParallelism
    if n_shards > _FEW_SHARDS_THRESHOLD or n_waves < _MANY_WAVES_THRESHOLD:
        return shard_by_key(
            samples, key, TrainingSettings(shards=n_shards), census=census
        )
    sharded_df = samples.withColumn("shard", get_shard_id(key, n_shards))
    rows = sharded_df.withColumn("shard", _required_shard()).sortWithinPartitions(
        "shard"
    )
    return ShardedSamples(rows, n_shards, n_splits, contiguous=False)


def _required_shard() -> Column:
    return coalesce("shard", raise_error("a sample has no shard"))


def assign_round_robin(
    samples: DataFrame, order: Sequence[str], n_shards: int
) -> DataFrame:
    """Add ``shard`` and ``pos`` by round-robin assignment. Shard sizes differ by at most one."""
    rank = col("rank")
    shard_cols = {
        "shard": get_shard_id(rank, n_shards),
        "pos": integer_divide(rank, n_shards),
    }
    return (
        rank_in_batches(samples, order)
        .rows.withColumns(shard_cols)
        .drop("rank", "is_short")
    )


def compare_sharding_schemes(
    valid_df: DataFrame, keys: Mapping[str, str], n_shards: int
) -> DataFrame:
    """Return shard sizes and label distributions for each named key, including empty shards."""
    assignments = [
        struct(lit(scheme).alias("scheme"), get_shard_id(key, n_shards).alias("shard"))
        for scheme, key in keys.items()
    ]
    label_counts = array(
        *(count_if(col("label") == label) for label in range(N_CLASSES))
    )
    shard_stats_df = (
        valid_df.select("label", inline(array(*assignments)))
        .groupBy("scheme", "shard")
        .agg(F.count("*").alias("n_samples"), label_counts.alias("label_counts"))
    )
    all_shards_df = valid_df.sparkSession.range(n_shards).select(
        explode(lit(list(keys))).alias("scheme"), col("id").cast("int").alias("shard")
    )
    n_samples = null_to_zero("n_samples")
    total = F.sum("n_samples").over(Window.partitionBy("scheme"))
    zero_counts = array_repeat(lit(0).cast("long"), N_CLASSES)
    return all_shards_df.join(shard_stats_df, ["scheme", "shard"], "left").select(
        "scheme",
        "shard",
        n_samples.alias("n_samples"),
        coalesce("label_counts", zero_counts).alias("label_counts"),
        try_divide(n_shards * n_samples, total).alias("relative_size"),
    )
