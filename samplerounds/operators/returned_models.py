"""Validate and aggregate the shard models returned by workers across many runs.

Runs, rounds and shards all scale with the data, so no model is collected to the driver and every
step is a join or an aggregation. The join keys are run, round and ``lane``, a bucket of consecutive
shards. This spreads a very large round across many tasks, while a typical round fits in one task
and is averaged before the next shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    forall,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from samplerounds import runtime
from samplerounds.functions.arrays import all_finite, n_values
from samplerounds.functions.numbers import null_to_zero, integer_divide
from samplerounds.functions.vectors import squared_distance, vector_mean
from samplerounds.settings import DEFAULT_SHARDS

ROUND_KEYS = ("run_id", "round_no")
SHARD_KEYS = (*ROUND_KEYS, "shard")
BUCKET_KEYS = (*ROUND_KEYS, "lane")

SHARDS_PER_BUCKET = 64
ROUNDS_PER_BLOCK = 1024
# Only the hottest keys are pre-aggregated. Any other key has less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class RunCatalog:
    """Run metadata: the planned rounds and stored start model of each run."""

    runs: DataFrame
    model_tensors: DataFrame

    def rounds(self) -> DataFrame:
        """Return one row per planned round, with its run's ``n_shards`` and ``start_model``."""
        return self.runs.select(
            "run_id",
            explode(sequence(lit(1), "n_rounds")).alias("round_no"),
            coalesce("n_shards", lit(DEFAULT_SHARDS)).alias("n_shards"),
            "start_model",
        )

    @cached_property
    def start_tensors(self) -> DataFrame:
        """The stored tensors keyed by ``start_model`` and ``tensor``, broadcast if small enough."""
        tensors_df = self.model_tensors.withColumnRenamed("model_name", "start_model")
        n_bytes = tensors_df.agg(null_to_zero(8 * F.sum(n_values("shape")))).first()[0]
        return (
            broadcast(tensors_df) if n_bytes <= runtime.BROADCAST_BUDGET else tensors_df
        )

    def start_models(self) -> DataFrame:
        """Return each run's global model before its first round, one row per tensor."""
        runs_df = runtime.spread(self.runs.select("run_id", "start_model"))
        return runs_df.join(self.start_tensors, "start_model").select(
            "run_id",
            lit(0).alias("round_no"),
            "tensor",
            col("vals").cast("array<double>").alias("vals"),
        )

    def layouts(self) -> DataFrame:
        """Return the sorted tensor names, shapes and lengths for each ``start_model``."""
        entry = _layout_entry(col("tensor"), col("shape"), n_values("shape"))
        by_model = self.start_tensors.groupBy("start_model")
        return by_model.agg(sort_array(collect_list(entry)).alias("expected"))


def _layout_entry(name: Column, shape: Column, length: Column) -> Column:
    return struct(name.alias("tensor"), shape.alias("shape"), length.alias("length"))


def _shard_bucket(shard: Column) -> Column:
    return integer_divide(shard, SHARDS_PER_BUCKET)


def _explode_buckets(rounds: DataFrame) -> DataFrame:
    buckets = sequence(lit(0).cast("long"), _shard_bucket(col("n_shards") - 1))
    return rounds.withColumn("lane", explode(buckets))


def classify_shard_models(
    shard_models_df: DataFrame, catalog: RunCatalog, rounds: DataFrame | None = None
) -> DataFrame:
    """Return one row per run, round and shard, with its ``copies``, ``status`` and ``problem``.

    The first matching status applies: 'stray' if the model belongs to none of the ``rounds`` (the
    planned rounds by default), 'empty' if it trained on no samples, 'sound' if it has exactly the
    start model's tensor layout and finite values, otherwise 'broken' with a problem of 'names',
    'shape' or 'value'.

    Tensors are inspected during the scan. They are shuffled only if used downstream, and then only
    once, because deduplication and the join to rounds share a partitioning. Hot keys are
    pre-aggregated map-side so their duplicates do not all land in one task.
    """
    layout = transform(
        "tensors", lambda t: _layout_entry(t.tensor, t.shape, size(t.vals))
    )
    annotated_df = shard_models_df.withColumns(
        {
            "layout": sort_array(layout),
            "finite": forall("tensors", lambda t: all_finite(t.vals)),
            "lane": _shard_bucket(col("shard")),
            "copies": lit(1),
        }
    )
    deduplicated_df = _merge_duplicates(
        _merge_hot_keys(annotated_df).repartition(*BUCKET_KEYS)
    )
    rounds = catalog.rounds() if rounds is None else rounds
    planned_df = _explode_buckets(rounds.join(catalog.layouts(), "start_model", "left"))
    joined_df = deduplicated_df.join(planned_df, list(BUCKET_KEYS), "left")

    is_planned = col("shard").between(0, col("n_shards") - 1).eqNullSafe(True)
    is_empty = col("n_samples").eqNullSafe(0)
    error = (
        when(
            ~(col("layout.tensor") == col("expected.tensor")).eqNullSafe(True), "names"
        )
        .when(col("layout") != col("expected"), "shape")
        .when(~col("finite"), "value")
    )
    status = (
        when(~is_planned, "stray")
        .when(is_empty, "empty")
        .when(error.isNull(), "sound")
        .otherwise("broken")
    )
    validation_cols = {"status": status, "problem": when(is_planned & ~is_empty, error)}
    return joined_df.withColumns(validation_cols).drop("layout", "finite", "expected")


def _merge_duplicates(df: DataFrame) -> DataFrame:
    value_cols = ("n_samples", "returned_at", "tensors", "layout", "finite")
    return df.groupBy(*BUCKET_KEYS, "shard").agg(
        F.sum("copies").alias("copies"),
        *(first(column).alias(column) for column in value_cols),
    )


def _merge_hot_keys(df: DataFrame) -> DataFrame:
    """Deduplicate models with over ``SHARDS_PER_BUCKET`` copies, detected from key columns only."""
    key = xxhash64(*SHARD_KEYS)
    counts_df = (
        df.groupBy(key.alias("key")).count().filter(col("count") > SHARDS_PER_BUCKET)
    )
    hot_keys = [
        row.key
        for row in counts_df.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
    if not hot_keys:
        return df
    merged_df = _merge_duplicates(df.filter(key.isin(hot_keys)))
    return merged_df.union(df.filter(~key.isin(hot_keys)).select(merged_df.columns))


def valid_shard_models(
    shard_models_df: DataFrame, catalog: RunCatalog, rounds: DataFrame | None = None
) -> DataFrame:
    """Return the valid shard models (status 'sound'), deduplicated."""
    return classify_shard_models(shard_models_df, catalog, rounds).filter(
        col("status") == "sound"
    )


def _explode_tensors(models: DataFrame) -> DataFrame:
    return models.select("*", inline("tensors")).drop("tensors")


def average_rounds(
    valid_df: DataFrame, *extra_aggs: Column, weight: Column | None = None
) -> DataFrame:
    """Return ``n_models``, ``shape``, mean ``vals`` and ``extra_aggs`` per run, round and tensor."""
    mean = vector_mean(col("vals"), weight).alias("vals")
    return (
        _explode_tensors(valid_df)
        .groupBy(*ROUND_KEYS, "tensor", "shape")
        .agg(count("*").alias("n_models"), mean, *extra_aggs)
    )


def round_outcomes(shard_models_df: DataFrame, catalog: RunCatalog) -> DataFrame:
    """Count each planned round's shards by status and report whether it could update the model."""
    status = col("status")
    status_names = ("sound", "empty", "broken")
    counts_df = (
        classify_shard_models(shard_models_df, catalog)
        .groupBy(*ROUND_KEYS)
        .agg(
            *(count_if(status == name).alias(f"n_{name}") for name in status_names),
            F.sum(when(status == "sound", col("n_samples"))).alias("n_samples"),
        )
    )
    n_shards = col("n_shards")
    n_usable = col("n_sound") + col("n_empty")
    outcome = (
        when(n_usable == n_shards, "updated")
        .when(col("n_missing") == n_shards, "no_data")
        .otherwise("failed")
    )
    return (
        catalog.rounds()
        .join(counts_df, list(ROUND_KEYS), "left")
        .withColumns(
            {
                f"n_{name}": null_to_zero(f"n_{name}")
                for name in (*status_names, "samples")
            }
        )
        .withColumn("n_missing", n_shards - n_usable - col("n_broken"))
        .withColumn("outcome", outcome)
    )


def replay_runs(shard_models_df: DataFrame, catalog: RunCatalog) -> DataFrame:
    """Compute each run's final model, one row per tensor, with the number of ``rounds_applied``.

    A complete round retains the fraction ``n_empty / n_shards`` of the global model and takes the
    rest from the mean of its valid shards. Unrolling this recurrence gives a single weighted mean
    of the start model and the round means. The weights depend only on counts, so there is no loop
    over rounds, and rounds with zero final weight are not averaged.
    """
    complete_df = round_outcomes(shard_models_df, catalog).filter(
        col("outcome") == "updated"
    )
    retained_fraction = (col("n_empty") / col("n_shards")).alias("kept")
    initial_rounds_df = catalog.runs.select(
        "run_id", lit(0).alias("round_no"), "start_model", lit(0.0).alias("kept")
    )
    history_df = complete_df.select(
        *ROUND_KEYS, "start_model", "n_shards", retained_fraction
    ).unionByName(initial_rounds_df, allowMissingColumns=True)
    weighted_df = runtime.checkpoint_frame(
        _with_retention_factor(history_df).withColumn(
            "weight", (1 - col("kept")) * col("survival")
        )
    )
    contributing_df = weighted_df.filter(col("weight") > 0)

    valid_df = valid_shard_models(
        shard_models_df, catalog, contributing_df.filter(col("round_no") > 0)
    )
    means_df = average_rounds(valid_df, first("weight").alias("weight"))
    start_models_df = contributing_df.filter(col("round_no") == 0).join(
        catalog.start_tensors, "start_model"
    )
    columns = ["run_id", "tensor", "weight", "vals"]
    final_models_df = (
        means_df.select(columns)
        .union(start_models_df.select(columns))
        .groupBy("run_id", "tensor")
        .agg(vector_mean(col("vals"), col("weight")).alias("vals"))
    )
    rounds_applied = count_if(col("round_no") > 0).cast("int").alias("rounds_applied")
    return final_models_df.join(
        weighted_df.groupBy("run_id").agg(rounds_applied), "run_id"
    )


def _with_retention_factor(history_df: DataFrame) -> DataFrame:
    """Add ``survival``, the product of ``kept`` over the run's later rounds, computed in blocks."""

    def suffix_product(*partition_cols: str, order: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(desc(order))
        product = F.product("kept").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(product, lit(1.0))

    rounds = history_df.withColumn(
        "block", integer_divide(col("round_no"), ROUNDS_PER_BLOCK)
    )
    blocks_df = (
        rounds.groupBy("run_id", "block")
        .agg(F.product("kept").alias("kept"))
        .select(
            "run_id",
            "block",
            suffix_product("run_id", order="block").alias("after_block"),
        )
    )
    retention_factor = suffix_product("run_id", "block", order="round_no") * col(
        "after_block"
    )
    joined_df = rounds.join(blocks_df, ["run_id", "block"])
    return joined_df.select(*history_df.columns, retention_factor.alias("survival"))


def compute_drift(shard_models_df: DataFrame, catalog: RunCatalog) -> DataFrame:
    """Compute each valid shard model's Euclidean distance to its round mean and start model."""
    valid_df = runtime.checkpoint_frame(valid_shard_models(shard_models_df, catalog))
    means_df = _explode_buckets(
        average_rounds(valid_df, first("n_shards").alias("n_shards"))
    )
    start_models_df = catalog.start_tensors.select(
        "start_model", "tensor", col("vals").alias("start")
    )
    distances = [
        sqrt(F.sum(squared_distance("vals", reference))).alias(
            f"distance_to_{reference}"
        )
        for reference in ("mean", "start")
    ]
    return (
        _explode_tensors(valid_df)
        .join(
            means_df.select(*BUCKET_KEYS, "tensor", col("vals").alias("mean")),
            [*BUCKET_KEYS, "tensor"],
        )
        .join(start_models_df, ["start_model", "tensor"])
        .groupBy(*SHARD_KEYS)
        .agg(*distances)
    )
