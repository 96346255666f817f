"""Queries that validate and aggregate shard models from previous training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from samplerounds.operators import returned_models
from samplerounds.operators.returned_models import ROUND_KEYS, SHARD_KEYS, RunCatalog
from samplerounds.plans.current_models import CurrentModels
from samplerounds.runtime import new_work_dir
from samplerounds.sources.commits import COMMIT_COLUMN
from samplerounds.sources.tables import read_table, write_table
from samplerounds.streaming.averager import RoundAverager
from samplerounds.streaming.deliveries import replay

# Shared CTEs: deduplicated rows with their validation status, and the tensor values of valid rows.
_VALIDATION_CTES = """
    WITH runs AS (SELECT * REPLACE (coalesce(n_shards, 12) AS n_shards) FROM training_runs),
    layouts AS (
        SELECT model_name AS start_model, list_sort(list(tensor)) AS names,
            list_sort(list({'t': tensor, 's': shape, 'n': len(vals)})) AS shapes
        FROM model_tensors GROUP BY ALL
    ),
    returned AS (SELECT *, count(*) AS copies FROM shard_models GROUP BY ALL),
    inspected AS (
        SELECT *,
            CASE WHEN list_sort([t.tensor FOR t IN tensors]) IS DISTINCT FROM names THEN 'names'
                 WHEN list_sort([{'t': t.tensor, 's': t.shape, 'n': len(t.vals)} FOR t IN tensors])
                     IS DISTINCT FROM shapes THEN 'shape'
                 WHEN len([v FOR v IN flatten([t.vals FOR t IN tensors])
                           IF v IS NULL OR NOT isfinite(v)]) > 0 THEN 'value' END AS fault
        FROM returned LEFT JOIN runs USING (run_id) LEFT JOIN layouts USING (start_model)
    ),
    checked AS (
        SELECT *,
            CASE WHEN (round_no BETWEEN 1 AND n_rounds AND shard BETWEEN 0 AND n_shards - 1)
                     IS NOT TRUE THEN 'stray'
                 WHEN n_samples = 0 THEN 'empty'
                 WHEN fault IS NULL THEN 'sound' ELSE 'broken' END AS status
        FROM inspected
    ),
    sound_values AS (
        SELECT run_id, round_no, shard, n_shards, n_samples, returned_at, start_model,
            t.tensor, t.shape, generate_subscripts(t.vals, 1) AS idx,
            unnest(t.vals)::DOUBLE AS val
        FROM (SELECT * EXCLUDE (tensors), unnest(tensors) AS t FROM checked WHERE status = 'sound')
    ),
    means AS (
        SELECT run_id, round_no, tensor, n_shards, n_models, shape, closed_at,
            list(val ORDER BY idx) AS vals
        FROM (
            SELECT run_id, round_no, tensor, n_shards, shape, idx, count(*) AS n_models,
                max(returned_at) AS closed_at, avg(val) AS val
            FROM sound_values GROUP BY ALL
        ) GROUP BY ALL
    )
"""


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, RunCatalog]:
    runs, models = (
        read_table(spark, data_dir, t) for t in ("training_runs", "model_tensors")
    )
    return read_table(spark, data_dir, "shard_models"), RunCatalog(runs, models)


def check_shard_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each shard model against its run's network; quarantine 'stray' and 'broken' rows.

    A single NaN or shape mismatch would corrupt the average. Returns one row per run, round and
    shard, with its number of copies, its status and, if 'broken', the failure reason.
    """
    classified_models = returned_models.classify_shard_models(
        *_read_inputs(spark, data_dir)
    )
    report_columns = (*SHARD_KEYS, "copies", "status", "problem")
    is_quarantined = col("status").isin("stray", "broken")
    raw_payload = when(is_quarantined, struct("n_samples", "returned_at", "tensors"))
    partition_column = is_quarantined.cast("int").alias("quarantined")
    results = classified_models.select(
        *report_columns, raw_payload.alias("raw"), partition_column
    )
    return write_table(results, new_work_dir(spark, "findings"), "quarantined").select(
        *report_columns
    )


SHARD_MODEL_STATUS_SQL = f"""{_VALIDATION_CTES}
    SELECT run_id, round_no, shard, copies, status,
        CASE WHEN status = 'broken' THEN fault END AS problem
    FROM checked
"""


def average_shard_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unweighted mean of the valid shard models for each run and round.

    Returns one row per tensor. Duplicates count once; incomplete rounds use the available shards.
    """
    means = returned_models.average_rounds(
        returned_models.valid_shard_models(*_read_inputs(spark, data_dir))
    )
    averages = means.select(*ROUND_KEYS, "tensor", "n_models", "shape", "vals")
    return write_table(averages, new_work_dir(spark, "averages"))


ROUND_MEANS_SQL = f"{_VALIDATION_CTES} SELECT run_id, round_no, tensor, n_models, shape, vals FROM means"


def average_weighted_by_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each round's valid shard models, weighted by their reported sample counts.

    This weights all samples equally when shard sizes are skewed. Models with no count are excluded.
    """
    shard_models, catalog = _read_inputs(spark, data_dir)
    valid_models = returned_models.valid_shard_models(
        shard_models.filter(col("n_samples") > 0), catalog
    )
    means = returned_models.average_rounds(
        valid_models, weight=col("n_samples").cast("double")
    )
    return means.select(*ROUND_KEYS, "tensor", "n_models", "vals")


WEIGHTED_ROUND_MEANS_SQL = f"""{_VALIDATION_CTES}
    SELECT run_id, round_no, tensor, n_models, list(val ORDER BY idx) AS vals
    FROM (
        SELECT run_id, round_no, tensor, idx, count(*) AS n_models,
            sum(n_samples * val) / sum(n_samples) AS val
        FROM sound_values WHERE n_samples > 0 GROUP BY ALL
    ) GROUP BY ALL
"""


def round_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each planned round's shard status counts and whether the global model was updated.

    A round is 'updated' if all shards are valid or empty, 'no_data' if none arrived, else 'failed'.
    """
    outcomes = returned_models.round_outcomes(*_read_inputs(spark, data_dir)).select(
        *ROUND_KEYS,
        "n_sound",
        "n_empty",
        "n_broken",
        "n_missing",
        "n_samples",
        "outcome",
    )
    return write_table(outcomes, new_work_dir(spark, "round-metrics"))


ROUND_OUTCOMES_SQL = f"""{_VALIDATION_CTES}
    SELECT run_id, round_no, count(*) FILTER (status = 'sound') AS n_sound,
        count(*) FILTER (status = 'empty') AS n_empty,
        count(*) FILTER (status = 'broken') AS n_broken,
        planned.n_shards - n_sound - n_empty - n_broken AS n_missing,
        coalesce(sum(n_samples) FILTER (status = 'sound'), 0)::BIGINT AS n_samples,
        CASE WHEN n_sound + n_empty = planned.n_shards THEN 'updated'
             WHEN n_missing = planned.n_shards THEN 'no_data' ELSE 'failed' END AS outcome
    FROM (
        SELECT run_id, n_shards, unnest(generate_series(1, n_rounds))::INTEGER AS round_no FROM runs
    ) planned LEFT JOIN checked USING (run_id, round_no)
    GROUP BY run_id, round_no, planned.n_shards
"""


def replay_global_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write each run's final model, skipping incomplete rounds.

    This recovers models that were never saved. An empty shard contributes the global model from
    the start of its round.
    """
    final_models = returned_models.replay_runs(*_read_inputs(spark, data_dir))
    models = final_models.select("run_id", "tensor", "rounds_applied", "vals")
    return write_table(models, new_work_dir(spark, "final-models"))


def upsert_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run's current model from daily incremental loads of shard models.

    A run advances to the latest round with a valid model for every shard, which may span loads.
    """
    shard_models, catalog = _read_inputs(spark, data_dir)
    table = CurrentModels(new_work_dir(spark, "current-models"), catalog)
    table.load_by_day(shard_models)
    return table.read()


LATEST_MODELS_SQL = f"""{_VALIDATION_CTES}
    SELECT run_id, tensor, max(round_no) AS round_no, arg_max(vals, round_no) AS vals
    FROM (
        SELECT run_id, tensor, round_no, vals FROM means WHERE n_models = n_shards
        UNION ALL
        SELECT run_id, tensor, 0, vals::DOUBLE[]
        FROM runs JOIN model_tensors ON model_name = start_model
    ) GROUP BY ALL
"""


def shard_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid shard model's L2 distance from its round's mean and the initial model.

    A worker that is much further from the mean than its peers has bad data or has diverged.
    """
    return returned_models.compute_drift(*_read_inputs(spark, data_dir))


SHARD_MODEL_DRIFT_SQL = f"""{_VALIDATION_CTES}
    SELECT run_id, round_no, shard, sqrt(sum((val - mean) ^ 2)) AS distance_to_mean,
        sqrt(sum((val - origin) ^ 2)) AS distance_to_start
    FROM (
        SELECT *, avg(val) OVER (PARTITION BY run_id, round_no, tensor, idx) AS mean
        FROM sound_values
    ) JOIN (
        SELECT model_name AS start_model, tensor, generate_subscripts(vals, 1) AS idx,
            unnest(vals)::DOUBLE AS origin
        FROM model_tensors
    ) USING (start_model, tensor, idx)
    GROUP BY ALL
"""


def stream_average_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shard models and publish each round's mean once all its shards have arrived.

    Returns one row per published round and tensor, with the arrival time of the last shard.
    """
    shard_models, catalog = _read_inputs(spark, data_dir)
    averager = RoundAverager(spark, new_work_dir(spark, "averager"), catalog)
    replay(shard_models, "returned_at", averager)
    return averager.averages.read().drop(COMMIT_COLUMN)


CLOSED_ROUNDS_SQL = f"""{_VALIDATION_CTES}
    SELECT run_id, round_no, tensor, closed_at, vals FROM means WHERE n_models = n_shards
"""
