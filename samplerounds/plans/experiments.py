"""Training experiments: hyperparameter trials and comparison of local and averaged models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from samplerounds.functions.numbers import null_to_zero
from samplerounds.networks.model import Model
from samplerounds.operators.evaluation import score_stored_models
from samplerounds.operators.parameters import SLICE_KEYS, ModelVariants, model_to_slices
from samplerounds.operators.sharding import ShardedSamples, shard_by_key
from samplerounds.operators.training import (
    average_deltas,
    train_local_states,
    train_round,
)
from samplerounds.runtime import ScratchScope, materialise
from samplerounds.settings import TrainingSettings

AVERAGED_SHARD = -1
_UNCHANGED_SHARD = -2


def run_trials(
    samples: DataFrame,
    key: str,
    start: Model,
    trials: Sequence[TrainingSettings],
    parallel_trials: int = 4,
    census: DataFrame | None = None,
) -> list[list[Model]]:
    """Run full-batch training trials and return each trial's model after every round.

    All trials share one cached copy of the samples, sharded by the LCM of their shard counts.
    They run concurrently, so one trial's tasks keep the cores busy while another's model is merged.
    Single-epoch trials that differ only in learning rate also share their first gradient pass:
    their gradients are identical, and the step is proportional to the learning rate. See
    ``partition_and_cache`` for ``census``.
    """
    if any(trial.batch_size for trial in trials):
        raise ValueError("trials share their samples, and so cannot use small batches")
    shard_settings = TrainingSettings(
        shards=math.lcm(*(trial.shards for trial in trials))
    )

    with shard_by_key(samples, key, shard_settings, census=census) as shards:
        # Materialise the cache before concurrent trials race to populate it.
        shards.rows.count()

        @inheritable_thread_target(samples.sparkSession)
        def train_first_round(trial: TrainingSettings) -> Model:
            return train_round(shards.merged_into(trial.shards), start, trial).model

        @inheritable_thread_target(samples.sparkSession)
        def run_trial(
            trial: TrainingSettings, ref_trial: TrainingSettings, ref_model: Model
        ) -> list[Model]:
            lr_ratio = trial.learning_rate / ref_trial.learning_rate
            models = [
                (
                    ref_model
                    if lr_ratio == 1
                    else start.shifted(lr_ratio * (ref_model.params - start.params))
                )
            ]
            trial_shards = shards.merged_into(trial.shards)
            while len(models) < trial.rounds:
                models.append(train_round(trial_shards, models[-1], trial).model)
            return models

        ref_trials = [_find_reference_trial(trial, trials) for trial in trials]
        distinct_refs = list(dict.fromkeys(ref_trials))
        with ThreadPoolExecutor(parallel_trials) as pool:
            ref_models = dict(
                zip(distinct_refs, pool.map(train_first_round, distinct_refs))
            )
            return list(
                pool.map(run_trial, trials, ref_trials, map(ref_models.get, ref_trials))
            )


def _find_reference_trial(
    trial: TrainingSettings, trials: Sequence[TrainingSettings]
) -> TrainingSettings:
    """Return the settings of the first round that this trial reuses.

    The highest learning rate is chosen so that rescaling never amplifies rounding errors.
    """
    if trial.local_epochs > 1:
        return replace(trial, rounds=1)
    compatible = (
        other
        for other in trials
        if (other.shards, other.local_epochs) == (trial.shards, 1)
    )
    return replace(
        trial, rounds=1, learning_rate=max(other.learning_rate for other in compatible)
    )


def score_local_models(
    shards: ShardedSamples, start: Model, settings: TrainingSettings, holdout: DataFrame
) -> DataFrame:
    """Run one round and score each shard's model, plus their average as shard ``AVERAGED_SHARD``.

    The models stay in DataFrames throughout. All empty shards get the initial model's score.
    """
    spark = holdout.sparkSession
    columns = ["shard", *SLICE_KEYS, "vals", "n_samples"]
    with ScratchScope(spark) as scratch:
        local_deltas = scratch.store(
            train_local_states(shards, start, settings).drop("m", "v")
        )
        mean_delta = average_deltas(shards, local_deltas).withColumn(
            "shard", lit(AVERAGED_SHARD)
        )
        zero_delta = model_to_slices(spark, start.shifted(-start.params))
        zero_delta = zero_delta.withColumns(
            {"shard": lit(_UNCHANGED_SHARD), "n_samples": lit(0)}
        )
        deltas = (
            local_deltas.select(columns)
            .union(mean_delta.select(columns))
            .union(zero_delta.select(columns))
        )
        models = ModelVariants(start, ("shard",), deltas, shards.n_shards + 2)
        scores = score_stored_models(holdout, models.tensors(), "shard", start.network)

        shard_sizes = deltas.groupBy("shard").agg(F.max("n_samples").alias("n_trained"))
        shard_ids = spark.range(AVERAGED_SHARD, shards.n_shards).selectExpr(
            "int(id) AS shard"
        )
        model_key = (
            when(col("n_trained") > 0, col("shard"))
            .otherwise(_UNCHANGED_SHARD)
            .alias("model")
        )
        report = (
            shard_ids.join(shard_sizes, "shard", "left")
            .select("shard", null_to_zero("n_trained").alias("n_trained"), model_key)
            .join(scores.withColumnRenamed("shard", "model"), "model")
        )
        return materialise(report.drop("model"), "local-scores")
