"""Experiments measuring the effect of learning rate, shard count and model averaging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from samplerounds.networks.model import Model
from samplerounds.operators.evaluation import score_models
from samplerounds.plans.experiments import run_trials, score_local_models
from samplerounds.queries.inputs import (
    read_labelled_images,
    stored_model,
    load_training_shards,
    read_valid_samples,
)
from samplerounds.settings import TrainingSettings
from samplerounds.sources.tables import read_table

_HOLDOUT_METRIC_COLUMNS = {"accuracy": "holdout_accuracy", "mean_loss": "holdout_loss"}


def _run_slim_trials(
    spark: SparkSession, data_dir: str, trials: Sequence[TrainingSettings]
) -> list[list[Model]]:
    samples = read_valid_samples(spark, data_dir, "train_samples")
    raw_samples = read_table(spark, data_dir, "train_samples")
    initial_model = stored_model(spark, data_dir, "slim_start")
    return run_trials(samples, "sample_id", initial_model, trials, census=raw_samples)


def learning_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the slim model at three learning rates and score every round on the holdout set.

    The learning rate is the most important hyperparameter, because a step from freshly initialised
    optimiser state changes nearly every parameter by the full rate.
    """
    rates = (0.0001, 0.0005, 0.002)
    results = _run_slim_trials(
        spark, data_dir, [TrainingSettings(learning_rate=r) for r in rates]
    )
    models_with_metadata = (
        ({"trial": trial, "round_no": round_no, "learning_rate": rate}, model)
        for trial, (rate, models) in enumerate(zip(rates, results), start=1)
        for round_no, model in enumerate(models, start=1)
    )
    holdout = read_labelled_images(spark, data_dir, "holdout_samples")
    scores = score_models(
        holdout, models_with_metadata, "trial int, round_no int, learning_rate double"
    )
    return scores.drop("n_samples", "correct").withColumnsRenamed(
        _HOLDOUT_METRIC_COLUMNS
    )


def shard_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for two rounds on 1, 4, 12 and 48 shards and score every round on the holdout set.

    Distance to the single-shard model shows how far averaged steps deviate from a step on all data.
    """
    shard_counts = (1, 4, 12, 48)
    results = _run_slim_trials(
        spark, data_dir, [TrainingSettings(rounds=2, shards=n) for n in shard_counts]
    )
    models_with_metadata = (
        (
            dict(
                n_shards=n,
                round_no=round_no,
                distance_to_single=model.distance_to(baseline),
            ),
            model,
        )
        for n, models in zip(shard_counts, results)
        for round_no, (model, baseline) in enumerate(zip(models, results[0]), start=1)
    )
    holdout = read_labelled_images(spark, data_dir, "holdout_samples")
    metadata_schema = "n_shards int, round_no int, distance_to_single double"
    scores = score_models(holdout, models_with_metadata, metadata_schema)
    columns = (
        "n_shards",
        "round_no",
        *_HOLDOUT_METRIC_COLUMNS.values(),
        "distance_to_single",
    )
    return scores.withColumnsRenamed(_HOLDOUT_METRIC_COLUMNS).select(*columns)


def local_versus_averaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each local model and their average (shard -1) after one round from ``slim_saved``.

    Averaging is worth its cost if it outperforms the local models on the holdout set.
    """
    initial_model = stored_model(spark, data_dir, "slim_saved")
    holdout = read_labelled_images(spark, data_dir, "holdout_samples")
    with load_training_shards(spark, data_dir) as shards:
        scores = score_local_models(shards, initial_model, TrainingSettings(), holdout)
    return scores.drop("n_samples", "correct").withColumnsRenamed(
        _HOLDOUT_METRIC_COLUMNS
    )
