"""Resumable training runs that checkpoint the averaged model after every round."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from dataclasses import asdict
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from samplerounds.networks.model import Model, Network, Tally
from samplerounds.operators.evaluation import measure
from samplerounds.operators.sharding import ShardedSamples
from samplerounds.operators.training import train_round
from samplerounds.settings import TrainingSettings
from samplerounds.sources import files
from samplerounds.sources.commits import COMMIT_COLUMN, CommitTable
from samplerounds.sources.model_store import ModelCheckpointLog, ModelStore

logger = logging.getLogger(__name__)

_TRAINING_METRICS_SCHEMA = (
    "round_no int, attempt int, n_chunks long, n_shards int, shard_sizes array<long>, "
    "n_steps long, model_shift double"
)
ROUND_METRICS_SCHEMA = (
    f"{_TRAINING_METRICS_SCHEMA}, n_samples long, skipped boolean, correct long, accuracy double, "
    "mean_loss double, holdout_correct long, holdout_accuracy double, holdout_loss double, "
    "target_reached boolean"
)

Samples = ShardedSamples | Callable[[int], ShardedSamples]


def save_or_validate_settings(run_dir: str, settings: TrainingSettings) -> None:
    """Save a new run's settings, or check they match the saved ones. Only ``rounds`` may change."""
    path = f"{run_dir}/settings.json"
    requested = asdict(settings)
    del requested["rounds"]
    if not files.exists(path):
        files.write_file(path, json.dumps(requested).encode())
    saved = json.loads(files.read_file(path))
    if changed := {
        name: saved.get(name)
        for name in requested
        if requested[name] != saved.get(name)
    }:
        raise ValueError(
            f"the run in {run_dir} was begun with other settings: {changed}"
        )


class TrainingRun:
    """Trains a model in ``run_dir``, resuming the existing run if there is one.

    ``run_dir/rounds`` holds a checkpoint per round, with the initial model as round 0, and
    ``run_dir/metrics`` holds a ``ROUND_METRICS_SCHEMA`` row per round. The result is saved as
    ``model_name`` in the model store at ``run_dir/models``. Checkpointed rounds are never
    retrained, and a run can only be resumed with its original settings.

    Samples are either fixed or supplied by a function that is called at the start of each round.
    """

    def __init__(
        self,
        spark: SparkSession,
        run_dir: str,
        start: Model,
        settings: TrainingSettings = TrainingSettings(),
        model_name: str = "final",
    ):
        save_or_validate_settings(files.qualify_path(spark, run_dir), settings)
        self.settings = settings
        self._target: float | None = None
        self.model_name = model_name
        self.log = ModelCheckpointLog(
            spark, f"{run_dir}/rounds", _TRAINING_METRICS_SCHEMA, start
        )
        self._metrics = CommitTable(spark, f"{run_dir}/metrics", ROUND_METRICS_SCHEMA)
        self.store = ModelStore(spark, f"{run_dir}/models")
        self.history = [
            self._metrics.record(commit) for commit in self._metrics.commits()
        ]
        last_round = self.log.last_step()
        self._attempt = (
            1 if last_round is None else self.log.record(last_round)["attempt"] + 1
        )

    def fit(self, samples: Samples, holdout: DataFrame | None = None) -> Model:
        """Run all remaining rounds and save the last model."""
        self._run_until(lambda record: False, samples, holdout)
        return self._save()

    def fit_until_plateau(
        self, samples: Samples, holdout: DataFrame, patience: int = 3
    ) -> Model:
        """Stop early after ``patience`` rounds without holdout improvement; save the best model."""

        def has_plateaued(record: dict) -> bool:
            return record["round_no"] - self.best_round() >= patience

        self._run_until(has_plateaued, samples, holdout)
        return self._save(self.best_round())

    def fit_to_accuracy(self, samples: Samples, target: float) -> Model:
        """Train until the training accuracy reaches the target, then save that model.

        Runs at most ``settings.rounds`` rounds and records ``target_reached`` in each round's
        metrics. If the target is not reached, logs a warning and saves the last model anyway.
        """
        self._target = target
        self._run_until(lambda record: record["accuracy"] >= target, samples)
        if self.history[-1]["accuracy"] < target:
            logger.warning(
                "accuracy %g was not reached in %d rounds", target, self.settings.rounds
            )
        return self._save(self.history[-1]["round_no"])

    def rounds(
        self, samples: Samples, holdout: DataFrame | None = None
    ) -> Iterator[dict]:
        """Run the remaining rounds, yielding each round's metrics as soon as they are stored.

        Each model is checkpointed immediately, but its metrics may be deferred: in full-batch
        training on the same samples or a superset, the next round's gradient pass evaluates the
        model at no extra cost. Metrics still missing after a restart are computed on the samples
        supplied then. A round without samples leaves the model unchanged and is marked as skipped.
        """
        get_samples = samples if callable(samples) else lambda _: samples
        model, prev_shards = self.log.model(), None
        self._store_model(0, model, n_steps=0, model_shift=0.0)
        for round_no in range(self.log.last_step() + 1, self.settings.rounds + 1):
            shards = get_samples(round_no)
            prev_shards = prev_shards or shards
            has_new_samples = prev_shards is shards.earlier
            can_defer_metrics = (
                prev_shards is shards or has_new_samples
            ) and not self.settings.batch_size
            if self._lacks_metrics() and not can_defer_metrics:
                yield self._store_metrics(
                    model, measure(prev_shards.balanced_rows(), model), holdout
                )
            try:
                updated_model, n_steps, totals, earlier_totals = train_round(
                    shards, model, self.settings
                )
            except Exception:
                # Store metrics now: a restart could not distinguish earlier samples from new ones.
                if has_new_samples and self._lacks_metrics():
                    self._store_metrics(
                        model, measure(prev_shards.balanced_rows(), model), holdout
                    )
                raise
            if self._lacks_metrics():
                yield self._store_metrics(
                    model, earlier_totals if has_new_samples else totals, holdout
                )
            metadata = {"n_shards": shards.n_shards, "n_steps": n_steps, **shards.facts}
            self._store_model(
                round_no,
                updated_model,
                model_shift=updated_model.distance_to(model),
                **metadata,
            )
            model, prev_shards = updated_model, shards
        if self._lacks_metrics():
            shards = prev_shards or get_samples(self.log.last_step())
            yield self._store_metrics(
                model, measure(shards.balanced_rows(), model), holdout
            )

    def best_round(self) -> int:
        """Return the round with the most correct holdout predictions, the earliest if tied."""
        return max(self.history[1:], key=lambda record: record["holdout_correct"])[
            "round_no"
        ]

    def metrics(self, first_round: int = 0) -> DataFrame:
        """Return the stored metrics, one row per round."""
        return (
            self._metrics.read()
            .filter(col("round_no") >= first_round)
            .drop(COMMIT_COLUMN)
        )

    def saved_tensors(self) -> DataFrame:
        """Return the tensor rows of the saved model."""
        return self.store.tensors(self.model_name)

    def _run_until(
        self,
        should_stop: Callable[[dict], bool],
        samples: Samples,
        holdout: DataFrame | None = None,
    ) -> None:
        for record in chain(self.history[-1:], self.rounds(samples, holdout)):
            if record["round_no"] > 0 and should_stop(record):
                return

    def _lacks_metrics(self) -> bool:
        return len(self.history) <= self.log.last_step()

    def _store_model(self, round_no: int, model: Model, **metadata) -> None:
        self.log.store(
            round_no,
            {"round_no": round_no, "attempt": self._attempt, **metadata},
            model,
        )

    def _store_metrics(
        self, model: Model, totals: Tally, holdout: DataFrame | None
    ) -> dict:
        round_no = len(self.history)
        record = {
            **self.log.record(round_no),
            "n_samples": totals.n_samples,
            "skipped": totals.n_samples == 0,
            "correct": totals.correct,
            "accuracy": totals.accuracy,
            "mean_loss": totals.mean_loss,
            "target_reached": (
                None if self._target is None else totals.accuracy >= self._target
            ),
        }
        if holdout is not None:
            holdout_totals = measure(holdout, model)
            record["holdout_correct"] = holdout_totals.correct
            record["holdout_accuracy"] = holdout_totals.accuracy
            record["holdout_loss"] = holdout_totals.mean_loss
        self._metrics.append_record(record, round_no)
        self.history.append(record)
        logger.info(
            "round %(round_no)d: accuracy %(accuracy).4f on %(n_samples)d samples",
            record,
        )
        return record

    def _save(self, round_no: int | None = None) -> Model:
        model = self.log.model(round_no)
        self.store.save(self.model_name, model)
        return model


def update_stored_model(
    store: ModelStore,
    name: str,
    shards: ShardedSamples,
    settings: TrainingSettings = TrainingSettings(),
    network: Network | None = None,
) -> Model:
    """Train a stored model for one round and overwrite it. A failed round leaves it unchanged."""
    updated_model = train_round(shards, store.load(name, network), settings).model
    store.save(name, updated_model)
    return updated_model
