"""Tests for training run persistence and resuming after a stop or failure."""

from dataclasses import replace
from itertools import islice

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from samplerounds.operators.sharding import shard_by_key
from samplerounds.plans import training_run
from samplerounds.plans.training_run import TrainingRun, update_stored_model
from samplerounds.runtime import create_small_frame
from samplerounds.settings import TrainingSettings
from samplerounds.sources import files
from samplerounds.sources.chunk_folders import open_chunks
from samplerounds.sources.model_store import ModelStore
from tests.support import brute_force as brute
from tests.support.frames import (
    SAMPLES,
    assert_model_close,
    make_samples_with_ids,
    make_small_model,
    get_tensors,
)
from tests.support.odd_tables import make_valid_chunk

INITIAL_MODEL = make_small_model()
ROWS = make_samples_with_ids(60)
SETTINGS = TrainingSettings(rounds=3, shards=4)
CHUNK = make_valid_chunk(np.random.default_rng(0), 3)
EXPECTED = brute.train(
    get_tensors(INITIAL_MODEL), brute.split_into_shards(ROWS, "sample_id", 4), 3
)


@pytest.fixture(scope="module")
def shards(spark):
    with shard_by_key(
        create_small_frame(spark, ROWS, SAMPLES), "sample_id", SETTINGS
    ) as sharded:
        yield sharded


def test_resume_reruns_only_the_partially_written_round(
    spark, shards, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is down")

    rounds = TrainingRun(spark, tmp_path, INITIAL_MODEL, SETTINGS).rounds(shards)
    list(islice(rounds, 2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move_folder", raise_storage_error)
        next(rounds)

    resumed = TrainingRun(spark, tmp_path, make_small_model(seed=99), SETTINGS)
    resumed.fit(shards)
    attempts = sorted(resumed.metrics().select("round_no", "attempt").collect())
    assert attempts == [(0, 1), (1, 1), (2, 2), (3, 2)]
    assert_model_close(resumed.store.load("final"), EXPECTED[3])


@pytest.mark.parametrize("rounds_at_restart", [2, 3])
def test_round_missing_only_metrics_is_not_retrained(
    spark, shards, tmp_path, rounds_at_restart
):
    def fail_in_round_3(round_no):
        if round_no == 3:
            raise OSError("the cluster is gone")
        return shards

    with pytest.raises(OSError):
        TrainingRun(spark, tmp_path, INITIAL_MODEL, SETTINGS).fit(fail_in_round_3)

    resumed = TrainingRun(
        spark, tmp_path, INITIAL_MODEL, replace(SETTINGS, rounds=rounds_at_restart)
    )
    resumed.fit(shards)
    assert [(record["attempt"], record["mean_loss"]) for record in resumed.history] == [
        (
            1 if n < 3 else 2,
            pytest.approx(brute.evaluate_model(EXPECTED[n], ROWS)[1], rel=1e-12),
        )
        for n in range(rounds_at_restart + 1)
    ]


@pytest.mark.parametrize(
    "change", [{"shards": 2}, {"learning_rate": 0.5}, {"batch_size": 8}]
)
def test_resume_rejects_incompatible_settings(spark, tmp_path, change):
    TrainingRun(spark, tmp_path, INITIAL_MODEL, SETTINGS)
    TrainingRun(spark, tmp_path, INITIAL_MODEL, replace(SETTINGS, rounds=9))
    with pytest.raises(ValueError, match=next(iter(change))):
        TrainingRun(spark, tmp_path, INITIAL_MODEL, replace(SETTINGS, **change))


def test_records_whether_target_accuracy_was_reached(spark, shards, tmp_path, caplog):
    below_target_run = TrainingRun(
        spark, tmp_path / "missed", INITIAL_MODEL, replace(SETTINGS, rounds=2)
    )
    below_target_run.fit_to_accuracy(shards, target=0.99)
    assert [row.target_reached for row in below_target_run.metrics().collect()] == [
        False
    ] * 3
    assert "not reached in 2 rounds" in caplog.text

    on_target_run = TrainingRun(spark, tmp_path / "met", INITIAL_MODEL, SETTINGS)
    on_target_run.fit_to_accuracy(shards, target=0.01)
    assert on_target_run.metrics(1).select("n_shards", "target_reached").collect() == [
        (4, True)
    ]
    assert_model_close(on_target_run.store.load("final"), EXPECTED[1])


def test_early_stopping_saves_best_round_not_last(spark, shards, tmp_path):
    run = TrainingRun(
        spark, tmp_path, INITIAL_MODEL, TrainingSettings(rounds=9, shards=4)
    )
    run.fit_until_plateau(shards, holdout=shards.rows.limit(0), patience=2)
    assert [record["round_no"] for record in run.history] == [0, 1, 2, 3]
    assert_model_close(run.store.load("final"), EXPECTED[1])


def test_failed_round_leaves_stored_model_unchanged(spark, shards, tmp_path):
    store = ModelStore(spark, tmp_path)
    store.save("global", INITIAL_MODEL)
    invalid_df = create_small_frame(
        spark, [{"sample_id": 0, "label": 1, "pixels": [1]}], SAMPLES
    )
    with shard_by_key(invalid_df, "sample_id", SETTINGS) as invalid_shards:
        with pytest.raises((PySparkException, Py4JJavaError)):
            update_stored_model(store, "global", invalid_shards)
    update_stored_model(store, "global", shards)
    assert_model_close(store.load("global"), EXPECTED[1])


@pytest.mark.parametrize(("epochs", "ends"), [(1, [0, 21, 60]), (2, [21, 60])])
def test_growing_dataset_is_evaluated_during_training_pass(
    spark, tmp_path, monkeypatch, request, epochs, ends
):
    def measure_and_record(samples, model, original_measure=training_run.measure):
        measurements.append(original_measure(samples, model))
        return measurements[-1]

    settings = replace(SETTINGS, rounds=len(ends), local_epochs=epochs)
    cumulative_shards = []
    measurements = []
    for start, end in zip([0, *ends], ends):
        new_shards = shard_by_key(
            create_small_frame(spark, ROWS[start:end], SAMPLES), "sample_id", settings
        )
        request.addfinalizer(new_shards.release)
        cumulative_shards.append(
            cumulative_shards[-1].followed_by(new_shards)
            if cumulative_shards
            else new_shards
        )
    monkeypatch.setattr(training_run, "measure", measure_and_record)
    run = TrainingRun(spark, tmp_path, INITIAL_MODEL, settings)
    run.fit(lambda round_no: cumulative_shards[round_no - 1])
    assert [totals.n_samples for totals in measurements] == [60]

    tensors = get_tensors(INITIAL_MODEL)
    for record, end in zip(run.history[1:], ends, strict=True):
        reference_shards = brute.split_into_shards(ROWS[:end], "sample_id", 4)
        tensors = brute.train(
            tensors, reference_shards, 1, lambda shard: [shard] * epochs
        )[1]
        accuracy, loss = brute.evaluate_model(tensors, ROWS[:end])
        assert (record["n_samples"], record["accuracy"]) == (end, accuracy)
        assert record["mean_loss"] == (pytest.approx(loss, rel=1e-12) if end else None)
    assert_model_close(run.store.load("final"), tensors)


def test_failure_on_new_samples_preserves_previous_round_metrics(
    spark, shards, tmp_path
):
    # The synthetic image deliberately has too few pixels.
    invalid_df = create_small_frame(
        spark, [{"sample_id": 0, "label": 1, "pixels": [1]}], SAMPLES
    )
    run = TrainingRun(spark, tmp_path, INITIAL_MODEL, SETTINGS)
    with shard_by_key(invalid_df, "sample_id", SETTINGS) as invalid_shards:
        with pytest.raises((PySparkException, Py4JJavaError)):
            run.fit(
                lambda round_no: (
                    shards if round_no == 1 else shards.followed_by(invalid_shards)
                )
            )
    assert [record["mean_loss"] for record in run.history] == [
        pytest.approx(brute.evaluate_model(EXPECTED[n], ROWS)[1], rel=1e-12)
        for n in (0, 1)
    ]
