"""Tests for training rounds on skewed shards and code paths for large clusters or many models."""

from dataclasses import replace
from operator import itemgetter

import numpy as np
import pytest
from pyspark import Broadcast
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from samplerounds import runtime
from samplerounds.networks.architectures import build_batch_norm_digit_network
from samplerounds.networks.model import Model, Tally
from samplerounds.operators import evaluation, parameters, training
from samplerounds.operators.shard_tasks import PartialResult, settle_inner_shards
from samplerounds.operators.sharding import (
    partition_and_cache,
    shard_by_key,
    shard_for_one_pass,
)
from samplerounds.plans.experiments import score_local_models
from samplerounds.plans.group_training import train_groups
from samplerounds.runtime import create_small_frame
from samplerounds.settings import TrainingSettings
from samplerounds.sources.model_store import load_models
from tests.support import brute_force as brute
from tests.support.compare import assert_rows
from tests.support.failures import simulate_executor_loss
from tests.support.frames import (
    SAMPLES,
    assert_model_close,
    make_samples_with_ids,
    get_physical_plan,
    make_small_model,
    get_tensors,
)

INITIAL_MODEL = make_small_model()
METRICS_SCHEMA = "n_samples long, correct long, accuracy double, mean_loss double"


@pytest.fixture
def skewed(spark):
    """Yield skewed data: half the rows duplicate a shard 7 sample; the rest fill 50 of 60 shards."""
    rows = [
        dict(row, shard=row["sample_id"] % 50) for row in make_samples_with_ids(200)
    ]
    rows += [rows[7]] * 200
    df = create_small_frame(spark, rows, f"{SAMPLES}, shard int").repartition(16)
    with partition_and_cache(df, n_shards=60) as shards:
        yield rows, shards


def test_hot_shard_of_duplicates_is_spread_across_partitions(skewed):
    _, shards = skewed
    sizes = shards.rows.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in sizes) <= 50


def test_duplicates_in_single_input_split_are_spread_across_partitions(spark):
    duplicates_df = create_small_frame(
        spark, make_samples_with_ids(1) * 200, SAMPLES
    ).coalesce(1)
    with shard_by_key(duplicates_df, "sample_id", TrainingSettings()) as shards:
        sizes = shards.rows.groupBy(spark_partition_id()).count().collect()
    assert [size for _, size in sizes] == [50] * 4


def test_partition_assignment_is_stable_after_executor_loss(spark, skewed):
    def get_partition_assignments():
        return sorted(
            skewed[1].rows.select(spark_partition_id(), "sample_id").collect()
        )

    before = get_partition_assignments()
    assert simulate_executor_loss(spark) > 0
    assert get_partition_assignments() == before


@pytest.mark.parametrize("fan_in", [3, training.FAN_IN])
def test_round_result_is_independent_of_partitioning(
    skewed, monkeypatch, many_partitions, fan_in
):
    monkeypatch.setattr(training, "FAN_IN", fan_in)
    rows, shards = skewed
    result = training.train_round(shards, INITIAL_MODEL, TrainingSettings())
    expected = brute.train(
        get_tensors(INITIAL_MODEL), brute.split_into_shards(rows, "shard", 60), 1
    )[1]
    assert_model_close(result.model, expected)
    assert (result.n_steps, result.before.n_samples) == (50, 400)


def test_single_pass_over_large_scan_avoids_shuffle(spark, capsys):
    rows = make_samples_with_ids(90)
    scan_df = runtime.checkpoint_frame(
        create_small_frame(spark, rows, SAMPLES).repartition(16)
    )
    with shard_for_one_pass(scan_df, "sample_id", 12) as shards:
        assert "Exchange" not in get_physical_plan(shards.rows, capsys)
        model = training.train_round(shards, INITIAL_MODEL, TrainingSettings()).model
    expected = brute.train(
        get_tensors(INITIAL_MODEL), brute.split_into_shards(rows, "sample_id", 12), 1
    )[1]
    assert_model_close(model, expected)


def test_task_emits_three_vectors_regardless_of_shard_count():
    partials = (
        PartialResult((shard,), Tally(n_samples=2), np.ones(4)) for shard in range(1000)
    )
    emitted = list(settle_inner_shards(partials, learning_rate=0.5))
    assert [(partial.key, partial.tally.n_samples) for partial in emitted] == [
        ((0,), 2),
        ((None,), 1996),
        ((999,), 2),
    ]
    np.testing.assert_allclose(emitted[1].vector, -0.5 * 998)


@pytest.mark.parametrize(
    ("settings", "batches_of"),
    [
        (TrainingSettings(2, shards=3), lambda shard: [shard]),
        (TrainingSettings(2, local_epochs=2, shards=3), lambda shard: [shard] * 2),
        (
            TrainingSettings(2, 2, shards=3, batch_size=8),
            lambda shard: brute.pieces(shard, 8) * 2,
        ),
    ],
    ids=["one step", "local epochs", "small batches"],
)
def test_trains_group_models_exceeding_broadcast_budget(
    spark, monkeypatch, settings, batches_of
):
    monkeypatch.setattr(runtime, "BROADCAST_BUDGET", 0)
    monkeypatch.setattr(parameters, "_PARTITIONS_PER_LANE", 2)
    rows = [
        dict(row, team=f"t{min(row['sample_id'] // 2, 3)}")
        for row in make_samples_with_ids(80)
    ]
    df = create_small_frame(spark, rows, f"{SAMPLES}, team string")
    with shard_by_key(df, "sample_id", settings, groups=["team"]) as shards:
        models, metrics_df = train_groups(shards, INITIAL_MODEL, settings)
    final_models = dict(
        load_models(models.tensors().withColumnRenamed("team", "model_name"))
    )

    expected = []
    for team, team_rows in brute.group_by(rows, itemgetter("team")).items():
        history = brute.train(
            get_tensors(INITIAL_MODEL),
            brute.split_into_shards(team_rows, "sample_id", 3),
            2,
            batches_of,
        )
        assert_model_close(final_models[team], history[2])
        expected += [
            (
                team,
                *brute.summarise_scores(brute.score_samples(history[n], team_rows)),
                n,
            )
            for n in (1, 2)
        ]
    assert_rows(metrics_df, expected, f"team string, {METRICS_SCHEMA}, round_no int")


def test_pairing_samples_with_models_does_not_shuffle_samples(
    spark, skewed, monkeypatch, capsys
):
    monkeypatch.setattr(runtime, "BROADCAST_BUDGET", 0)
    shards = replace(skewed[1], rows=runtime.checkpoint_frame(skewed[1].rows))
    local_states = training.train_local_states(
        shards, INITIAL_MODEL, TrainingSettings()
    )
    models = training.build_shard_variants(shards, INITIAL_MODEL, local_states)
    paired_df = parameters.map_with_models(
        shards, models, iter, runtime.struct_type("x int")
    )
    assert "Exchange" not in get_physical_plan(paired_df, capsys)


def test_local_models_are_scored_without_collecting_to_driver(spark, monkeypatch):
    monkeypatch.setattr(
        parameters.ModelVariants, "collect", lambda _: pytest.fail("fetched")
    )
    rows = [row for row in make_samples_with_ids(30) if row["sample_id"] % 5 != 3]
    samples_df = create_small_frame(spark, rows, SAMPLES)
    settings = TrainingSettings(shards=5)
    with shard_by_key(samples_df, "sample_id", settings) as shards:
        scores_df = score_local_models(shards, INITIAL_MODEL, settings, samples_df)
    rows_by_shard = dict(enumerate(brute.split_into_shards(rows, "sample_id", 5)))
    models = {
        shard: brute.run_adam(get_tensors(INITIAL_MODEL), [shard_rows])[0]
        for shard, shard_rows in rows_by_shard.items()
    }
    rows_by_shard[-1], models[-1] = rows, brute.average_models(list(models.values()))
    expected = [
        (
            n,
            len(rows_by_shard[n]),
            *brute.summarise_scores(brute.score_samples(models[n], rows)),
        )
        for n in models
    ]
    assert_rows(scores_df, expected, f"shard int, n_trained long, {METRICS_SCHEMA}")


def test_models_exceeding_budget_are_scored_one_broadcast_at_a_time(spark, monkeypatch):
    def track_single_broadcast(value, original_broadcast=spark.sparkContext.broadcast):
        assert not active_broadcasts
        active_broadcasts.append(original_broadcast(value))
        return active_broadcasts[0]

    active_broadcasts = []
    rows = make_samples_with_ids(30)
    monkeypatch.setattr(spark.sparkContext, "broadcast", track_single_broadcast)
    monkeypatch.setattr(
        Broadcast, "destroy", lambda broadcast: active_broadcasts.remove(broadcast)
    )
    monkeypatch.setattr(runtime, "BROADCAST_BUDGET", 2 * INITIAL_MODEL.params.nbytes)
    models = [({"seed": seed}, make_small_model(seed)) for seed in range(5)]
    scores_df = evaluation.score_models(
        create_small_frame(spark, rows, SAMPLES), models, "seed int"
    )
    expected = [
        (
            key["seed"],
            *brute.summarise_scores(brute.score_samples(get_tensors(model), rows)),
        )
        for key, model in models
    ]
    assert_rows(scores_df, expected, f"seed int, {METRICS_SCHEMA}")

    with shard_by_key(
        create_small_frame(spark, rows, SAMPLES), "sample_id", TrainingSettings()
    ) as shards:
        trained_model = training.train_round(
            shards, INITIAL_MODEL, TrainingSettings()
        ).model
        evaluation.measure(shards.rows, trained_model)
    assert not active_broadcasts


def test_single_task_shard_is_rebalanced_for_evaluation(spark):
    rows = [
        dict(row, sample_id=12 * row["sample_id"]) for row in make_samples_with_ids(80)
    ]
    samples_df = create_small_frame(spark, rows, SAMPLES)
    with shard_by_key(
        samples_df, "sample_id", TrainingSettings(batch_size=8)
    ) as shards:
        sizes = shards.balanced_rows().groupBy(spark_partition_id()).count().collect()
    assert [size for _, size in sizes] == [20] * 4


def test_batch_normalisation_requires_mini_batches(skewed):
    model = Model.random(build_batch_norm_digit_network(), 0)
    with pytest.raises(ValueError, match="batch_size"):
        training.train_round(skewed[1], model, TrainingSettings())


def test_mini_batches_require_ordered_shards(skewed):
    with pytest.raises(ValueError, match="order"):
        training.train_round(skewed[1], INITIAL_MODEL, TrainingSettings(batch_size=8))


def test_null_shard_key_raises(spark):
    samples_df = create_small_frame(
        spark, [dict(make_samples_with_ids(1)[0], sample_id=None)], SAMPLES
    )
    with pytest.raises(PySparkException, match="no shard"):
        with shard_by_key(samples_df, "sample_id", TrainingSettings()) as shards:
            shards.sizes()


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="shards"):
        TrainingSettings(shards=0)


def test_evaluation_raises_on_invalid_sample(spark):
    invalid_df = create_small_frame(spark, [{"label": 1, "pixels": [1, 2, 3]}], SAMPLES)
    with pytest.raises(PySparkException):
        evaluation.measure(invalid_df, INITIAL_MODEL)


def test_accuracy_estimate_uses_approximately_requested_sample_size(spark):
    rows = make_samples_with_ids(2000)
    estimate_df = evaluation.estimate_accuracy(
        create_small_frame(spark, rows, SAMPLES), INITIAL_MODEL, 500, seed=1
    )
    accuracy, _ = brute.evaluate_model(get_tensors(INITIAL_MODEL), rows)
    assert estimate_df.first() == (
        2000,
        pytest.approx(500, abs=80),
        pytest.approx(accuracy, abs=0.06),
    )


def test_partition_size_is_bounded_for_large_input_split(spark):
    with shard_by_key(
        spark.range(450_000, numPartitions=1), "id", TrainingSettings()
    ) as shards:
        sizes = [
            size
            for _, size in shards.rows.groupBy(spark_partition_id()).count().collect()
        ]
    assert len(sizes) == shards.n_partitions == 12
    assert sum(sizes) == 450_000 and max(sizes) <= 50_000
