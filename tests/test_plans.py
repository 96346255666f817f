"""Physical plan tests that catch regressions which would otherwise only show up at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from samplerounds import runtime
from samplerounds.operators.inference import predict
from samplerounds.operators.sharding import shard_by_key
from samplerounds.plans.chunking import rechunk
from samplerounds.plans.group_training import train_groups
from samplerounds.queries import batches, evaluation, inputs, returned_models, samples
from samplerounds.settings import TrainingSettings
from samplerounds.sources.tables import read_table
from samplerounds.streaming.receiver import FileReceiver
from tests.support.frames import (
    SAMPLES,
    make_samples_with_ids,
    get_physical_plan,
    make_small_model,
)


@pytest.fixture
def plan_of(spark, test_data_dir, capsys, many_partitions):
    return lambda query: get_physical_plan(
        query(spark, f"{test_data_dir}/sf0.01"), capsys
    )


@pytest.fixture
def actions(spark, capsys, monkeypatch, many_partitions):
    """Capture the plan of each collect, checkpoint and write; fail if pixels are checkpointed."""
    plans, dataframe_cls = [], type(spark.range(0))

    def spy_on(target_cls, method_name, get_df):
        def spy_action(self, *args, action=getattr(target_cls, method_name)):
            assert method_name != "checkpoint" or "pixels" not in self.columns
            plans.append(get_physical_plan(get_df(self), capsys))
            return action(self, *args)

        monkeypatch.setattr(target_cls, method_name, spy_action)

    spy_on(dataframe_cls, "collect", lambda df: df)
    spy_on(dataframe_cls, "checkpoint", lambda df: df)
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans


def count_column_shuffles(column, plan):
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))


@pytest.mark.parametrize(
    ("query", "n_reads"),
    [
        (batches.send_dataset_batches, 1),
        (batches.write_chunk_table, 1),
        (batches.deal_shards, 2),
    ],
)
def test_ranking_shuffles_pixels_once(spark, test_data_dir, actions, query, n_reads):
    """Queries that rank only valid samples need an extra read of the pixels to validate them."""
    query(spark, f"{test_data_dir}/sf0.001")
    pixel_plans = [plan for plan in actions if "pixels" in plan]
    assert len(pixel_plans) == n_reads
    assert sum(count_column_shuffles("pixels", plan) for plan in pixel_plans) == 1
    assert "rangepartitioning" not in pixel_plans[-1]


def test_batch_stacking_reuses_ranking_partitions(plan_of):
    assert len(re.findall(r"\) Exchange\n", plan_of(batches.stack_batches))) == 1


def test_receiver_shuffles_each_pixel_once(spark, test_data_dir, actions, tmp_path):
    arrivals_df = read_table(spark, f"{test_data_dir}/sf0.001", "sample_arrivals")
    FileReceiver(spark, tmp_path / "job", tmp_path / "chunks", chunk_size=17).handle(
        arrivals_df, 0
    )
    full_chunks_plan, remainder_plan = (
        plan for plan in actions if count_column_shuffles("pixels", plan)
    )
    for plan in (full_chunks_plan, remainder_plan):
        assert count_column_shuffles("pixels", plan) == 1
        assert re.search(r"(?s)Condition : [^\n]*_range.*\) Exchange", plan)


def test_rechunking_does_not_shuffle_pixels(spark, test_data_dir, actions, tmp_path):
    rechunk(
        spark, inputs.restore_chunk_archive(spark, f"{test_data_dir}/sf0.001"), tmp_path
    )
    assert "pixels" in actions[-1] and not any(
        count_column_shuffles("pixels", plan) for plan in actions
    )


def test_sharding_reads_pixels_once(spark, test_data_dir, actions, capsys):
    with inputs.load_training_shards(spark, f"{test_data_dir}/sf0.001") as shards:
        plan = get_physical_plan(shards.rows, capsys)
    assert not any("pixels" in earlier_plan for earlier_plan in actions)
    assert (
        count_column_shuffles("pixels", plan) == 1 and "rangepartitioning" not in plan
    )


def test_returned_tensors_are_shuffled_once_before_averaging(
    spark, test_data_dir, actions
):
    returned_models.average_shard_models(spark, f"{test_data_dir}/sf0.001")
    assert count_column_shuffles("(tensors|first)", actions[-1]) == 1


def test_validation_filters_are_pushed_down_without_python_udfs(plan_of):
    plan = plan_of(samples.pixel_statistics)
    assert "EqualNullSafe(height,28)" in plan and "LessThanOrEqual(label,9)" in plan
    assert "sample_id" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "query",
    [batches.sender_batches, batches.connection_chunk_spans, batches.stack_batches],
)
def test_ranking_avoids_single_partition_exchange(plan_of, query):
    assert "SinglePartition" not in plan_of(query)


def test_worst_predictions_applies_partial_top_k_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(evaluation.worst_predictions)


def test_inference_on_large_scan_does_not_shuffle(spark, capsys):
    scan_df = spark.range(0, 64, numPartitions=64).selectExpr(
        "array_repeat(0S, 784) AS pixels"
    )
    assert "Exchange" not in get_physical_plan(
        predict(runtime.spread(scan_df), make_small_model()), capsys
    )


@pytest.mark.parametrize(
    ("n_splits", "n_tasks"), [(1, 4), (4, 4), (5, 4), (9, 8), (17, 17)]
)
def test_scan_is_repartitioned_only_if_cores_would_be_idle(spark, n_splits, n_tasks):
    scan_df = spark.range(0, 100, numPartitions=n_splits)
    assert runtime.spread(scan_df).rdd.getNumPartitions() == n_tasks


def test_initial_models_are_broadcast_only_within_budget(plan_of, monkeypatch):
    plan = plan_of(returned_models.average_weighted_by_samples)
    assert "BroadcastHashJoin" in plan and "partial_aggregate_metrics" in plan
    monkeypatch.setattr(runtime, "BROADCAST_BUDGET", 1000)
    assert "Broadcast" not in plan_of(returned_models.average_weighted_by_samples)


def test_group_models_over_broadcast_budget_are_shuffled_once_each_way(
    spark, actions, monkeypatch
):
    initial_model = make_small_model()
    settings = TrainingSettings(rounds=1, shards=4)
    monkeypatch.setattr(runtime, "BROADCAST_BUDGET", initial_model.params.nbytes)
    rows = [dict(row, site=row["sample_id"] % 5) for row in make_samples_with_ids(40)]
    df = runtime.create_small_frame(spark, rows, f"{SAMPLES}, site int")
    with runtime.ScratchScope(spark), shard_by_key(
        df, "sample_id", settings, ["site"]
    ) as shards:
        train_groups(shards, initial_model, settings)
    assert sum(count_column_shuffles("first_idx", plan) for plan in actions) == 2
