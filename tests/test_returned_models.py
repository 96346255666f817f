"""Tests for returned shard models under data skew. All models are synthetic."""

from pyspark.sql.functions import size

from samplerounds.operators.returned_models import RunCatalog, classify_shard_models
from samplerounds.runtime import create_small_frame
from samplerounds.sources.tables import (
    MODEL_TENSORS_SCHEMA,
    SHARD_MODELS_SCHEMA,
    TRAINING_RUNS_SCHEMA,
)

TENSOR = {"tensor": "w", "shape": [2], "vals": [1.0, 2.0]}


def test_counts_duplicates_without_shuffling_them_to_one_partition(spark, monkeypatch):
    run = {"run_id": 1, "start_model": "m", "n_shards": 3, "n_rounds": 1}
    catalog = RunCatalog(
        create_small_frame(spark, [run], TRAINING_RUNS_SCHEMA),
        create_small_frame(spark, [dict(TENSOR, model_name="m")], MODEL_TENSORS_SCHEMA),
    )
    shard_ids = [0] * 1000 + [1, 1, 2]
    rows = [
        dict(run_id=1, round_no=1, shard=n, n_samples=5, tensors=[TENSOR])
        for n in shard_ids
    ]
    models_df = create_small_frame(spark, rows, SHARD_MODELS_SCHEMA)
    shuffled_row_counts = []

    def spy_repartition(self, *columns, repartition=type(models_df).repartition):
        shuffled_row_counts.append(self.count())
        return repartition(self, *columns)

    monkeypatch.setattr(type(models_df), "repartition", spy_repartition)
    result_df = classify_shard_models(models_df, catalog).select(
        "shard", "copies", "status", size("tensors")
    )
    assert sorted(result_df.collect()) == [
        (n, shard_ids.count(n), "sound", 1) for n in range(3)
    ]
    assert shuffled_row_counts == [4]
