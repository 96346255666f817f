"""Train a separate model per group of samples, processing all groups in the same passes."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from samplerounds.networks.model import Model
from samplerounds.operators.evaluation import score_groups, metric_columns
from samplerounds.operators.parameters import ModelVariants
from samplerounds.operators.sharding import ShardedSamples
from samplerounds.operators.training import compute_round_deltas, rebase_deltas
from samplerounds.runtime import checkpoint_frame
from samplerounds.settings import TrainingSettings


class GroupResults(NamedTuple):
    """The final models and the end-of-round metrics for each group and ``round_no``."""

    models: ModelVariants
    metrics: DataFrame


def train_groups(
    shards: ShardedSamples, start: Model, settings: TrainingSettings
) -> GroupResults:
    """Train one copy of the initial model for each group of samples.

    Scales to any number and size of groups: the models are held in a checkpointed DataFrame, and a
    large group is split across tasks in the same way as a large shard.
    """
    group_keys = shards.groups
    n_groups = shards.rows.select(*group_keys).distinct().count()
    first_tensor = next(iter(start.network.shapes))
    is_first_slice = (col("tensor") == first_tensor) & (col("first_idx") == 0)
    models, round_metrics = start, []
    for round_no in range(1, settings.rounds + 1):
        deltas = rebase_deltas(models, compute_round_deltas(shards, models, settings))
        models = ModelVariants(start, group_keys, checkpoint_frame(deltas), n_groups)
        if round_no > 1 and not settings.batch_size:
            # The gradient pass has already evaluated the previous round's models.
            round_metrics.append(
                models.shifts.filter(is_first_slice).select(
                    *group_keys, *metric_columns()
                )
            )
        if round_no == settings.rounds or settings.batch_size:
            round_metrics.append(checkpoint_frame(score_groups(shards, models)))
    numbered_metrics = (
        df.withColumn("round_no", lit(n)) for n, df in enumerate(round_metrics, start=1)
    )
    return GroupResults(models, reduce(DataFrame.unionByName, numbered_metrics))
