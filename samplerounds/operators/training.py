"""One training round: run local Adam steps on every shard, then average the shard models.

A full-batch gradient is a sum over samples, so it is computed as a partial and a final aggregation:
each task sums its samples, Spark sums the task results per shard and slice, and Adam is applied as
a column expression. The average is taken over each shard's *delta* from the global model. An empty
shard has no rows, so it correctly contributes a delta of zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
    zip_with,
)

from samplerounds.functions.numbers import integer_divide
from samplerounds.functions.vectors import added, vector_sum
from samplerounds.networks import adam
from samplerounds.networks.model import Model, Network, Tally
from samplerounds.operators import shard_tasks
from samplerounds.operators.parameters import (
    SLICE_KEYS,
    SLICES_SCHEMA,
    ModelsWithSamples,
    ModelVariants,
    slices_to_vector,
    map_with_models,
    model_to_slices,
)
from samplerounds.operators.shard_tasks import (
    METRIC_TOTALS_SCHEMA,
    METRIC_TOTALS_COLUMNS,
    PartialResult,
)
from samplerounds.operators.sharding import IS_EARLIER, ShardedSamples
from samplerounds.runtime import (
    ScratchScope,
    arrow_schema,
    checkpoint_frame,
    struct_type,
)
from samplerounds.settings import TrainingSettings

# Above this number of tasks, vectors are summed with a two-stage aggregation.
FAN_IN = 512
# Maps each metric column to the corresponding total over the earlier samples only.
_EARLIER_METRIC_COLUMNS = {
    column: f"earlier_{column}" for column in METRIC_TOTALS_COLUMNS
}

Models = Model | ModelVariants


class RoundResult(NamedTuple):
    """The updated global model, the total step count, and the previous model's metrics.

    A full-batch round evaluates the previous model in its gradient pass; a mini-batch round does
    not. If samples were added, metrics on the earlier samples alone are also included.
    """

    model: Model
    n_steps: int
    before: Tally | None
    before_on_earlier: Tally | None = None


def train_round(
    shards: ShardedSamples, model: Model, settings: TrainingSettings
) -> RoundResult:
    """Train the global model for one round. Only the mean delta (one model's size) is collected."""
    with ScratchScope(shards.rows.sparkSession):
        slices = compute_round_deltas(shards, model, settings).toArrow()

    def extract_totals(columns: Iterable[str]) -> Tally:
        return (
            Tally(*(slices[name][0].as_py() for name in columns))
            if len(slices)
            else Tally()
        )

    totals = extract_totals(METRIC_TOTALS_COLUMNS)
    earlier_totals = (
        extract_totals(_EARLIER_METRIC_COLUMNS.values()) if shards.earlier else None
    )
    updated_model = model.shifted(slices_to_vector(model.network, slices.to_batches()))
    return RoundResult(
        updated_model,
        totals.n_steps,
        None if settings.batch_size else totals,
        earlier_totals,
    )


def compute_round_deltas(
    shards: ShardedSamples, models: Models, settings: TrainingSettings
) -> DataFrame:
    """Compute each group's model delta for one round, as slices with the group's metric totals."""
    if settings.batch_size:
        deltas = _minibatch_deltas(shards, models, settings)
    elif settings.local_epochs == 1:
        deltas = _single_step_deltas(shards, models, settings.learning_rate)
    else:
        deltas = train_local_states(shards, models, settings)
    return average_deltas(shards, deltas)


def average_deltas(shards: ShardedSamples, deltas: DataFrame) -> DataFrame:
    """Average the shard deltas in each group, counting missing shards as zero."""
    totals = _sum_slices(deltas, shards.groups, shards.n_partitions)
    return totals.withColumn(
        "vals", transform("vals", lambda total: total / shards.n_shards)
    )


def compute_shard_gradients(shards: ShardedSamples, models: Models) -> DataFrame:
    """Compute the mean-loss gradient of each non-empty shard, as slices with its metric totals."""
    sums = _sum_gradients(shards, models)
    return sums.withColumn(
        "vals", transform("vals", lambda total: total / col("n_samples"))
    )


def train_local_states(
    shards: ShardedSamples, models: Models, settings: TrainingSettings
) -> DataFrame:
    """Run full-batch local epochs; return each shard's delta ``vals`` and Adam's ``m`` and ``v``.

    Each step is one pass over all samples, so a shard can span multiple tasks. The state DataFrame
    is checkpointed between steps. The metric totals describe the model before the first step.
    """
    zeros = array_repeat(lit(0.0), size("gradient"))
    join_keys = [*shards.keys, *SLICE_KEYS]
    state = None
    for step_no in range(1, settings.local_epochs + 1):
        if state is None:
            gradients = compute_shard_gradients(shards, models).withColumnRenamed(
                "vals", "gradient"
            )
            state = gradients.withColumns({"vals": zeros, "m": zeros, "v": zeros})
        else:
            state = checkpoint_frame(state)
            gradients = compute_shard_gradients(
                shards, build_shard_variants(shards, models, state)
            )
            latest_gradients = gradients.select(
                *join_keys, col("vals").alias("gradient")
            )
            state = latest_gradients.join(state, join_keys)
        state = _adam_step(state, step_no, settings.learning_rate)
    return state.withColumn("n_steps", lit(settings.local_epochs).cast("long"))


def train_local_models(
    shards: ShardedSamples, start: Model, settings: TrainingSettings
) -> DataFrame:
    """Like ``train_local_states``, but return parameters, not deltas, and include empty shards."""
    spark = shards.rows.sparkSession
    initial_slices = model_to_slices(spark, start).withColumnRenamed("vals", "start")
    shard_ids = explode(sequence(lit(0), lit(shards.n_shards - 1)))
    join_keys = ["shard", *SLICE_KEYS]
    states = train_local_states(shards, start, settings)
    zeros = array_repeat(lit(0.0), size("start"))
    delta, m, v = (coalesce(column, zeros) for column in ("vals", "m", "v"))
    return (
        initial_slices.withColumn("shard", shard_ids)
        .join(states, join_keys, "left")
        .select(
            *join_keys, added("start", delta).alias("vals"), m.alias("m"), v.alias("v")
        )
    )


def build_shard_variants(
    shards: ShardedSamples, models: Models, deltas: DataFrame
) -> ModelVariants:
    """Build per-shard models from deltas relative to the round's initial models."""
    if isinstance(models, Model):
        return ModelVariants(models, shards.keys, deltas, shards.n_shards)
    n_variants = models.count * shards.n_shards
    return ModelVariants(
        models.base, shards.keys, rebase_deltas(models, deltas), n_variants
    )


def rebase_deltas(models: Models, deltas: DataFrame) -> DataFrame:
    """Convert deltas relative to the given models into deltas relative to their base model."""
    if isinstance(models, Model):
        return deltas
    previous_deltas = models.shifts.select(
        *models.keys, *SLICE_KEYS, col("vals").alias("earlier")
    )
    joined = deltas.join(previous_deltas, [*models.keys, *SLICE_KEYS])
    return joined.withColumn("vals", added("vals", "earlier")).drop("earlier")


def _adam_step(state: DataFrame, step_no: int, learning_rate: float) -> DataFrame:
    moments = {
        "m": zip_with("m", "gradient", adam.first_moment),
        "v": zip_with("v", "gradient", adam.second_moment),
    }
    step = zip_with("m", "v", lambda m, v: adam.step(m, v, step_no, learning_rate))
    return (
        state.withColumns(moments)
        .withColumn("vals", added("vals", step))
        .drop("gradient")
    )


def _single_step_deltas(
    shards: ShardedSamples, models: Models, learning_rate: float
) -> DataFrame:
    """Compute deltas for the first Adam step. Rows with a null shard are sums over several shards."""
    finalize = partial(shard_tasks.settle_inner_shards, learning_rate=learning_rate)
    sums = _sum_gradients(shards, models, finalize if shards.contiguous else iter)
    n_samples = col("n_samples")
    step = transform(
        "vals", lambda g: adam.compute_first_step(g, F.abs(g), n_samples, learning_rate)
    )
    needs_step = col("shard").isNotNull()
    return sums.withColumns(
        {
            "vals": when(needs_step, step).otherwise(col("vals")),
            "n_steps": when(needs_step, 1).otherwise(col("n_steps")),
        }
    )


def _minibatch_deltas(
    shards: ShardedSamples, models: Models, settings: TrainingSettings
) -> DataFrame:
    train_partition = partial(
        shard_tasks.walked_shifts,
        keys=shards.keys,
        batch_size=settings.batch_size,
        learning_rate=settings.learning_rate,
    )
    return _compute_partial_slices(
        shards.repeated(settings.local_epochs), shards.keys, models, train_partition
    )


def _sum_gradients(
    shards: ShardedSamples, models: Models, finalize: Callable = iter
) -> DataFrame:
    if _get_network(models).uses_batch_statistics:
        raise ValueError("a network with batch statistics needs a batch_size")
    keys = (IS_EARLIER, *shards.keys) if shards.earlier else shards.keys
    partials = _compute_partial_slices(
        shards,
        keys,
        models,
        lambda pairs: finalize(shard_tasks.sum_gradients(pairs, keys)),
    )
    if shards.earlier:
        for column, earlier_column in _EARLIER_METRIC_COLUMNS.items():
            earlier_value = when(col(IS_EARLIER), col(column)).otherwise(0)
            partials = partials.withColumn(earlier_column, earlier_value)
    if (
        shards.groups
        and shards.contiguous
        and finalize is not iter
        and shards.n_partitions <= FAN_IN
    ):
        # Tasks emit few pre-aggregated vectors per group, so the group mean can reuse this shuffle.
        partials = partials.repartition(*shards.groups, *SLICE_KEYS)
    return _sum_slices(partials, shards.keys, shards.n_partitions)


def _compute_partial_slices(
    shards: ShardedSamples,
    keys: Sequence[str],
    models: Models,
    partition_fn: Callable[[ModelsWithSamples], Iterable[PartialResult]],
) -> DataFrame:
    network = _get_network(models)
    schema = struct_type(
        shards.rows.select(*keys).schema, METRIC_TOTALS_SCHEMA, SLICES_SCHEMA
    )
    batch_schema = arrow_schema(schema)
    return map_with_models(
        shards,
        models,
        lambda pairs: shard_tasks.as_slice_rows(
            partition_fn(pairs), network, keys, batch_schema
        ),
        schema,
    )


def _sum_slices(slices: DataFrame, keys: Sequence[str], n_tasks: int) -> DataFrame:
    """Sum vectors and metric totals per key and slice."""
    earlier_columns = [
        column
        for column in _EARLIER_METRIC_COLUMNS.values()
        if column in slices.columns
    ]
    aggregations = [
        F.sum(column).alias(column)
        for column in (*METRIC_TOTALS_COLUMNS, *earlier_columns)
    ]
    aggregations.append(vector_sum(col("vals")).alias("vals"))
    if n_tasks > FAN_IN:
        salted = slices.withColumn(
            "_salt", integer_divide(spark_partition_id(), FAN_IN)
        )
        slices = salted.groupBy(*keys, *SLICE_KEYS, "_salt").agg(*aggregations)
    return slices.groupBy(*keys, *SLICE_KEYS).agg(*aggregations)


def _get_network(models: Models) -> Network:
    return models.network if isinstance(models, Model) else models.base.network
