"""Model evaluation on labelled samples. Failures are raised, never reported as zero accuracy."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    row_number,
    try_divide,
)
from pyspark.sql.types import StructType

from samplerounds import runtime
from samplerounds.arrow_batches import Batches, build_record_batch, runs
from samplerounds.constants import N_CLASSES
from samplerounds.functions.numbers import null_to_zero, integer_divide
from samplerounds.functions.scores import accuracy
from samplerounds.networks.model import Model, Network, Tally
from samplerounds.operators import parameters
from samplerounds.operators.inference import predict, predict_labelled
from samplerounds.operators.parameters import (
    BroadcastModels,
    ModelsWithSamples,
    ModelVariants,
)
from samplerounds.operators.shard_tasks import (
    METRIC_TOTALS_SCHEMA,
    METRIC_TOTALS_COLUMNS,
    get_inputs_and_labels,
)
from samplerounds.operators.sharding import ShardedSamples
from samplerounds.sources.model_store import model_from_rows
from samplerounds.sources.tables import iter_record_batches, write_table

ModelsWithMetadata = Iterable[tuple[dict, Model]]

_TENSORS_PER_READ = 8


def measure(samples: DataFrame, model: Model) -> Tally:
    """Compute one model's metric totals over all samples."""
    with runtime.ScratchScope(samples.sparkSession):
        totals = _score_partitions(
            samples, [({}, model)], runtime.struct_type(METRIC_TOTALS_SCHEMA)
        )
        return Tally.of(totals.agg(*_metric_sums()).first())


def score_models(
    samples: DataFrame, models: ModelsWithMetadata, key_schema: str
) -> DataFrame:
    """Return one row per model, with ``n_samples``, ``correct``, ``accuracy`` and ``mean_loss``.

    Each model is identified by its metadata, which holds values for the columns in ``key_schema``.
    Models are batched to fit the broadcast budget. Each batch takes one pass over the samples, and
    its broadcast is released before the next is created.
    """
    spark, metric_rows = samples.sparkSession, []
    schema = runtime.struct_type(key_schema, METRIC_TOTALS_SCHEMA)
    keys = runtime.struct_type(key_schema).names
    for model_batch in runtime.batch_by_broadcast_budget(
        models, lambda entry: entry[1].params.nbytes
    ):
        with runtime.ScratchScope(spark):
            totals = (
                _score_partitions(samples, model_batch, schema)
                .groupBy(*keys)
                .agg(*_metric_sums())
            )
            metric_rows += [row.asDict() for row in totals.collect()] or [
                metadata for metadata, _ in model_batch
            ]
    return _aggregate_metrics(
        runtime.create_small_frame(spark, metric_rows, schema), keys
    )


def score_stored_models(
    samples: DataFrame, tensors: DataFrame, key: str, network: Network | None = None
) -> DataFrame:
    """Compute the ``score_models`` metrics for any number of models, given as keyed tensor rows.

    Models are not collected or broadcast. They are written to shared storage, and tasks load them
    one at a time for each batch of samples. ``network`` defaults to the standard architecture.
    """
    folder = runtime.temporary_path(samples.sparkSession)
    partitioned = tensors.select(key, "tensor", "shape", "vals").repartition(key)
    tensors = write_table(partitioned.sortWithinPartitions(key), folder)
    schema = runtime.struct_type(tensors.select(key).schema, METRIC_TOTALS_SCHEMA)
    batch_schema = runtime.arrow_schema(schema)

    def score_partition(batches: Batches) -> Batches:
        for batch in batches:
            for (model_id,), tensor_batches in runs(
                iter_record_batches(folder, _TENSORS_PER_READ), [key]
            ):
                model = model_from_rows(pa.Table.from_batches(tensor_batches), network)
                totals = model.measure(*get_inputs_and_labels(model, batch))
                yield build_record_batch(
                    batch_schema, 1, {key: model_id, **asdict(totals)}
                )

    partial_totals = runtime.map_batches(samples, score_partition, schema)
    return _aggregate_metrics(
        partial_totals.unionByName(tensors.select(key), allowMissingColumns=True), [key]
    )


def score_groups(shards: ShardedSamples, models: ModelVariants) -> DataFrame:
    """Compute the ``score_models`` metrics for each group's model on that group's samples."""
    keys = shards.groups
    schema = runtime.struct_type(shards.rows.select(*keys).schema, METRIC_TOTALS_SCHEMA)
    batch_schema = runtime.arrow_schema(schema)

    def score_partition(pairs: ModelsWithSamples) -> Batches:
        for model, samples in pairs:
            for key, batches in runs(samples, keys):
                totals = sum(
                    (model.measure(*get_inputs_and_labels(model, b)) for b in batches),
                    Tally(),
                )
                yield build_record_batch(
                    batch_schema, 1, {**dict(zip(keys, key)), **asdict(totals)}
                )

    return _aggregate_metrics(
        parameters.map_with_models(shards, models, score_partition, schema), keys
    )


def metric_columns() -> list[Column]:
    """Derive ``n_samples``, ``correct``, ``accuracy`` and ``mean_loss`` from metric totals."""
    mean_loss = try_divide("loss_sum", "n_samples").alias("mean_loss")
    return [col("n_samples"), col("correct"), accuracy().alias("accuracy"), mean_loss]


def _aggregate_metrics(partial_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        partial_totals.groupBy(*keys)
        .agg(*_metric_sums())
        .select(*keys, *metric_columns())
    )


def _metric_sums() -> list[Column]:
    return [
        null_to_zero(F.sum(column)).alias(column) for column in METRIC_TOTALS_COLUMNS
    ]


def _score_partitions(
    samples: DataFrame, models: Sequence[tuple[dict, Model]], schema: StructType
) -> DataFrame:
    """Return one row of metric totals per partition and model."""
    model_metadata = [metadata for metadata, _ in models]
    broadcast_models = BroadcastModels(
        samples.sparkSession, [model for _, model in models]
    )
    input_columns = sorted({model.network.input_column for _, model in models})
    batch_schema = runtime.arrow_schema(schema)

    def score_partition(batches: Batches) -> Batches:
        model_totals = [Tally()] * len(model_metadata)
        for batch in batches:
            for index in range(len(model_totals)):
                model = broadcast_models[index]
                model_totals[index] += model.measure(
                    *get_inputs_and_labels(model, batch)
                )
        for metadata, totals in zip(model_metadata, model_totals):
            yield build_record_batch(batch_schema, 1, {**metadata, **asdict(totals)})

    return runtime.map_batches(
        samples.select("label", *input_columns), score_partition, schema
    )


def accuracy_by(predictions: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``predict_labelled`` output by key; unscored rows count in ``n_rows`` only."""
    totals = predictions.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count("is_correct").alias("n_samples"),
        count_if("is_correct").alias("correct"),
        avg("loss").alias("mean_loss"),
    )
    return totals.withColumn("accuracy", accuracy())


def build_confusion_matrix(
    predictions: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Count every (label, prediction) pair, with its share of the row and column totals."""
    counts = predictions.groupBy("label", "prediction").count()
    all_pairs = predictions.sparkSession.range(
        n_classes * n_classes, numPartitions=1
    ).select(
        integer_divide(col("id"), n_classes).cast("int").alias("label"),
        (col("id") % n_classes).cast("int").alias("prediction"),
    )
    n_samples = null_to_zero("count")
    shares = [
        try_divide(n_samples, F.sum("count").over(Window.partitionBy(key))).alias(
            f"{key}_share"
        )
        for key in ("label", "prediction")
    ]
    matrix = all_pairs.join(counts, ["label", "prediction"], "left")
    return matrix.select("label", "prediction", n_samples.alias("n_samples"), *shares)


def compare_models(
    samples: DataFrame, first_model: Model, second_model: Model
) -> DataFrame:
    """Count, per label, how often both, one or neither model is correct, and how often they agree."""
    input_column = second_model.network.input_column
    first_predictions = predict(
        samples.withColumn("_input", col(input_column)), first_model
    ).select(
        "label", col("prediction").alias("first"), col("_input").alias(input_column)
    )
    first_correct, second_correct = (
        col(name) == col("label") for name in ("first", "prediction")
    )
    return (
        predict(first_predictions, second_model)
        .groupBy("label")
        .agg(
            count("*").alias("n_samples"),
            count_if(first_correct & second_correct).alias("both_right"),
            count_if(first_correct & ~second_correct).alias("only_first_right"),
            count_if(~first_correct & second_correct).alias("only_second_right"),
            count_if(~first_correct & ~second_correct).alias("both_wrong"),
            count_if(col("first") == col("prediction")).alias("same_prediction"),
        )
    )


def top_losses_per_label(predictions: DataFrame, key: str, per_label: int) -> DataFrame:
    """Return the highest-loss samples for each label, with their 1-based rank in ``place``.

    Losses are rounded to six decimals so that identical images are ordered by key rather than by
    floating-point noise. Spark applies the top-N limit within each partition before the shuffle.
    """
    loss_window = Window.partitionBy("label").orderBy(F.round("loss", 6).desc(), key)
    ranked = predictions.withColumn("place", row_number().over(loss_window))
    return ranked.filter(col("place") <= per_label)


def estimate_accuracy(
    samples: DataFrame, model: Model, size: int, seed: int
) -> DataFrame:
    """Estimate accuracy from a uniform random sample of about ``size`` rows."""
    n_valid = samples.count()
    subset = samples if n_valid <= size else samples.sample(size / n_valid, seed=seed)
    return accuracy_by(predict_labelled(runtime.spread(subset), model)).select(
        lit(n_valid).cast("long").alias("n_valid"),
        col("n_samples").alias("n_scored"),
        "accuracy",
    )


def loss_percentiles(predictions: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Approximate loss percentiles per label with a mergeable sketch, to 0.01% rank error."""
    quantiles = percentile_approx(
        "loss", [percent / 100 for percent in percentiles], 10_000
    )
    return predictions.groupBy("label").agg(
        count("*").alias("n_samples"),
        *(
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(percentiles)
        ),
    )
