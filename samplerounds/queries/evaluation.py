"""Model evaluation and error analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from samplerounds.functions.numbers import null_to_zero, get_shard_id
from samplerounds.operators import evaluation
from samplerounds.operators.inference import predict_labelled
from samplerounds.operators.preparation import nullify_invalid
from samplerounds.queries.inputs import (
    SEED,
    read_labelled_images,
    stored_model,
    read_valid_samples,
)
from samplerounds.runtime import spread
from samplerounds.settings import DEFAULT_SHARDS
from samplerounds.sources.tables import read_table


def _predict_with_saved_model(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    samples = read_labelled_images(spark, data_dir, table, *columns)
    return predict_labelled(samples, stored_model(spark, data_dir, "full_saved"))


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and loss of every stored model on the holdout set.

    Models of all widths are scored in one pass over the same samples, so results are comparable.
    """
    models = read_table(spark, data_dir, "model_tensors")
    holdout = read_labelled_images(spark, data_dir, "holdout_samples")
    return evaluation.score_stored_models(holdout, models, "model_name")


def shard_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's mean loss on each of the 12 training shards, including empty ones.

    A shard with an outlier loss skews the average.
    """
    predictions = _predict_with_saved_model(
        spark, data_dir, "train_samples", "sample_id"
    )
    losses = evaluation.accuracy_by(
        predictions, get_shard_id("sample_id", DEFAULT_SHARDS).alias("shard")
    )
    shards = spark.range(DEFAULT_SHARDS).select(col("id").cast("int").alias("shard"))
    n_samples = null_to_zero("n_samples").alias("n_samples")
    return shards.join(losses, "shard", "left").select("shard", n_samples, "mean_loss")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the saved model's confusion matrix, with recall and precision on the diagonal.

    Includes all 100 (label, prediction) pairs, even those that never occur.
    """
    return evaluation.build_confusion_matrix(
        _predict_with_saved_model(spark, data_dir, "train_samples")
    )


def accuracy_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's accuracy per sender.

    Shows which senders the model needs more data from. Includes senders with no valid samples.
    """
    arrivals = nullify_invalid(spread(read_table(spark, data_dir, "sample_arrivals")))
    model = stored_model(spark, data_dir, "full_saved")
    predictions = predict_labelled(
        arrivals.select("sender_id", "label", "pixels"), model
    )
    sender_metrics = evaluation.accuracy_by(predictions, "sender_id")
    n_received = col("n_rows").alias("n_received")
    return sender_metrics.select(
        "sender_id", n_received, "n_samples", "correct", "accuracy", "mean_loss"
    )


def compare_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the correctness and agreement of the full and slim saved models per digit.

    Two equally accurate models may fail on different samples, which matters when replacing one
    with the other.
    """
    full_model, slim_model = (
        stored_model(spark, data_dir, name) for name in ("full_saved", "slim_saved")
    )
    holdout = read_labelled_images(spark, data_dir, "holdout_samples")
    column_renames = {
        "only_first_right": "only_full_right",
        "only_second_right": "only_slim_right",
    }
    return evaluation.compare_models(
        holdout, full_model, slim_model
    ).withColumnsRenamed(column_renames)


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's ten highest-loss holdout samples for each digit.

    Review these first: they are either mislabelled or represent cases that the model has not
    learned.
    """
    predictions = _predict_with_saved_model(
        spark, data_dir, "holdout_samples", "sample_id"
    )
    top_losses = evaluation.top_losses_per_label(predictions, "sample_id", per_label=10)
    return top_losses.select("label", "place", "sample_id", "prediction", "loss")


def sampled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved model's accuracy on all arrivals from a sample of about 5000 rows.

    Sampling keeps inference cost constant as the table grows. Returns one row, with the exact count.
    """
    samples = read_valid_samples(spark, data_dir, "sample_arrivals").select(
        "label", "pixels"
    )
    model = stored_model(spark, data_dir, "full_saved").in_single_precision()
    return evaluation.estimate_accuracy(samples, model, size=5000, seed=SEED)


def loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's approximate p50, p90 and p99 loss on received samples, per digit.

    The mean alone cannot distinguish small errors on all samples from large errors on a few.
    """
    samples = read_labelled_images(spark, data_dir, "sample_arrivals")
    model = stored_model(spark, data_dir, "full_saved").in_single_precision()
    return evaluation.loss_percentiles(predict_labelled(samples, model), [50, 90, 99])
