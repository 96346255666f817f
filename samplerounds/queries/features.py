"""Batch inference with saved models: feature maps, embeddings and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samplerounds.operators import inference
from samplerounds.operators.preparation import nullify_invalid
from samplerounds.queries.inputs import images, stored_model
from samplerounds.runtime import new_work_dir, spread
from samplerounds.sources.tables import read_table, write_table


def conv_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the feature maps of the slim model's first convolution for each holdout image.

    Returns one row per image and channel, with the 28 x 28 feature map before ReLU.
    """
    samples = images(spark, data_dir, "holdout_samples", "sample_id")
    return inference.extract_feature_maps(
        samples, stored_model(spark, data_dir, "slim_saved"), "conv1"
    )


def pooled_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the saved model's first-block output, after ReLU and pooling, for each holdout image.

    Returns one row per image and channel, with the 14 x 14 input to the second convolution.
    """
    samples = images(spark, data_dir, "holdout_samples", "sample_id")
    return inference.extract_feature_maps(
        samples, stored_model(spark, data_dir, "full_saved"), "block1"
    )


def flat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each holdout image's flattened convolutional features (the input to the dense layers).

    Another classifier can be trained on them without recomputing the convolutions.
    """
    return _write_feature_table(spark, data_dir, "holdout_samples", "flat")


def hidden_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each training image's embedding (the activations of the hidden dense layer).

    Images that the model considers similar have nearby embeddings. Labels are not validated.
    """
    return _write_feature_table(spark, data_dir, "train_samples", "hidden")


def _write_feature_table(
    spark: SparkSession, data_dir: str, table: str, layer: str
) -> DataFrame:
    samples = images(spark, data_dir, table, "sample_id", "label")
    model = stored_model(spark, data_dir, "full_saved")
    features = inference.with_layer_output(samples, model, layer, "features")
    return write_table(features, new_work_dir(spark, "features"))


def predict_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten logits for every received image, computed in single precision.

    Single precision matches the stored model and is about twice as fast. Labels are not required.
    """
    samples = images(spark, data_dir, "sample_arrivals", "arrival_id")
    model = stored_model(spark, data_dir, "full_saved").in_single_precision()
    predictions = inference.predict(samples, model).select(
        "arrival_id", "logits", "prediction"
    )
    return write_table(predictions, new_work_dir(spark, "scores"))


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a prediction for every row of the training set, or null if the image is invalid.

    Confidence is the softmax probability. A high-confidence mismatch suggests a labelling error.
    """
    samples = nullify_invalid(spread(read_table(spark, data_dir, "train_samples")))
    model = stored_model(spark, data_dir, "full_saved")
    scored_samples = inference.predict_labelled(
        samples.select("sample_id", "label", "pixels"), model
    )
    predictions = scored_samples.select(
        "sample_id", "prediction", "confidence", "is_correct"
    )
    return write_table(predictions, new_work_dir(spark, "predictions"))


def unit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dead and always-active channels and hidden units in the saved model.

    Returns one row per unit, with its activation frequency and magnitude over the training set.
    Dead units indicate that a narrower network would be sufficient.
    """
    samples = images(spark, data_dir, "train_samples")
    model = stored_model(spark, data_dir, "full_saved")
    return inference.unit_activity(samples, model, ["conv1", "conv2", "fc1"])
