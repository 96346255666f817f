"""Validate raw samples and preprocess them as network input.

A raw sample has ``height``, ``width``, ``pixels`` and an integer or string ``label``.
Other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    sqrt,
    when,
)
from pyspark.sql.types import IntegerType

from samplerounds.arrow_batches import Batches, to_binary_array
from samplerounds.constants import GREY_STD, PIXELS_PER_IMAGE
from samplerounds.functions import images
from samplerounds.functions.labels import is_valid_class, get_label_error, parse_label
from samplerounds.functions.numbers import integer_divide
from samplerounds.runtime import map_batches, struct_type

ALL_LABELS = -1


def _parsed_label(samples: DataFrame) -> Column:
    if samples.schema["label"].dataType == IntegerType():
        return col("label")
    return parse_label(col("label").cast("string"))


def filter_valid_images(samples: DataFrame) -> DataFrame:
    """Return the samples whose image is valid network input, regardless of label."""
    return samples.filter(images.is_valid_image()).drop("height", "width")


def valid_samples(samples: DataFrame) -> DataFrame:
    """Return the samples with a valid image and a digit label, parsed as an integer."""
    label = _parsed_label(samples)
    return filter_valid_images(samples.filter(is_valid_class(label))).withColumn(
        "label", label
    )


def with_rejection_reason(samples: DataFrame) -> DataFrame:
    """Add ``reason``: the first image error, otherwise the label error, or null if valid."""
    label_text = col("label").cast("string")
    reason = coalesce(images.get_image_error(), get_label_error(label_text))
    return samples.withColumn("reason", reason)


def split_valid_rejected(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``with_rejection_reason`` output into valid and rejected rows without revalidating."""
    is_valid = col("reason").isNull()
    valid_df = checked_df.filter(is_valid).withColumn(
        "label", _parsed_label(checked_df)
    )
    return valid_df.drop("height", "width", "reason"), checked_df.filter(~is_valid)


def rejected_samples(samples: DataFrame) -> DataFrame:
    """Return the invalid samples unchanged, with their rejection ``reason``."""
    return split_valid_rejected(with_rejection_reason(samples))[1]


def nullify_invalid(samples: DataFrame) -> DataFrame:
    """Set invalid ``pixels`` and ``label`` values to null, keeping every row."""
    label = _parsed_label(samples)
    pixels = when(images.is_valid_image(), col("pixels"))
    return samples.withColumns(
        {"pixels": pixels, "label": when(is_valid_class(label), label)}
    )


def with_features(samples: DataFrame) -> DataFrame:
    """Replace the ``pixels`` of valid images with standardized ``features``."""
    return samples.withColumn("features", images.preprocess_pixels()).drop("pixels")


def with_packed_pixels(samples: DataFrame) -> DataFrame:
    """Pack the ``pixels`` of valid images into binary, one byte per pixel, for repeated reads.

    Spark serializes arrays element by element on every pass, but copies binary values in bulk.
    Packed pixels also use half as much cache space.
    """

    def pack_pixels(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.drop_columns("pixels").append_column(
                "pixels", to_binary_array(batch["pixels"])
            )

    return map_batches(
        samples,
        pack_pixels,
        struct_type(samples.drop("pixels").schema, "pixels binary"),
    )


def as_tensors(samples: DataFrame) -> DataFrame:
    """Add ``shape`` and ``scaled``: a greyscale image of any size as a 1-channel tensor in 0..1."""
    shape = when(images.is_grey_image(), array(lit(1), "height", "width"))
    scaled = when(col("shape").isNotNull(), images.scale_pixels())
    return samples.withColumn("shape", shape).withColumn("scaled", scaled)


def count_validation_outcomes(checked_df: DataFrame, key: str) -> DataFrame:
    """Count ``with_rejection_reason`` rows per key: valid, invalid image, or invalid label only."""
    has_image_error = col("reason").isin(*images.IMAGE_ERRORS)
    return checked_df.groupBy(key).agg(
        F.count("*").alias("n_received"),
        count_if(col("reason").isNull()).alias("n_valid"),
        count_if(has_image_error).alias("n_bad_image"),
        count_if(~has_image_error).alias("n_bad_label"),
    )


def compute_pixel_statistics(valid_df: DataFrame) -> DataFrame:
    """Compute scaled and standardized pixel statistics, per label and for ``ALL_LABELS``.

    All statistics are derived from a 256-bin greyscale histogram per label, so tasks shuffle only
    the histogram. Its moments are exact decimals to avoid catastrophic cancellation in the variance.
    """
    histogram = valid_df.select("label", explode("pixels").alias("grey")).groupBy(
        "label", "grey"
    )
    count = col("count").cast("decimal(20,0)")
    grey = col("grey")
    moments_df = (
        histogram.count()
        .rollup("label")
        .agg(
            F.sum(count).alias("n"),
            F.sum(count * grey).alias("total"),
            F.sum(count * grey * grey).alias("squares"),
            F.min(grey).alias("darkest"),
            F.max(grey).alias("lightest"),
        )
    )
    n, total = col("n"), col("total")
    mean = images.scale(total.cast("double") / n)
    std = images.scale(sqrt(n * col("squares") - total * total) / n)
    return moments_df.filter(n > 0).select(
        coalesce("label", lit(ALL_LABELS)).alias("label"),
        integer_divide(n, PIXELS_PER_IMAGE).alias("n_samples"),
        mean.alias("scaled_mean"),
        std.alias("scaled_std"),
        images.standardize(mean).alias("prepared_mean"),
        (std / GREY_STD).alias("prepared_std"),
        images.standardize(images.scale(col("darkest"))).alias("prepared_min"),
        images.standardize(images.scale(col("lightest"))).alias("prepared_max"),
    )
