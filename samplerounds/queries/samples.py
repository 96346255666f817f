"""Queries that validate and preprocess raw samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samplerounds.operators.preparation import (
    as_tensors,
    compute_pixel_statistics,
    rejected_samples,
)
from samplerounds.plans.loading import prepare_table
from samplerounds.queries.inputs import read_valid_samples
from samplerounds.queries.validity_sql import (
    IS_VALID_IMAGE,
    IS_VALID_LABEL_TEXT,
    PIXELS_IN_RANGE,
    LABEL_TEXT,
    STANDARDISED_PIXELS,
    VALID_ARRIVALS,
    VALID_TRAIN_SAMPLES,
)
from samplerounds.runtime import new_work_dir, spread
from samplerounds.sources.tables import read_table, write_table


def prepare_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid arrivals with standardised pixels and integer labels; quarantine the rest.

    Downstream jobs can assume every row is valid. An invalid image or label rejects only that row.
    Messages are not deduplicated.
    """
    arrivals = spread(read_table(spark, data_dir, "sample_arrivals"))
    prepared = prepare_table(arrivals, new_work_dir(spark, "prepared-arrivals"))
    return prepared.select("arrival_id", "sender_id", "label", "features")


PREPARED_ARRIVALS_SQL = f"""
    SELECT arrival_id, sender_id, label, {STANDARDISED_PIXELS} AS features FROM ({VALID_ARRIVALS})
"""


def reject_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw arrivals that fail validation and return them with their rejection reasons.

    Helps diagnose upstream problems at the senders. Only the first failure is reported for each
    row, and the image is validated before the label.
    """
    rejects = rejected_samples(read_table(spark, data_dir, "sample_arrivals"))
    stored_rejects = write_table(rejects, new_work_dir(spark, "rejects"))
    return stored_rejects.select("arrival_id", "sender_id", "label", "reason")


REJECTED_ARRIVALS_SQL = f"""
    SELECT arrival_id, sender_id, label,
        CASE WHEN pixels IS NULL THEN 'no_image'
             WHEN (height = 28 AND width = 28 AND len(pixels) = 784) IS NOT TRUE THEN 'bad_size'
             WHEN NOT {PIXELS_IN_RANGE} THEN 'bad_pixel'
             WHEN label IS NULL THEN 'no_label'
             WHEN NOT regexp_full_match({LABEL_TEXT}, '[+-]?[0-9]+') THEN 'bad_label'
             ELSE 'unknown_class' END AS reason
    FROM sample_arrivals WHERE NOT ({IS_VALID_IMAGE} AND {IS_VALID_LABEL_TEXT})
"""


def scale_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each greyscale training image, of any size, to a tensor scaled to [0, 1].

    Applies only the first preprocessing step, for images the digit network does not support. All
    rows are kept; shape and values are null if the pixels are invalid for the declared image.
    """
    tensors = as_tensors(read_table(spark, data_dir, "train_samples"))
    return tensors.select("sample_id", "shape", "scaled")


SCALED_PIXELS_SQL = f"""
    SELECT sample_id,
        CASE WHEN usable THEN [1, height, width] END AS shape,
        CASE WHEN usable THEN list_transform(pixels, lambda p: (p / 255)::FLOAT) END AS scaled
    FROM (
        SELECT *, height > 0 AND width > 0 AND len(pixels) = height::BIGINT * width
            AND {PIXELS_IN_RANGE} AS usable
        FROM train_samples
    )
"""


def pixel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pixel statistics for the training set, per digit and overall (label -1).

    If the standardisation constants fit, prepared pixels have mean ~0 and standard deviation ~1.
    """
    return compute_pixel_statistics(
        read_valid_samples(spark, data_dir, "train_samples")
    )


PIXEL_STATISTICS_SQL = f"""
    WITH scaled AS (SELECT label, unnest(pixels) / 255 AS x FROM ({VALID_TRAIN_SAMPLES})),
    prepared AS (SELECT *, (x - 0.1307) / 0.3081 AS y FROM scaled)
    SELECT coalesce(label, -1) AS label, count(*) // 784 AS n_samples,
        avg(x) AS scaled_mean, stddev_pop(x) AS scaled_std,
        avg(y) AS prepared_mean, stddev_pop(y) AS prepared_std,
        min(y) AS prepared_min, max(y) AS prepared_max
    FROM prepared GROUP BY ROLLUP (prepared.label) HAVING count(*) > 0
"""
