"""Edge-case tests for column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit, timestamp_micros, unix_seconds

from samplerounds.functions import images, labels, scores, times, vectors
from samplerounds.functions.numbers import get_shard_id, integer_divide
from samplerounds.runtime import create_small_frame
from tests.support.frames import get_physical_plan


def evaluate_columns(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_parses_and_validates_label_strings(spark):
    expected = {
        " +07\r\n": (7, None),
        "-0": (0, None),
        "0" * 100_000 + "3": (3, None),
        "0" * 100_000 + "x": (None, "bad_label"),
        "7.0": (None, "bad_label"),
        "": (None, "bad_label"),
        "-4": (-4, "unknown_class"),
        "4294967303": (None, "unknown_class"),
        None: (None, "no_label"),
    }
    df = create_small_frame(spark, [{"text": text} for text in expected], "text string")
    parsed_df = df.select(
        "text", labels.parse_label(df.text), labels.get_label_error(df.text)
    )
    assert {text: tuple(result) for text, *result in parsed_df.collect()} == expected


def test_scores_are_stable_for_large_tied_logits(spark):
    logits = lit([-1e300, 5000.0, 5000.0])
    columns = (scores.predicted_class(logits), scores.confidence(logits))
    losses = (scores.cross_entropy(logits, lit(label)) for label in (2, 0))
    assert evaluate_columns(spark, *columns, *losses) == pytest.approx(
        (1, 0.5, math.log(2), 1e300)
    )


def test_64_bit_key_arithmetic_is_exact(spark):
    actual = evaluate_columns(
        spark, integer_divide(lit(2**63 - 1), 1000), get_shard_id(lit(-(2**63)), 12)
    )
    assert actual == ((2**63 - 1) // 1000, -(2**63) % 12)


def test_pre_epoch_timestamp_rounds_down_to_period_start(spark):
    timestamp = timestamp_micros(lit(-1))
    hour_start = unix_seconds(times.period_start(timestamp, times.SECONDS_PER_HOUR))
    assert evaluate_columns(spark, hour_start, times.utc_date(timestamp)) == (
        -3600,
        date(1969, 12, 31),
    )


def test_mean_of_identical_vectors_is_exact(spark):
    vector = [0.1, -1 / 3, 0.0, 1e-30]
    vectors_df = spark.range(0, 21, numPartitions=4).select(lit(vector).alias("vals"))
    assert vectors_df.agg(vectors.vector_mean(vectors_df.vals)).first()[0] == vector


def test_greyscale_validation_avoids_per_pixel_lambda(spark, capsys):
    # Synthetic images, some deliberately invalid.
    valid = [[0, 255], [7, 7]]
    invalid = [[-1, 0], [0, 256], [0, None], [None, None], [None, -1], None]
    records = [
        {"height": 1, "width": 2, "pixels": pixels} for pixels in valid + invalid
    ]
    df = spark.createDataFrame(records, "height int, width int, pixels array<smallint>")
    result_df = df.select(images.is_grey_image().alias("is_grey"))
    assert [row.is_grey for row in result_df.collect()] == [True] * len(valid) + [
        False
    ] * len(invalid)
    assert "lambdafunction" not in get_physical_plan(result_df, capsys)
