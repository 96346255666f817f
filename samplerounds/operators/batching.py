"""Group samples into numbered batches or chunks and summarise them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
)

from samplerounds.constants import IMAGE_SIZE
from samplerounds.functions.images import preprocess_pixels
from samplerounds.operators.ranking import (
    aggregate_batches,
    assign_batches,
    rank_in_batches,
    rank_rows,
)


def assign_chunks(df: DataFrame, order_by: Sequence[str], chunk_size: int) -> DataFrame:
    """Add ``chunk_no``, ``pos`` and ``is_final``, which flags a trailing partial chunk.

    The rows of each chunk are contiguous and sorted.
    """
    chunks = assign_batches(
        rank_in_batches(df, order_by, chunk_size).rows, chunk_size, "chunk_no"
    )
    return chunks.select(
        *df.columns, "chunk_no", "pos", col("is_short").alias("is_final")
    )


def batch_bounds(column: str, alias: str | None = None) -> list[Column]:
    """Return aggregate expressions for a batch's row count and a column's first and last values."""
    return [
        count("*").alias("n_samples"),
        min_by(column, "pos").alias(f"first_{alias or column}"),
        max_by(column, "pos").alias(f"last_{alias or column}"),
    ]


def chunk_spans(
    df: DataFrame, key: str, order_by: Sequence[str], chunk_size: int
) -> DataFrame:
    """Return the row count and the first and last position for each key and chunk."""
    return (
        assign_batches(
            rank_rows(df.select(key, *order_by), order_by).rows, chunk_size, "chunk_no"
        )
        .groupBy(key, "chunk_no")
        .agg(
            count("*").alias("n_samples"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )
    )


def stack_samples(
    valid_samples: DataFrame, batch_size: int, key: str = "sample_id"
) -> DataFrame:
    """Return one row per batch of consecutive samples: a preprocessed image tensor and labels."""
    samples = valid_samples.select(key, "label", "pixels")
    sorted_samples = sort_array(collect_list(struct("pos", key, "label", "pixels")))
    stacked = aggregate_batches(
        samples, [key], batch_size, sorted_samples.alias("samples")
    )
    return stacked.select(
        "batch_no",
        array(size("samples"), lit(1), lit(IMAGE_SIZE), lit(IMAGE_SIZE)).alias("shape"),
        col(f"samples.{key}").alias(f"{key}s"),
        col("samples.label").alias("labels"),
        preprocess_pixels(flatten("samples.pixels")).alias("features"),
    )
