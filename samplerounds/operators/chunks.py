"""Samples and reports from decoded chunk files (see ``sources.chunk_folders.decode_chunks``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from samplerounds.constants import IMAGE_SIZE
from samplerounds.functions import chunk_names
from samplerounds.functions.images import pixel_sum
from samplerounds.functions.labels import is_valid_class
from samplerounds.functions.numbers import null_to_zero
from samplerounds.sources.chunk_folders import decode_chunks

CHUNK_SAMPLES_SCHEMA = "file_path string, pos int, image_shape array<int>, pixels array<smallint>, label int"
UNREADABLE_CHUNKS_SCHEMA = "file_path string, problem string"
CHUNK_REPORTS_SCHEMA = f"{UNREADABLE_CHUNKS_SCHEMA}, n_images long, n_labels long, n_valid long, n_invalid long"


def _is_sample() -> Column:
    return col("pos").isNotNull()


def _has_valid_image() -> Column:
    expected_shape = array(lit(IMAGE_SIZE), lit(IMAGE_SIZE))
    return col("image_type").eqNullSafe("uint8") & col("image_shape").eqNullSafe(
        expected_shape
    )


def _is_valid() -> Column:
    return _has_valid_image() & is_valid_class(col("label"))


def chunk_samples(decoded: DataFrame) -> DataFrame:
    """Return all samples, including invalid ones."""
    return decoded.filter(_is_sample()).select(
        "file_path", "pos", "image_shape", "pixels", "label"
    )


def valid_chunk_samples(decoded: DataFrame) -> DataFrame:
    """Return the samples with a 28 x 28 uint8 image and a digit label."""
    return decoded.filter(_is_valid()).select("file_path", "pos", "label", "pixels")


def rejected_chunk_samples(decoded: DataFrame) -> DataFrame:
    """Return the invalid samples with a rejection ``reason``: 'bad_image' or 'bad_label'."""
    reason = (
        when(_has_valid_image(), "bad_label").otherwise("bad_image").alias("reason")
    )
    return decoded.filter(_is_sample() & ~_is_valid()).select(
        "file_path", "pos", "image_type", "image_shape", "pixels", "label_text", reason
    )


def unreadable_chunks(decoded: DataFrame) -> DataFrame:
    """Return the unreadable chunks, with the error in ``problem``."""
    return decoded.filter(col("problem").isNotNull()).select("file_path", "problem")


def chunk_reports(decoded: DataFrame) -> DataFrame:
    """Return one row per chunk: its read error, or its array lengths and valid/invalid counts."""
    return decoded.groupBy("file_path").agg(
        *(
            F.max(column).alias(column)
            for column in ("problem", "n_images", "n_labels")
        ),
        count_if(_is_valid()).alias("n_valid"),
        count_if(_is_sample() & ~_is_valid()).alias("n_invalid"),
    )


def audit_files(archive: DataFrame) -> DataFrame:
    """Classify each archived file as 'ignored', 'unreadable' or 'readable', with sample counts."""
    is_readable = col("problem").isNull()
    chunks = chunk_reports(decode_chunks(archive, with_pixels=False)).select(
        "file_path",
        when(is_readable, "readable").otherwise("unreadable").alias("status"),
        "n_images",
        "n_labels",
        F.abs(col("n_images") - col("n_labels")).alias("n_unpaired"),
        *(
            when(is_readable, col(column)).alias(column)
            for column in ("n_valid", "n_invalid")
        ),
    )
    non_chunk_files = archive.filter(~chunk_names.is_chunk_file())
    ignored = non_chunk_files.select("file_path", lit("ignored").alias("status"))
    return chunks.unionByName(ignored, allowMissingColumns=True)


def build_manifest(archive: DataFrame) -> DataFrame:
    """List the archived chunks with their size and the metadata parsed from their paths."""
    return archive.filter(chunk_names.is_chunk_file()).select(
        "file_path",
        chunk_names.extract_receiver_dir().alias("folder"),
        octet_length("content").cast("long").alias("n_bytes"),
        chunk_names.extract_chunk_counter().alias("chunk_no"),
        chunk_names.is_final_chunk().alias("is_final"),
        timestamp_seconds(chunk_names.extract_epoch_seconds()).alias("written_at"),
    )


def summarise_folders(archive: DataFrame) -> DataFrame:
    """Report missing and duplicate chunk counters and the ingest rate for each folder.

    Only chunks that follow the file naming convention are included.
    """
    numbered_files = archive.filter(chunk_names.extract_chunk_counter().isNotNull())
    chunks = decode_chunks(numbered_files, with_pixels=False).filter(~_is_sample())
    counter = chunk_names.extract_chunk_counter()
    epoch_secs = chunk_names.extract_epoch_seconds()
    n_counters = count_distinct(counter)
    folders = chunks.groupBy(chunk_names.extract_receiver_dir().alias("folder")).agg(
        count("*").alias("n_files"),
        (F.max(counter) + 1 - n_counters).alias("missing_counters"),
        (count("*") - n_counters).alias("repeated_counters"),
        bool_or(chunk_names.is_final_chunk()).alias("closed"),
        null_to_zero(F.sum(least("n_images", "n_labels"))).alias("n_samples"),
        (F.max(epoch_secs) - F.min(epoch_secs)).alias("span_seconds"),
    )
    return folders.withColumn(
        "samples_per_second", try_divide("n_samples", "span_seconds")
    )


def summarise_chunks(decoded: DataFrame) -> DataFrame:
    """Return each chunk's location, labels and checksums, for verifying files after a write."""
    sorted_labels = sort_array(collect_list(struct("pos", "label")))
    per_file = chunk_samples(decoded).groupBy("file_path")
    return per_file.agg(
        chunk_names.extract_receiver_dir().alias("folder"),
        chunk_names.extract_chunk_counter().alias("chunk_no"),
        count("*").alias("n_samples"),
        chunk_names.is_final_chunk().alias("is_final"),
        sorted_labels["label"].alias("labels"),
        F.sum(pixel_sum()).alias("pixel_sum"),
        F.sum("label").alias("label_sum"),
    ).drop("file_path")
