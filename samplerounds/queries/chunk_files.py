"""Queries that read, audit and rewrite the chunk files written by receivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samplerounds.operators import chunks
from samplerounds.plans.chunking import rechunk
from samplerounds.plans.folder_scoring import score_folders
from samplerounds.plans.loading import prepare_folders
from samplerounds.queries.inputs import restore_chunk_archive, stored_model
from samplerounds.runtime import new_work_dir
from samplerounds.sources.chunk_folders import read_chunks
from samplerounds.sources.tables import read_table


def read_chunk_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw samples from all readable chunks, pairing images and labels by position.

    No validation or scaling is applied, so the result reflects the actual file contents. Non-8-bit
    pixels and non-integer labels are returned as null.
    """
    return chunks.chunk_samples(
        read_chunks(spark, restore_chunk_archive(spark, data_dir))
    )


def load_prepared_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chunk folders into a table of standardised samples, quarantining bad data.

    Unreadable files are dropped entirely and invalid samples individually; both are recorded. Each
    sample keeps its source file and position for lineage.
    """
    return prepare_folders(
        spark, restore_chunk_archive(spark, data_dir), new_work_dir(spark, "prepared")
    )


def chunk_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file is usable for training and how many of its samples are dropped.

    Training skips bad data without failing; this audit makes that data loss visible.
    """
    return chunks.audit_files(read_table(spark, data_dir, "chunk_files"))


def chunk_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks with the counter, final flag and write time parsed from their file names.

    Files are not decoded. All three fields are null if a name does not match the expected pattern.
    """
    return chunks.build_manifest(read_table(spark, data_dir, "chunk_files"))


CHUNK_MANIFEST_SQL = r"""
    WITH chunks AS (
        SELECT *, regexp_extract(
            split_part(file_path, '/', 2), '^chunk_(\d{4,18})(_final)?_(\d{1,10})\.npz$',
            ['counter', 'mark', 'epoch_second']) AS name
        FROM chunk_files
        WHERE len(split(file_path, '/')) = 2 AND file_path LIKE '%.npz'
            AND file_path NOT LIKE '%/.%'
    )
    SELECT file_path, split_part(file_path, '/', 1) AS folder, octet_length(content) AS n_bytes,
        nullif(name.counter, '')::BIGINT AS chunk_no,
        CASE WHEN name.counter <> '' THEN coalesce(name.mark, '') <> '' END AS is_final,
        to_timestamp(nullif(name.epoch_second, '')::BIGINT) AS written_at
    FROM chunks
"""


def chunk_folder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each receiver's folder for missing or duplicate chunks and compute its ingest rate.

    Receivers number their chunks from 0, so a gap in the sequence indicates a missing file. A
    folder is closed once it has a final chunk.
    """
    return chunks.summarise_folders(read_table(spark, data_dir, "chunk_files"))


def rechunk_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each folder's valid samples into chunks of 1000 and summarise the new files.

    Having many small or corrupt files slows down every round. The source folders are not modified.
    """
    new_root = rechunk(
        spark,
        restore_chunk_archive(spark, data_dir),
        new_work_dir(spark, "rechunked"),
        1000,
    )
    return chunks.summarise_chunks(read_chunks(spark, new_root)).drop("label_sum")


def score_chunk_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid chunk sample with the saved model and report accuracy per folder.

    The predictions are stored. Folders that contain only unreadable chunks are included with
    accuracy 0.
    """
    model = stored_model(spark, data_dir, "full_saved")
    scores = score_folders(
        spark,
        restore_chunk_archive(spark, data_dir),
        model,
        new_work_dir(spark, "scores"),
    )
    return scores.by_folder
