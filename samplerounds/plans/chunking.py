"""Batch jobs that write samples as numbered, fixed-size batches and chunks."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from samplerounds.functions.chunk_names import extract_receiver_dir
from samplerounds.operators import ranking
from samplerounds.operators.batching import assign_chunks
from samplerounds.operators.chunks import valid_chunk_samples
from samplerounds.plans.loading import decoded_folders
from samplerounds.runtime import ScratchScope, struct_type, task_count
from samplerounds.sources import files
from samplerounds.sources.chunk_folders import fetch_pixels, write_chunk_files
from samplerounds.sources.commits import CommitTable
from samplerounds.sources.tables import DATASET_ORDER, write_table_if_absent


def send_batches(
    samples: DataFrame,
    landing_dir: str,
    batch_size: int = 500,
    limit: int | None = None,
    delivery_no: int | None = None,
) -> CommitTable:
    """Write a dataset, or its first ``limit`` samples, to a landing folder, one file per batch.

    Rows are unchanged apart from ``batch_no`` and ``pos``. The batches are committed atomically,
    so a failed send is never visible. An already committed ``delivery_no`` is skipped.
    """
    schema = struct_type(samples.schema, "batch_no long, pos int")
    landing = CommitTable(samples.sparkSession, landing_dir, schema)
    if delivery_no is not None and landing.has(delivery_no):
        return landing
    if limit is None:
        ranked = ranking.rank_in_batches(samples, DATASET_ORDER, batch_size).rows
    else:
        ranked = ranking.take_first(samples, DATASET_ORDER, limit, batch_size)
    landing.append(
        ranking.assign_batches(ranked, batch_size),
        delivery_no,
        rows_per_file=batch_size,
    )
    return landing


def backfill_chunk_table(
    df: DataFrame, order_by: Sequence[str], path: str, chunk_size: int = 500
) -> DataFrame:
    """Overwrite the table with the given rows, writing one Parquet file per chunk.

    The old chunks are cleared for all readers of the path only just before the new ones become
    visible, so they remain readable if the backfill fails.
    """
    chunks = assign_chunks(df, order_by, chunk_size)
    table = CommitTable(df.sparkSession, path, chunks.schema)
    table.replace(chunks, rows_per_file=chunk_size)
    return table.latest()


def rechunk(
    spark: SparkSession, root: str, out_dir: str, chunk_size: int = 1000
) -> str:
    """Rewrite each folder's valid samples as new chunks and return the new root path.

    Folders keep their names under ``out_dir/chunks``; the source files are not modified.
    ``out_dir/written`` lists the new files and ``out_dir/unreadable`` the unreadable source files.
    Rerunning with the ``out_dir`` of an interrupted call writes or completes the same files.

    Images are never shuffled or cached. The sources are read once to locate the valid samples and
    again by the tasks that write the new chunks, so they must not change during the job.
    """
    out_dir = files.qualify_path(spark, out_dir)
    new_root = f"{out_dir}/chunks"
    start_time_path = f"{out_dir}/begun"
    if not files.exists(start_time_path):
        files.write_file(start_time_path, b"%d" % time.time())
    with ScratchScope(spark), decoded_folders(
        spark, root, out_dir, with_pixels=False
    ) as decoded:
        samples = valid_chunk_samples(decoded).select(
            extract_receiver_dir().alias("folder"),
            "file_path",
            col("pos").alias("old_pos"),
            "label",
        )
        ranked = ranking.rank_within(samples, "folder", ["file_path", "old_pos"])
        assignments = (
            ranking.assign_batches(ranked, chunk_size, "chunk_no")
            .repartitionByRange(task_count(decoded), "folder", "chunk_no")
            .sortWithinPartitions("folder", "chunk_no", "pos")
        )
        chunks = fetch_pixels(assignments, root, "old_pos")
        written_files = write_chunk_files(
            chunks, new_root, chunk_size, int(files.read_file(start_time_path))
        )
        write_table_if_absent(written_files, f"{out_dir}/written")
    return new_root
