"""List, read and write chunk files, stored in one folder per receiver under a common root.

Spark's ``binaryFile`` source is avoided because it holds every file status on the driver and
silently skips empty files and names starting with an underscore, which must be reported or read
here. Instead, folders are listed and files are opened on the executors; only paths are shuffled.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.types import StructType

from samplerounds import runtime
from samplerounds.arrow_batches import (
    Batches,
    build_concatenated_batch,
    runs,
    to_list_array,
    list_array_to_matrix,
)
from samplerounds.constants import IMAGE_SIZE
from samplerounds.functions.chunk_names import is_chunk_file
from samplerounds.functions.labels import parse_label
from samplerounds.functions.numbers import null_to_zero
from samplerounds.sources import chunk_format, files

LISTING_SCHEMA = "file_path string, n_bytes long, modified_at timestamp"
_DECODED_SCHEMA = (
    "problem string, n_images long, n_labels long, pos int, image_type string, "
    "image_shape array<int>, pixels array<smallint>, label_text string"
)

_BYTES_PER_TASK = 64 << 20
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 64 << 10
_LISTED_AT_ONCE = 10_000
# Passing a batch to Spark costs more than decoding a small chunk, so chunks are combined until the
# batch reaches either threshold.
_BATCH_ROWS, _BATCH_BYTES = 1000, 1 << 20


def list_chunks(
    spark: SparkSession, root: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """List the chunk files currently in the given folders under ``root`` (default: all folders).

    The listing is checkpointed, so a retried task sees the same files as the first attempt.
    """
    return runtime.checkpoint_frame(scan_folders(spark, root, folders))


def scan_folders(
    spark: SparkSession, root: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """List chunk files lazily, rescanning on every evaluation. Missing folders add no rows.

    Folders are listed on the executors in batches of bounded size. The root is also listed on an
    executor if its own entries fill a batch.
    """
    root = files.qualify_path(spark, root)
    schema = runtime.arrow_schema(LISTING_SCHEMA)

    def list_folders(_: Batches) -> Batches:
        for entries in files.list_in_batches(root, _LISTED_AT_ONCE):
            names = [entry.base_name for entry in entries if not entry.is_file]
            yield pa.record_batch({"folder": pa.array(names, pa.string())})

    def list_files(batches: Batches) -> Batches:
        for folder in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            for entries in files.list_in_batches(f"{root}/{folder}", _LISTED_AT_ONCE):
                yield _build_listing_batch(
                    folder, [entry for entry in entries if entry.is_file], schema
                )

    if folders is None:
        first_batch = next(files.list_in_batches(root, _LISTED_AT_ONCE), [])
        if len(first_batch) < _LISTED_AT_ONCE:
            folders = [entry.base_name for entry in first_batch if not entry.is_file]
    if folders is None:
        discovered_df = runtime.map_batches(
            spark.range(1, numPartitions=1), list_folders, "folder string"
        )
        folders_df = discovered_df.repartition(
            spark.sparkContext.defaultParallelism, "folder"
        )
    else:
        folders_df = runtime.create_small_frame(
            spark, [{"folder": n} for n in set(folders)], "folder string"
        )
    return runtime.map_batches(folders_df, list_files, LISTING_SCHEMA).filter(
        is_chunk_file()
    )


def _build_listing_batch(
    folder: str, entries: list, schema: pa.Schema
) -> pa.RecordBatch:
    paths = [f"{folder}/{entry.base_name}" for entry in entries]
    sizes = [entry.size for entry in entries]
    return pa.record_batch(
        [paths, sizes, [entry.mtime_ns // 1000 for entry in entries]], schema
    )


def open_chunks(listing: DataFrame, root: str, with_pixels: bool = True) -> DataFrame:
    """Read and decode the listed files. See ``decode_chunks`` for the output schema."""
    spark = listing.sparkSession
    root = files.qualify_path(spark, root)
    cost_bytes = listing.agg(
        null_to_zero(F.sum(null_to_zero("n_bytes") + _OPEN_COST_BYTES))
    ).first()[0]
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(cost_bytes / _BYTES_PER_TASK)
    )
    paths_df = listing.select("file_path").repartition(n_partitions, "file_path")
    return _decode_files(
        paths_df, lambda row: files.read_file(f"{root}/{row['file_path']}"), with_pixels
    )


def read_chunks(
    spark: SparkSession, root: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """List, read and decode chunks under ``root``. See ``decode_chunks`` for the output schema."""
    return open_chunks(list_chunks(spark, root, folders), root)


def decode_chunks(archive_df: DataFrame, with_pixels: bool = True) -> DataFrame:
    """Decode the chunk files in a DataFrame with ``file_path`` and ``content`` columns.

    Each chunk produces one metadata row with a null ``pos``, holding ``problem`` if it is
    unreadable and ``n_images`` and ``n_labels`` otherwise. A readable chunk also produces one row
    per sample, zipping images and labels up to the shorter array: ``pos``, ``image_type``,
    ``image_shape``, ``pixels`` (uint8 images only), ``label_text`` and ``label``.
    """
    chunks_df = runtime.spread(
        archive_df.filter(is_chunk_file()).select("file_path", "content")
    )
    return _decode_files(chunks_df, lambda row: row["content"], with_pixels)


def _decode_files(
    chunks_df: DataFrame, read_content: Callable, with_pixels: bool
) -> DataFrame:
    ddl = f"file_path string, {_DECODED_SCHEMA}"
    schema = runtime.arrow_schema(ddl)

    def decode_partition(batches: Batches) -> Batches:
        fragments = (
            (n_rows, {"file_path": row["file_path"], **columns})
            for batch in batches
            for row in batch.to_pylist()
            for n_rows, columns in chunk_format.decode_chunk_columns(
                read_content(row), with_pixels
            )
        )
        return (
            build_concatenated_batch(schema, group)
            for group in _batch_pieces(fragments)
        )

    decoded_df = runtime.map_batches(chunks_df, decode_partition, ddl)
    return decoded_df.withColumn("label", parse_label(col("label_text")))


def _batch_pieces(
    fragments: Iterable[tuple[int, dict]],
) -> Iterator[list[tuple[int, dict]]]:
    """Batch decoded fragments in order, flushing at the row or byte threshold."""
    batch, batch_rows, batch_bytes = [], 0, 0
    for n_rows, columns in fragments:
        batch.append((n_rows, columns))
        batch_rows += n_rows
        batch_bytes += sum(
            value.nbytes for value in columns.values() if isinstance(value, pa.Array)
        )
        if batch_rows >= _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_rows, batch_bytes = [], 0, 0
    if batch:
        yield batch


def fetch_pixels(samples: DataFrame, root: str, pos: str = "pos") -> DataFrame:
    """Load ``pixels`` by ``file_path`` and ``pos`` for valid samples decoded without them.

    This lets a job repartition and sort narrow rows without shuffling images. Row order is
    preserved, and a file is read once per group of consecutive rows that reference it. The task
    fails if a file is no longer readable.
    """
    root = files.qualify_path(samples.sparkSession, root)
    output_schema = runtime.struct_type(samples.schema, "pixels array<smallint>")
    pixels_field = runtime.arrow_schema(output_schema).field("pixels")

    def append_pixels(batches: Batches) -> Batches:
        for (file_path,), file_batches in runs(batches, ["file_path"]):
            try:
                images, _ = chunk_format.decode(files.read_file(f"{root}/{file_path}"))
            except chunk_format.UnreadableChunk as error:
                raise OSError(
                    f"{file_path} has changed since it was first read"
                ) from error
            for batch in file_batches:
                pixels = images[batch[pos].to_numpy()].reshape(
                    batch.num_rows, IMAGE_SIZE * IMAGE_SIZE
                )
                yield batch.append_column(
                    pixels_field, to_list_array(pixels).cast(pixels_field.type)
                )

    return runtime.map_batches(samples, append_pixels, output_schema)


def write_chunk_files(
    samples: DataFrame, root: str, chunk_size: int, epoch_seconds: int
) -> DataFrame:
    """Return a lazy listing of new chunk files, which are written when it is evaluated.

    ``samples`` must have valid ``pixels`` and ``label`` plus ``folder`` and ``chunk_no``, with each
    chunk's rows contiguous and ordered. File names depend only on the arguments, so retries are
    idempotent.
    """
    root = files.qualify_path(samples.sparkSession, root)
    schema = runtime.arrow_schema(LISTING_SCHEMA)

    def write_partition(batches: Batches) -> Batches:
        for (folder, chunk_no), chunk_batches in runs(batches, ["folder", "chunk_no"]):
            chunk = pa.concat_batches(list(chunk_batches))
            file_name = chunk_format.chunk_name(
                chunk_no, chunk.num_rows < chunk_size, epoch_seconds
            )
            path = files.inside(root, f"{folder}/{file_name}")
            images = list_array_to_matrix(chunk["pixels"]).reshape(
                -1, IMAGE_SIZE, IMAGE_SIZE
            )
            files.write_file(
                path, chunk_format.encode(images, chunk["label"].to_numpy())
            )
            yield _build_listing_batch(folder, [files.status(path)], schema)

    projected_df = samples.select("folder", "chunk_no", "pixels", "label")
    return runtime.map_batches(projected_df, write_partition, LISTING_SCHEMA)


def move_aside_chunks(spark: SparkSession, root: str, folder: str) -> None:
    """Move a folder's chunk files to a new ``retired-*`` subfolder that readers ignore.

    Other files stay in place. Deleting the retired chunks is left to the folder's owner.
    """
    root = files.qualify_path(spark, root)
    if not files.exists(f"{root}/{folder}"):
        return
    retired_dir = f"{root}/{folder}/retired-{uuid.uuid4().hex}"

    def move_chunk(row: dict) -> None:
        file_name = row["file_path"].partition("/")[2]
        files.move_file(f"{root}/{folder}/{file_name}", f"{retired_dir}/{file_name}")

    _for_each_row(runtime.spread(list_chunks(spark, root, [folder])), move_chunk)


def restore_chunks(archive_df: DataFrame, root: str) -> DataFrame:
    """Restore archived chunk files to their folders and return their listing.

    The listing keeps the archived modification times. A chunk with null content is restored as an
    empty file, so it is still listed and reported as unreadable.
    """
    root = files.qualify_path(archive_df.sparkSession, root)
    chunks_df = archive_df.filter(is_chunk_file())

    def restore_chunk(row: dict) -> None:
        files.write_file(files.inside(root, row["file_path"]), row["content"] or b"")

    _for_each_row(
        runtime.spread(chunks_df.select("file_path", "content")), restore_chunk
    )
    n_bytes = octet_length("content").cast("long").alias("n_bytes")
    return chunks_df.select("file_path", n_bytes, "modified_at")


def _for_each_row(rows: DataFrame, action: Callable[[dict], None]) -> None:
    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                action(row)
        yield from ()

    runtime.map_batches(rows, process_partition, StructType()).write.format(
        "noop"
    ).mode("append").save()
