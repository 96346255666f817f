"""Parse chunk metadata from file paths relative to the root of the receiver directories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_extract, substring_index, when

# A chunk is a non-hidden .npz file directly under a receiver directory.
_CHUNK_PATH_PATTERN = r"\A[^/]*/[^/.][^/]*\.npz\z"
# Standard names contain a counter, "_final" for a trailing partial chunk, and the Unix write time.
_STANDARD_CHUNK_PATH_PATTERN = (
    r"\A[^/]*/chunk_([0-9]{4,18})(_final)?_([0-9]{1,10})\.npz\z"
)


def is_chunk_file(path_col: str = "file_path") -> Column:
    """Check whether the trainer treats the file as a chunk."""
    return col(path_col).rlike(_CHUNK_PATH_PATTERN)


def extract_receiver_dir(path_col: str = "file_path") -> Column:
    """Extract the receiver directory from the file path."""
    return substring_index(path_col, "/", 1)


def _extract_name_part(path_col: str, group: int) -> Column:
    return when(
        col(path_col).rlike(_STANDARD_CHUNK_PATH_PATTERN),
        regexp_extract(path_col, _STANDARD_CHUNK_PATH_PATTERN, group),
    )


def extract_chunk_counter(path_col: str = "file_path") -> Column:
    """Extract the chunk counter from the file name; null for non-standard names."""
    return _extract_name_part(path_col, 1).cast("long")


def is_final_chunk(path_col: str = "file_path") -> Column:
    """Check whether the name marks a receiver's final partial chunk; null if non-standard."""
    return _extract_name_part(path_col, 2) != ""


def extract_epoch_seconds(path_col: str = "file_path") -> Column:
    """Extract the write time in epoch seconds from the file name; null for non-standard names."""
    return _extract_name_part(path_col, 3).cast("long")
