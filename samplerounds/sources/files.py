"""File and directory operations on shared storage.

Python workers have no JVM access, so files are opened through Arrow. Call ``qualify_path`` first so
that Arrow and Spark resolve paths without a scheme to the same file system.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache
from itertools import islice

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?)?(?P<path>.*)", re.S
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@cache
def _get_filesystem(scheme: str | None, host: str | None) -> tuple[fs.FileSystem, str]:
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), ""
    arrow_fs, base_path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host or ''}/"
    )
    return arrow_fs, base_path.rstrip("/")


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    parts = _URI_PATTERN.fullmatch(uri)
    arrow_fs, base_path = _get_filesystem(parts["scheme"], parts["host"])
    return arrow_fs, base_path + parts["path"]


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def inside(root: str, relative_path: str) -> str:
    """Join an untrusted relative path to ``root``, rejecting path traversal."""
    if {"", ".", ".."} & set(relative_path.split("/")):
        raise ValueError(f"{relative_path!r} is not a plain path under a root")
    return f"{root}/{relative_path}"


def status(path: str) -> fs.FileInfo:
    """Return the file type, size and modification time for a path."""
    arrow_fs, fs_path = _resolve_uri(path)
    return arrow_fs.get_file_info(fs_path)


def exists(path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    return status(path).type != fs.FileType.NotFound


def hadoop_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a path exists, even on file systems Arrow does not support. Driver only."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def make_folder(path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    arrow_fs, fs_path = _resolve_uri(path)
    arrow_fs.create_dir(fs_path)


def list_folder(path: str) -> list[fs.FileInfo]:
    """List a directory non-recursively, returning an empty list if it does not exist."""
    arrow_fs, fs_path = _resolve_uri(path)
    return arrow_fs.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))


def list_in_batches(path: str, size: int) -> Iterator[list[fs.FileInfo]]:
    """Yield the same entries as ``list_folder`` in batches of at most ``size``.

    Locally mounted file systems are listed incrementally. For others, Arrow loads the full listing.
    """
    arrow_fs, fs_path = _resolve_uri(path)
    if not isinstance(arrow_fs, fs.LocalFileSystem):
        entries = iter(list_folder(path))
        yield from iter(lambda: list(islice(entries, size)), [])
    elif os.path.isdir(fs_path):
        with os.scandir(fs_path) as entries:
            while batch := [entry.path for entry in islice(entries, size)]:
                yield arrow_fs.get_file_info(batch)


def list_subfolders(path: str) -> list[str]:
    """Return the names of a directory's immediate subdirectories."""
    return [
        entry.base_name
        for entry in list_folder(path)
        if entry.type == fs.FileType.Directory
    ]


def list_partition_values(path: str, column: str) -> list[int]:
    """Return the integer values of the ``<column>=N`` partitions in ascending order."""
    parts = (name.partition("=") for name in list_subfolders(path))
    return sorted(int(value) for name, _, value in parts if name == column)


def read_file(path: str) -> bytes | None:
    """Return a file's bytes, or None if it is missing. Other errors propagate so Spark retries."""
    arrow_fs, fs_path = _resolve_uri(path)
    try:
        with arrow_fs.open_input_stream(fs_path, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def open_file(path: str) -> NativeFile:
    """Open a file for random-access reads."""
    arrow_fs, fs_path = _resolve_uri(path)
    return arrow_fs.open_input_file(fs_path)


def set_modification_time(spark: SparkSession, path: str, epoch_seconds: int) -> None:
    """Set a file's modification time."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_fs.setTimes(hadoop_path, 1000 * epoch_seconds, -1)


def write_file(path: str, content: bytes) -> None:
    """Write to a hidden temporary file, then rename it so readers never see a partial write."""
    arrow_fs, fs_path = _resolve_uri(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    arrow_fs.create_dir(parent_dir)
    with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    arrow_fs.move(temp_path, fs_path)


def upload(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file from the driver to any file system that Spark supports."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(hadoop_fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def move_file(source: str, target: str) -> None:
    """Move a file within one file system. No-op if the source is missing, so retries are safe."""
    arrow_fs, target_path = _resolve_uri(target)
    arrow_fs.create_dir(posixpath.dirname(target_path))
    if exists(source):
        arrow_fs.move(_resolve_uri(source)[1], target_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    hadoop_fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if hadoop_fs.exists(target_path):
        raise FileExistsError(target)
    hadoop_fs.mkdirs(target_path.getParent())
    if not hadoop_fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


@contextmanager
def staged_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that Spark readers ignore, and rename it to ``path`` on success."""
    staging_dir = f"{posixpath.dirname(path)}/_staging-{uuid.uuid4().hex}"
    yield staging_dir
    move_folder(spark, staging_dir, path)
