"""Read a directory of input tables without Spark, as Python rows or through DuckDB."""

import io
import re
import zipfile
import zlib
from functools import cache, cached_property

import duckdb
import numpy as np
import pyarrow.parquet as pq

from samplerounds.sources.tables import SCHEMAS


def parse_label(raw_label):
    """Parse an integer, string or bytes label as an int, or return None if it is malformed."""
    if isinstance(raw_label, bytes):
        raw_label = raw_label.decode("latin-1")
    if isinstance(raw_label, str):
        text = raw_label.strip(" \t\r\n")
        return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None
    return int(raw_label) if isinstance(raw_label, int | np.integer) else None


def is_chunk_path(path):
    parts = path.split("/")
    return (
        len(parts) == 2 and parts[1].endswith(".npz") and not parts[1].startswith(".")
    )


def _has_valid_image(row):
    pixels = row["pixels"] or []
    has_valid_size = (row["height"], row["width"], len(pixels)) == (28, 28, 784)
    return has_valid_size and set(pixels) <= set(range(256))


def _load_arrays(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        members = [
            io.BytesIO(archive.read(f"{name}.npy")) for name in ("images", "labels")
        ]
        arrays = [
            np.lib.format.read_array(member, allow_pickle=False) for member in members
        ]
    except (zipfile.BadZipFile, zlib.error, KeyError, ValueError, EOFError):
        return None
    return arrays if all(array.ndim for array in arrays) else None


def _parse_chunk(file):
    arrays = _load_arrays(file["content"])
    samples = []
    for pos, (image, raw_label) in enumerate(zip(*arrays) if arrays else ()):
        label = parse_label(raw_label)
        samples.append(
            {
                "file_path": file["file_path"],
                "pos": pos,
                "shape": list(image.shape),
                "pixels": image.ravel().tolist() if image.dtype == np.uint8 else None,
                "label": (
                    label if label is not None and -(2**31) <= label < 2**31 else None
                ),
            }
        )
    with_image = (
        sample for sample in samples if sample["shape"] == [28, 28] and sample["pixels"]
    )
    valid_samples = [sample for sample in with_image if sample["label"] in range(10)]
    folder = file["file_path"].split("/")[0]
    return dict(
        file, folder=folder, arrays=arrays, samples=samples, valid=valid_samples
    )


def get_valid_samples(chunks):
    return [sample for chunk in chunks for sample in chunk["valid"]]


class Tables:
    def __init__(self, folder):
        self.folder = folder

    @cache
    def rows(self, table_name):
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    @cache
    def good(self, table_name):
        """Return the rows with a valid image, regardless of label."""
        return [row for row in self.rows(table_name) if _has_valid_image(row)]

    @cache
    def valid(self, table_name):
        """Return the rows with a valid image and label, with labels parsed as integers."""
        rows = (
            dict(row, label=parse_label(row["label"])) for row in self.good(table_name)
        )
        return [row for row in rows if row["label"] in range(10)]

    @cached_property
    def chunks(self):
        files = sorted(
            self.rows("chunk_files"), key=lambda file: file["file_path"].encode()
        )
        return [
            _parse_chunk(file) for file in files if is_chunk_path(file["file_path"])
        ]

    @cached_property
    def models(self):
        models = {}
        for row in self.rows("model_tensors"):
            tensors = models.setdefault(row["model_name"], {})
            tensors[row["tensor"]] = np.reshape(row["vals"], row["shape"])
        return models

    def sql(self, query):
        with duckdb.connect() as conn:
            conn.execute("SET TimeZone = 'UTC'")
            for table_name in SCHEMAS:
                conn.read_parquet(f"{self.folder}/{table_name}.parquet").create_view(
                    table_name
                )
            return conn.sql(query).to_arrow_table()
