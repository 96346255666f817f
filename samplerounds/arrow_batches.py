"""Utilities for processing Arrow record batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def list_array_to_matrix(array: pa.Array) -> np.ndarray:
    """Convert non-null, equal-length lists or byte strings to a matrix with one row per entry."""
    if array.type in (pa.binary(), pa.large_binary()):
        rows = array.cast(pa.binary(len(array[0].as_py())))
        width = rows.type.byte_width
        return np.ndarray(
            (len(rows), width), np.uint8, rows.buffers()[1], rows.offset * width
        )
    return array.flatten().to_numpy().reshape(len(array), -1)


def to_binary_array(array: pa.ListArray) -> pa.Array:
    """Convert a list array to a binary array. Raise on nulls or values outside 0..255."""
    values = array.flatten().cast(pa.uint8()).to_numpy()
    offsets = np.append(0, array.value_lengths().to_numpy().cumsum()).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(array), buffers)


def to_list_array(values: np.ndarray) -> pa.Array:
    """Convert an ndarray to Arrow, with the first axis as rows and other axes as nested lists."""
    column = pa.array(values.reshape(-1))
    for axis in range(values.ndim - 1, 0, -1):
        n_lists = int(np.prod(values.shape[:axis]))
        offsets = np.arange(n_lists + 1, dtype=np.int32) * values.shape[axis]
        column = pa.ListArray.from_arrays(offsets, column)
    return column


def build_record_batch(schema: pa.Schema, n_rows: int, columns: dict) -> pa.RecordBatch:
    """Build a batch from arrays and scalars. Scalars are repeated; missing columns are null."""
    arrays = [
        _to_arrow_array(columns.get(field.name), field.type, n_rows) for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def build_concatenated_batch(
    schema: pa.Schema, parts: Sequence[tuple[int, dict]]
) -> pa.RecordBatch:
    """Build one batch from ``(n_rows, columns)`` pairs, as accepted by ``build_record_batch``."""
    row_counts = [n_rows for n_rows, _ in parts]
    part_indices = np.arange(len(parts)).repeat(row_counts)

    def build_column(field: pa.Field) -> pa.Array:
        values = [columns.get(field.name) for _, columns in parts]
        dtype = field.type
        if not any(isinstance(value, (np.ndarray, pa.Array)) for value in values):
            return pa.array(values, dtype).take(part_indices)
        return pa.concat_arrays(
            [_to_arrow_array(value, dtype, n) for value, n in zip(values, row_counts)]
        )

    return pa.RecordBatch.from_arrays(
        [build_column(field) for field in schema], schema=schema
    )


def _to_arrow_array(value: object, dtype: pa.DataType, n_rows: int) -> pa.Array:
    if isinstance(value, np.ndarray):
        return pa.array(value, dtype)
    if isinstance(value, pa.Array):
        return value.cast(dtype)
    return pa.repeat(
        value if isinstance(value, pa.Scalar) else pa.scalar(value, dtype), n_rows
    )


def runs(batches: Batches, keys: Sequence[str]) -> Iterator[tuple[tuple, Batches]]:
    """Lazily group sorted batches by key, without loading a whole group into memory."""

    def iter_key_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            run_ends = (
                pc.run_end_encode(batch[key]).run_ends.to_pylist() for key in keys
            )
            for start, end in pairwise(sorted({0, batch.num_rows}.union(*run_ends))):
                yield tuple(batch[key][start].as_py() for key in keys), batch[start:end]

    for key, group in groupby(iter_key_slices(), key=itemgetter(0)):
        yield key, map(itemgetter(1), group)


def rebatch(batches: Batches, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly ``batch_size`` rows; only the last may be smaller."""
    remainder = None
    for batch in batches:
        if remainder is not None:
            batch = pa.concat_batches([remainder, batch])
        cutoff = batch.num_rows - batch.num_rows % batch_size
        yield from (
            batch[start : start + batch_size] for start in range(0, cutoff, batch_size)
        )
        remainder = batch[cutoff:] if cutoff < batch.num_rows else None
    if remainder is not None:
        yield remainder
