"""Shuffle billions of small records as packed NumPy columns, with one row per batch and bucket.

Shuffling records of two or three numbers as Spark rows would take several times the space and time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from samplerounds.arrow_batches import Batches, runs
from samplerounds.llm.text_batches import is_run_start
from samplerounds.runtime import map_batches, shuffle_partitions

PACKED_SCHEMA = "bucket int, n_columns int, n_records int, content binary"
_PACKED_ARROW_SCHEMA = pa.schema(
    {"bucket": "i4", "n_columns": "i4", "n_records": "i4", "content": "binary"}
)
_CODEC = "zstd"


def pack_records(
    hashes: np.ndarray, n_buckets: int, owner_ids: np.ndarray, *fields
) -> pa.RecordBatch:
    """Bucket records of 64-bit values by their unsigned ``hashes`` and pack each bucket into a row.

    Owner ids are delta-encoded, so they compress to almost nothing when sorted.
    """
    buckets = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    rows = []
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(buckets[order])), len(order)]
    ):
        indices = order[start:end]
        columns = np.stack(
            [
                np.diff(owner_ids[indices], prepend=0),
                *(field[indices] for field in fields),
            ]
        )
        content = pa.compress(columns, _CODEC, asbytes=True)
        rows.append(
            dict(
                zip(
                    _PACKED_ARROW_SCHEMA.names,
                    (int(buckets[indices[0]]), *columns.shape, content),
                )
            )
        )
    return pa.RecordBatch.from_pylist(rows, _PACKED_ARROW_SCHEMA)


def map_buckets(
    packed: DataFrame, n_buckets: int, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func(owner_ids, *fields)``, which returns a batch, to all records of each bucket."""
    n_partitions = min(n_buckets, shuffle_partitions(packed.sparkSession))
    partitioned = packed.repartitionById(n_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )
    return map_batches(partitioned, partial(_apply_per_bucket, func), schema)


def _apply_per_bucket(func: Callable, batches: Batches) -> Iterator[pa.RecordBatch]:
    for _, bucket_batches in runs(batches, ["bucket"]):
        yield func(*np.concatenate([*_unpack_batches(bucket_batches)], axis=1))


def _unpack_batches(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        for _, n_columns, n_records, content in zip(*batch.to_pydict().values()):
            content = pa.decompress(content, 8 * n_columns * n_records, _CODEC)
            id_deltas, *fields = np.frombuffer(content, np.int64).reshape(
                n_columns, n_records
            )
            yield np.stack([np.cumsum(id_deltas), *fields])
