"""Exact nearest-neighbour search by inner product, as a block matrix join on quantised vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and each block is quantised
to int8 once. Each tile (one query block and one candidate block) multiplies the codes. The known
quantisation errors give lower and upper bounds on each score; only pairs whose upper bound reaches
the k-th best lower bound are rescored in double precision. The per-tile top-k lists are then merged
with a heap. Pruning never discards a true neighbour.

Nothing is broadcast. Blocks are keyed by id, not by value, so duplicate vectors do not cause skew.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    size,
    try_element_at,
    xxhash64,
)

from samplerounds.arrow_batches import (
    Batches,
    build_record_batch,
    runs,
    list_array_to_matrix,
)
from samplerounds.functions.arrays import all_finite
from samplerounds.llm.text_batches import lengths_to_offsets
from samplerounds.runtime import arrow_schema, map_batches

# Approximate number of vector components per block; each takes 9 bytes including its int8 code.
BLOCK_VALUES = 1 << 20

_QUANTISATION_LEVELS = 127
# Up to this dimension, dot products of codes are exact in float32, where BLAS is fastest.
_MAX_EXACT_FLOAT32_DIMS = (1 << 24) // _QUANTISATION_LEVELS**2
_STRIPE_CELLS = 1 << 19
_ROUNDING_TOLERANCE = 1e-9

_BLOCKS_SCHEMA = "length int, block int, content binary"
_TOP_K_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


class QuantisedBlock(NamedTuple):
    """Vectors in ascending id order. Each equals codes * scale plus a residual of norm ``error``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    norms: np.ndarray

    def rows(self, indices: slice | np.ndarray) -> QuantisedBlock:
        """Return a block containing only the selected rows."""
        return QuantisedBlock(*(column[indices] for column in self))


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ranks start at 1, ties
    go to the smaller id, and self-matches are excluded. A query with fewer than ``k`` candidates
    returns all of them. Only vectors of the same dimension are compared. Rows with a null id are
    dropped, as are vectors that are null, empty, all zero or have a null or non-finite component.
    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_rows = _n_blocks(queries, block_values, 1)
    n_columns = _n_blocks(candidates, block_values, parallelism)
    query_blocks = _blocks(queries, n_rows, n_columns).toDF(
        "length", "row", "left", "column"
    )
    candidate_blocks = _blocks(candidates, n_columns, n_rows).toDF(
        "length", "column", "right", "row"
    )
    tiles = query_blocks.join(
        candidate_blocks.hint("merge"), ["length", "row", "column"]
    )

    tile_top_k = map_batches(
        tiles, partial(_search_tiles, arrow_schema(_TOP_K_SCHEMA), k), _TOP_K_SCHEMA
    )
    by_query = tile_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(
        by_query,
        partial(_merge_top_k, arrow_schema(_NEIGHBOURS_SCHEMA), k),
        _NEIGHBOURS_SCHEMA,
    )


def quantise(ids: np.ndarray, vectors: np.ndarray) -> QuantisedBlock:
    """Quantise each vector to int8 by scaling its largest absolute value to 127 and rounding."""
    scales = np.abs(vectors).max(axis=1) / _QUANTISATION_LEVELS
    scaled = vectors / scales[:, None]
    codes = np.rint(scaled)
    norms = np.linalg.norm(scaled, axis=1) * scales
    errors = (
        np.linalg.norm(scaled - codes, axis=1) * scales + _ROUNDING_TOLERANCE * norms
    )
    return QuantisedBlock(ids, vectors, codes.astype(np.int8), scales, errors, norms)


def compute_score_bounds(
    queries: QuantisedBlock, candidates: QuantisedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Compute lower and upper bounds on every inner product from the quantised vectors alone.

    With q = q' + e and x = x' + f, the product differs from q'x' by qf + ex', which is bounded by
    the Cauchy-Schwarz inequality.
    """
    dtype = (
        np.float32 if queries.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    )
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates = products * queries.scales[:, None] * candidates.scales
    margins = np.column_stack([queries.norms, queries.errors]) @ np.vstack(
        [candidates.errors, candidates.norms + candidates.errors]
    )
    return estimates - margins, estimates + margins


def prune_candidates(
    queries: QuantisedBlock, candidates: QuantisedBlock, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of pairs that may be in a query's top ``k`` for the tile."""
    lower, upper = compute_score_bounds(queries, candidates)
    is_not_self = queries.ids[:, None] != candidates.ids
    lower[~is_not_self] = -math.inf
    kth = max(0, len(candidates.ids) - k)
    return np.nonzero(is_not_self & (upper >= np.partition(lower, kth)[:, kth, None]))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    return (
        df.filter(col("vec_id").isNotNull() & all_finite(vector))
        .filter(exists(vector, lambda component: component != 0))
        .select(col("vec_id").cast("long"), vector, size(vector).alias("length"))
    )


def _n_blocks(vectors: DataFrame, block_values: int, min_blocks: int) -> Column:
    """Return the block count for each row's ``length``. Collects one row per distinct length."""
    sizes = vectors.groupBy("length").sum("length").collect()
    counts = [
        (length, max(min_blocks, math.ceil(total / block_values)))
        for length, total in sizes
    ]
    by_length = create_map(*(lit(n) for pair in counts for n in pair)).cast(
        "map<int, int>"
    )
    return try_element_at(by_length, "length")


def _blocks(vectors: DataFrame, n_blocks: Column, n_replicas: Column) -> DataFrame:
    """Build one row per quantised block, replicated for each block on the other side of the join."""
    partitioned = (
        vectors.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("length", size("embedding"))
        .withColumn("block", pmod(xxhash64("vec_id"), n_blocks).cast("int"))
        .repartition("length", "block")
        .sortWithinPartitions("length", "block", "vec_id")
    )
    blocks = map_batches(
        partitioned,
        partial(_quantise_blocks, arrow_schema(_BLOCKS_SCHEMA)),
        _BLOCKS_SCHEMA,
    )
    return blocks.select("*", explode(sequence(lit(0), n_replicas - 1)))


def _record_dtype(length: int) -> np.dtype:
    formats = ["i8", f"({length},)f8", f"({length},)i1", "f8", "f8", "f8"]
    return np.dtype({"names": QuantisedBlock._fields, "formats": formats})


def _quantise_blocks(schema: pa.Schema, batches: Batches) -> Iterator[pa.RecordBatch]:
    for (length, block_id), run in runs(batches, ["length", "block"]):
        rows = pa.concat_batches(list(run))
        block = quantise(
            rows["vec_id"].to_numpy(),
            list_array_to_matrix(rows["embedding"]).astype(float),
        )
        content = np.rec.fromarrays(block, _record_dtype(length)).tobytes()
        yield build_record_batch(
            schema, 1, {"length": length, "block": block_id, "content": content}
        )


def _read_block(content: pa.BinaryScalar, length: int) -> QuantisedBlock:
    records = np.frombuffer(content.as_buffer(), _record_dtype(length))
    return QuantisedBlock(
        *(np.ascontiguousarray(records[name]) for name in QuantisedBlock._fields)
    )


def _search_tiles(
    schema: pa.Schema, k: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length, left, right in zip(
            batch["length"].to_pylist(), batch["left"], batch["right"]
        ):
            queries = _read_block(left, length)
            candidates = _drop_excess_duplicates(_read_block(right, length), k)
            chunk_size = max(1, _STRIPE_CELLS // len(candidates.ids))
            for start in range(0, len(queries.ids), chunk_size):
                chunk = queries.rows(slice(start, start + chunk_size))
                yield build_record_batch(
                    schema, len(chunk.ids), _find_tile_top_k(chunk, candidates, k)
                )


def _drop_excess_duplicates(block: QuantisedBlock, k: int) -> QuantisedBlock:
    """Keep the first k + 1 copies of each vector, since later copies can never rank in a top k."""
    as_bytes = block.vectors.view(f"V{block.vectors[0].nbytes}").ravel()
    order = np.argsort(as_bytes, kind="stable")
    excess = order[k + 1 :][as_bytes[order[k + 1 :]] == as_bytes[order[: -k - 1]]]
    return block.rows(np.delete(np.arange(len(order)), excess))


def _find_tile_top_k(
    queries: QuantisedBlock, candidates: QuantisedBlock, k: int
) -> dict:
    rows, columns = prune_candidates(queries, candidates, k)
    # Sum components in a fixed order so that a score does not depend on which tile computed it.
    scores = np.zeros(len(rows))
    for left, right in zip(queries.vectors.T, candidates.vectors.T):
        scores += left[rows] * right[columns]

    counts = np.bincount(rows, minlength=len(queries.ids))
    ranks = np.arange(len(rows)) - lengths_to_offsets(counts)[rows]
    top_k = np.lexsort((columns, -scores, rows))[ranks < k]
    offsets = lengths_to_offsets(np.minimum(counts, k)).astype(np.int32)
    return {
        "query_id": queries.ids,
        "vec_ids": pa.ListArray.from_arrays(offsets, candidates.ids[columns[top_k]]),
        "scores": pa.ListArray.from_arrays(offsets, scores[top_k]),
    }


def _merge_top_k(
    schema: pa.Schema, k: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for (query_id,), run in runs(batches, ["query_id"]):
        top_k = []
        for batch in run:
            tile_hits = map(
                zip, batch["scores"].to_pylist(), batch["vec_ids"].to_pylist()
            )
            top_k = list(
                islice(
                    heapq.merge(top_k, *tile_hits, key=lambda hit: (-hit[0], hit[1])), k
                )
            )
        columns = {
            "query_id": query_id,
            "rank": np.arange(1, len(top_k) + 1),
            "vec_id": pa.array([vec_id for _, vec_id in top_k]),
            "score": pa.array([score for score, _ in top_k]),
        }
        yield build_record_batch(schema, len(top_k), columns)
