"""Convert documents to sets of shingles (word n-grams), ordered by ascending document frequency.

A shingle unique to one document cannot be in any intersection, so it only counts towards the set
size. Shingles that occur in exactly the same documents are interchangeable, so they are merged into
one *term* weighted by their count. A term is a 64-bit id that sorts by document frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from samplerounds.arrow_batches import Batches, build_record_batch
from samplerounds.llm.packed_shuffle import PACKED_SCHEMA, map_buckets, pack_records
from samplerounds.llm.text_batches import (
    distinct,
    lengths_to_offsets,
    is_run_start,
    splitmix64,
    slice_by_size,
)
from samplerounds.runtime import ScratchScope, arrow_schema, broadcast, map_batches

# Approximate number of shingle occurrences that a task holds in memory at once.
BUCKET_SIZE = 500_000
# Cap on broadcast hot shingles, at 16 bytes each. Shingles beyond the cap are not salted.
MAX_HOT_SHINGLES = 2_000_000

_SLICE_BYTES = 8 << 20
_HOT_BUCKET_DIVISOR = 8
_SLICE_FREQUENCY_THRESHOLD = 4
_IDENTITY_BITS = 56
_STEPS_PER_DOUBLING = 3
# A node's set size is shuffled as the weight of this sentinel, which sorts before all real terms.
_SIZE_SENTINEL = -1

# Each stats row describes either a document or a shingle that is frequent within a slice.
_SHINGLE_STATS_SCHEMA = (
    "doc_id long, node long, size long, digest binary, shingle long, count long"
)
_TERM_SETS_SCHEMA = "node long, size long, terms array<long>, remaining array<long>"


class ShingleStats(NamedTuple):
    """Shingle statistics computed in a single pass over the texts.

    ``documents`` has one row per input row: ``doc_id``, ``node``, and the ``size`` and ``digest``
    of its shingle set. ``nodes`` has the minimum node id for each distinct non-empty set.
    ``frequent`` has partial counts of potentially hot shingles.
    """

    documents: DataFrame
    nodes: DataFrame
    frequent: DataFrame


def build_shingle_set(text: bytes, n_words: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. A text of 1 to ``n_words`` words has one shingle."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(1, len(words) - n_words + 1)
    shingles = hashes[:n_shingles]
    for offset in range(1, min(n_words, len(words))):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + hashes[offset : offset + n_shingles]
        )
    return distinct(shingles.view(np.int64))


def compute_shingle_stats(
    texts: DataFrame, n_words: int, scratch: ScratchScope
) -> ShingleStats:
    """Compute shingle statistics from the ``doc_id``, ``node`` and binary ``text`` columns."""
    compute_stats = partial(
        _compute_batch_stats, arrow_schema(_SHINGLE_STATS_SCHEMA), n_words
    )
    stats = scratch.store(map_batches(texts, compute_stats, _SHINGLE_STATS_SCHEMA))
    documents = stats.filter("node IS NOT NULL").select(
        "doc_id", "node", "size", "digest"
    )
    nodes = (
        documents.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("node").alias("node"))
    )
    frequent = stats.filter("node IS NULL").select("shingle", "count")
    return ShingleStats(documents, scratch.store(nodes), frequent)


def find_shared_terms(
    texts: DataFrame, n_words: int, census: ShingleStats
) -> DataFrame:
    """Return ``size`` and sorted ``terms`` for each node in ``census.nodes`` that shares a shingle.

    ``remaining`` holds the inclusive suffix sums of the term weights.
    Occurrences are partitioned by shingle so that terms can be computed locally, then repartitioned
    by document. Hot shingles get their terms up front and are salted across all buckets.
    """
    spark = texts.sparkSession
    n_occurrences = census.documents.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_occurrences / BUCKET_SIZE)
    )
    hot_terms = _select_hot_terms(
        census.frequent, n_occurrences / n_buckets / _HOT_BUCKET_DIVISOR
    )
    hot_terms = broadcast(spark, hot_terms)

    by_shingle = map_batches(
        texts,
        partial(_partition_shingles, n_words, n_buckets, hot_terms),
        PACKED_SCHEMA,
    )
    by_node = map_buckets(
        by_shingle,
        n_buckets,
        partial(_assign_term_ids, n_buckets, hot_terms),
        PACKED_SCHEMA,
    )
    sizes = map_batches(
        census.nodes.drop("digest"), partial(_partition_sizes, n_buckets), PACKED_SCHEMA
    )
    build_sets = partial(_build_term_sets, arrow_schema(_TERM_SETS_SCHEMA))
    return map_buckets(by_node.union(sizes), n_buckets, build_sets, _TERM_SETS_SCHEMA)


class _HotTerms(NamedTuple):
    shingles: np.ndarray
    terms: np.ndarray

    def find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hot shingles in ``shingles``, and their term ids."""
        indices = (
            pc.index_in(shingles, pa.array(self.shingles)).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(indices >= 0)
        return positions, self.terms[indices[positions]]


def _select_hot_terms(partial_counts: DataFrame, min_count: float) -> _HotTerms:
    counts = partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    hot_shingles = counts.filter(col("count") >= min_count)
    top_shingles = (
        hot_shingles.orderBy(desc("count"), "shingle").limit(MAX_HOT_SHINGLES).toArrow()
    )
    shingles = top_shingles["shingle"].to_numpy()
    return _HotTerms(
        shingles, _terms(top_shingles["count"].to_numpy(), splitmix64(shingles))
    )


def _terms(doc_freqs: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    freq_bins = (_STEPS_PER_DOUBLING * np.log2(doc_freqs)).astype(np.int64)
    return freq_bins << _IDENTITY_BITS | (fingerprints >> (64 - _IDENTITY_BITS)).view(
        np.int64
    )


def _iter_shingle_sets(
    batches: Batches, n_words: int
) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], _SLICE_BYTES):
            docs = batch[row_slice]
            yield docs, [
                build_shingle_set(text, n_words) for text in docs["text"].to_pylist()
            ]


def _compute_batch_stats(
    schema: pa.Schema, n_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for docs, shingle_sets in _iter_shingle_sets(batches, n_words):
        doc_columns = {
            "doc_id": docs["doc_id"],
            "node": docs["node"],
            "size": np.array([len(shingles) for shingles in shingle_sets]),
            "digest": pa.array(
                [xxh3_128_digest(shingles) for shingles in shingle_sets]
            ),
        }
        yield build_record_batch(schema, len(shingle_sets), doc_columns)

        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        frequent = np.flatnonzero(counts >= _SLICE_FREQUENCY_THRESHOLD)
        shingle_columns = {"shingle": shingles[frequent], "count": counts[frequent]}
        yield build_record_batch(schema, len(frequent), shingle_columns)


def _partition_shingles(
    n_words: int, n_buckets: int, hot_terms: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for docs, shingle_sets in _iter_shingle_sets(batches, n_words):
        sets_by_node = dict(zip(docs["node"].to_pylist(), shingle_sets))
        nodes = np.repeat(
            list(sets_by_node), [len(shingles) for shingles in sets_by_node.values()]
        )
        shingles = np.concatenate(list(sets_by_node.values()))
        hashes = splitmix64(shingles)
        hot_positions, _ = hot_terms.value.find(shingles)
        hashes[hot_positions] += splitmix64(nodes[hot_positions])
        yield pack_records(hashes, n_buckets, nodes, shingles)


def _assign_term_ids(
    n_buckets: int, hot_terms: Broadcast, nodes: np.ndarray, shingles: np.ndarray
) -> pa.RecordBatch:
    """Convert a bucket's shingle occurrences to weighted terms and partition them by node."""
    order = np.argsort(shingles)
    is_start = is_run_start(shingles[order])
    is_shared = np.zeros(len(order), bool)
    is_shared[order] = ~(is_start & np.roll(is_start, -1))
    is_shared[hot_terms.value.find(shingles)[0]] = True
    shingles, nodes, _ = _aggregate_pairs(shingles[is_shared], nodes[is_shared])

    starts = np.flatnonzero(is_run_start(shingles))
    doc_freqs = np.diff(starts, append=len(shingles))
    terms = _terms(doc_freqs, np.add.reduceat(splitmix64(nodes), starts))
    hot_positions, hot_term_ids = hot_terms.value.find(shingles[starts])
    terms[hot_positions] = hot_term_ids

    nodes, terms, weights = _aggregate_pairs(nodes, np.repeat(terms, doc_freqs))
    return pack_records(splitmix64(nodes), n_buckets, nodes, terms, weights)


def _partition_sizes(n_buckets: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        sizes = batch["size"].to_numpy()
        yield pack_records(
            splitmix64(nodes),
            n_buckets,
            nodes,
            np.full_like(nodes, _SIZE_SENTINEL),
            sizes,
        )


def _build_term_sets(
    schema: pa.Schema, nodes: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    nodes, terms, weights = _aggregate_pairs(nodes, terms, weights)
    starts = np.flatnonzero(is_run_start(nodes))
    offsets = np.append(starts, len(nodes)).astype(np.int32)
    prefix_sums = lengths_to_offsets(weights)
    suffix_sums = (
        np.repeat(prefix_sums[offsets[1:]], np.diff(offsets)) - prefix_sums[:-1]
    )
    columns = {
        "node": nodes[starts],
        "size": weights[starts],
        "terms": pc.list_slice(pa.ListArray.from_arrays(offsets, terms), 1),
        "remaining": pc.list_slice(pa.ListArray.from_arrays(offsets, suffix_sums), 1),
    }
    has_size_and_terms = (terms[starts] == _SIZE_SENTINEL) & (np.diff(offsets) > 1)
    return build_record_batch(schema, len(starts), columns).filter(has_size_and_terms)


def _aggregate_pairs(
    major: np.ndarray, minor: np.ndarray, weights: np.ndarray | None = None
) -> tuple:
    """Return the sorted distinct pairs with their summed weights, or their counts if unweighted."""
    order = np.lexsort((minor, major))
    starts = np.flatnonzero(is_run_start(major[order], minor[order]))
    weights = np.ones(len(order), np.int64) if weights is None else weights[order]
    return major[order[starts]], minor[order[starts]], np.add.reduceat(weights, starts)
