"""Verify candidate pairs of weighted sets: apply a suffix filter, then compute the exact overlap."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from samplerounds.arrow_batches import Batches, runs
from samplerounds.runtime import arrow_schema, map_batches

_SUFFIX_PARTS = 8
_VERIFIED_PAIRS_SCHEMA = "visitor long, host long, overlap long"


class TermSet(NamedTuple):
    """A document's terms, ascending. ``remaining`` holds their weights' suffix sums, ending in 0."""

    size: int
    terms: np.ndarray
    remaining: np.ndarray


def suffix_bound(a: TermSet, b: TermSet) -> int:
    """Compute an upper bound on the overlap using a few binary searches.

    Both sets are split into ranges at terms taken from one of them. The overlap within each range
    is at most the smaller of the two weights.
    """
    splits_a = np.arange(_SUFFIX_PARTS + 1) * len(a.terms) // _SUFFIX_PARTS
    splits_b = np.append(b.terms.searchsorted(a.terms[splits_a[:-1]]), len(b.terms))
    suffix_a = a.remaining[splits_a]
    suffix_b = b.remaining[splits_b]
    return int(
        np.minimum(suffix_a[:-1] - suffix_a[1:], suffix_b[:-1] - suffix_b[1:]).sum()
    )


def overlap(a: TermSet, b: TermSet) -> int:
    """Count the shingles shared by both documents."""
    nearest = b.terms.take(b.terms.searchsorted(a.terms), mode="clip")
    return int((a.remaining[:-1] - a.remaining[1:])[nearest == a.terms].sum())


def verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction, n_buckets: int
) -> DataFrame:
    """Return distinct (``visitor``, ``host``) pairs with their ``overlap``, null if not a match.

    Hosts (the build side) are hashed into ``n_buckets`` buckets, and a task holds one bucket in
    memory at a time. Each visitor's set (the probe side) is shuffled once per bucket in which it
    has candidates, rather than once per pair.
    """

    def assign_bucket(node_col: str):
        return pmod(xxhash64(node_col), lit(n_buckets)).alias("bucket")

    sets = sets.select("node", "size", "terms", "remaining")
    probes = pairs.groupBy(col("visitor").alias("node"), assign_bucket("host")).agg(
        collect_set("host").alias("hosts")
    )
    bucketed = (
        sets.select("*", assign_bucket("node"))
        .unionByName(probes.join(sets, "node"), allowMissingColumns=True)
        .repartition("bucket")
        .sortWithinPartitions("bucket", col("hosts").isNotNull())
    )
    return map_batches(
        bucketed,
        partial(_verify_pair_batches, arrow_schema(_VERIFIED_PAIRS_SCHEMA), threshold),
        _VERIFIED_PAIRS_SCHEMA,
    )


def _verify_pair_batches(
    schema: pa.Schema, threshold: Fraction, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for _, bucket_batches in runs(batches, ["bucket"]):
        host_sets = {}
        for batch in bucket_batches:
            results = {name: [] for name in schema.names}
            for node, hosts, term_set in _read_term_sets(batch):
                if hosts is None:
                    host_sets[node] = term_set
                    continue
                results["visitor"] += [node] * len(hosts)
                results["host"] += hosts
                results["overlap"] += [
                    _overlap_if_similar(term_set, host_sets[host], threshold)
                    for host in hosts
                ]
            yield pa.RecordBatch.from_pydict(results, schema)


def _read_term_sets(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, list | None, TermSet]]:
    columns = (batch[name] for name in ("node", "hosts", "size", "terms", "remaining"))
    for node, hosts, size, terms, remaining in zip(*columns):
        term_set = TermSet(
            size.as_py(), terms.values.to_numpy(), np.append(remaining.values, 0)
        )
        yield node.as_py(), hosts.as_py(), term_set


def _overlap_if_similar(a: TermSet, b: TermSet, threshold: Fraction) -> int | None:
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = -(-numerator * (a.size + b.size) // (numerator + denominator))
    if suffix_bound(a, b) < min_overlap:
        return None
    n_shared = overlap(a, b)
    return n_shared if n_shared >= min_overlap else None
