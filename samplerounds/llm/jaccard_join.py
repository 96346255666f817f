"""Exact Jaccard similarity self-join on word n-grams, using prefix filtering (Xiao et al., 2008).

When every set is sorted from rarest to most frequent term, two similar sets must share a term in
their prefixes, so prefix terms serve as the join key. The length and positional filters prune pairs
during the join, the suffix filter prunes after it, and each remaining pair is verified once.

A document is represented by its set of distinct ``n_words``-word shingles. Text is split on ASCII
whitespace and only A-Z is lowercased. A shorter text yields a single shingle; null or blank text
yields an empty set and matches nothing. Documents with identical sets are collapsed into one *node*.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    struct,
    when,
    xxhash64,
)

from samplerounds.functions.numbers import integer_divide
from samplerounds.llm.columns import document_key, text_or_empty
from samplerounds.llm.components import find_connected_components
from samplerounds.llm.pair_verification import verify_pairs
from samplerounds.llm.shingle_sets import (
    BUCKET_SIZE,
    find_shared_terms,
    compute_shingle_stats,
)
from samplerounds.llm.text_batches import ensure_min_partitions
from samplerounds.runtime import (
    ScratchScope,
    release_shuffles,
    shuffle_partitions,
    create_small_frame,
    materialise,
)

WORDS_PER_SHINGLE = 5
JACCARD_THRESHOLD = 0.75

# Run pivot rounds while the estimated join output exceeds this many rows per input posting.
_ROWS_PER_POSTING = 4
# If a round leaves more than this fraction of the join, raise the row budget by this factor.
_USEFUL_SHRINK, _GIVING_WAY = 0.75, 16


class SimilarityGraph(NamedTuple):
    """The similarity graph of a corpus, with exact duplicates collapsed into one node.

    ``members`` has one row per input row: ``doc_id``, ``n_shingles`` and ``node``, which is shared
    by documents with identical sets. ``pairs`` has ``node_a`` < ``node_b`` and their ``similarity``.
    If ``doc_id`` is a unique key, a node's id is the minimum id of its members.
    """

    members: DataFrame
    pairs: DataFrame


def similar_pairs(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    n_words: int = WORDS_PER_SHINGLE,
) -> SimilarityGraph:
    """Find all pairs of distinct shingle sets with Jaccard similarity of at least ``threshold``.

    A cluster of near-duplicates has quadratically many pairs; ``find_near_duplicate_groups`` avoids
    enumerating them.
    """
    with ScratchScope(docs.sparkSession) as scratch:
        join = _PrefixJoin(docs, threshold, n_words, scratch)
        join.verify(
            _find_all_candidates(
                join.postings, scratch.store(_group_postings(join.postings))
            )
        )
        sizes = join.sets.select("node", "size")
        union_size = col("visitor_size") + col("host_size") - col("overlap")
        pairs = (
            join.links()
            .join(sizes.toDF("visitor", "visitor_size"), "visitor")
            .join(sizes.toDF("host", "host_size"), "host")
            .select(
                least("visitor", "host").alias("node_a"),
                greatest("visitor", "host").alias("node_b"),
                (col("overlap") / union_size).alias("similarity"),
            )
        )
        return SimilarityGraph(
            materialise(join.members, "members"), materialise(pairs, "similar-pairs")
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    n_words: int = WORDS_PER_SHINGLE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the minimum id in the row's connected component, and is null only if no
    member has an id. Duplicate rows are treated like any other duplicates, and rows with the same
    id but different text are separate documents. Other columns are ignored.
    """
    return _assign_components(docs, threshold, n_words).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    n_words: int = WORDS_PER_SHINGLE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Documents without words match nothing, so all are kept; duplicate rows are kept only once.
    """
    representatives = (
        _assign_components(docs, threshold, n_words)
        .filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("root", "key")
        .count()
        .groupBy("root")
        .agg(F.min("key").alias("key"), min_by("count", "key").alias("n_rows"))
    )
    representatives = materialise(representatives.drop("root"), "group-leaders")
    keyed_docs = docs.select(document_key(docs).alias("key"), struct("*").alias("row"))
    if not representatives.filter("n_rows > 1").isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(["key"])
    return keyed_docs.join(representatives.hint("shuffle_hash"), "key", "semi").select(
        "row.*"
    )


class _PrefixJoin:
    """Prefix join state: the materialised term sets, their postings and the pairs verified so far."""

    def __init__(
        self, docs: DataFrame, threshold: float, n_words: int, scratch: ScratchScope
    ):
        if not 0 < threshold <= 1 or n_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle must have words"
            )
        spark = docs.sparkSession
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._scratch = scratch

        texts = docs.select(
            col("doc_id").cast("long"),
            document_key(docs).alias("node"),
            text_or_empty().cast("binary").alias("text"),
        )
        texts = ensure_min_partitions(texts)
        shingle_stats = compute_shingle_stats(texts, n_words, scratch)
        self.members = (
            shingle_stats.documents.withColumnRenamed("node", "key")
            .join(shingle_stats.nodes, ["digest", "size"], "left")
            .select(
                "doc_id",
                "key",
                col("size").alias("n_shingles"),
                coalesce("node", "key").alias("node"),
            )
        )

        sets = find_shared_terms(texts, n_words, shingle_stats)
        self.sets = scratch.store(sets.filter(self._in_prefix(col("remaining")[0])))
        release_shuffles(spark)
        n_terms = self.sets.agg(F.sum("size")).first()[0] or 0
        self._n_buckets = max(
            shuffle_partitions(spark), math.ceil(n_terms / BUCKET_SIZE)
        )
        self.postings = self._postings()
        self._verified = create_small_frame(
            spark, [], "visitor long, host long, overlap long"
        )

    def _in_prefix(self, remaining: Column) -> Column:
        """Check whether a set can meet the threshold using only its last ``remaining`` shingles."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return remaining * denominator >= col("size") * numerator

    def _postings(self) -> DataFrame:
        """Build one posting per node and prefix term, with ``root`` initialised to the node itself.

        If a term is the first that two sets share, their overlap is at most either set's
        ``remaining`` count. This bounds the size of a matching set by ``reach``, which implements
        the positional filter and, at the first position, the length filter.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        max_match_size = integer_divide(
            col("remaining") * (numerator + denominator), numerator
        ) - col("size")
        return (
            self.sets.select("node", "size", inline(arrays_zip("terms", "remaining")))
            .filter(self._in_prefix(col("remaining")))
            .select(
                col("terms").alias("term"),
                "node",
                "size",
                max_match_size.alias("reach"),
                col("node").alias("root"),
            )
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Verify previously unseen (``visitor``, ``host``) pairs and return those that match."""
        pair_key = [
            expr("least(visitor, host) AS low"),
            expr("greatest(visitor, host) AS high"),
        ]
        new_pairs = (
            candidates.groupBy(pair_key)
            .agg(F.min("visitor").alias("visitor"), F.max("host").alias("host"))
            .join(self._verified.select(pair_key), ["low", "high"], "anti")
        )
        results = verify_pairs(new_pairs, self.sets, self._threshold, self._n_buckets)
        results = self._scratch.store(results)
        release_shuffles(results.sparkSession)
        self._verified = self._verified.union(results)
        return results.filter("overlap IS NOT NULL").select("visitor", "host")

    def links(self) -> DataFrame:
        """Return all matching pairs found so far, with their ``overlap``."""
        return self._verified.filter("overlap IS NOT NULL")


def _assign_components(docs: DataFrame, threshold: float, n_words: int) -> DataFrame:
    with ScratchScope(docs.sparkSession) as scratch:
        join = _PrefixJoin(docs, threshold, n_words, scratch)
        members = join.members.join(
            _find_component_roots(join, scratch), "node", "left"
        )
        members = scratch.store(members.withColumn("root", coalesce("root", "node")))
        component_ids = scratch.store(
            members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        )
        return materialise(members.join(component_ids, "root"), "near-duplicates")


def _find_component_roots(join: _PrefixJoin, scratch: ScratchScope) -> DataFrame:
    """Find the connected components of the similarity graph, skipping already connected pairs.

    While the estimated join is large, each node is first compared with a single pivot, which
    connects a cluster of near-duplicates in linear time. The final join covers every
    cross-component candidate, so pivots affect only the cost, never the result.
    """
    postings = join.postings
    roots = create_small_frame(postings.sparkSession, [], "node long, root long")
    max_rows_per_posting = _ROWS_PER_POSTING
    prev_join_size = math.inf
    for attempt in count():
        groups = scratch.store(_group_postings(postings))
        n_postings, join_size = _estimate_join_size(groups)
        if not join_size:
            return roots
        if join_size > _USEFUL_SHRINK * prev_join_size and attempt > 1:
            max_rows_per_posting *= _GIVING_WAY
        is_final_round = join_size <= max_rows_per_posting * n_postings
        if is_final_round:
            candidates = _find_all_candidates(postings, groups)
        else:
            candidates = _find_pivot_candidates(
                postings, scratch.store(_pivots(postings, attempt))
            )
        edges = join.verify(candidates)
        if not edges.isEmpty():
            roots = find_connected_components(roots.union(edges), scratch)
        if is_final_round:
            return roots
        relabelled = postings.drop("root").join(roots, "node", "left")
        postings = scratch.store(
            relabelled.withColumn("root", coalesce("root", "node"))
        )
        prev_join_size = join_size


def _group_postings(postings: DataFrame) -> DataFrame:
    """Aggregate the posting count and the loosest filter bounds per term and component."""
    return postings.groupBy("term", "root").agg(
        F.count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )


def _estimate_join_size(groups: DataFrame) -> tuple[float, float]:
    """Return the posting count and an upper bound on the pairs the join would compare."""
    n = col("n").cast("double")
    indexed = _is_in_index_prefix().cast("int")
    by_term = groups.groupBy("term").agg(
        F.sum(n).alias("postings"),
        (F.sum(n) * F.sum(n * indexed) - F.sum(n * n * indexed)).alias("pairs"),
    )
    return tuple(by_term.agg(F.sum("postings"), F.sum("pairs")).first())


def _is_in_index_prefix() -> Column:
    """Check whether a posting is in the shorter prefix used for the smaller set of a pair."""
    return col("reach") >= col("size")


def _is_candidate_pair(a: str, b: str) -> Column:
    """Build the join condition for two aliased tables of postings or posting groups.

    Rows must share a term, belong to different components and pass the size filters.
    """
    return expr(
        f"{a}.term = {b}.term AND {a}.root != {b}.root "
        f"AND {a}.size <= {b}.reach AND {b}.size <= {a}.reach"
    )


def _pivots(postings: DataFrame, attempt: int) -> DataFrame:
    """Select one posting per term and size bucket that is likely to match the others.

    The first attempt picks the set with the smallest fraction of rarer terms, which is closest to
    the centre of its cluster. That set may be an excerpt, so the second attempt picks the largest
    ``reach``. Later attempts pick pseudo-randomly by hash.
    """
    tiebreaker = xxhash64("node", lit(attempt))
    distance = [col("size") / col("reach"), -col("reach"), lit(0)][min(attempt, 2)]
    pivot = struct(
        distance.alias("distance"),
        tiebreaker.alias("lot"),
        "node",
        "root",
        "size",
        "reach",
    )
    return (
        postings.filter(_is_in_index_prefix())
        .groupBy("term", floor(2 * log2("size")))
        .agg(F.min(pivot).alias("pivot"))
        .select("term", "pivot.*")
    )


def _find_pivot_candidates(postings: DataFrame, pivots: DataFrame) -> DataFrame:
    """Pair each node with the best pivot from another component that shares a prefix term."""
    best_pivot = F.min(struct("pivot.distance", "pivot.lot", "pivot.node"))["node"]
    return (
        postings.alias("own")
        .join(pivots.alias("pivot"), _is_candidate_pair("own", "pivot"))
        .groupBy(col("own.node").alias("host"))
        .agg(best_pivot.alias("visitor"))
    )


def _find_all_candidates(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Find all cross-component node pairs that share a prefix term and pass the filters.

    Each posting is joined first to the other components containing its term, then to their members,
    so pairs within a component are never generated. The node with many candidates becomes the probe
    side (``visitor``).
    """
    targets = (
        postings.alias("own")
        .join(
            groups.filter(_is_in_index_prefix()).alias("group"),
            _is_candidate_pair("own", "group"),
        )
        .filter("group.size <= own.size")
        .select(
            "own.*",
            col("group.root").alias("target"),
            col("group.n").alias("n_partners"),
        )
    )
    endpoints = [col("larger.node"), col("smaller.node")]
    ordered_pair = when(col("n_partners") > 1, array(endpoints)).otherwise(
        array(endpoints[::-1])
    )
    return (
        targets.alias("larger")
        .join(
            postings.filter(_is_in_index_prefix()).alias("smaller"),
            _is_candidate_pair("larger", "smaller")
            & expr("larger.target = smaller.root"),
        )
        .filter("(smaller.size, smaller.node) < (larger.size, larger.node)")
        .select(ordered_pair[0].alias("visitor"), ordered_pair[1].alias("host"))
    )
