"""Test the prefix-filter join and connected components against a brute-force set comparison."""

import re
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from samplerounds.llm import jaccard_join, queries, shingle_sets
from samplerounds.llm.components import find_connected_components
from samplerounds.llm.pair_verification import (
    TermSet,
    overlap,
    suffix_bound,
    verify_pairs,
)
from samplerounds.runtime import ScratchScope, create_small_frame
from tests.llm.corpus import (
    run_duckdb_query,
    documents,
    apply_random_edits,
    sort_nulls_first,
    preserves_extra_columns,
    generate_text,
)
from tests.support.compare import assert_rows
from tests.support.failures import simulate_executor_loss

BASE_TEXT = generate_text("base", 200)


def reference_shingles(text, n_words=5):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(1, len(words) - n_words + 1) if words else 0)
    return frozenset(tuple(words[start : start + n_words]) for start in starts)


def reference_similar_pairs(sets, threshold=Fraction(3, 4)):
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {pair: value for pair, value in similarities.items() if value >= threshold}


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def make_edge_case_texts():
    """Build a near-threshold cluster, a chain, borderline prefixes, and short or unusual texts."""
    words = generate_text("chain", 400).split()
    rng = Random(0)
    texts = [apply_random_edits(BASE_TEXT, seed, 2 + seed % 6) for seed in range(70)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        generate_text(1, 44),
        generate_text(1, 34),
        generate_text(2, 44),
        generate_text(2, 33),
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(60)]
    texts += [
        None,
        "",
        " \n",
        "A  b\x0bC",
        "a b c",
        "É",
        "é",
        "a b c",
        texts[0].upper(),
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.fixture
def verified(monkeypatch):
    """Record every verified candidate pair, including repeat verifications."""

    def verify_and_record(pairs, *args):
        results_df = verify_pairs(pairs, *args)
        recorded_pairs.extend(frozenset(row[:2]) for row in results_df.collect())
        simulate_executor_loss(pairs.sparkSession)
        return results_df

    recorded_pairs = []
    monkeypatch.setattr(jaccard_join, "verify_pairs", verify_and_record)
    return recorded_pairs


def test_groups_match_reference_connected_components(spark, many_partitions, verified):
    texts = make_edge_case_texts()
    sets = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    roots = reference_connected_components(sets, reference_similar_pairs(sets))
    groups = jaccard_join.find_near_duplicate_groups(documents(spark, texts))
    assert sorted(groups.collect()) == sorted(
        (n, len(sets[n]), roots[n]) for n in texts
    )
    assert len(verified) == len(set(verified))


@pytest.mark.parametrize(
    ("threshold", "n_words", "max_hot"), [(0.75, 5, 0), (0.5, 2, 30)]
)
def test_finds_all_similar_pairs(spark, monkeypatch, threshold, n_words, max_hot):
    monkeypatch.setattr(shingle_sets, "MAX_HOT_SHINGLES", max_hot)
    texts = make_edge_case_texts()
    sets = {doc_id: reference_shingles(text, n_words) for doc_id, text in texts.items()}
    nodes = {
        n: min(m for m in sets if sets[m] == shingles) if shingles else n
        for n, shingles in sets.items()
    }
    expected = reference_similar_pairs(
        {node: sets[node] for node in nodes.values()}, threshold
    )
    members, pairs = jaccard_join.similar_pairs(
        documents(spark, texts), threshold, n_words
    )
    assert {row.doc_id: row.node for row in members.collect()} == nodes
    assert sorted(pairs.collect()) == [
        (*pair, float(value)) for pair, value in expected.items()
    ]


def test_large_cluster_verifies_about_one_pair_per_document(spark, verified):
    texts = {n: apply_random_edits(BASE_TEXT, n, 2) for n in range(1500)} | {
        -1: f"{BASE_TEXT} {generate_text(1, 100_000)}"
    }
    groups = jaccard_join.find_near_duplicate_groups(documents(spark, texts))
    assert sorted(groups.groupBy("component_id").count().collect()) == [
        (-1, 1),
        (0, 1500),
    ]
    assert len(verified) < 3000


def test_ineffective_first_pivot_does_not_trigger_all_pairs_comparison(
    spark, verified, monkeypatch
):
    def skip_first_pivots(postings, attempt, select_pivots=jaccard_join._pivots):
        return select_pivots(postings, attempt).filter(f"{attempt} > 0")

    monkeypatch.setattr(jaccard_join, "_pivots", skip_first_pivots)
    docs = documents(
        spark, {n: apply_random_edits(BASE_TEXT, n, 2) for n in range(300)}
    )
    assert {
        row.component_id
        for row in jaccard_join.find_near_duplicate_groups(docs).collect()
    } == {0}
    assert len(verified) < 600


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    second_text = generate_text(1, 50)
    third_text = generate_text(2, 50)
    expected = [
        (None, third_text),
        (1, None),
        (2, None),
        (3, ""),
        (4, BASE_TEXT),
        (4, second_text),
    ]
    duplicates = [
        (None, BASE_TEXT),
        (None, third_text),
        (4, BASE_TEXT),
        (5, apply_random_edits(BASE_TEXT, 0, 1)),
        (6, second_text),
        (3, ""),
    ]
    rows = jaccard_join.drop_near_duplicates(
        documents(spark, expected + duplicates)
    ).collect()
    assert sort_nulls_first(row[:2] for row in rows) == sort_nulls_first(
        expected
    ) and preserves_extra_columns(rows)


def test_query_matches_reference_sql(spark, test_data_dir):
    data_dir = f"{test_data_dir}/sf0.01"
    expected = run_duckdb_query(queries.NEAR_DUPLICATES_SQL, data_dir, "documents")
    assert_rows(queries.near_duplicates(spark, data_dir), expected)


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = pairwise(Random(0).sample(range(60), 60))
    edges = [*chain, *((999, n) for n in range(100, 300)), (5, 5)]
    with ScratchScope(spark) as scratch:
        edges_df = create_small_frame(
            spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
        )
        roots = sorted(find_connected_components(edges_df, scratch).collect())
    assert roots == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 300), 999]
    ]


WEIGHTED_SETS = st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1)


@given(WEIGHTED_SETS, st.sets(st.integers(0, 40), min_size=1))
def test_suffix_bound_never_underestimates_overlap(weights, other_terms):
    def make_term_set(terms):
        suffix_sums = np.cumsum(
            [0, *(weights.get(term, 1) for term in sorted(terms)[::-1])]
        )[::-1]
        return TermSet(suffix_sums[0], np.array(sorted(terms)), suffix_sums)

    a = make_term_set(weights)
    b = make_term_set(other_terms)
    assert min(a.size, b.size) >= suffix_bound(a, b) >= overlap(a, b)
    assert overlap(a, b) == sum(weights[term] for term in other_terms & weights.keys())
