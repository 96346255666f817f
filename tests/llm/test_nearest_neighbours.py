"""Test the k-nearest-neighbour block join against brute-force scoring."""

import math

import numpy as np
import pytest

from samplerounds.llm import queries
from samplerounds.llm.nearest_neighbours import (
    find_nearest_neighbours,
    quantise,
    compute_score_bounds,
    prune_candidates,
)
from samplerounds.runtime import create_small_frame
from tests.llm.corpus import run_duckdb_query
from tests.support.compare import assert_rows
from tests.support.frames import get_physical_plan

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def table(spark, pairs):
    rows = [
        {"vec_id": n, "embedding": vector, "length": 0, "block": 0}
        for n, vector in pairs
    ]
    return create_small_frame(
        spark, rows, "vec_id long, embedding array<float>, length int, block int"
    )


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = (
            (n, v) for n, v in vectors.items() if n != query_id and len(v) == len(query)
        )
        ranked = sorted(
            (-math.fsum(a * b for a, b in zip(query, v)), n) for n, v in candidates
        )
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("length", [1, 64, 2000])
def test_dot_products_are_within_score_bounds(length):
    rng = np.random.default_rng(0)
    vectors = rng.standard_cauchy((200, length)) * 10.0 ** rng.integers(
        -30, 30, (200, 1)
    )
    block = quantise(np.arange(200), vectors)
    lower, upper = compute_score_bounds(block, block)
    assert block.codes.dtype == np.int8
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()


def test_pruning_leaves_few_pairs_to_rescore():
    block = quantise(np.arange(5000), np.random.default_rng(0).normal(size=(5000, 64)))
    assert (
        50 * 20 <= len(prune_candidates(block.rows(slice(50)), block, 20)[0]) <= 50 * 50
    )


def test_multi_block_join_matches_brute_force_with_ties_and_edge_cases(
    spark, many_partitions, capsys
):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(600, 8)) * rng.lognormal(size=(600, 1))).astype(
        np.float32
    )
    matrix[::3] = 3 * matrix[1]
    vectors = dict(enumerate(matrix.tolist())) | {
        -20: [1.0],
        -21: [-2.0],
        -40: [1.0, 2.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None] + [9.0] * 7,
        [math.nan] * 8,
        [math.inf] * 8,
    ]
    edge_cases = [
        *zip(range(1000, 2000, 20), invalid_vectors),
        (None, [99.0] * 8),
        (20, vectors[20]),
    ]
    vectors_df = table(spark, [*vectors.items(), *edge_cases])

    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=7, block_values=100
    )
    plan = get_physical_plan(neighbours_df, capsys)
    expected = brute_force_knn(vectors, [n for n in vectors if n % 20 == 0], 7)
    assert_rows(neighbours_df, expected, NEIGHBOURS_SCHEMA, 1e-13)
    assert not any(
        keyword in plan for keyword in ("Cartesian", "NestedLoop", "Broadcast")
    )


def test_returns_no_neighbours_without_other_candidates(spark):
    single_row_df = table(spark, [(1, [1.0])])
    assert find_nearest_neighbours(single_row_df, single_row_df, 3).collect() == []
    assert (
        find_nearest_neighbours(
            single_row_df.limit(0), single_row_df.limit(0), 3
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, test_data_dir):
    data_dir = f"{test_data_dir}/sf0.01"
    expected = run_duckdb_query(
        queries.EMBEDDING_NEIGHBOURS_SQL, data_dir, "embeddings"
    )
    assert_rows(
        queries.embedding_neighbours(spark, data_dir), expected, tolerance=1e-14
    )
