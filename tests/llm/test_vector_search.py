"""Tests for branch-and-bound vector search against brute-force scoring."""

import numpy as np
import pytest

from kithwork.llm import queries, sql
from kithwork.llm.vector_search import ColumnBlock, top_inner_products
from tests.llm.support import assert_matches_sql, table, with_conflicting_columns
from tests.support import rows


def make_vectors(spark, records):
    return with_conflicting_columns(
        table(spark, records, "vec_id long, embedding array<double>"), "score"
    )


def test_matches_sql(spark, sample_data):
    result = queries.nearest_vectors(spark, sample_data)
    assert_matches_sql(result, sample_data, sql.NEAREST_VECTORS)


def test_breaks_ties_across_many_blocks(spark):
    matrix = np.random.default_rng(1).integers(-3, 4, (900, 13)).astype(float)
    matrix[::3], matrix[10] = matrix[0], 0
    vectors = make_vectors(spark, enumerate(matrix.tolist()))
    expected = []
    for query_id in range(0, 900, 10):
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    result = top_inner_products(
        vectors.filter("vec_id % 10 = 0"), vectors, k=7, block_values=2000
    )
    assert rows(result) == expected


def test_edge_case_rows(spark):
    invalid = [(5, None), (6, [1, None]), (7, [np.nan]), (8, [-np.inf]), (None, [9.0])]
    vectors = make_vectors(
        spark, [(1, [1, 2]), (1, [1, 2]), (2, [3]), (3, []), *invalid]
    )
    result = top_inner_products(
        vectors.filter("vec_id <> 3"), vectors, exclude_self=False
    )
    assert rows(result) == [
        *[(1, 1, 1, 5), (1, 2, 2, 3), (1, 3, 3, 0)],
        *[(2, 1, 2, 9), (2, 2, 1, 3), (2, 3, 3, 0)],
    ]
    empty = make_vectors(spark, [])
    assert rows(top_inner_products(empty, vectors)) == []
    assert rows(top_inner_products(vectors, empty)) == []


def test_integer_scores_are_exact_beyond_double_precision(spark):
    records = [(i, [2**30, i]) for i in range(40)]
    vectors = table(spark, records, "vec_id long, embedding array<int>")
    result = top_inner_products(vectors.filter("vec_id = 1"), vectors, k=2)
    assert rows(result) == [(1, 1, 39, 2**60 + 39), (1, 2, 38, 2**60 + 38)]


@pytest.mark.parametrize("scale", [1e-12, 1, 1e12])
def test_bounds_prune_most_candidates_and_preserve_top_k(scale):
    rng = np.random.default_rng(2)
    matrix = scale * rng.normal(size=(5000, 64)) * rng.uniform(0.1, 1, 64)
    block = ColumnBlock(np.arange(5000), matrix)
    for query in matrix[:20]:
        assert len(block.survivors(query, 10)) < 20
        assert (
            block.best(query, 10)[0].tolist()
            == np.argsort(-(matrix @ query))[:10].tolist()
        )


@pytest.mark.parametrize("n_ahead", [0, 2, 9, 50])
def test_returns_top_k_at_or_above_cross_block_threshold(n_ahead):
    rng = np.random.default_rng(7)
    vectors = rng.integers(-2, 3, (500, 16))
    block = ColumnBlock(np.arange(500), vectors)
    for query in [*vectors[:40], np.zeros(16, int)]:
        scores = vectors @ query
        order = np.argsort(-scores, kind="stable")
        for threshold in (int(scores[order[n_ahead]]), int(scores[order[n_ahead]]) + 1):
            expected = [i for i in order[:10] if scores[i] >= threshold]
            assert block.best(query, 10, threshold)[0].tolist() == expected


def test_unreachable_threshold_prunes_all_candidates():
    vectors = np.random.default_rng(8).normal(size=(500, 16))
    assert (
        len(ColumnBlock(np.arange(500), vectors).survivors(vectors[0], 10, 1000.0)) == 0
    )
