"""Tests for exact top-k search and its cover tree index, checked against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.helpers import make_embeddings, collect_by_key, collect_rows
from tickflow.llm import cover_tree, top_k


def brute_force_top_k(queries, data, k, exclude_self=True):
    result = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in data
            if not (exclude_self and vec_id == query_id)
        ]
        result += [
            (query_id, i + 1, v, -score)
            for i, (score, v) in enumerate(sorted(scored)[:k])
        ]
    return sorted(result)


def run_top_k(spark, queries, data, k, **options):
    tables = (make_embeddings(spark, rows, pa.int64()) for rows in (queries, data))
    return sorted(collect_rows(top_k.top_k(*tables, k, **options)))


def make_clustered_vectors(rng, count):
    centers = rng.integers(-200, 200, (12, 8))
    return centers[rng.integers(0, 12, count)] + rng.integers(-5, 6, (count, 8))


DISTRIBUTIONS = {
    "spread out": lambda rng: rng.integers(-20, 20, (900, 24)),
    "in clusters": lambda rng: make_clustered_vectors(rng, 900),
    "full of ties": lambda rng: rng.integers(-1, 2, (900, 2)),
    "a third alike": lambda rng: np.vstack(
        [make_clustered_vectors(rng, 600), np.full((300, 8), 99)]
    ),
    "beyond doubles": lambda rng: 10**9 + rng.integers(0, 3, (900, 4)),
}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_top_k_matches_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    data = list(enumerate(rng.permutation(DISTRIBUTIONS[shape](rng)).tolist()))
    assert run_top_k(spark, data[::4], data, 7, block_rows=200) == brute_force_top_k(
        data[::4], data, 7
    )


def test_cover_tree_satisfies_invariants_and_prunes_most_pairs():
    points = make_clustered_vectors(np.random.default_rng(2), 4000)
    tree = cover_tree.CoverTree.build(np.arange(4000), points)
    tree = cover_tree.CoverTree.from_bytes(tree.to_bytes())
    assert (tree.points == points[tree.ids]).all()
    for node, (start, size) in enumerate(zip(tree.start, tree.size, strict=True)):
        offsets = (
            tree.points[start : start + size].astype(float)
            - tree.points[tree.center[node]]
        )
        assert np.linalg.norm(offsets, axis=1).max() == pytest.approx(tree.radius[node])
        if len(children := tree.first_child[node] + np.arange(tree.children[node])):
            assert tree.center[children[0]] == tree.center[node]
            assert tree.size[children].sum() == size

    lower_bounds = np.full(4000, cover_tree.NO_LOWER_BOUND)
    cover_tree.search(tree, tree, 5, lower_bounds, skip_own=False)
    assert (lower_bounds == np.sort(points[tree.ids] @ points.T)[:, -5]).all()
    pairs = cover_tree._find_candidate_leaf_pairs(tree, tree, lower_bounds)
    assert (
        sum(len(rows) * tree.size[leaves].sum() for rows, leaves, _ in pairs)
        < 4000**2 / 5
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [0, 0]), (3, []), (4, [-3]), (-5, [1, 2, 9])]
    ignored_rows = [
        (6, None),
        (7, [1, None]),
        (8, [2**40, 0]),
        (None, [5, 5]),
        (1, [1, 2]),
    ]
    rows = valid_rows + ignored_rows
    assert run_top_k(spark, rows, rows, 20) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )
    assert run_top_k(spark, rows, rows, 1, skip_own=False) == brute_force_top_k(
        valid_rows, valid_rows, 1, False
    )


@pytest.mark.parametrize(("queries", "data"), [(0, 0), (1, 0), (0, 1), (1, 1)])
def test_returns_no_rows_without_candidate_pairs(spark, queries, data):
    assert run_top_k(spark, [(1, [1])] * queries, [(1, [1])] * data, 3) == []


def test_quantize_rounds_down(spark):
    vectors = make_embeddings(
        spark, [(1, [0.02, -0.001, 1.0, math.nan, -math.inf, 1e300, None])]
    )
    quantized = collect_by_key(vectors, "vec_id", top_k.quantize("embedding", 64))
    assert quantized == {1: [1, -1, 64, None, None, None, None]}
