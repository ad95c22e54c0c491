"""Tests for nearest-neighbour tree search against brute-force inner products."""

import math

import numpy as np
import pytest

from milepost.llm.neighbours import build_index, recall, search_index
from milepost.llm.vantage_tree import (
    BatchTreeSearch,
    build_tree,
    tune_factor_for_recall,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_knn(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        query = np.array(vectors[query_id])
        candidate_ids = [
            n for n in vectors if n != query_id and len(vectors[n]) == len(query)
        ]
        top_k = sorted((-np.cumsum(query * vectors[n])[-1], n) for n in candidate_ids)[
            :k
        ]
        rows += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return rows


@pytest.mark.parametrize("shape", ["lengths differ", "many ties", "one third copies"])
def test_search_is_exact_with_factor_one(spark, shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(600, 4)) * rng.lognormal(size=(600, 1))
    if shape == "many ties":
        points = rng.choice([-1.0, 1.0, 2.0], (600, 4))
    elif shape == "one third copies":
        points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = spark.createDataFrame(vectors.items(), SCHEMA)
    index = build_index(df, shard_values=900, leaf_size=4)
    neighbours = search_index(
        index, df.filter("vec_id % 10 = 0"), k=7, block_values=100
    )
    assert index.count() == 3
    assert collect_sorted(neighbours) == brute_force_knn(vectors, range(0, 600, 10), 7)


def test_larger_factor_trades_recall_for_fewer_comparisons():
    points = np.random.default_rng(0).normal(size=(4000, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = build_tree(np.arange(4000), points, 8)
    ids = np.arange(100)
    exact, relaxed, coarse = (
        BatchTreeSearch(tree, ids, points[ids], 10, factor) for factor in (1, 2, 20)
    )

    def compute_recall(search: BatchTreeSearch) -> float:
        return np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact.ids, search.ids)
            ]
        )

    assert 0.6 * 400_000 > exact.compared > 2 * relaxed.compared > 4 * coarse.compared
    assert compute_recall(relaxed) >= 0.9 > compute_recall(coarse)
    tuned_factor = tune_factor_for_recall(tree, ids, points[ids], 10, 20, recall=0.95)
    assert (
        tuned_factor > 1
        and compute_recall(BatchTreeSearch(tree, ids, points[ids], 10, tuned_factor))
        >= 0.9
    )


def test_large_norm_outlier_does_not_degrade_recall():
    points = np.random.default_rng(0).normal(size=(2000, 32))
    points[-1] *= 1000
    tree = build_tree(np.arange(2000), points, 16)
    ids = np.arange(100)
    exact, relaxed = (
        BatchTreeSearch(tree, ids, points[ids], 10, factor) for factor in (1, 3)
    )
    assert np.mean(relaxed.scores >= exact.scores[:, -1:]) >= 0.9


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [-2.0, 1.0],
        2: [1e-200, 0.0],
        3: [1.0, 1.0, 1.0],
        -4: [3e100, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [-2.0, 1.0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*rows, (1, [5.0, 5.0])], SCHEMA)
    )
    neighbours = search_index(build_index(df, leaf_size=2), df, k=20)
    assert collect_sorted(neighbours) == brute_force_knn(
        valid_vectors, sorted(valid_vectors), 20
    )
    assert recall(neighbours.filter("rank = 1"), neighbours) == pytest.approx(1 / 3)
