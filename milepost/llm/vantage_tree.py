"""Vantage-point tree for maximum inner product search.

The inner product is not a metric, but Euclidean distance between unit vectors is, so the tree is
built on normalised vectors. A subtree's inner products are bounded using its closest possible
direction and its largest norm.

The tree is stored implicitly in the order of its vectors. Each subtree is a contiguous range: the
vantage point, then the nearer half of the remaining vectors, then the farther half.
"""

import math
from typing import NamedTuple

import numpy as np

from milepost.llm.text_arrays import find_run_offsets

# Upper bounds on the floating-point error in distances and dot products of unit vectors.
_DISTANCE_SLACK, _COSINE_SLACK = 1e-6, 1e-12

_RECALL_SAMPLE_SIZE = 64
_FACTOR_DECAY = 0.8


class VantagePointTree(NamedTuple):
    """Array-backed tree in which `shells[n]` has one row per child of vantage point n.

    Each row holds the child's min and max distance from that point, then its min and max norm.
    """

    ids: np.ndarray
    vectors: np.ndarray
    shells: np.ndarray
    leaf_size: int


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int
) -> VantagePointTree:
    unit_vectors, norms = _directions(vectors)
    order = np.arange(len(ids))
    shells = np.zeros((len(ids), 2, 4))
    stack = [(0, len(ids))]
    while stack:
        start, end = stack.pop()
        if end - start <= leaf_size:
            continue
        # A peripheral vantage point gives the widest spread of distances to the other points.
        node_vectors = unit_vectors[order[start:end]]
        vantage_idx = (node_vectors @ node_vectors.mean(axis=0)).argmin()
        distances = _cosine_to_euclidean(node_vectors @ node_vectors[vantage_idx])
        distances[vantage_idx] = -1
        sorted_idx = np.argsort(distances, kind="stable")
        order[start:end] = order[start:end][sorted_idx]
        for side, (child_start, child_end) in enumerate(_child_ranges(start, end)):
            min_dist, max_dist = distances[
                sorted_idx[[child_start - start, child_end - start - 1]]
            ]
            child_norms = norms[order[child_start:child_end]]
            shells[start, side] = (
                min_dist,
                max_dist,
                child_norms.min(),
                child_norms.max(),
            )
            stack.append((child_start, child_end))
    return VantagePointTree(ids[order], vectors[order], shells, leaf_size)


class BatchTreeSearch:
    """Top-k search of one tree for a batch of queries, with pruning decided per query.

    By the triangle inequality, the gap between a subtree's shell and the query's distance from the
    vantage point is a lower bound on the distance to any vector in that subtree. The subtree is
    pruned if, at `pruning_factor` times that gap, it cannot match the current k-th best score. A
    factor of 1 gives an exact search.

    `ids` and `scores` hold each query's top `k` results, padded with scores of negative infinity.
    Vectors with the query's own id are excluded. `compared` counts the inner products computed.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        pruning_factor: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._factor = pruning_factor
        self._points, self._lengths = _directions(tree.vectors)
        self._directions, self._query_lengths = _directions(queries)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.compared = 0

        # Search each query's own leaf first to get a good initial pruning threshold.
        all_query_idx = np.arange(len(queries))
        self._home = np.zeros(len(queries), np.intp)
        self._go_home(0, len(tree.ids), all_query_idx)
        self._visit(0, len(tree.ids), all_query_idx)

    def _go_home(self, start: int, end: int, query_idx: np.ndarray) -> None:
        if end - start <= self._tree.leaf_size:
            self._home[query_idx] = start
            self._offer(start, end, query_idx)
        elif len(query_idx):
            inner_gaps, outer_gaps = self._gaps(start, query_idx)
            inner_range, outer_range = _child_ranges(start, end)
            self._go_home(*inner_range, query_idx[inner_gaps <= outer_gaps])
            self._go_home(*outer_range, query_idx[inner_gaps > outer_gaps])

    def _visit(self, start: int, end: int, query_idx: np.ndarray) -> None:
        if end - start <= self._tree.leaf_size:
            self._offer(start, end, query_idx[self._home[query_idx] != start])
        elif len(query_idx):
            self._offer(start, start + 1, query_idx)
            children = zip(
                _child_ranges(start, end),
                self._gaps(start, query_idx),
                self._tree.shells[start],
            )
            for child_range, gaps, (_, _, min_norm, max_norm) in children:
                cosines = 1 - (self._factor * (gaps - _DISTANCE_SLACK).clip(0)) ** 2 / 2
                norms = np.where(cosines + _COSINE_SLACK > 0, max_norm, min_norm)
                may_match = (cosines + _COSINE_SLACK) * norms >= self._to_match(
                    query_idx
                )
                self._visit(*child_range, query_idx[may_match])

    def _to_match(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's current k-th best score, divided by the query's norm."""
        return self.scores[query_idx, -1] / self._query_lengths[query_idx]

    def _gaps(self, vantage_idx: int, query_idx: np.ndarray) -> list[np.ndarray]:
        distances = _cosine_to_euclidean(
            self._directions[query_idx] @ self._points[vantage_idx]
        )
        shells = self._tree.shells[vantage_idx]
        return [
            np.maximum(min_dist - distances, distances - max_dist)
            for min_dist, max_dist, *_ in shells
        ]

    def _offer(self, start: int, end: int, query_idx: np.ndarray) -> None:
        """Score the vectors in a range and merge them into the given queries' top-k results."""
        k = self.ids.shape[1]
        ids = self._tree.ids[start:end]
        cosines = self._directions[query_idx] @ self._points[start:end].T
        self.compared += cosines.size
        upper_bounds = (cosines + _COSINE_SLACK) * self._lengths[start:end]
        is_candidate = upper_bounds >= self._to_match(query_idx)[:, None]
        rows, columns = np.nonzero(
            is_candidate & (ids != self._query_ids[query_idx, None])
        )
        if not len(rows):
            return
        # Sum strictly left to right so that identical vectors get identical scores in any batch.
        scores = np.zeros(len(rows))
        for query_component, vector_component in zip(
            self._queries[query_idx].T, self._tree.vectors[start:end].T
        ):
            scores += query_component[rows] * vector_component[columns]

        run_offsets = find_run_offsets(rows)
        update_idx = query_idx[rows[run_offsets[:-1]]]
        candidate_counts = np.diff(run_offsets)
        fill_mask = np.arange(candidate_counts.max()) < candidate_counts[:, None]
        new_ids = np.zeros(fill_mask.shape, np.int64)
        new_scores = np.full(fill_mask.shape, -np.inf)
        new_ids[fill_mask], new_scores[fill_mask] = ids[columns], scores
        all_ids = np.hstack([self.ids[update_idx], new_ids])
        all_scores = np.hstack([self.scores[update_idx], new_scores])
        top_k_idx = np.lexsort((all_ids, -all_scores))[:, :k]
        self.ids[update_idx] = np.take_along_axis(all_ids, top_k_idx, axis=1)
        self.scores[update_idx] = np.take_along_axis(all_scores, top_k_idx, axis=1)


def tune_factor_for_recall(
    tree: VantagePointTree,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    pruning_factor: float,
    recall: float,
) -> float:
    """Lower `pruning_factor` until a sample of queries reaches the target `recall`, and return it."""
    sample = slice(None, None, math.ceil(len(query_ids) / _RECALL_SAMPLE_SIZE))
    exact = BatchTreeSearch(tree, query_ids[sample], queries[sample], k, 1)
    while pruning_factor > 1:
        approximate = BatchTreeSearch(
            tree, query_ids[sample], queries[sample], k, pruning_factor
        )
        if np.mean(approximate.scores >= exact.scores[:, -1:]) >= recall:
            return pruning_factor
        pruning_factor *= _FACTOR_DECAY
    return 1


def _child_ranges(start: int, end: int) -> list[tuple[int, int]]:
    middle = (start + 1 + end) // 2
    return [(start + 1, middle), (middle, end)]


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, rescaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    norms = max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
    return vectors / norms[:, None], norms


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * cosines).clip(0))
