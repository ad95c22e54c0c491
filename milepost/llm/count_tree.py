"""An R-tree for set similarity search, indexing each set by its element count per hash bucket.

In each bucket, two sets share at most the smaller of their counts. The sum of the element-wise
minima is therefore an upper bound on their overlap, and the same sum against the upper corner of a
bounding box bounds the overlap with every set inside that box.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

NUM_GROUPS = 128

_FANOUT = 8
_LEAF_SIZE = 16


def count_vector(hashes: np.ndarray) -> np.ndarray:
    return np.bincount(
        (hashes % NUM_GROUPS).astype(np.intp), minlength=NUM_GROUPS
    ).astype(np.int32)


def meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    """Check whether the Jaccard similarity is at least `threshold`. Accepts arrays or Columns."""
    numerator, denominator = threshold.as_integer_ratio()
    return (numerator + denominator) * overlap >= numerator * size_sum


class Sets(NamedTuple):
    """Count vectors, set sizes, and any additional upper bound on each set's overlap."""

    points: np.ndarray
    sizes: np.ndarray
    limits: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Sets":
        return Sets(self.points[indices], self.sizes[indices], self.limits[indices])


class _TreeNode(NamedTuple):
    """An R-tree node holding each entry's upper corner, minimum size and maximum overlap limit.

    A leaf's entries are the sets indexed by `rows`. An internal node's entries are its `children`.
    """

    entries: Sets
    rows: np.ndarray
    children: list


class CountTree:
    """An R-tree bulk-loaded top-down by sorting on the coordinate or size with the widest range."""

    def __init__(self, sets: Sets):
        self._root = self._load(sets, np.arange(len(sets.sizes)))

    def candidates(
        self, queries: Sets, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield aligned arrays of query and set indices for pairs the overlap bound cannot prune."""
        stack = [(self._root, np.arange(len(queries.sizes)))]
        while stack:
            node, query_indices = stack.pop()
            points, sizes, limits = queries.take(query_indices[:, None])
            upper_bound = np.minimum(points, node.entries.points).sum(axis=2)
            upper_bound = np.minimum(
                upper_bound, np.minimum(limits, node.entries.limits)
            )
            is_candidate = meets_jaccard_threshold(
                upper_bound, sizes + node.entries.sizes, threshold
            )
            if node.children:
                child_masks = zip(node.children, is_candidate.T)
                stack += [
                    (child, query_indices[mask])
                    for child, mask in child_masks
                    if mask.any()
                ]
            else:
                query_positions, entry_positions = np.nonzero(is_candidate)
                yield query_indices[query_positions], node.rows[entry_positions]

    def _load(self, sets: Sets, indices: np.ndarray) -> _TreeNode:
        node_sets = sets.take(indices)
        if len(indices) <= _LEAF_SIZE:
            return _TreeNode(node_sets, indices, [])
        coordinates = np.column_stack([node_sets.points, node_sets.sizes])
        order = np.argsort(coordinates[:, np.ptp(coordinates, axis=0).argmax()])
        chunks = np.array_split(
            indices[order], min(_FANOUT, -(-len(indices) // _LEAF_SIZE))
        )
        children = [self._load(sets, chunk) for chunk in chunks]
        entries = Sets(
            np.array([child.entries.points.max(axis=0) for child in children]),
            np.array([child.entries.sizes.min() for child in children]),
            np.array([child.entries.limits.max() for child in children]),
        )
        return _TreeNode(entries, indices, children)
