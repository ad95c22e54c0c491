"""Executor-side Douglas-Peucker simplification of position time series.

A span is the range between two consecutive retained points. Errors are scaled by the duration of
their span, so they stay integers and ties are exact.
"""

import sys
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum vectorized depth. Spans still unresolved by then split off only a few points per level.
_ARRAY_LEVELS = 40
# Scaled errors fit in int64 for spans shorter than this many seconds.
_ARRAY_SECONDS = 1 << 30


def simplify_tracks(
    batches: Iterator[pd.DataFrame], tolerance: int
) -> Iterator[pd.DataFrame]:
    """Simplify points sorted by track and time. Each track begins at its `track_start_s`."""
    pending = []
    for batch in batches:
        starts = np.flatnonzero(batch.time_s == batch.track_start_s)
        if len(starts):
            yield _simplify_points(
                pd.concat([*pending, batch[: starts[-1]]]), tolerance
            )
            pending, batch = [], batch[starts[-1] :]
        pending.append(batch)
    if pending:
        yield _simplify_points(pd.concat(pending), tolerance)


def _simplify_points(points: pd.DataFrame, tolerance: int) -> pd.DataFrame:
    """Split all spans one level per vectorized pass, then fall back to path hulls for the rest."""
    time = points.time_s.to_numpy(np.int64)
    pos = points.pos.to_numpy(np.int64)
    is_track_start = time == points.track_start_s.to_numpy()
    keep_mask = is_track_start | np.roll(is_track_start, -1)

    endpoints = np.flatnonzero(keep_mask)
    candidates = np.flatnonzero(~keep_mask)
    next_endpoint = np.searchsorted(endpoints, candidates)
    left = endpoints[next_endpoint - 1]
    right = endpoints[next_endpoint]
    for _ in range(_ARRAY_LEVELS):
        span_s = time[right] - time[left]
        elapsed = time[candidates] - time[left]
        if not candidates.size or span_s.max() >= _ARRAY_SECONDS:
            break
        error = np.abs(
            (pos[candidates] - pos[left]) * span_s - (pos[right] - pos[left]) * elapsed
        )

        is_span_start = np.diff(left, prepend=-1) != 0
        span_starts = np.flatnonzero(is_span_start)
        span_idx = np.cumsum(is_span_start) - 1
        max_error = np.maximum.reduceat(error, span_starts)[span_idx]
        pivot = np.minimum.reduceat(
            np.where(error == max_error, candidates, right), span_starts
        )[span_idx]

        exceeds_tolerance = max_error > tolerance * span_s
        keep_mask[pivot[exceeds_tolerance]] = True
        is_unresolved = exceeds_tolerance & (candidates != pivot)
        left = np.where(candidates > pivot, pivot, left)[is_unresolved]
        right = np.where(candidates < pivot, pivot, right)[is_unresolved]
        candidates = candidates[is_unresolved]

    for first, last in zip(np.unique(left), np.unique(right)):
        span = slice(first, last + 1)
        keep_mask[span][
            list(_find_split_points(time[span].tolist(), pos[span].tolist(), tolerance))
        ] = True
    return points[keep_mask]


def _find_split_points(
    time: list[int], pos: list[int], tolerance: int
) -> Iterator[int]:
    """Yield the interior indices to keep, in O(n log n) using Hershberger-Snoeyink path hulls.

    The point farthest from a line is a vertex of the convex hull. Hulls are built outwards from a
    span's midpoint, so after a split the part containing the midpoint reuses them by undoing their
    latest insertions. Only the other part, at most half of the original span, needs new hulls.
    """
    stack = [(0, len(time) - 1)]
    while stack:
        first, last = stack.pop()
        middle = (first + last) // 2
        halves = range(middle, first - 1, -1), range(middle, last + 1)
        hulls = [_Hull(time, pos, half, side) for half in halves for side in (1, -1)]
        while True:
            span_s, span_ft = time[last] - time[first], pos[last] - pos[first]
            intercept = pos[first] * span_s - time[first] * span_ft
            vertices = sorted(hull.farthest(span_s, span_ft) for hull in hulls)
            errors = [
                abs(pos[i] * span_s - time[i] * span_ft - intercept) for i in vertices
            ]
            if (max_error := max(errors)) <= tolerance * span_s:
                break
            yield (pivot := vertices[errors.index(max_error)])
            if pivot <= middle:
                subspan = (first, pivot)
                first = pivot
                hulls_to_shrink = hulls[:2]
            else:
                subspan = (pivot, last)
                last = pivot
                hulls_to_shrink = hulls[2:]
            for hull in hulls_to_shrink:
                hull.shrink_to(abs(pivot - middle) + 1)
            if subspan[1] - subspan[0] > 1:
                stack.append(subspan)


class _Hull:
    """The upper (`side` 1) or lower (-1) convex hull of points that are added in order."""

    def __init__(self, time: list[int], pos: list[int], indices: range, side: int):
        self._time = time
        self._pos = pos
        self._side = side
        self._forwards = indices.step > 0
        # Undo log: the hull size after each insertion, and the vertex that it overwrote.
        self._sizes, self._displaced = [], []
        vertices = [0] * len(indices)
        size = 0
        orientation = side * indices.step
        for i in indices:
            while size > 1:
                a, b = vertices[size - 2], vertices[size - 1]
                rise, run = pos[i] - pos[a], time[i] - time[a]
                if (
                    orientation * ((pos[b] - pos[a]) * run - (time[b] - time[a]) * rise)
                    > 0
                ):
                    break
                size -= 1
            self._displaced.append(vertices[size])
            vertices[size] = i
            self._sizes.append(size := size + 1)
        self._corners = vertices

    def shrink_to(self, n_points: int) -> None:
        while len(self._sizes) > n_points:
            self._corners[self._sizes.pop() - 1] = self._displaced.pop()

    def farthest(self, span_s: int, span_ft: int) -> int:
        """Return the earliest vertex farthest to this side of a line of slope span_ft / span_s."""
        time = self._time
        pos = self._pos
        vertices = self._corners

        def is_at_or_past_peak(i: int) -> bool:
            a, b = vertices[i], vertices[i + 1]
            gain = self._side * (
                (pos[b] - pos[a]) * span_s - (time[b] - time[a]) * span_ft
            )
            return gain <= 0 if self._forwards else gain < 0

        return vertices[
            bisect_left(range(self._sizes[-1] - 1), True, key=is_at_or_past_peak)
        ]
