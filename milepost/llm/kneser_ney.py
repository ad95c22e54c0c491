"""Interpolated Kneser-Ney language models over integer symbol ids.

An n-gram is encoded as a single integer with one digit per symbol, using the vocabulary size as
the base.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from milepost.llm.text_arrays import lookup_sorted

DISCOUNT = 0.75


class _NgramLevel(NamedTuple):
    """Discounted probabilities of the observed n-grams and backoff weights of their contexts."""

    ngrams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    left_over: np.ndarray


class KneserNey:
    """A Kneser-Ney model estimated from the counts of sorted n-grams of a single order.

    Lower orders use continuation counts, the number of distinct preceding symbols. Each of the
    `open_symbols` represents many different words, so it contributes its full count instead. The
    unigram level is interpolated with `backoff`, a distribution over all symbols.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        order: int,
        backoff: np.ndarray,
        open_symbols: Sequence[int] = (),
    ):
        self._backoff = backoff
        self._levels = []
        base = len(backoff)
        for length in range(order, 0, -1):
            contexts, context_idx, n_successors = np.unique(
                ngrams // base, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts, len(contexts))
            discounted_probs = (counts - DISCOUNT) / totals[context_idx]
            self._levels.insert(
                0,
                _NgramLevel(
                    ngrams, discounted_probs, contexts, DISCOUNT * n_successors / totals
                ),
            )
            first_symbols, suffixes = np.divmod(ngrams, base ** (length - 1))
            ngrams, suffix_idx = np.unique(suffixes, return_inverse=True)
            counts = np.bincount(
                suffix_idx, np.where(np.isin(first_symbols, open_symbols), counts, 1)
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol given its context."""
        base = len(self._backoff)
        probs = self._backoff[ngrams % base]
        for length, level in enumerate(self._levels, 1):
            suffixes = ngrams % base**length
            backoff_weights = lookup_sorted(
                level.contexts, level.left_over, suffixes // base, 1.0
            )
            probs = (
                lookup_sorted(level.ngrams, level.shares, suffixes, 0.0)
                + backoff_weights * probs
            )
        return probs


def shared_backoff(ngrams: np.ndarray, n_symbols: int) -> np.ndarray:
    """Estimate a backoff distribution from continuation counts pooled over all classes."""
    symbols, counts = np.unique(
        np.unique(ngrams % n_symbols**2) % n_symbols, return_counts=True
    )
    uniform = np.full(n_symbols, 1 / n_symbols)
    return KneserNey(symbols, counts, 1, uniform).probabilities(np.arange(n_symbols))
