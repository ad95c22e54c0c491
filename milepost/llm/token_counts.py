"""Compute exact token counts for every prefix of a text using dynamic programming.

The encoding of a prefix is that of a shorter prefix plus one token, so
`count[end] = count[end - token_length] + 1`. A single pass fills the prefix count table, after which
truncation and budget queries are lookups. Counts are not monotonic: "unbelievabl" takes more
tokens than "unbelievable".

Counts match the `tokenizers` library without added tokens. A special token's string inside a text
counts as that one token. Null texts are treated as empty. Every input row, including duplicates,
produces one output row, and new columns replace existing ones of the same name.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    get,
    least,
    size,
    transform,
    when,
    zeroifnull,
)

from milepost.llm.byte_bpe import (
    CONTRACTIONS,
    BYTE_TO_CODE_POINT,
    ByteBpe,
    PreTokenizedBatch,
    read_tokenizer_json,
)
from milepost.llm.pieces import MergeViterbi, WordCache
from milepost.llm.tasks import (
    add_computed_columns,
    broadcast_per_worker,
    sanitized_text,
)
from milepost.llm.text_arrays import find_character_offsets, cut_lists, get_utf8_buffers


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    budgets: Sequence[int] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `n_tokens` and `chars_within`, the length of the longest prefix within each token budget.

    Prefix count tables never leave the tasks. `keep` lists the columns to retain (default: all).
    """
    if any(budget < 0 for budget in budgets):
        raise ValueError("a budget cannot be negative")
    counter = broadcast_per_worker(
        docs.sparkSession, PrefixTokenCounter, read_tokenizer_json(tokenizer_path)
    )

    def compute_counts(texts: pa.Array) -> tuple[list, list]:
        counts, bounds = counter.value.tables(texts)
        tables = np.split(counts, bounds[1:-1])
        return (
            [table[-1] if len(table) else 0 for table in tables],
            [
                [_max_prefix_length(table, budget) for budget in budgets]
                for table in tables
            ],
        )

    return add_computed_columns(
        docs,
        sanitized_text(),
        compute_counts,
        "n_tokens LONG, chars_within ARRAY<LONG>",
        keep,
    )


def with_prefix_counts(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add `prefix_tokens`, an array of the token counts of the first 1, 2, 3... characters."""
    counter = broadcast_per_worker(
        docs.sparkSession, PrefixTokenCounter, read_tokenizer_json(tokenizer_path)
    )

    def compute_prefix_counts(texts: pa.Array) -> list[pa.Array]:
        return [cut_lists(*counter.value.tables(texts))]

    return add_computed_columns(
        docs, sanitized_text(), compute_prefix_counts, "prefix_tokens ARRAY<INT>", keep
    )


def count_prefix_tokens(prefix_tokens: Column, n_chars: Column) -> Column:
    """Return the token count of a text truncated to at most `n_chars` characters."""
    return zeroifnull(get(prefix_tokens, least(n_chars, size(prefix_tokens)) - 1))


def chars_within(prefix_tokens: Column, budget: Column) -> Column:
    """Return the length of the longest prefix with at most `budget` tokens."""
    valid_lengths = transform(
        prefix_tokens, lambda count, i: when(count <= budget, i + 1)
    )
    return zeroifnull(array_max(valid_lengths))


class PrefixTokenCounter:
    """Computes prefix token counts word by word, since tokens never cross a word boundary."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._viterbi = MergeViterbi(
            list(model["vocab"]), lambda *pair: ranks.get(pair, math.inf)
        )
        self._bpe = ByteBpe(tokenizer_json)
        self._steps = WordCache(self._word_steps)

    def tables(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of the prefix ending at each character, and the per-text offsets."""
        batch = self._bpe.split(texts)
        deltas, _ = self._steps.expand(batch.words())
        cumulative_counts = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, out=cumulative_counts[1:])
        self._mend_tails(cumulative_counts, batch)
        bounds = batch.text_bounds
        return (
            cumulative_counts[1:]
            - np.repeat(cumulative_counts[bounds[:-1]], np.diff(bounds)),
            bounds,
        )

    def _word_steps(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count delta for each character of each word, and the per-word offsets."""
        data, byte_bounds = get_utf8_buffers(words)
        last_pieces = self._viterbi.last_pieces(
            np.take(BYTE_TO_CODE_POINT, data), byte_bounds
        )
        char_offsets = find_character_offsets(data)
        counts = _compute_chain_lengths(self._viterbi.links(last_pieces, byte_bounds))[
            char_offsets[1:] - 1
        ]
        bounds = np.searchsorted(char_offsets, byte_bounds)

        def find_word_indices(targets: list[str]) -> np.ndarray:
            return np.flatnonzero(pc.is_in(words, pa.array(targets, words.type)))

        for i in find_word_indices(list(self._bpe.special_ids)):
            counts[bounds[i] : bounds[i + 1]] = 1
        # A truncated contraction is pre-tokenized as two single-byte words.
        counts[
            bounds[find_word_indices([word for word in CONTRACTIONS if len(word) == 3])]
            + 1
        ] = 2
        deltas = np.diff(counts, prepend=0)
        deltas[bounds[:-1]] = counts[bounds[:-1]]
        return deltas, bounds

    def _mend_tails(
        self, cumulative_counts: np.ndarray, batch: PreTokenizedBatch
    ) -> None:
        """Correct the counts of prefixes whose tail is pre-tokenized differently from the full text.

        Trailing whitespace in a prefix stays one word, and a partial special token is plain text
        that can merge with the preceding word. Each such tail is recounted as a separate short text.
        """
        span_starts = np.concatenate([batch.parted_spaces, batch.specials[:, 0]])
        if not len(span_starts):
            return
        span_ends = np.concatenate([batch.parted_spaces + 1, batch.specials[:, 1] - 1])
        prev_word_starts = batch.word_bounds[
            np.searchsorted(batch.word_bounds, span_starts) - 1
        ]
        is_segment_start = np.isin(
            span_starts, np.concatenate([batch.text_bounds, batch.specials[:, 1]])
        )
        tail_starts = np.where(is_segment_start, span_starts, prev_word_starts)
        counts, bounds = self.tables(
            pa.array(map(batch.between, tail_starts, span_ends), pa.binary())
        )
        for base_count, start, end, tail_end in zip(
            cumulative_counts[tail_starts], span_starts, span_ends, bounds[1:]
        ):
            cumulative_counts[start + 1 : end + 1] = (
                base_count + counts[tail_end - (end - start) : tail_end]
            )


def _compute_chain_lengths(links: np.ndarray) -> np.ndarray:
    """Solve `count[i] = count[links[i]] + 1` with `count[-1] = 0` by pointer jumping."""
    links, counts = np.append(links, -1), np.append(np.ones(len(links), np.int32), 0)
    while links.max() >= 0:
        counts = counts + counts[links]
        links = links[links]
    return counts[:-1]


def _max_prefix_length(prefix_counts: np.ndarray, budget: int) -> int:
    valid_indices = np.flatnonzero(prefix_counts <= budget)
    return int(valid_indices[-1]) + 1 if len(valid_indices) else 0
