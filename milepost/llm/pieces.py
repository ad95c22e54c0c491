"""Segment words into vocabulary pieces in a single left-to-right pass.

Words are passed as a flat array of code points with offsets. For each position, a Viterbi search
finds the last piece of the best segmentation of that prefix. These pieces act as backpointers from
each prefix to a shorter one.
"""

import math
import os
from abc import ABC, abstractmethod
from array import array
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from milepost.llm.text_arrays import sizes_to_offsets, cut_bytes, cut_lists, mix64

# Sentinel for the start of a word and for out-of-vocabulary characters.
NO_PIECE = -1

# Longer words are rare, so they are searched individually and not cached.
_LONG_WORD_THRESHOLD = 48
_PAIR_CACHE_SIZE = 1 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class PieceAutomaton:
    """An Aho-Corasick automaton that finds the pieces ending at each position of a word.

    `longest[state]` is the longest piece ending in a state. `shorter[piece]` is the output link:
    the longest piece that is a proper suffix of `piece`.
    """

    def __init__(self, pieces: Sequence[str]):
        self._children: list[dict[int, int]] = [{}]
        terminal_states = [self._insert(piece) for piece in pieces]
        self._fallback = [0] * len(self._children)
        self.longest = [NO_PIECE] * len(self._children)
        self.shorter = [NO_PIECE] * len(pieces)
        for piece_id, state in enumerate(terminal_states):
            self.longest[state] = piece_id
        self._link()

    def step(self, state: int, code_point: int) -> int:
        while state and code_point not in self._children[state]:
            state = self._fallback[state]
        return self._children[state].get(code_point, 0)

    def pieces_ending_in(self, state: int) -> Iterator[int]:
        piece = self.longest[state]
        while piece != NO_PIECE:
            yield piece
            piece = self.shorter[piece]

    def _insert(self, piece: str) -> int:
        state = 0
        for code_point in map(ord, piece):
            state = self._children[state].setdefault(code_point, len(self._children))
            if state == len(self._children):
                self._children.append({})
        return state

    def _link(self) -> None:
        queue = deque(self._children[0].values())
        while queue:
            state = queue.popleft()
            for code_point, child in self._children[state].items():
                suffix = self._fallback[child] = self.step(
                    self._fallback[state], code_point
                )
                if self.longest[child] == NO_PIECE:
                    self.longest[child] = self.longest[suffix]
                else:
                    self.shorter[self.longest[child]] = self.longest[suffix]
                queue.append(child)


class Viterbi(ABC):
    """Base class for segmentation searches. Every character of a piece must also be a piece."""

    def __init__(self, pieces: Sequence[str]):
        self._automaton = PieceAutomaton(pieces)
        self._sizes = [*map(len, pieces), 1]
        self._size_array = np.array(self._sizes)

    @abstractmethod
    def _search_word(self, code_points: list[int]) -> list[int]:
        """Compute `last_pieces` for a single word."""

    def last_pieces(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        last_ids = np.empty(len(code_points), np.intp)
        self._search_each(code_points, offsets[:-1], offsets[1:], last_ids)
        return last_ids

    def links(self, last_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each position's backpointer: where the previous piece ends, or -1 if none."""
        backpointers = np.arange(len(last_ids)) - self._size_array[last_ids]
        backpointers[backpointers < np.repeat(offsets[:-1], np.diff(offsets))] = -1
        return backpointers

    def _search_each(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        last_ids: np.ndarray,
    ) -> None:
        for start, end in zip(starts, ends):
            last_ids[start:end] = self._search_word(code_points[start:end].tolist())


class UnigramViterbi(Viterbi):
    """Finds the segmentation that maximizes the sum of piece scores.

    Sums are rounded to single precision and ties go to the longer piece, as in SentencePiece.
    """

    def __init__(
        self, pieces: Sequence[str], scores: Sequence[float], unknown_score: float
    ):
        super().__init__(pieces)
        self._scores = scores
        self._unknown_score = unknown_score

    def _search_word(self, code_points: list[int]) -> list[int]:
        state = 0
        best_scores = array("f", [0])
        last_ids = []
        for end, code_point in enumerate(code_points, 1):
            state = self._automaton.step(state, code_point)
            best_scores.append(best_scores[-1] + self._unknown_score)
            last_ids.append(NO_PIECE)
            for piece in self._automaton.pieces_ending_in(state):
                score = best_scores[end - self._sizes[piece]] + self._scores[piece]
                if last_ids[-1] == NO_PIECE or score > best_scores[end]:
                    best_scores[end], last_ids[-1] = score, piece
        return last_ids


class MergeViterbi(Viterbi):
    """Finds the segmentation produced by byte-pair encoding (BPE).

    Unlike scores, merge ranks are not additive. However, a segmentation matches the BPE output if
    and only if every pair of adjacent pieces re-encodes to the same pair. A transition between two
    pieces therefore scores 0 if they do and negative infinity otherwise. Exactly one transition
    into each position has a finite score, so relaxation stops as soon as it is found.

    `rank(left, right)` gives the merge order, and is infinite for symbols that never merge.
    """

    def __init__(self, pieces: Sequence[str], rank: Callable[[str, str], float]):
        super().__init__(pieces)
        self._pieces, self._rank = pieces, rank
        self._may_follow = lru_cache(1 << 14)(self._stay_apart)
        self._may_all_follow = _PairCache(self._may_follow)
        self._steps = _PairCache(self._automaton.step)
        self._longest = np.array(self._automaton.longest)
        self._shorter = np.array(self._automaton.shorter)

    def last_pieces(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Vectorize the search across all but the long words, one character per iteration."""
        last_ids = np.empty(len(code_points), np.intp)
        lengths = np.diff(offsets)
        is_long = lengths > _LONG_WORD_THRESHOLD
        self._search_each(
            code_points, offsets[:-1][is_long], offsets[1:][is_long], last_ids
        )

        starts = offsets[:-1][~is_long]
        lengths = lengths[~is_long]
        states = np.zeros(len(starts), np.intp)
        for char_index in range(lengths.max(initial=0)):
            is_active = lengths > char_index
            starts = starts[is_active]
            lengths = lengths[is_active]
            states = states[is_active]
            positions = starts + char_index
            states = self._steps(states, code_points[positions])
            last_ids[positions] = pieces = self._longest[states]
            positions = positions[pieces != NO_PIECE]
            pieces = pieces[pieces != NO_PIECE]
            while len(positions):
                sizes = self._size_array[pieces]
                prev_pieces = np.where(
                    sizes <= char_index, last_ids[positions - sizes], NO_PIECE
                )
                is_invalid = self._may_all_follow(prev_pieces, pieces) == 0
                positions = positions[is_invalid]
                pieces = self._shorter[pieces[is_invalid]]
                last_ids[positions] = pieces
        return last_ids

    def _search_word(self, code_points: list[int]) -> list[int]:
        state, last_ids = 0, [NO_PIECE]
        for code_point in code_points:
            state = self._automaton.step(state, code_point)
            candidates = self._automaton.pieces_ending_in(state)
            valid_pieces = (
                p for p in candidates if self._may_follow(last_ids[-self._sizes[p]], p)
            )
            last_ids.append(next(valid_pieces, NO_PIECE))
        return last_ids[1:]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether applying BPE to two concatenated pieces yields the same two pieces."""
        pieces = [
            self._pieces[piece_id] for piece_id in (left, right) if piece_id != NO_PIECE
        ]
        symbols = list("".join(pieces))
        ranks = list(map(self._rank, symbols, symbols[1:]))
        while (min_rank := min(ranks, default=math.inf)) < math.inf:
            pos = ranks.index(min_rank)
            symbols[pos] += symbols.pop(pos + 1)
            window = symbols[max(pos - 1, 0) : pos + 2]
            ranks[max(pos - 1, 0) : pos + 2] = map(self._rank, window, window[1:])
        return symbols == pieces


class _PairCache:
    """Applies a function of two integers elementwise, memoized in a fixed-size hash table."""

    def __init__(self, func: Callable[[int, int], int]):
        self._function = func
        self._keys = np.full(_PAIR_CACHE_SIZE, np.iinfo(np.int64).max)
        self._values = np.zeros(_PAIR_CACHE_SIZE, np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) + right
        slots = (mix64(keys.view(np.uint64)) & _PAIR_CACHE_SIZE - 1).view(np.int64)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            new_keys = keys[misses].tolist()
            results = {
                key: self._function(*divmod(key, 1 << 32)) for key in set(new_keys)
            }
            values[misses] = [results[key] for key in new_keys]
            self._keys[slots[misses]], self._values[slots[misses]] = (
                keys[misses],
                values[misses],
            )
        return values


class WordCache:
    """Maps words to integer sequences, computing them only on cache misses.

    `compute` and `expand` both take words and return a flat array of integers with its offsets.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], tuple[np.ndarray, ...]],
        most_words: int = 250_000,
    ):
        self._compute = compute
        self._most_words = most_words
        self._known: dict[str, bytes] = {}

    def expand(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        encoded = words.view(pa.large_string()).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = np.fromiter(
            map(self._known.get, distinct_words), object, len(distinct_words)
        )
        misses = np.flatnonzero(np.equal(results, None))
        if len(misses):
            values, offsets = self._compute(encoded.dictionary.take(misses))
            results[misses] = cut_bytes(values.astype(np.int32), offsets).to_numpy(
                False
            )
            if len(self._known) >= self._most_words:
                self._known.clear()
            entries = zip(distinct_words[misses], results[misses])
            self._known.update(
                entry for entry in entries if len(entry[0]) <= _LONG_WORD_THRESHOLD
            )

        sizes = np.fromiter(map(len, results), np.int64, len(results)) // 4
        lists = cut_lists(
            np.frombuffer(b"".join(results), np.int32), sizes_to_offsets(sizes)
        )
        lists = lists.take(encoded.indices)
        return lists.values.to_numpy(), lists.offsets.to_numpy()
