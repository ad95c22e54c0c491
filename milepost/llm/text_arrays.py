"""Vectorised operations on batches of texts stored as flat NumPy arrays.

These functions return the items of all texts concatenated, together with an offsets array
`bounds`: the items of text i are at `bounds[i]:bounds[i + 1]`.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MAX_VECTORISED_SPAN_BYTES = 64


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and their offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def find_character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the total byte length."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)


def cut_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Split `data` at `bounds` and return the raw bytes of each segment."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def cut_lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all the equal-length `keys` arrays are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_word_spans(
    word_mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the starts, ends and per-text offsets of the `word_mask` runs within each text."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        sizes.astype(np.uint64) * _HASH_MULTIPLIER
        ^ windows[starts] & _LOW_BYTE_MASKS[sizes.clip(0, 8)]
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _MAX_VECTORISED_SPAN_BYTES, 8):
        remaining = sizes[pending] - offset
        chunk = (
            windows[starts[pending] + offset] & _LOW_BYTE_MASKS[remaining.clip(0, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending
    ]
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = values ^ values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default
) -> np.ndarray:
    """Look up each query in the sorted `keys`, returning its value or `default` if it is missing."""
    if not len(keys):
        return np.full(len(queries), default, values.dtype)
    indices = np.searchsorted(keys, queries).clip(0, len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


class CodePointLookup:
    """Maps arrays of code points to integers, caching the result of `encode_char` per character."""

    def __init__(self, encode_char: Callable[[str], int], dtype: type):
        self._number_of = encode_char
        self._numbers = np.full(0x110000, -1, dtype)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        encoded = self._numbers.take(code_points)
        uncached = np.unique(code_points[encoded < 0])
        if not len(uncached):
            return encoded
        self._numbers[uncached] = [
            self._number_of(chr(code_point)) for code_point in uncached
        ]
        return self._numbers.take(code_points)
