"""Load a byte-level BPE tokenizer, and pre-tokenize and encode texts in batches."""

import json
import re
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from milepost.llm.pieces import WordCache
from milepost.llm.text_arrays import (
    CodePointLookup,
    sizes_to_offsets,
    find_character_offsets,
    decode_code_points,
    cut_bytes,
    get_utf8_buffers,
)

# English contractions, which the byte-level pre-tokenizer treats as separate words.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# One sample of each pre-tokenizer character class: letter, number, other and whitespace.
_CHAR_CLASS_SAMPLES = "a1!\t"
_SPACE_CLASS = _CHAR_CLASS_SAMPLES.index("\t")

# Vocabularies represent each byte as a printable character. These bytes map to U+0100 and above.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n
    for n in range(256)
]


def read_tokenizer_json(path: str) -> str:
    """Return a tokenizer file's JSON, raising ValueError unless it is plain byte-level BPE."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class PreTokenizedBatch(NamedTuple):
    """Texts split into words. Positions are character offsets into the concatenated texts.

    `specials` holds the start and end of each special token. `parted_spaces` holds the last
    position of each whitespace run that was split in two because non-whitespace follows it.
    """

    data: np.ndarray
    byte_at: np.ndarray
    text_bounds: np.ndarray
    word_bounds: np.ndarray
    specials: np.ndarray
    parted_spaces: np.ndarray

    def words(self) -> pa.LargeBinaryArray:
        return cut_bytes(self.data, self.byte_at[self.word_bounds])

    def between(self, start: int, end: int) -> bytes:
        return self.data[self.byte_at[start] : self.byte_at[end]].tobytes()


class ByteBpe:
    """Batch encoder that caches words, so `tokenizers` encodes each distinct word only once."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merge = self._tokenizer.model.tokenize
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            ("|".join(map(re.escape, longest_first)) or "(?!)").encode()
        )
        self._kinds = CodePointLookup(self._kind, np.int8)
        self._ids = WordCache(self._encode_words, most_words=600_000)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets, without inserting special tokens."""
        pre_tokenized = self.split(texts)
        token_ids, token_offsets = self._ids.expand(pre_tokenized.words())
        return (
            token_ids,
            token_offsets[
                np.searchsorted(pre_tokenized.word_bounds, pre_tokenized.text_bounds)
            ],
        )

    def split(self, texts: pa.Array) -> PreTokenizedBatch:
        """Split at special tokens and character class changes. Words keep one leading space."""
        data, byte_bounds = get_utf8_buffers(texts)
        byte_offsets = find_character_offsets(data)
        code_points = decode_code_points(data)
        text_bounds = np.searchsorted(byte_offsets, byte_bounds)
        special_spans = np.searchsorted(
            byte_offsets, self._special_spans(data, byte_bounds)
        )
        char_classes = self._kinds(code_points)

        is_hard_break = np.zeros(len(code_points) + 1, bool)
        is_hard_break[text_bounds] = is_hard_break[special_spans] = True
        is_word_start = is_hard_break.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        last_spaces = np.flatnonzero(
            (char_classes == _SPACE_CLASS) & is_word_start[1:] & ~is_hard_break[1:]
        )
        split_spaces = last_spaces[~is_word_start[last_spaces]]
        is_word_start[last_spaces] = True
        is_word_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                matches = matches[~is_hard_break[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
                False,
                True,
            )

        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return PreTokenizedBatch(
            data,
            byte_offsets,
            text_bounds,
            np.flatnonzero(is_word_start),
            special_spans,
            split_spaces,
        )

    def _special_spans(self, data: np.ndarray, byte_bounds: np.ndarray) -> np.ndarray:
        spans = [
            match.span()
            for start, end in zip(byte_bounds[:-1].tolist(), byte_bounds[1:].tolist())
            for match in self._special.finditer(data.data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kind(self, char: str) -> int:
        """Classify a character using `tokenizers`, whose Unicode tables may differ from Python's."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return next(
            i
            for i, sample in enumerate(_CHAR_CLASS_SAMPLES)
            if len(pre_tokenize(sample + char)) == 1
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(map(self._encode_word, words.to_numpy(zero_copy_only=False)))
        token_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return token_ids, sizes_to_offsets(list(map(len, encoded)))

    def _encode_word(self, word: str) -> list[int]:
        if word in self.special_ids:
            return [self.special_ids[word]]
        byte_level_word = word.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
        return [token.id for token in self._merge(byte_level_word)]
