"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the model's pieces drives one Viterbi pass over each word. Unigram
models score a piece by its log-probability, and BPE models by whether it can follow the previous
piece; see `pieces`. In both cases the ids match those of the `sentencepiece` library, which is used
only to load the vocabulary and normalize text.

Each input row, including duplicates, produces one output row, and new columns overwrite existing
columns of the same name. `keep` lists the input columns to pass through (default: all). No shuffle
is required.
"""

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from milepost.llm.pieces import (
    NO_PIECE,
    MergeViterbi,
    UnigramViterbi,
    Viterbi,
    WordCache,
)
from milepost.llm.tasks import (
    add_computed_columns,
    broadcast_per_worker,
    sanitized_text,
)
from milepost.llm.text_arrays import (
    sizes_to_offsets,
    find_character_offsets,
    decode_code_points,
    cut_bytes,
    cut_lists,
    get_utf8_buffers,
)

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10.0

# Encoding uses about 40 bytes of memory per input byte, on top of the vocabulary and its caches.
_SLICE_SIZE = 512 << 10

# Protobuf field numbers and enum values used in the model file.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED, _UNUSED = 3, 4, 5
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_ADDS_DUMMY_PREFIX, _REMOVES_EXTRA_SPACES = 3, 4

# Each invalid UTF-8 byte decodes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode(
    docs: DataFrame,
    model_path: str,
    verify: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the token `ids` of each full text, without BOS or EOS tokens. Null text has no ids.

    If `verify` is set, also decode the ids and add a `round_trip` column. It is false where the
    encoding is lossy, for example when the model treats a literal U+2581 as a space.
    """
    codec = broadcast_per_worker(docs.sparkSession, PieceCodec, _read_model(model_path))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        return [ids, pc.equal(codec.value.decode(ids), texts)] if verify else [ids]

    schema = "ids ARRAY<INT>, round_trip BOOLEAN" if verify else "ids ARRAY<INT>"
    return add_computed_columns(
        docs, sanitized_text(), encode_batch, schema, keep, _SLICE_SIZE
    )


def decode(
    df: DataFrame, model_path: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a `text` column decoded from the `ids` column.

    Null arrays, null ids and control ids produce no text. Out-of-vocabulary ids decode as the
    unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    codec = broadcast_per_worker(df.sparkSession, PieceCodec, _read_model(model_path))
    ids = coalesce(array_compact("ids"), array()).cast("array<long>")
    return add_computed_columns(
        df, ids, lambda batch: [codec.value.decode(batch)], "text STRING", keep
    )


class PieceCodec:
    """Encodes and decodes batches of text with a SentencePiece model."""

    def __init__(self, model: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=model)
        all_ids = range(processor.get_piece_size())
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        normal_ids = [
            i for i in all_ids if not any(check(i) for check in special_checks)
        ]
        scores = {processor.id_to_piece(i): processor.get_score(i) for i in normal_ids}
        self._ids = np.array([*normal_ids, processor.unk_id()])
        self._viterbi = _build_viterbi(_model_type(model), scores)
        self._byte_ids = np.array([i for i in all_ids if processor.is_byte(i)])
        self._spans_words = any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in scores
        )
        self._words = WordCache(self._encode_words)

        settings = _parse_settings(model, _NORMALIZER)
        strip_prefix = settings.get(_ADDS_DUMMY_PREFIX, 1) or settings.get(
            _REMOVES_EXTRA_SPACES, 1
        )
        inner_surfaces = [self._surface(i, "") for i in all_ids]
        leading_surfaces = [
            self._surface(i, _SPACE_MARK if strip_prefix else "") for i in all_ids
        ]
        self._surfaces = pa.array(inner_surfaces + leading_surfaces, pa.large_binary())
        self._is_visible = np.array([bool(surface) for surface in inner_surfaces])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = map(self._library.normalize, texts.to_numpy(zero_copy_only=False))
        data, text_offsets = get_utf8_buffers(pa.array(normalized, pa.large_string()))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[text_offsets] = True
        if not self._spans_words:
            is_word_start[_find_space_mark_starts(data)] = True
        word_offsets = np.flatnonzero(is_word_start)
        ids, id_offsets = self._words.expand(cut_bytes(data, word_offsets))
        return cut_lists(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().to_numpy()
        vocab_size = len(self._is_visible)
        offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._library.unk_id())
        visible_positions = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        data, byte_offsets = get_utf8_buffers(self._surfaces.take(ids))
        return pa.array(
            map(_decode_utf8, cut_bytes(data, byte_offsets[offsets]).to_pylist()),
            pa.utf8(),
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words by backtracking along the best Viterbi path from the end of each."""
        data, byte_offsets = get_utf8_buffers(words)
        char_byte_offsets = find_character_offsets(data)
        word_offsets = np.searchsorted(char_byte_offsets, byte_offsets)
        last_ids = self._viterbi.last_pieces(decode_code_points(data), word_offsets)
        backpointers = self._viterbi.links(last_ids, word_offsets)
        is_on_path = np.zeros(len(last_ids), bool)
        positions = word_offsets[1:] - 1
        while len(positions := positions[positions >= 0]):
            is_on_path[positions], positions = True, backpointers[positions]

        # Index ids by byte, since byte fallback needs one id per byte of an unknown character.
        piece_ids = self._ids[last_ids.clip(NO_PIECE, len(self._ids) - 1)]
        ids = np.full(len(data), -1)
        ids[char_byte_offsets[:-1][is_on_path]] = piece_ids[is_on_path]
        is_unknown = np.repeat(
            is_on_path & (piece_ids == self._ids[-1]), np.diff(char_byte_offsets)
        )
        if len(self._byte_ids):
            ids[is_unknown] = self._byte_ids[data[is_unknown]]
        else:
            continues_run = is_unknown & np.roll(is_unknown, 1)
            continues_run[byte_offsets[:-1]] = False
            ids[continues_run] = -1
        token_positions = np.flatnonzero(ids >= 0)
        return ids[token_positions], np.searchsorted(token_positions, byte_offsets)

    def _surface(self, piece_id: int, prefix_to_strip: str) -> bytes:
        piece = self._library.id_to_piece(piece_id)
        if self._library.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        if self._library.is_control(piece_id) or self._library.is_unknown(piece_id):
            return self._library.decode([piece_id]).encode()
        return piece.removeprefix(prefix_to_strip).replace(_SPACE_MARK, " ").encode()


def _build_viterbi(model_type: int, scores: dict[str, float]) -> Viterbi:
    """Build a Viterbi search over the pieces, appending characters found only inside pieces."""
    pieces = [*scores, *sorted(set("".join(scores)) - scores.keys())]
    if model_type == _BPE:
        return MergeViterbi(
            pieces, lambda left, right: -scores.get(left + right, -math.inf)
        )
    unk_score = min(scores.values()) - _UNKNOWN_PENALTY
    return UnigramViterbi(
        pieces, [scores.get(piece, unk_score) for piece in pieces], unk_score
    )


def _find_space_mark_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each run of space marks in a UTF-8 buffer."""
    mark = _SPACE_MARK.encode()
    positions = np.flatnonzero(data == mark[0])
    positions = positions[
        (data[positions + 1] == mark[1]) & (data[positions + 2] == mark[2])
    ]
    return positions[np.diff(positions, prepend=-len(mark) - 1) != len(mark)]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _read_model(path: str) -> bytes:
    model = Path(path).read_bytes()
    if _model_type(model) not in (_UNIGRAM, _BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    pieces = (
        dict(_iter_protobuf_fields(value))
        for field_number, value in _iter_protobuf_fields(model)
        if field_number == _PIECE
    )
    if any(piece.get(_PIECE_TYPE) in (_USER_DEFINED, _UNUSED) for piece in pieces):
        raise ValueError(
            f"{path} has user-defined or unused pieces, which follow other rules"
        )
    return model


def _model_type(model: bytes) -> int:
    return _parse_settings(model, _TRAINER).get(_MODEL_TYPE, _UNIGRAM)


def _parse_settings(model: bytes, field_number: int) -> dict[int, int | bytes]:
    return dict(
        _iter_protobuf_fields(dict(_iter_protobuf_fields(model)).get(field_number, b""))
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
