"""Tests for the codec against `sentencepiece`, and for the piece automaton against brute force."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from milepost.llm.pieces import PieceAutomaton
from milepost.llm.sentence_pieces import PieceCodec, decode, encode
from tests.llm.corpus import EDGE_CASE_ROWS, SENTENCE_PIECE, make_edge_case_documents
from tests.support import assert_same_rows

BPE_MODEL = Path(SENTENCE_PIECE).read_bytes()
# Same pieces and scores, with the model type (the field before the vocabulary size) set to unigram.
UNIGRAM_MODEL = BPE_MODEL.replace(b"\x18\x02 \x80\xfa\x01", b"\x18\x01 \x80\xfa\x01")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=BPE_MODEL)

TEXT_FRAGMENTS = [
    *"aest1.é梦😀 \n\r▁",
    "   ",
    "the",
    "tion",
    "inter",
    "<s>",
    "===",
    "aaaa",
    "abc" * 16,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(BPE_MODEL)


@given(st.sets(st.text("abc", min_size=1, max_size=4)).map(sorted), st.text("abcd"))
def test_output_links_list_all_pieces_ending_at_each_position(pieces, word):
    automaton, state = PieceAutomaton(pieces), 0
    for end, character in enumerate(word, 1):
        state = automaton.step(state, ord(character))
        actual = [pieces[piece_id] for piece_id in automaton.pieces_ending_in(state)]
        assert actual == sorted(
            filter(word[:end].endswith, pieces), key=len, reverse=True
        )


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_bpe_encoding_matches_reference(codec, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text) for text in texts
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1))
def test_decoding_arbitrary_ids_matches_reference(codec, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int64())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in id_lists
    ]


def test_unigram_encoding_matches_reference():
    # Disable the dummy prefix: adding its score of -1e9 would lose all other scores to rounding.
    model = UNIGRAM_MODEL.replace(
        b"identity\x12\x00\x18\x01", b"identity\x12\x00\x18\x00"
    )
    unigram_reference = SentencePieceProcessor(model_proto=model)
    texts = [
        "internationalization",
        "aaaaaaa",
        "unbelievable😀梦想",
        "x=1;\n\ty+=2",
        "",
    ]
    assert unigram_reference.encode(texts[0]) != REFERENCE_TOKENIZER.encode(texts[0])
    assert PieceCodec(model).encode(
        pa.array(texts)
    ).to_pylist() == unigram_reference.encode(texts)


def test_rejects_model_with_user_defined_pieces(spark, tmp_path):
    path = tmp_path / "changed.model"
    path.write_bytes(
        BPE_MODEL.replace(b"<s>\x15\0\0\0\0\x18\x03", b"<s>\x15\0\0\0\0\x18\x04")
    )
    with pytest.raises(ValueError, match="user-defined"):
        encode(make_edge_case_documents(spark), str(path))


def test_edge_case_rows_round_trip(spark):
    encoded = encode(make_edge_case_documents(spark), SENTENCE_PIECE, verify=True)
    texts = [row[1] or "" for row in EDGE_CASE_ROWS]
    assert_same_rows(
        decode(encoded, SENTENCE_PIECE).select("ids", "round_trip", "text"),
        [
            (REFERENCE_TOKENIZER.encode(t), "▁" not in t, t.replace("▁", " "))
            for t in texts
        ],
    )


def test_decodes_null_and_out_of_range_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([1, None, 272, 2],), ([-1, 2**40],)], ["ids"]
    )
    texts = ["", "", "the", REFERENCE_TOKENIZER.decode([0, 0])]
    assert_same_rows(decode(df, SENTENCE_PIECE, keep=[]), zip(texts))
