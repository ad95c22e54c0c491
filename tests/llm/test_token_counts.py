"""Tests for prefix token counts against encoding every prefix with the `tokenizers` library."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from milepost.llm.byte_bpe import ByteBpe, read_tokenizer_json
from milepost.llm.pieces import resolve_tokenizer_path
from milepost.llm.token_counts import (
    PrefixTokenCounter,
    chars_within,
    count_tokens,
    count_prefix_tokens,
    with_prefix_counts,
)
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_same_rows

REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_BPE)
COUNTER = PrefixTokenCounter(read_tokenizer_json(BYTE_BPE))
ENCODER = ByteBpe(read_tokenizer_json(BYTE_BPE))

TEXT_FRAGMENTS = [
    *"aer1!'é梦😀 \n\t \x1c",
    "  ",
    "the",
    "ing",
    "'s",
    "'re",
    "'ll",
    "---",
    "<|endoftext|>",
]
TEXT_FRAGMENTS.append("unbelievable" * 4)
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
    min_size=1,
)


def encode(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def reference_prefix_counts(text: str) -> list[int]:
    return [len(encode(text[:end])) for end in range(1, len(text) + 1)]


@settings(max_examples=200, deadline=None)
@given(TEXTS)
@example(["  a<|endoftext|>", "a  <|endoftext|>", "<|endof", "text|>", "x'", "s", ""])
def test_prefix_counts_and_encoding_match_reference(texts):
    counts, count_offsets = COUNTER.tables(pa.array(texts))
    ids, id_offsets = ENCODER.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert counts[
            count_offsets[i] : count_offsets[i + 1]
        ].tolist() == reference_prefix_counts(text)
        assert ids[id_offsets[i] : id_offsets[i + 1]].tolist() == encode(text)


def test_counts_tokens_for_edge_case_rows(spark):
    counted = count_tokens(make_edge_case_documents(spark), BYTE_BPE)
    expected = [(row[0], len(encode(row[1])), "extra") for row in EDGE_CASE_ROWS]
    assert_same_rows(counted.select("doc_id", "n_tokens", "`with.dot`"), expected)


def test_selects_longest_prefix_within_budget_even_if_shorter_prefix_exceeds_it(spark):
    text = " unbelievable news"
    assert reference_prefix_counts(text)[11] > 1
    counted = count_tokens(
        make_documents(spark, [text, None]), BYTE_BPE, budgets=[0, 1, 2]
    )
    assert_same_rows(counted.select("chars_within"), [([0, 13, 18],), ([0, 0, 0],)])


def test_persisted_prefix_counts_can_be_queried_without_text(spark, tmp_path):
    text = "It's  unbelievable, 梦想!"
    with_prefix_counts(make_documents(spark, [text, ""]), BYTE_BPE, keep=[]).write.save(
        f"{tmp_path}/t"
    )
    prefix_counts = col("prefix_tokens")
    prefix_lengths = (0, 6, 17, 21, 99)
    actual = spark.read.load(f"{tmp_path}/t").select(
        *(count_prefix_tokens(prefix_counts, lit(length)) for length in prefix_lengths),
        chars_within(prefix_counts, lit(4)),
    )
    assert_same_rows(
        actual,
        [(*(len(encode(text[:length])) for length in prefix_lengths), 18), (0,) * 6],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(resolve_tokenizer_path("word_bpe_49k.json"))
