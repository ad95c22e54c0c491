"""Tests for the secret-scanning automata against Python's `re`. All credentials here are fake."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.automata import compile_search
from milepost.llm.secret_scan import (
    RULES,
    Rule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_same_rows

SCANNER = SecretScanner(RULES)

TEXT_FRAGMENTS = [
    *"=: \"'é@.\n",
    *"token PassWord api_key apikey secret AKIA ghp_ xoxb- eyJ :// Bearer abc ABCD1234".split(),
    "0123456789abcdef",
    "z" * 500,
]
SAMPLE_SECRETS = {
    "assign": "API_KEY': 'made.up/value",
    "access": "AKIA" + "MADEUP00" * 2,
    "hex": "0123abcd" * 4,
    "github": "ghp_" + "madeUP" * 6,
    "slack": "xoxb-" + "made-up-" * 3,
    "google": "AIza" + "made_up" * 5,
    "stripe": "sk_live_" + "madeUP" * 4,
    "jwt": "eyJmadeUPmadeUP.eyJmadeUPmadeUP.madeUP",
    "bearer": "Bearer " + "made-up" * 3,
    "url_login": "://someone:madeup@",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nmadeUP==\n-----END RSA PRIVATE KEY-----",
}


def spans_by_regex(text: str) -> list[tuple]:
    spans = [
        (rule.kind, *match.span())
        for rule in RULES
        for match in re.finditer(
            f"(?:{rule.context})(?P<secret>{rule.secret})", text, re.ASCII
        )
        if len(match["secret"].encode()) >= rule.min_bytes
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), min_size=1
    )
)
def test_scanner_matches_regex_reference_for_all_rules(texts):
    assert SCANNER.scan(pa.array(texts)) == list(map(spans_by_regex, texts))


@pytest.mark.parametrize(
    "pattern", ["a|ab|abc", "abc+a|b", "(ab|c){2,3}a?", "[^a]*a.", "(a*b)+c"]
)
@given(st.text("abc", max_size=14))
def test_matches_are_leftmost_longest(pattern, text):
    expected, last_end = [], 0
    for start in range(len(text)):
        ends = [
            end
            for end in range(len(text) + 1)
            if re.fullmatch(pattern, text[start:end])
        ]
        if start >= last_end and ends:
            expected.append(("rule", start, last_end := max(ends)))
    assert SecretScanner([Rule("rule", pattern)]).scan(pa.array([text])) == [expected]


def test_automaton_is_minimal():
    assert len(compile_search(["(a|b)*abb"]).table) == 4
    assert len(compile_search(["xa|ya|za"]).table) == 3


def test_vectorized_states_match_sequential_scan_when_lanes_never_converge():
    automaton = compile_search(["<[^>]*>"])
    data = np.frombuffer(b"x<" + b"y" * 2000 + b">z" * 300, np.uint8)
    state = 0
    expected = [
        state := automaton.table[state, automaton.byte_class[byte]] for byte in data
    ]
    assert automaton.states_after(data).tolist() == expected


@pytest.mark.parametrize("pattern", [r"\bkey", "a(?=b)", r"(a)\1", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_search([pattern])


def test_discarded_match_consumes_input_and_matches_do_not_span_texts():
    texts = [
        "token=token: madeupvalue",
        "password=short",
        "token=",
        "madeupvalue",
        "a" * 31,
        "a",
    ]
    assert SCANNER.scan(pa.array(texts)) == [[]] * 6


def test_finds_each_secret_kind_with_code_point_offsets(spark):
    scanned = find_secrets(
        make_documents(spark, [f"😀é {sample} ." for sample in SAMPLE_SECRETS.values()])
    )
    assert collect_by_doc_id(scanned, "secrets") == [
        [(kind, 3, 3 + len(s))] for kind, s in SAMPLE_SECRETS.items()
    ]


def test_overlapping_secrets_are_redacted_with_one_placeholder(spark):
    text = f"é token = \"{SAMPLE_SECRETS['hex']}\" and {SAMPLE_SECRETS['access']}"
    redacted = redact_secrets(make_documents(spark, [text, "clean", None]))
    assert collect_by_doc_id(redacted, "text") == [
        'é [REDACTED]" and [REDACTED]',
        "clean",
        None,
    ]


def test_scans_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_documents(spark)
    actual = find_secrets(docs).select("doc_id", "secrets").collect()
    assert_same_rows(
        actual, [(row[0], spans_by_regex(row[1] or "")) for row in EDGE_CASE_ROWS]
    )
    clean = docs.filter("doc_id IS DISTINCT FROM 9")
    assert_same_rows(redact_secrets(clean), clean)
