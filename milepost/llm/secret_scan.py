"""Find and redact credentials using one automaton that matches all rules in a single pass.

That pass finds where matches end. The smaller per-rule automata run only at those positions:
backward to find the start of the match, then forward to find its full length.

Null or empty text has no secrets. Each input row, including duplicates, produces one output row,
and new columns overwrite existing columns of the same name. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from milepost.llm.automata import AnchoredMatcher, compile_search
from milepost.llm.tasks import add_computed_columns, unique_column_name, sanitized_text
from milepost.llm.text_arrays import (
    find_character_offsets,
    find_run_offsets,
    get_utf8_buffers,
)


class Rule(NamedTuple):
    """Matches `context` followed by `secret`, ignoring secrets shorter than `min_bytes`."""

    kind: str
    secret: str
    min_bytes: int = 1
    context: str = ""


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_bytes=8,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_bytes=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the documented formats of other common credentials.
RULES = (
    *BASE_RULES,
    Rule("github", r"(gh[oprsu]|github_pat)_[A-Za-z0-9_]+", min_bytes=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_bytes=20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", min_bytes=39),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_bytes=24),
    Rule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+(\.[A-Za-z0-9_-]+)?", min_bytes=30
    ),
    Rule("bearer", r"[A-Za-z0-9+/_.~=-]+", min_bytes=20, context=r"Bearer\x20+"),
    Rule("url_login", r"[^\s/@]+@", min_bytes=4, context=r"://[^\s:/@]+:"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a `secrets` column with each match's `kind`, `start` and exclusive `end` in code points.

    Matches of the same rule are leftmost-longest and non-overlapping; matches of different rules
    may overlap. They are sorted by start, then by rule order. `keep` lists the input columns to
    pass through (default: all).
    """
    scanner = SecretScanner(rules)
    schema = "secrets ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>"
    return add_computed_columns(
        docs, sanitized_text(), lambda texts: [scanner.scan(texts)], schema, keep
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace matches in `text` with `placeholder`, merging overlaps. Nulls are preserved."""
    scanner = SecretScanner(rules)
    redacted_col = unique_column_name(docs, "redacted")

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        scanned = zip(texts, scanner.scan(texts))
        return [
            [
                _redact_spans(t.as_py(), spans, placeholder) if spans else None
                for t, spans in scanned
            ]
        ]

    return (
        add_computed_columns(
            docs, sanitized_text(), redact_batch, f"{redacted_col} STRING"
        )
        .withColumn("text", coalesce(redacted_col, "text"))
        .drop(redacted_col)
    )


class SecretScanner:
    """Scans batches of text against a compiled set of rules."""

    def __init__(self, rules: Sequence[Rule]):
        self._matchers = [_RuleMatcher(rule) for rule in rules]
        self.automaton = compile_search([matcher.pattern for matcher in self._matchers])

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the matched spans for each text.

        The batch is scanned as one contiguous byte buffer. Matches that cross a text boundary are
        discarded, because the backward search for the start stays within a single text.
        """
        data, offsets = get_utf8_buffers(texts)
        states = self.automaton.states_after(data)
        hits = np.flatnonzero((self.automaton.accepts != 0).take(states))
        rule_masks = self.automaton.accepts[states[hits]]
        text_indices = np.searchsorted(offsets, hits, "right") - 1
        spans_by_text = [[] for _ in range(len(texts))]
        run_offsets = find_run_offsets(text_indices)
        for start, end in zip(run_offsets[:-1], run_offsets[1:]):
            i = text_indices[start]
            text = data[offsets[i] : offsets[i + 1]]
            spans_by_text[i] = self._spans(
                text, hits[start:end] - offsets[i], rule_masks[start:end]
            )
        return spans_by_text

    def _spans(
        self, text: np.ndarray, hits: np.ndarray, rule_masks: np.ndarray
    ) -> list[Span]:
        char_byte_offsets = find_character_offsets(text)
        spans = [
            Span(matcher.rule.kind, *np.searchsorted(char_byte_offsets, span).tolist())
            for i, matcher in enumerate(self._matchers)
            for span in matcher.matches(
                text.data, hits[rule_masks >> i & 1 == 1].tolist()
            )
        ]
        return sorted(spans, key=lambda span: span.start)


class _RuleMatcher:
    """Resolves the accepting positions of a single rule into match spans."""

    def __init__(self, rule: Rule):
        self.rule = rule
        self.pattern = f"(?:{rule.context})(?:{rule.secret})"
        self._context = AnchoredMatcher(rule.context)
        self._forwards = AnchoredMatcher(self.pattern)
        self._backwards = AnchoredMatcher(self.pattern, backwards=True)

    def matches(
        self, text: Sequence[int], hits: list[int]
    ) -> Iterator[tuple[int, int]]:
        end = 0
        for start in sorted(self._starts(text, hits)):
            if start >= end:
                end = self._forwards.longest_match(text, start, len(text))
                if (
                    end - self._context.longest_match(text, start, end)
                    >= self.rule.min_bytes
                ):
                    yield start, end

    def _starts(self, text: Sequence[int], hits: list[int]) -> Iterator[int]:
        """Yield match starts by scanning backward from all hits at once, merging equal states."""
        hits = list(hits)
        while hits:
            pos, states = hits[-1], set()
            while pos >= 0 and (states or hits[-1:] == [pos]):
                if hits[-1:] == [pos]:
                    states.add(0)
                    hits.pop()
                states = self._backwards.step(states, text[pos])
                if self._backwards.accepts(states):
                    yield pos
                pos -= 1


def _redact_spans(text: str, spans: Sequence[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
