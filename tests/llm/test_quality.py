"""Tests for quality statistics against plain Python, and for filtering of corrupted texts."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from milepost.llm.quality import fit_quality, score_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, make_df

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_match_reference_on_random_texts(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r",
        "#|",
        "😀 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    scored = score_quality(make_documents(spark, texts), [0]).select(
        "text", *STATISTIC_COLUMNS
    )
    assert_same_rows(scored, [(text, *reference_statistics(text)) for text in texts])


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_filler_words: int) -> str:
        return "a b c d e " + " ".join(map(str, range(n_filler_words))) + " a b c d e"

    texts = ["1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7 8 9 10", make_text(39), make_text(40)]
    assert collect_by_doc_id(
        score_quality(make_documents(spark, texts), [0]), "kept"
    ) == [False, True, False, True]


def test_edge_case_rows_fall_back_to_base_rules_without_trusted_texts(spark):
    docs = make_edge_case_documents(spark)
    scored = score_quality(docs, fit_quality(docs, docs.limit(0), buckets=64))
    expected = [
        (row[0], *(stats := reference_statistics(row[1])), not stats[-1], 0.0)
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        scored.select("doc_id", *STATISTIC_COLUMNS, "kept", "log_ratio"), expected
    )


def test_log_ratio_matches_smoothed_multinomials(spark):
    ngrams = [("a", "b"), ("b", ""), ("a", "!!"), ("!!", "")]
    hashed = make_df(spark, "x STRING, y STRING", ngrams).select(
        F.hash("x"), F.hash("x", "y")
    )
    buckets = [value % 32 for row in hashed.collect() for value in row]
    trusted_buckets = buckets[:4]
    untrusted_buckets = buckets[4:]

    def log_ratio(bucket: int) -> float:
        raw_prob = (buckets.count(bucket) + 1) / (8 + 32)
        return math.log(
            (trusted_buckets.count(bucket) + 32 * raw_prob) / (4 + 32) / raw_prob
        )

    docs = make_documents(spark, ["a b", "a!!"])
    scored = score_quality(
        docs, fit_quality(docs, docs.where("doc_id = 0"), buckets=32)
    )
    expected = [
        sum(map(log_ratio, doc_buckets)) / 4
        for doc_buckets in (trusted_buckets, untrusted_buckets)
    ]
    assert collect_by_doc_id(scored, "log_ratio") == pytest.approx(expected, abs=1e-6)


def test_rejects_corrupted_texts_without_python_udfs(spark):
    clean = [generate_prose(seed, 200) for seed in range(60)]
    corrupted = [
        generate_prose(seed, 200).replace(" ", separator)
        for seed, separator in enumerate(["!! ", " | "] * 5)
    ]
    docs = make_documents(spark, clean + corrupted).repartition(2)
    scored = score_quality(
        docs, fit_quality(docs, docs.where("doc_id < 30"), buckets=256)
    )
    assert collect_by_doc_id(scored, "kept") == [True] * 60 + [False] * 10
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
