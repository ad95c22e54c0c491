"""Tests for Kneser-Ney smoothing and for the toxicity classifier, using synthetic insults."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from milepost.llm.kneser_ney import DISCOUNT, KneserNey, shared_backoff
from milepost.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def make_toxic_text(seed: int, *insults: str) -> str:
    return " ".join(
        f"{generate_prose(100 * seed + n, 30)} {insult}"
        for n, insult in enumerate(insults)
    )


def reference_ngram_probability(
    counts: Counter, ngram: tuple, backoff: np.ndarray
) -> float:
    continuation_counts = Counter(observed[1:] for observed in counts)
    lower_order_prob = (
        reference_ngram_probability(continuation_counts, ngram[1:], backoff)
        if len(ngram) > 1
        else backoff[ngram[0]]
    )
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - DISCOUNT, 0)
        + DISCOUNT * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_probabilities_match_reference_and_sum_to_one():
    symbols = random.Random(0).choices(range(4), [9, 3, 1, 1], k=80)
    counts = Counter(zip(symbols, symbols[1:], symbols[2:]))
    ngram_ids = np.array([25 * a + 5 * b + c for a, b, c in sorted(counts)])
    backoff = shared_backoff(ngram_ids, 5)
    model = KneserNey(
        ngram_ids, np.array([counts[ngram] for ngram in sorted(counts)]), 3, backoff
    )

    actual = model.probabilities(np.arange(125))
    expected = [
        reference_ngram_probability(counts, ngram, backoff)
        for ngram in product(range(5), repeat=3)
    ]
    assert actual == pytest.approx(expected)
    assert actual.reshape(25, 5).sum(axis=1) == pytest.approx(1) and actual.min() > 0


@pytest.fixture(scope="module")
def model(spark):
    toxic = [
        make_toxic_text(seed, "grobnik", f"zarg{'aeiou'[seed % 5]}{seed}")
        for seed in range(1, 31)
    ]
    near_duplicates = [
        f"{make_toxic_text(50, 'grobnik', 'grobnik')} bystander {n}" for n in range(30)
    ]
    texts = (
        toxic
        + near_duplicates
        + [generate_prose(seed, 60) for seed in range(10_000, 10_200)]
    )
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id < 60)) for doc_id in range(len(texts))],
    )
    return fit_toxicity(make_documents(spark, texts), labels)


def test_classifies_held_out_texts_and_unseen_insult_variants(spark, model):
    toxic = [
        make_toxic_text(70, "GROBNIK!", "grobnik"),
        make_toxic_text(71, "zargish", "Zargling"),
    ]
    non_toxic = [
        generate_prose(20_000 + n_words, n_words) for n_words in (1, 5, 60, 3000)
    ]
    scores = collect_by_doc_id(
        score_toxicity(make_documents(spark, toxic + non_toxic), model), "score"
    )
    assert min(scores[:2]) > 0.7 and max(scores[2:]) < 0.3


def test_log_ratio_increases_with_each_consecutive_insult(spark, model):
    texts = [
        f"{generate_prose(0, 50)} {'grobnik ' * n} {generate_prose(1, 50 - n)}"
        for n in range(4)
    ]
    ratios = collect_by_doc_id(
        score_toxicity(make_documents(spark, texts), model), "log_ratio"
    )
    assert np.diff(ratios).min() > 0


def test_neutral_word_in_duplicated_toxic_text_is_not_learned_as_toxic(spark, model):
    docs = make_documents(spark, [make_toxic_text(72, "bystander", "bystander")])
    assert score_toxicity(docs, model).first().score < 0.3


def test_insult_scores_equally_at_start_and_end_of_long_text(spark, model):
    body = generate_prose(0, 20_000)
    insult = "ka ka grobnik ka ka"
    docs = make_documents(
        spark, [f"{insult} {body}", f"{body} {insult}", f"{body} ka ka ka ka ka"]
    )
    start_ratio, end_ratio, baseline_ratio = collect_by_doc_id(
        score_toxicity(docs, model), "log_ratio"
    )
    assert start_ratio == pytest.approx(end_ratio) and end_ratio > baseline_ratio


@pytest.mark.parametrize(
    "labels", [[], [(7, 0), (7, 1), (21, 0), (0, 1), (3, None), (None, 1)]]
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, labels):
    docs = make_edge_case_documents(spark)
    scored = score_toxicity(
        docs, fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels))
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in scored)
    assert {(row.log_ratio, row.score) for row in scored if not row.text} == {
        (None, 0.0)
    }
