"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from milepost.llm.count_tree import CountTree, Sets, count_vector
from milepost.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows


def make_shingles(text: str | None, size: int = 5) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_pairs(sets: dict[int, set], threshold: float = 0.75) -> list[tuple]:
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    scored = ((a, b, n / (len(sets[a]) + len(sets[b]) - n)) for a, b, n in overlaps)
    return [pair for pair in scored if pair[2] >= threshold]


def brute_force_components(
    sets: dict[int, set], threshold: float = 0.75
) -> list[tuple]:
    labels = {doc_id: doc_id for doc_id in sets}
    for a, b, _ in brute_force_pairs(sets, threshold):
        min_label, max_label = sorted([labels[a], labels[b]])
        labels.update(
            {doc_id: min_label for doc_id in labels if labels[doc_id] == max_label}
        )
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets]


def make_near_duplicate_texts() -> list[str]:
    """Build a shuffled corpus of near-duplicates.

    It contains edited copies above and below the similarity threshold, a chain of overlapping
    texts, texts that share a passage, and exact duplicates.
    """
    rng, texts = random.Random(1), []
    for seed, n_copies in enumerate([90, 25, 3]):
        for _ in range(n_copies):
            words = generate_prose(seed, 100).split()[: rng.choice([100, 100, 85, 70])]
            for i in rng.sample(range(len(words)), rng.randint(0, 5)):
                words[i] = rng.choice(["x", "y", words[i].upper()])
            texts.append(" ".join(words))
    chain = generate_prose(5, 200).split()
    texts += [" ".join(chain[i : i + 60]) for i in range(0, 140, 7)]
    texts += [
        f"{generate_prose(6, 50)} {generate_prose(100 + n, n)}" for n in range(1, 40)
    ]
    texts += [generate_prose(7, 30)] * 40 + [
        "one two",
        "ONE\ttwo",
        "one two three",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "words", "division"),
    [
        (0.75, 5, {}),
        (0.75, 5, {"tile_docs": 7, "sample_every": 3}),
        (0.9, 2, {"sample_every": 1}),
    ],
)
def test_links_and_components_match_brute_force(spark, threshold, words, division):
    texts = make_near_duplicate_texts()
    sets = {doc_id: make_shingles(text, words) for doc_id, text in enumerate(texts)}
    join = JaccardJoin(make_documents(spark, texts), threshold, words, **division)
    assert_same_rows(join.components(), brute_force_components(sets, threshold))

    min_id_by_set = {frozenset(sets[doc_id]): doc_id for doc_id in reversed(sets)}
    assert_same_rows(
        join.links(),
        brute_force_pairs({n: sets[n] for n in min_id_by_set.values()}, threshold),
    )


def test_default_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"]
    components = JaccardJoin(make_documents(spark, texts)).components()
    assert_same_rows(components, [(0, 3, 0), (1, 4, 0), (2, 2, 2), (3, 3, 3)])


def test_verified_pair_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = JaccardJoin._verified

    def spy_verified(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    docs = make_documents(spark, [f"{generate_prose(0, 60)} {n}" for n in range(3000)])
    components = JaccardJoin(docs).components()
    assert_same_rows(components.groupBy("component_id").count(), [(0, 3000)])
    assert sum(pair_counts) < 2 * 3000


def test_edge_case_rows_deduplicate_to_one_document_per_component(spark):
    texts = {}
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        texts[doc_id] = max(text, texts[doc_id]) if doc_id in texts and text else text
    components = brute_force_components(
        {n: make_shingles(text) for n, text in texts.items() if n is not None}
    )
    docs = make_edge_case_documents(spark)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (doc_id, texts[doc_id])
        for doc_id, _, component_id in components
        if doc_id == component_id
    ]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_count_tree_returns_exactly_the_pairs_allowed_by_overlap_bound():
    rng = np.random.default_rng(0)
    sets = [rng.choice(90, rng.integers(1, 80), replace=False) for _ in range(300)]
    points = np.array(list(map(count_vector, sets)))
    sizes = np.array(list(map(len, sets)))
    indexed = Sets(points, sizes, sizes)
    candidates = CountTree(indexed).candidates(indexed, Fraction(3, 4))
    bounds = np.minimum(points[:, None], points).sum(axis=2)
    expected = np.argwhere(4 * bounds >= 3 * (sizes[:, None] + sizes - bounds))
    assert 300 < len(expected) < 3000
    assert_same_rows([pair for batch in candidates for pair in zip(*batch)], expected)
