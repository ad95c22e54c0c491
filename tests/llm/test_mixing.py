"""Tests for source mixing against hand-computed budgets and a sequential scan of each leaf."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, lit

from milepost.llm.mixing import (
    MixConfig,
    compute_leaf_budgets,
    mix_sources,
    resample_documents,
    word_count,
)
from tests.llm.corpus import make_edge_case_documents
from tests.support import assert_same_rows, make_df, collect_sorted

SCHEMA = "doc_id BIGINT, lang STRING, source STRING, n BIGINT"
RECIPE = MixConfig(
    domain_of_source={"a": "web", "b": "web", "c": "books"},
    domain_weights={"web": 3},
    total_tokens=800,
)


@pytest.mark.parametrize(
    ("supplies", "changes", "budgets"),
    [
        ([999, 999, 999, 999], {}, [150, 150, 300, 200]),
        ([50, 999, 999, 999], {}, [50, 250, 300, 200]),
        ([50, 100, 999, 999], {}, [50, 100, 450, 200]),
        ([50, 100, 150, 999], {}, [50, 100, 150, 500]),
        ([50, 100, 150, 200], {}, [50, 100, 150, 200]),
        ([50, 999, 999, 999], {"max_epochs": 2.5}, [125, 175, 300, 200]),
        ([999, 999, 999, 999], {"total_tokens": 803}, [151, 151, 301, 200]),
        ([999, 999, 999, 999], {"language_weights": {"fr": 0}}, [300, 300, None, 200]),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_parent_level(
    spark, supplies, changes, budgets
):
    leaves = [("en", "a"), ("en", "b"), ("fr", "a"), ("en", "c")]
    docs = make_df(spark, SCHEMA, [(0, *leaf, n) for leaf, n in zip(leaves, supplies)])
    actual = compute_leaf_budgets(docs, replace(RECIPE, **changes), col("n"))
    expected = [(*leaf, budget) for leaf, budget in zip(leaves, budgets) if budget]
    assert_same_rows(actual.select("lang", "source", "budget"), expected)


def test_each_leaf_selects_a_prefix_of_its_shuffled_epochs(spark):
    rows = [
        (n, "fr" if n % 7 == 0 else "en", "aaaaaaabc"[n % 9], n % 13)
        for n in range(600)
    ]
    docs = make_df(spark, SCHEMA, rows)
    config = replace(RECIPE, total_tokens=3500, max_epochs=3)
    epochs = docs.withColumn("epoch", explode(lit([0, 1, 2])))
    ordered_docs = epochs.orderBy("epoch", config.order_key(col("epoch"))).collect()

    remaining = {
        (b.lang, b.source): b.budget
        for b in compute_leaf_budgets(docs, config, col("n")).collect()
    }
    assert sum(remaining.values()) == 3500
    expected = []
    for doc in ordered_docs:
        if remaining[doc.lang, doc.source] > 0 and doc.n:
            expected.append((doc.doc_id, doc.epoch))
            remaining[doc.lang, doc.source] -= doc.n
    assert {epoch for _, epoch in expected} == {0, 1, 2}

    def collect_mix(df, config):
        return collect_sorted(
            mix_sources(df, config, col("n")).filter("n > 0").select("doc_id", "epoch")
        )

    assert collect_mix(docs.repartition(5), config) == sorted(expected)
    assert collect_mix(docs, replace(config, seed=1)) != sorted(expected)


def test_two_epochs_return_each_edge_case_row_twice(spark):
    docs = make_edge_case_documents(spark)
    mixed = resample_documents(
        docs, MixConfig(corpus_share=2, max_epochs=2), word_count(col("text"))
    )
    assert mixed.columns == docs.columns
    assert_same_rows(mixed, docs.union(docs))


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig(source_weights={"a": -1})
