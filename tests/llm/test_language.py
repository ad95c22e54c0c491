"""Tests for language identification: held-out accuracy and rejection on synthetic languages."""

import numpy as np
import pytest

from milepost.llm.language import (
    drop_unknown_languages,
    fit_languages,
    identify_language,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, make_df


def make_labelled_documents(
    spark, lang_by_style: dict[str, str], docs_per_style: int = 60
):
    rows = [
        (generate_prose(seed, 80, style), lang)
        for style, lang in lang_by_style.items()
        for seed in range(docs_per_style)
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return make_df(spark, "doc_id BIGINT, text STRING, lang STRING", rows_with_ids)


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        make_labelled_documents(spark, {"ka": "ka", "br": "br"}), max_examples=40
    )


def test_identifies_held_out_texts_regardless_of_length_and_case(spark, model):
    cases = [(lang, n_words) for lang in ("ka", "br") for n_words in (2, 10, 100, 5000)]
    texts = [
        generate_prose(1000 + n_words, n_words, lang).title() for lang, n_words in cases
    ]
    predictions = (
        identify_language(make_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (lang, False) for lang, _ in cases
    ]
    assert 0 < predictions[0].score < predictions[2].score < predictions[3].score <= 1


def test_rejects_unknown_language_and_noise(spark, model):
    docs = make_documents(
        spark,
        [generate_prose(0, 100, "жо"), "qxzv jjfw " * 50, generate_prose(999, 100)],
    )
    assert set(collect_by_doc_id(identify_language(docs, model), "lang_pred")) <= {
        "ka",
        "br",
    }
    assert collect_by_doc_id(drop_unknown_languages(docs, model), "doc_id") == [2]


def test_language_with_two_scripts_gets_one_centroid_per_script(spark):
    examples = make_labelled_documents(spark, {"ka": "both", "жо": "both"})
    docs = make_documents(
        spark, [generate_prose(999, 2000, "ka"), generate_prose(999, 2000, "жо")]
    )
    assert (
        min(
            collect_by_doc_id(identify_language(docs, fit_languages(examples)), "score")
        )
        > 0.95
    )
    assert (
        max(
            collect_by_doc_id(
                identify_language(docs, fit_languages(examples, clusters=1)), "score"
            )
        )
        < 0.8
    )


def test_model_is_independent_of_partitioning(spark, model):
    refitted_model = fit_languages(
        make_labelled_documents(spark, {"ka": "ka", "br": "br"}).repartition(7),
        max_examples=40,
    )
    assert np.array_equal(refitted_model.centroids, model.centroids)


def test_fits_and_predicts_on_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    model = fit_languages(docs)
    expected = [
        (r[0], "ka" if any(map(str.isalpha, r[1] or "")) else "und")
        for r in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        identify_language(docs, model).select("doc_id", "lang_pred"), expected
    )
    assert drop_unknown_languages(docs, model).columns == docs.columns


@pytest.mark.parametrize("row", [(0, "some text", None), (0, "123", "ka")])
def test_predicts_undetermined_without_valid_training_examples(spark, row):
    docs = make_df(spark, "doc_id BIGINT, text STRING, lang STRING", [row])
    assert_same_rows(
        identify_language(docs, fit_languages(docs), keep=[]), [("und", 0.0, True)]
    )
