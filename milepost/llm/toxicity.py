"""Score toxicity as the per-word log-likelihood ratio of toxic and ordinary Kneser-Ney models.

A toxic text differs from an ordinary one in only one or two words per hundred, and sampling noise
in the counts of all other words would mask that signal. The vocabulary is therefore limited to
words that are significantly more frequent in toxic texts. An out-of-vocabulary word falls back to
its stem if that is in the vocabulary, and otherwise to a single catch-all symbol, whose internal
distribution is shared by both classes and cancels in the ratio. Both models back off from their
own counts to the same pooled continuation counts.
"""

import math
import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, log, when, xxhash64

from milepost.llm.kneser_ney import KneserNey, shared_backoff
from milepost.llm.shingles import shingle_sets
from milepost.llm.tasks import (
    add_computed_columns,
    broadcast_per_worker,
    flat_map_slices,
    sanitized_text,
)
from milepost.llm.text_arrays import (
    CodePointLookup,
    sizes_to_offsets,
    decode_code_points,
    hash_spans,
    lookup_sorted,
    mix64,
    offsets_to_row_indices,
    get_utf8_buffers,
    find_word_spans,
)
from milepost.operators.ranges import broadcast_if_small
from milepost.sources.scratch import materialize

NGRAM_ORDER = 3

_STEM_LENGTHS = (6, 4)
_START, _OTHER, _FIRST_TERM = 0, 1, 2
# Minimum ratio of a term's toxic to ordinary frequency, regardless of statistical significance.
_MIN_RATE_RATIO = 5
# Examples whose bottom-k MinHash sketches share a hash are treated as near-duplicates.
_SKETCH_SIZE, _SKETCH_WORDS = 4, 5
_RIDGE, _NEWTON_STEPS = 1e-3, 60


class ToxicityModel(NamedTuple):
    """Sorted hashes of the selected words and stems, both language models, and their calibration."""

    terms: np.ndarray
    ordinary: KneserNey
    toxic: KneserNey
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents per class, sampled by a hash of `doc_id`.

    `labels` has `doc_id` and `toxic` (0 or 1). Rows with other labels are ignored, and a document
    with both labels is toxic. Near-duplicates count once so that their words do not appear
    significant through repetition. If either class has no examples, all texts get the same score.
    """
    if (max_terms + _FIRST_TERM) ** NGRAM_ORDER >= 2**63:
        raise ValueError("too many terms to number their n-grams")
    examples = _deduplicate_examples(
        _sample_training_examples(docs, labels, max_examples)
    )
    terms = _select_toxic_terms(examples, max_terms)
    ngram_counts = _count_ngrams(examples, terms)
    ngrams = ngram_counts["ngram"].to_numpy()
    backoff = shared_backoff(ngrams, len(terms) + _FIRST_TERM)
    class_counts = (ngram_counts[name].to_numpy() for name in ("ordinary", "toxic"))
    ordinary_lm, toxic_lm = (
        KneserNey(ngrams[n > 0], n[n > 0], NGRAM_ORDER, backoff, open_symbols=[_OTHER])
        for n in class_counts
    )
    model = ToxicityModel(terms, ordinary_lm, toxic_lm)

    scored = (
        score_toxicity(examples, model, keep=["toxic"])
        .dropna()
        .toArrow()
        .sort_by("log_ratio")
    )
    slope, intercept = _fit_logistic_regression(
        scored["log_ratio"].to_numpy(), scored["toxic"].to_numpy()
    )
    return model._replace(slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add the per-word `log_ratio` and `score`, the probability that the whole text is toxic.

    A text that is null or has no words gets a null ratio and a score of 0. Every input row produces
    one output row with the `keep` columns (default: all). New columns replace existing ones of the
    same name.
    """
    tokenizer = broadcast_per_worker(docs.sparkSession, _WordTokenizer, model.terms)

    def compute_scores(texts: pa.Array) -> list:
        ngrams, bounds = tokenizer.value.ngrams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ngram_log_ratios = np.log(
            model.toxic.probabilities(unique_ngrams)
            / model.ordinary.probabilities(unique_ngrams)
        )
        totals = np.bincount(
            offsets_to_row_indices(bounds),
            ngram_log_ratios[encoded.indices.to_numpy()],
            len(texts),
        )
        n_words = np.diff(bounds)
        log_ratios = totals / n_words.clip(1)
        scores = _sigmoid(model.slope * log_ratios + model.intercept) * (n_words > 0)
        return [pa.array(log_ratios, mask=n_words == 0), scores]

    return add_computed_columns(
        docs, sanitized_text(), compute_scores, "log_ratio DOUBLE, score DOUBLE", keep
    )


class _WordTokenizer:
    """Tokenizes texts into lowercase runs of letters and digits."""

    def __init__(self, terms: np.ndarray):
        self._terms = terms
        self._letters = CodePointLookup(_encode_character, np.int16)

    def terms(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hashes of the distinct words and their stems, each word's index, and per-text offsets."""
        char_codes = self._letters(decode_code_points(get_utf8_buffers(texts)[0]))
        sizes = pc.utf8_length(texts).to_numpy()
        starts, ends, bounds = find_word_spans(char_codes > 0, sizes_to_offsets(sizes))
        data = char_codes.view(np.uint8)
        width = char_codes.itemsize
        encoded = pa.array(
            hash_spans(data, width * starts, width * ends)
        ).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        representatives = np.zeros(len(encoded.dictionary), np.intp)
        representatives[word_ids] = np.arange(len(word_ids))
        starts, ends = width * starts[representatives], width * ends[representatives]
        stem_hashes = [
            mix64(
                hash_spans(data, starts, np.minimum(ends, starts + width * length))
                + length
            )
            for length in _STEM_LENGTHS
        ]
        return np.array([encoded.dictionary.to_numpy(), *stem_hashes]), word_ids, bounds

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded n-gram ending at each word, and the per-text offsets."""
        hashes, word_ids, bounds = self.terms(texts)
        symbols = _OTHER
        term_ids = np.arange(len(self._terms)) + _FIRST_TERM
        for term_hashes in hashes[::-1]:
            symbols = lookup_sorted(self._terms, term_ids, term_hashes, symbols)
        shifted_symbols = symbols[word_ids]
        ngrams = shifted_symbols.copy()
        text_starts = bounds[bounds < len(word_ids)]
        for lag in range(1, NGRAM_ORDER):
            shifted_symbols = np.roll(shifted_symbols, 1)
            shifted_symbols[text_starts] = _START
            ngrams += shifted_symbols * (len(self._terms) + _FIRST_TERM) ** lag
        return ngrams, bounds


def _encode_character(character: str) -> int:
    is_word_char = unicodedata.category(character)[0] in "LMN"
    return 1 + ord(character.lower()[0]) % np.iinfo(np.int16).max if is_word_char else 0


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg(F.max(col("toxic").cast("int")).alias("toxic"))
    ordinary_df, toxic_df = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for label in (0, 1)
    )
    sample_df = broadcast_if_small(ordinary_df.union(toxic_df), 2 * max_examples)
    return (
        docs.select("doc_id", "text").join(sample_df, "doc_id").select("text", "toxic")
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> list[list]:
        return [
            [
                s[:_SKETCH_SIZE].view(np.int64)
                for s in shingle_sets(texts, _SKETCH_WORDS)
            ]
        ]

    keyed_df = examples.distinct().withColumn("key", xxhash64("text", "toxic"))
    sketches_df = materialize(
        add_computed_columns(
            keyed_df, sanitized_text(), compute_sketches, "sketch ARRAY<LONG>"
        )
    )
    hashes_df = sketches_df.select("key", "toxic", explode("sketch").alias("mark"))
    min_keys_df = hashes_df.groupBy("toxic", "mark").agg(
        F.min("key").alias("first_key")
    )
    duplicates_df = (
        hashes_df.join(min_keys_df, ["toxic", "mark"])
        .filter("key != first_key")
        .select("key")
    )
    duplicates_df = broadcast_if_small(
        materialize(duplicates_df), _SKETCH_SIZE * sketches_df.count()
    )
    return sketches_df.join(duplicates_df, "key", "anti").select(
        sanitized_text(), "toxic"
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select words and stems overrepresented in toxic texts by a G-test. Words count once per text."""
    tokenizer = broadcast_per_worker(
        examples.sparkSession, _WordTokenizer, np.zeros(0, np.uint64)
    )

    def count_slice(texts: pa.Array, labels: pa.Array) -> list[np.ndarray]:
        hashes, word_ids, bounds = tokenizer.value.terms(texts)
        postings = (
            pa.array(
                word_ids.astype(np.int64) * len(texts) + offsets_to_row_indices(bounds)
            )
            .unique()
            .to_numpy()
        )
        word_ids, doc_indices = np.divmod(postings, len(texts))
        counts = _count_by_class(
            word_ids, labels.to_numpy()[doc_indices], hashes.shape[1]
        )
        return [hashes.ravel().view(np.int64), *np.tile(counts, len(hashes))]

    counts_df = materialize(_aggregate_class_counts(examples, count_slice, "term"))
    totals_df = counts_df.agg(count("*"), F.sum("ordinary"), F.sum("toxic"))
    n_terms, n_ordinary, n_toxic = totals_df.first()
    if not n_ordinary or not n_toxic:
        return np.zeros(0, np.uint64)

    ordinary = col("ordinary")
    toxic = col("toxic")
    pooled_rate = (ordinary + toxic) / (n_ordinary + n_toxic)
    log_likelihood_ratio = sum(
        when(n > 0, n * log(n / (total * pooled_rate))).otherwise(0)
        for n, total in ((ordinary, n_ordinary), (toxic, n_toxic))
    )
    selected_df = (
        counts_df.filter(toxic / n_toxic >= _MIN_RATE_RATIO * ordinary / n_ordinary)
        # Correct for multiple testing: fewer than one term is expected to pass by chance.
        .filter(log_likelihood_ratio > math.log(n_terms))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(selected_df.toArrow()["term"].to_numpy().view(np.uint64))


def _count_ngrams(examples: DataFrame, terms: np.ndarray) -> pa.Table:
    tokenizer = broadcast_per_worker(examples.sparkSession, _WordTokenizer, terms)

    def count_slice(texts: pa.Array, labels: pa.Array) -> list:
        ngrams, bounds = tokenizer.value.ngrams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        ngram_labels = labels.to_numpy()[offsets_to_row_indices(bounds)]
        counts = _count_by_class(
            encoded.indices.to_numpy(), ngram_labels, len(encoded.dictionary)
        )
        return [encoded.dictionary, *counts]

    return (
        _aggregate_class_counts(examples, count_slice, "ngram")
        .toArrow()
        .sort_by("ngram")
    )


def _count_by_class(
    items: np.ndarray, labels: np.ndarray, n_items: int
) -> list[np.ndarray]:
    return [np.bincount(items[labels == label], minlength=n_items) for label in (0, 1)]


def _aggregate_class_counts(
    examples: DataFrame, count_slice: Callable, key: str
) -> DataFrame:
    """Apply `count_slice` to each slice and sum the `ordinary` and `toxic` counts by `key`."""
    partial_counts_df = flat_map_slices(
        examples, count_slice, f"{key} LONG, ordinary LONG, toxic LONG"
    )
    return partial_counts_df.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in ("ordinary", "toxic"))
    )


def _fit_logistic_regression(
    log_ratios: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. A small ridge penalty keeps both finite."""
    if not len(log_ratios):
        return 0.0, 0.0
    mean, scale = log_ratios.mean(), log_ratios.std()
    if scale < 1e-9 or labels.min() == labels.max():
        scale = math.inf
    features = np.array([(log_ratios - mean) / scale, np.ones(len(log_ratios))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(weights @ features)
        hessian = (
            features * probabilities * (1 - probabilities)
        ) @ features.T + _RIDGE * np.eye(2)
        step = np.linalg.solve(
            hessian, features @ (labels - probabilities) - _RIDGE * weights
        )
        weights += step / max(1, np.abs(step).max() / 2)
    return float(weights[0] / scale), float(weights[1] - weights[0] * mean / scale)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
