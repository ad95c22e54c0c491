"""Nearest-centroid language identification with several centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed character bigrams and trigrams. The training
examples of each language are clustered, so different scripts and registers need not share a
centroid.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    shiftrightunsigned,
    size,
    xxhash64,
)

from milepost.llm.tasks import (
    add_computed_columns,
    broadcast_per_worker,
    make_table_builder,
    unique_column_name,
    sanitized_text,
)
from milepost.llm.text_arrays import (
    CodePointLookup,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from milepost.operators.ranking import top_n_per_key
from milepost.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MIN_FIT = 0.5

_BUCKET_BITS = 13
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTERING_PASSES = 10
_STANDARD_ERRORS = 2
# Smaller clusters consist of outliers, and their centroids would let similar texts avoid rejection.
_MIN_CLUSTER_SHARE = 0.05


class LanguageModel(NamedTuple):
    """IDF weights, plus the language, centroid and scatter of each cluster.

    Sampling noise alone puts a short text far from its centroid: for a text with n n-grams, the
    squared tangent of the angle between them is typically `scatter / n`.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    scatters: np.ndarray


def fit_languages(
    docs: DataFrame, max_examples: int = 1500, clusters: int = 4
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of at most `max_examples` documents per language.

    Documents are sampled by a hash of `doc_id`. Rows with a null language or no letters are
    ignored, and duplicate texts count once.
    """
    labelled = docs.filter(col("lang").isNotNull())
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different values of lang")
    if not lang_counts:
        return LanguageModel(
            np.ones(_NUM_BUCKETS), [], np.zeros((0, _NUM_BUCKETS)), np.zeros(0)
        )

    sample_rates = create_map(
        *(lit(x) for lang, n in lang_counts for x in (lang, max_examples / n))
    )
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    examples = _featurize_examples(
        labelled.filter(uniform_hash < sample_rates[col("lang")]), max_examples
    )
    idf = _compute_idf(examples)

    schema = "lang STRING, centroid BINARY, scatter DOUBLE"
    make_table = make_table_builder(schema)

    def fit_centroids(group: pa.Table) -> pa.Table:
        vectors, n_ngrams = _build_tfidf_vectors(group.sort_by("text_hash"), idf)
        centroids = _spherical_kmeans(vectors, clusters)
        cosines = (vectors @ centroids.T).max(axis=1).clip(1e-3, 1)
        scatter = float(np.median(n_ngrams * (cosines**-2 - 1)))
        lang, n = group["lang"][0].as_py(), len(centroids)
        return make_table(
            [lang] * n, [row.tobytes() for row in centroids], [scatter] * n
        )

    cluster_rows = sorted(
        examples.groupBy("lang").applyInArrow(fit_centroids, schema).collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in cluster_rows), np.float32
    )
    languages = [row.lang for row in cluster_rows]
    scatters = np.array([row.scatter for row in cluster_rows])
    return LanguageModel(idf, languages, centroids.reshape(-1, _NUM_BUCKETS), scatters)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_fit: float = MIN_FIT,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `lang_pred` and cosine similarity `score` from the nearest centroid, plus `rejected`.

    A text is rejected if its score is below `min_fit` times the typical score for its length, by
    more than a margin for sampling noise. If the text is null or has no letters, or the model has
    no languages, it is labelled `und`, scores 0 and is rejected. Ties are broken alphabetically by
    language. Each input row produces one output row with the `keep` columns (all by default). The
    new columns overwrite existing columns of the same name.
    """
    classifier = broadcast_per_worker(docs.sparkSession, _Classifier, model, min_fit)

    def classify_batch(texts: pa.Array) -> list[tuple]:
        return classifier.value.classify_all(texts)

    schema = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"
    return add_computed_columns(docs, sanitized_text(), classify_batch, schema, keep)


def drop_unknown_languages(
    docs: DataFrame, model: LanguageModel, min_fit: float = MIN_FIT
) -> DataFrame:
    """Drop the rows that `identify_language` would reject, preserving the input schema."""
    classifier = broadcast_per_worker(docs.sparkSession, _Classifier, model, min_fit)
    rejected_col = unique_column_name(docs, "rejected")

    def flag_rejected(texts: pa.Array) -> list[tuple]:
        return classifier.value.classify_all(texts)[-1:]

    flagged = add_computed_columns(
        docs, sanitized_text(), flag_rejected, f"{rejected_col} BOOLEAN"
    )
    return flagged.filter(~col(rejected_col)).drop(rejected_col)


class NgramCounter:
    """Count hashed n-grams in lowercased text, collapsing each run of non-letters to one space."""

    def __init__(self):
        self._symbols = CodePointLookup(_letter_code_point, np.int32)

    def count(self, text: str) -> np.ndarray:
        """Return the n-gram count per hash bucket, or all zeros if the text has no letters."""
        text = text if any(map(str.isalpha, text)) else ""
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        symbols = self._symbols(code_points).view(np.uint32)
        symbols = symbols[np.append(True, symbols[1:] | symbols[:-1] != 0)]
        hashes, buckets = symbols * _HASH_MULTIPLIER, []
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ symbols[offset:]) * _HASH_MULTIPLIER
            buckets.append(hashes >> 32 - _BUCKET_BITS)
        return np.bincount(np.concatenate(buckets), minlength=_NUM_BUCKETS)


class _Classifier:
    def __init__(self, model: LanguageModel, min_fit: float):
        self._model = model
        self._min_fit = min_fit
        self._counter = NgramCounter()

    def classify_all(self, texts: pa.Array) -> list[tuple]:
        return list(zip(*map(self._classify, texts.to_numpy(zero_copy_only=False))))

    def _classify(self, text: str) -> tuple[str, float, bool]:
        model = self._model
        counts = self._counter.count(text)
        n_ngrams = counts.sum()
        if not n_ngrams or not model.languages:
            return UNDETERMINED, 0.0, True
        cosines = model.centroids @ _normalize_in_place(
            counts.astype(np.float32) * model.idf
        )
        nearest = cosines.argmax()
        cosine = min(float(cosines[nearest]), 1.0)
        expected_cosine = (1 + model.scatters[nearest] / n_ngrams) ** -0.5
        min_cosine = self._min_fit * expected_cosine - _STANDARD_ERRORS * n_ngrams**-0.5
        return model.languages[nearest], cosine, bool(cosine < min_cosine)


def _letter_code_point(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 for anything else."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _featurize_examples(sampled_docs: DataFrame, max_examples: int) -> DataFrame:
    """Convert texts to sparse n-gram counts, whose size is bounded regardless of text length."""
    counter = broadcast_per_worker(sampled_docs.sparkSession, NgramCounter)

    def count_ngrams(texts: pa.Array) -> list[tuple]:
        dense = map(counter.value.count, texts.to_numpy(zero_copy_only=False))
        return list(
            zip(*((np.flatnonzero(counts), counts[counts > 0]) for counts in dense))
        )

    hashed = sampled_docs.select("lang", "text", xxhash64("text").alias("text_hash"))
    schema = "buckets ARRAY<LONG>, counts ARRAY<LONG>"
    deduplicated = (
        add_computed_columns(
            hashed, sanitized_text(), count_ngrams, schema, keep=["lang", "text_hash"]
        )
        .filter(size("buckets") > 0)
        .dropDuplicates(["lang", "text_hash"])
    )
    return materialize(
        top_n_per_key(deduplicated, ["lang"], ["text_hash"], max_examples)
    )


def _compute_idf(examples: DataFrame) -> np.ndarray:
    doc_frequencies = np.zeros(_NUM_BUCKETS)
    for bucket, n in (
        examples.select(explode("buckets")).groupBy("col").count().collect()
    ):
        doc_frequencies[bucket] = n
    return (1 + np.log((1 + examples.count()) / (1 + doc_frequencies))).astype(
        np.float32
    )


def _build_tfidf_vectors(
    examples: pa.Table, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized TF-IDF vector and total n-gram count of each example."""
    buckets, counts = (
        examples[name].combine_chunks() for name in ("buckets", "counts")
    )
    vectors = np.zeros((len(examples), _NUM_BUCKETS), np.float32)
    row_indices = offsets_to_row_indices(
        sizes_to_offsets(buckets.value_lengths().to_numpy())
    )
    vectors[row_indices, buckets.flatten().to_numpy()] = counts.flatten().to_numpy()
    n_ngrams = vectors.sum(axis=1)
    vectors *= idf
    return _normalize_in_place(vectors), n_ngrams


def _spherical_kmeans(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Run k-means with cosine similarity, starting from a round-robin cluster assignment."""
    assignments = np.arange(len(vectors)) % clusters
    for _ in range(_CLUSTERING_PASSES):
        sizes = np.bincount(assignments)
        large_clusters = np.flatnonzero(
            sizes >= min(_MIN_CLUSTER_SHARE * len(vectors), sizes.max())
        )
        centroids = _normalize_in_place(
            (large_clusters[:, None] == assignments).astype(np.float32) @ vectors
        )
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids


def _normalize_in_place(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the vectors in place."""
    vectors /= np.sqrt(np.einsum("...i,...i", vectors, vectors))[..., None]
    return vectors
