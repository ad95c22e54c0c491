"""Quality filters based on repetition statistics and similarity to a trusted corpus.

Similarity is the log-likelihood ratio between two multinomials over hashed unigrams and bigrams,
one fitted on the trusted corpus and one on the raw corpus, divided by the number of n-grams.

Only built-in Spark functions are used. Fitting shuffles one count per bucket per task, and scoring
requires no shuffle.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Tokenize punctuation separately so that "!!" adds to the same count whichever word it follows.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"

# Weights are fixed-point integers, so sums are exact and filtering never depends on rounding.
_WEIGHT_SCALE = 1_000_000


def fit_quality(
    raw_df: DataFrame,
    trusted_df: DataFrame,
    buckets: int = 1 << 14,
    smoothing: float = 1.0,
) -> list[int]:
    """Return each bucket's log ratio, scaled by 1e6, fitted on the full `text` of both inputs.

    Raw counts use add-one smoothing. Trusted counts get an average of `smoothing` pseudocounts per
    bucket, distributed like the raw corpus, so all log ratios are 0 if there is no trusted text.
    """
    counts = (
        raw_df.select(
            _tokenize(col("text")).alias("tokens"), lit(0).alias("is_trusted")
        )
        .union(trusted_df.select(_tokenize(col("text")), lit(1)))
        .select("is_trusted", explode(_bigrams(col("tokens"))).alias("pair"))
        .select(
            "is_trusted",
            explode(array(*_hash_buckets(col("pair"), buckets))).alias("bucket"),
        )
        .groupBy("bucket")
        .agg(F.count("*"), F.sum("is_trusted"))
        .collect()
    )
    raw_counts = [1] * buckets
    trusted_counts = [0] * buckets
    for bucket, n_total, n_trusted in counts:
        raw_counts[bucket] += n_total - n_trusted
        trusted_counts[bucket] = n_trusted
    raw_total = sum(raw_counts)
    prior = smoothing * buckets
    trusted_total = sum(trusted_counts) + prior
    ratios = (
        (t * raw_total / r + prior) / trusted_total
        for r, t in zip(raw_counts, trusted_counts)
    )
    return [round(_WEIGHT_SCALE * math.log(ratio)) for ratio in ratios]


def score_quality(
    docs: DataFrame, weights: Sequence[int], threshold: float = -0.25
) -> DataFrame:
    """Add the `text_statistics` fields and the `log_ratio`, `base_failed` and `kept` columns.

    A text fails the base rules if it has fewer than 10 words or more than 20% of them are repeated.
    It is kept if it passes those rules and its log ratio per n-gram is at least `threshold`. Null
    text is treated as empty: its metrics are 0 and it is not kept. Each input row produces one
    output row, and new columns overwrite existing columns of the same name.
    """
    text = coalesce("text", lit(""))
    metrics = _bind_once(
        text_statistics(text),
        lambda stats: stats.withField("log_ratio", log_ratio(text, weights)),
    )
    # Use a generator expression so that a downstream filter cannot recompute the struct per field.
    metric_cols = inline(array(metrics))
    passthrough_df = docs.drop(*docs.select(metric_cols).columns, "base_failed", "kept")
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return (
        passthrough_df.select("*", metric_cols)
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= threshold))
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for non-null text. Words are delimited by ASCII whitespace.

    `word_chars` counts the code points in words, `n_dup_lines` the non-blank lines that duplicate
    an earlier line, and `n_repeat_words` the words in five-word windows that occur more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def build_stats(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _bind_once(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _bind_once(regexp_extract_all(text, lit(_WORD_PATTERN), 0), build_stats)


def log_ratio(text: Column, weights: Sequence[int]) -> Column:
    """Return the mean weight of a text's n-grams in nats, or 0 if it has none."""
    weight_array = split(lit(",".join(map(str, weights))), ",").cast("array<long>")

    def add_weights(acc: Column, bigram: Column) -> Column:
        unigram_bucket, bigram_bucket = _hash_buckets(bigram, len(weights))
        return acc + weight_array[unigram_bucket] + weight_array[bigram_bucket]

    def mean_weight(tokens: Column) -> Column:
        total = aggregate(_bigrams(tokens), lit(0).cast("long"), add_weights)
        return total / (2.0 * _WEIGHT_SCALE * greatest(size(tokens), lit(1)))

    return _bind_once(_tokenize(text), mean_weight)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _bigrams(tokens: Column) -> Column:
    """Pair each token with the next one. The last token is paired with an empty string."""
    next_tokens = F.slice(concat(tokens, array(lit(""))), 2, array_size(tokens))
    return arrays_zip(tokens.alias("token"), next_tokens.alias("following"))


def _hash_buckets(bigram: Column, buckets: int) -> list[Column]:
    hashes = F.hash(bigram["token"]), F.hash(bigram["token"], bigram["following"])
    return [pmod(value, lit(buckets)) for value in hashes]


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. A hash check skips the sort for most texts."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                *(get(sorted_windows, i + step)["words"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        gaps = transform(
            duplicate_starts, lambda start, i: get(duplicate_starts, i + 1) - start
        )
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(WINDOW_WORDS))
        )

    hashes = transform(starts, lambda start: xxhash64(*get_window(start)))
    windows = transform(
        starts,
        lambda i: struct(
            concat_ws(" ", *get_window(i)).alias("words"), i.alias("start")
        ),
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(_bind_once(hashes, _count_duplicates) == 0, 0)
        .otherwise(
            _bind_once(
                _bind_once(sort_array(windows), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than once per element in a lambda."""
    return transform(array(value), lambda x: func(x))[0]
