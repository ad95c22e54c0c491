"""Named queries: functions of (spark, data_dir) that each run an operator on a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from milepost.llm import (
    language,
    neighbours,
    quality,
    secret_scan,
    sentence_pieces,
    toxicity,
)
from milepost.llm.jaccard_join import JaccardJoin
from milepost.llm.mixing import MixConfig, mix_sources, word_count
from milepost.llm.pieces import resolve_tokenizer_path
from milepost.llm.token_counts import count_tokens
from milepost.llm.token_files import read_token_files, write_token_files
from milepost.operators.ranges import broadcast_if_small
from milepost.sources.scratch import materialize, scratch_path
from milepost.sources.tables import repartition_if_small

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
END_ID = 0
TOXICITY_THRESHOLD = 0.7
QUERY_EVERY, NEIGHBOURS = 20, 20
PRUNING_FACTOR, MIN_RECALL = 5.0, 0.97

_SOURCE_NUMBERS = {
    "web": range(8),
    "news": range(8, 14),
    "books": range(14, 18),
    "wiki": (18, 19),
}
MIX_CONFIG = MixConfig(
    domain_of_source={
        f"src{n}": domain for domain, ids in _SOURCE_NUMBERS.items() for n in ids
    },
    domain_weights={"web": 8, "news": 5, "books": 4, "wiki": 3},
    language_weights={"en": 3},
    source_weights={"src0": 4},
    corpus_share=0.8,
    max_epochs=2,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    path = f"{data_dir}/documents.parquet"
    return repartition_if_small(spark.read.parquet(path), path)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    query_vectors = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    index = neighbours.build_index(vectors)
    return neighbours.search_index(
        index, query_vectors, NEIGHBOURS, PRUNING_FACTOR, MIN_RECALL
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix, one row per document per epoch, counting words as tokens."""
    n_tokens = zeroifnull(word_count(col("text"))).cast("long").alias("n_tokens")
    doc_sizes = read_documents(spark, data_dir).select(
        "doc_id", "lang", "source", n_tokens
    )
    return mix_sources(materialize(doc_sizes), MIX_CONFIG, col("n_tokens"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out)
    model = toxicity.fit_toxicity(docs, labels)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = toxicity.score_toxicity(docs, model, keep=["doc_id"])
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "log_ratio"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flags. Those labelled good are trusted."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    trusted_ids = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .filter("quality = 1")
        .select("doc_id")
    )
    trusted_df = docs.join(
        broadcast_if_small(trusted_ids, trusted_ids.count()), "doc_id", "semi"
    )
    scored_df = quality.score_quality(docs, quality.fit_quality(docs, trusted_df))
    return scored_df.select(*scored_df.drop("text", "log_ratio").columns, "log_ratio")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    model = language.fit_languages(docs.filter(~is_held_out))
    predictions = language.identify_language(docs, model, keep=["doc_id"])
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, keyed by its minimum id."""
    return JaccardJoin(read_documents(spark, data_dir)).components()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and the characters that fit in the token limit."""
    docs = read_documents(spark, data_dir)
    docs = docs.withColumn("n_bytes", zeroifnull(octet_length("text")).cast("long"))
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE)
    return count_tokens(
        docs, tokenizer_path, [TOKEN_LIMIT], keep=["doc_id", "n_bytes"]
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        col("chars_within")[0].alias("chars_within_limit"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the base rules."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.find_secrets(
        read_documents(spark, data_dir), keep=["doc_id"]
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    return encode_documents(read_documents(spark, data_dir), keep=["doc_id"])


def encode_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Encode documents, returning the `keep` columns plus `ids`, `round_trip` and `n_tokens`."""
    model_path = resolve_tokenizer_path(SENTENCE_PIECE_FILE)
    encoded_df = sentence_pieces.encode(docs, model_path, verify=True, keep=keep)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token ids, then read it back and summarize each document."""
    output_dir = scratch_path(spark, "tokens")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, output_dir, resolve_tokenizer_path(BYTE_BPE_FILE), END_ID)
    stored_df = read_token_files(spark, output_dir, as_bytes=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


QUERIES = (
    nearest_neighbours,
    source_mix,
    token_counts,
    toxicity_scores,
    quality_verdicts,
    document_languages,
    secret_spans,
    near_duplicate_groups,
    sentence_piece_ids,
    packed_token_ids,
)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
