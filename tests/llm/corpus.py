"""Synthetic documents and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.llm.pieces import resolve_tokenizer_path
from milepost.llm.queries import BYTE_BPE_FILE, SENTENCE_PIECE_FILE
from tests.support import make_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
BYTE_BPE = resolve_tokenizer_path(BYTE_BPE_FILE)
SENTENCE_PIECE = resolve_tokenizer_path(SENTENCE_PIECE_FILE)

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to mi na ro shi ya ko ne".split(),
    "br": "brr sch eng urg ach olz ipf ett wer und ßen öl".split(),
    "жо": "жо ли ва пре ско ной ть ще ду ры ем ба".split(),
}


def generate_prose(seed: int, n_words: int, lang: str = "ka") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !?",
    "Größe 梦想 😀 é İ\x00\x1c\u0085  ﬁn",
    "We'll say  it's <|endoftext|><|endoftext|> <s>\n\n\tdone ▁ ",
    "same same",
    "same same",
    "a" * 30_000,
    generate_prose(0, 30_000),
]

EDGE_CASE_ROWS = [
    *(
        (doc_id, text, "ka", "web", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (20, generate_prose(1, 30), None, None, None),
    (21, generate_prose(2, 30), "ka", "web", 0),
    (21, generate_prose(2, 30), "ka", "web", 0),
    (21, generate_prose(3, 30), "ka", "web", 0),
    (None, generate_prose(4, 30), "ka", "web", 0),
    (None, None, None, None, None),
    (-(2**63), generate_prose(5, 30), "ka", "web", 0),
    (2**63 - 1, generate_prose(5, 30) + " ka", "ka", "web", 0),
]

# Names that collide with the operators' output or temporary columns, or that require escaping.
CONFLICTING_COLUMNS = (
    "_0 _1 a b best block count domain epoch group ids Kept leaf log_ratio n_tokens n_words plan"
    " redacted rejected row SCORE secrets size tokens toxic with.dot with`tick"
).split()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return make_df(spark, "doc_id BIGINT, text STRING", enumerate(texts))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_df(spark, SCHEMA, EDGE_CASE_ROWS))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(col_name) for col_name in CONFLICTING_COLUMNS)
    )


def collect_by_doc_id(df: DataFrame, col_name: str) -> list:
    """Collect the values of a column, ordered by `doc_id`."""
    return [row[col_name] for row in df.orderBy("doc_id").collect()]
