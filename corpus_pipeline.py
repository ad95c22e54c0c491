"""Five-stage pipeline that turns raw documents into token ids for a training data mix.

Every stage takes (spark, docs, sf_dir). All but the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from milepost.llm.jaccard_join import drop_near_duplicates
from milepost.llm.language import drop_unknown_languages, fit_languages
from milepost.llm.mixing import resample_documents, word_count
from milepost.llm.queries import MIX_CONFIG, encode_documents, read_documents
from milepost.llm.secret_scan import redact_secrets
from milepost.session import job_session
from milepost.sources.scratch import ScratchTable, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no language learned from the labels."""
    return drop_unknown_languages(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id. Rows without an id are dropped."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars`. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target weight, one row per document and epoch."""
    return resample_documents(docs, MIX_CONFIG, word_count(col("text")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into SentencePiece ids, validated by a round-trip decode."""
    return encode_documents(docs, keep=["doc_id", "lang", "source"])


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_target_weights),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written to Parquet and read back, which releases the previous output
    and any intermediate data the stage materialized.
    """
    docs = read_documents(spark, sf_dir)
    scratch_table = ScratchTable()
    for _, stage in STAGES:
        with scratch_scope():
            docs = scratch_table.store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(job_session(), args.data_dir).write.parquet(args.output)
