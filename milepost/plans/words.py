"""Word statistics for the stored text tables."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import words
from milepost.sources.tables import read_text_table


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return words.word_counts(read_text_table(spark, data_dir, "documents"), "text")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the control-room lines into one row per word, with its position in the line."""
    return words.tokenize(read_text_table(spark, data_dir, "text_lines"))


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's running count at each occurrence."""
    return words.running_word_counts(read_text_table(spark, data_dir, "text_lines"))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trending words per day."""
    return words.trending_words(read_text_table(spark, data_dir, "text_lines"))
