"""Count the words in text files."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics.words import word_counts
from milepost.sources.text_files import read_lines


def run_word_count_job(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Write word counts for a file or directory as CSV to a new directory, and return them."""
    counts_df = word_counts(read_lines(spark, input_path))
    counts_df.write.csv(output_dir)
    return spark.read.csv(output_dir, counts_df.schema)
