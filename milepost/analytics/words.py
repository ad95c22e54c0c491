"""Word statistics of stored text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, posexplode

from milepost.functions.clock import day_no
from milepost.functions.text import words
from milepost.operators.ranking import top_n_per_key
from milepost.operators.windows import with_running_aggregate
from milepost.sources.scratch import materialize


def with_word(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Explode `text_col` into one row per `word` and drop it. Supports streaming DataFrames."""
    return df.withColumn("word", explode(words(text_col))).drop(text_col)


def tokenize(lines: DataFrame) -> DataFrame:
    """Return one row per word, with its 1-based position in the line."""
    return lines.select(
        "line_no", posexplode(words("line")).alias("index", "word")
    ).select("line_no", (col("index") + 1).alias("word_no"), "word")


def word_counts(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Count the occurrences of each word."""
    return with_word(df, text_col).groupBy("word").count()


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Return each word's running count at each of its occurrences."""
    tokens = materialize(tokenize(lines))
    return with_running_aggregate(
        tokens, ["word"], ["line_no", "word_no"], "count", F.sum, lit(1)
    )


def trending_words(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` words by day-over-day increase in count."""
    daily_counts = (
        with_word(lines.filter(col("time_s").isNotNull()))
        .groupBy(day_no().alias("day_no"), "word")
        .count()
    )
    prev_day_window = Window.partitionBy("word").orderBy("day_no").rangeBetween(-1, -1)
    rising_words = (
        daily_counts.withColumn(
            "previous_count", coalesce(F.max("count").over(prev_day_window), lit(0))
        )
        .withColumn("rise", col("count") - col("previous_count"))
        .filter(col("rise") > 0)
    )
    return top_n_per_key(
        rising_words, ["day_no"], [desc("rise"), "word"], top_n, "rank_no"
    ).select("day_no", "rank_no", "word", "count", "previous_count", "rise")
