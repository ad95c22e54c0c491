"""Streaming word statistics for any stream with a `line` column."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, zeroifnull

from milepost.analytics.words import with_word, word_counts
from milepost.functions.numbers import as_bigint
from milepost.operators.ranges import explode_range
from milepost.sources.stored import AppendTable, KeyedTable
from milepost.streaming.job import (
    ForeachBatchJob,
    UpsertJob,
    MicroBatch,
    StatefulForeachBatchJob,
)
from milepost.streaming.state import running_totals

_COUNT_SCHEMA = "word STRING, count BIGINT"


class RunningWordCounts(StatefulForeachBatchJob):
    """Appends a row with the running count for each occurrence of a word.

    Only totals are shuffled. The intermediate counts are then generated across many tasks, so
    frequent words do not cause skew.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output_dir: str, file_format: str = "parquet"
    ):
        super().__init__(spark, output_dir)
        self._output = AppendTable(spark, output_dir, _COUNT_SCHEMA, file_format)

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("line")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return running_totals(with_word(stream_df), "word")

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        first_count = col("total") - col("added") + 1
        last_count = col("total")
        self._output.append(
            explode_range(batch_df, "count", first_count, last_count, spread=True),
            batch.number,
        )

    def result(self) -> DataFrame:
        return self._output.read()


class WordTotals(UpsertJob):
    """Maintains word counts per feed. The stream must also have `feed` and `line_no` columns."""

    schema = "feed STRING, word STRING, count BIGINT, last_line_no BIGINT"
    keys = ["feed", "word"]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_word(stream_df)
            .groupBy(*self.keys)
            .agg(count("*").alias("count"), F.max("line_no").alias("last_line_no"))
        )


class FrequentWords(ForeachBatchJob):
    """Tracks words that make up at least `share` of the text, using a Misra-Gries summary.

    The state holds at most 4 / `share` counters. Each batch's exact counts are merged in, then all
    counters are decremented until at most that many remain. The total decrement is less than
    `share` / 4 of the total word count, which bounds the error of every count.
    """

    def __init__(self, spark: SparkSession, output_dir: str, share: float = 0.002):
        super().__init__(spark, output_dir)
        self._share = share
        self._capacity = math.ceil(4 / share)
        self.counters = KeyedTable(spark, output_dir, _COUNT_SCHEMA, ["word"])

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("line")

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_counts_df = batch.keep(word_counts(batch_df))
        (n_words,) = batch_counts_df.agg(zeroifnull(F.sum("count"))).first()
        top_counts_df = batch.keep(
            batch_counts_df.union(self.counters.read(batch.number - 1))
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
            .orderBy(desc("count"))
            .limit(self._capacity + 1)
        )
        n_counters, min_count = top_counts_df.agg(count("*"), F.min("count")).first()
        decrement = min_count if n_counters > self._capacity else 0

        previous_metadata = self.counters.ledger.get(batch.number - 1)
        self.counters.replace(
            top_counts_df.withColumn("count", col("count") - decrement).filter(
                col("count") > 0
            ),
            batch.number,
            total_words=previous_metadata.get("total_words", 0) + n_words,
            lowered_by=previous_metadata.get("lowered_by", 0) + decrement,
        )

    def result(self) -> DataFrame:
        """Return the frequent words. Counts are upper bounds, and exact for words never evicted."""
        version = self.counters.ledger.latest()
        metadata = self.counters.ledger.get(version)
        return (
            self.counters.read(version)
            .select(
                "word",
                (col("count") + metadata.get("lowered_by", 0)).alias("approx_count"),
                as_bigint(lit(metadata.get("total_words", 0))).alias("total_words"),
            )
            .filter(col("approx_count") / col("total_words") >= self._share)
        )
