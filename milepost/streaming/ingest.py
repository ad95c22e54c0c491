"""Streaming ingestion of raw report lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from milepost.analytics.parsing import (
    REJECT_SCHEMA,
    select_valid_lines,
    parse_lines,
    rejected,
)
from milepost.functions.report_line import FIELD_TYPES, FIELDS
from milepost.operators.combine import union_by_name
from milepost.sources.stored import AppendTable, CommitLog
from milepost.sources.text_files import with_line_numbers
from milepost.streaming.job import (
    MicroBatch,
    TwoStageJob,
    StreamJob,
    parquet_writer,
    update_writer,
)
from milepost.streaming.state import current_batch_id

_FIELD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)
_SCHEMA = f"line_no BIGINT, {_FIELD_SCHEMA}"
_LINEAGE_SCHEMA = "file_name STRING, file_line BIGINT"
_REPORT_WITH_LINEAGE_SCHEMA = f"{_LINEAGE_SCHEMA}, {_FIELD_SCHEMA}"
_REJECT_WITH_LINEAGE_SCHEMA = (
    f"{_LINEAGE_SCHEMA}, line STRING, reason STRING, field_no INT"
)


class LineNumberAssigner:
    """Assigns consecutive line numbers across micro-batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = CommitLog(spark, path)

    def number(self, lines_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Materialize and cache all rows, and assign `line_no` to those that represent lines."""
        offset = self._after(batch.number - 1)

        def commit_line_count(n_lines: int) -> None:
            self._ledger.put(batch.number, {"lines": offset + n_lines})

        return with_line_numbers(
            lines_df, after=offset, keep=batch.keep, on_counted=commit_line_count
        )

    def n_lines(self, batch: MicroBatch) -> int:
        """Return the line count of a batch that has already been numbered."""
        return self._after(batch.number) - self._after(batch.number - 1)

    def _after(self, batch_id: int) -> int:
        return self._ledger.get(batch_id).get("lines", 0)


class ReportIngest(StreamJob):
    """Appends deduplicated reports to `reports` and invalid lines to `quarantine`.

    The stream must have `line_no`, `file_name` and `line`. Duplicates are detected no matter how
    late they arrive, so the state store grows with the number of distinct reports.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._reports = AppendTable(spark, f"{output_dir}/reports", _SCHEMA)
        self._quarantine = f"{output_dir}/quarantine"

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        parsed_df = parse_lines(stream_df)
        deduplicated_df = _deduplicate_reports(
            select_valid_lines(parsed_df), col("line_no")
        )
        reports_df = deduplicated_df.withColumnRenamed("arrival", "line_no")
        return {
            "reports": update_writer(
                reports_df, self._reports.append, self._reports.has
            ),
            "quarantine": parquet_writer(rejected(parsed_df), self._quarantine),
        }

    def result(self) -> DataFrame:
        return self._reports.read()

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(REJECT_SCHEMA).parquet(self._quarantine)


class TextIngest(TwoStageJob):
    """Like `ReportIngest`, but for raw text files read with `text_files.stream_lines`.

    Every row in `reports` and `quarantine` records its lineage as `file_name` and `file_line`
    (1-based, counting empty lines). A duplicated report keeps the lineage of its first occurrence.
    Files that are pending at the same time are ordered by the byte order of their names.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            spark,
            output_dir,
            f"delivery BIGINT, {_REPORT_WITH_LINEAGE_SCHEMA}",
            _ReportDeduplicationJob(spark, output_dir),
        )
        self._quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", _REJECT_WITH_LINEAGE_SCHEMA
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        numbered_df = with_line_numbers(
            parse_lines(batch_df), per_file=True, keep=batch.keep
        )
        parsed_df = numbered_df.withColumnRenamed("line_no", "file_line")
        reports_df = select_valid_lines(parsed_df).withColumn(
            "delivery", lit(batch.number).cast("long")
        )
        batch.in_parallel(
            lambda: self.hand_over(reports_df, batch),
            lambda: self._quarantine.append(rejected(parsed_df), batch.number),
        )

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def trace(self) -> DataFrame:
        """Return the union of both tables, with a `status` of 'stored' or 'rejected'."""
        return union_by_name(
            self.result().withColumn("status", lit("stored")),
            self.quarantine().withColumn("status", lit("rejected")),
        ).select("file_name", "file_line", "status", "line", *FIELDS)


class _ReportDeduplicationJob(StreamJob):
    """Appends the first occurrence of each report, along with its lineage columns."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._reports = AppendTable(
            spark, f"{output_dir}/reports", _REPORT_WITH_LINEAGE_SCHEMA
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        deduplicated_df = _deduplicate_reports(
            stream_df, struct("delivery", "file_name", "file_line")
        )
        reports_df = deduplicated_df.select("arrival.*", *FIELDS)
        return {
            "reports": update_writer(
                reports_df, self._reports.append, self._reports.has
            )
        }

    def result(self) -> DataFrame:
        return self._reports.read()


def _deduplicate_reports(reports_df: DataFrame, arrival_order: Column) -> DataFrame:
    """Return reports not seen in earlier batches, with their minimum `arrival_order` as `arrival`.

    Intended for update mode. Unlike dropDuplicates, an aggregation removes duplicates map-side
    before the shuffle and keeps the first occurrence.
    """
    return (
        reports_df.withColumn("batch", current_batch_id())
        .groupBy(*FIELDS)
        .agg(
            F.min(arrival_order).alias("arrival"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
        .filter("is_new")
    )
