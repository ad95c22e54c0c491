"""Run all three detectors on raw report files, in batch or streaming mode."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from milepost.analytics.detectors import accidents, speed_fines
from milepost.analytics.parsing import (
    REJECT_SCHEMA,
    select_valid_lines,
    to_position_reports,
    parse_lines,
    rejected,
)
from milepost.functions.road import SEGMENT_KEYS
from milepost.jobs.outputs import (
    ACCIDENTS,
    AVERAGE_SPEEDS,
    OUTPUTS,
    REJECTS,
    SPEED_FINES,
    DetectorOutput,
    read_outputs,
)
from milepost.operators.combine import union_by_name
from milepost.rules import STOP_REPORTS
from milepost.sources.parallel import in_parallel
from milepost.sources.stored import AppendTable
from milepost.sources.text_files import with_line_numbers, read_lines
from milepost.streaming.corridor import AverageSpeeds
from milepost.streaming.ingest import LineNumberAssigner
from milepost.streaming.job import MicroBatch, StatefulForeachBatchJob
from milepost.streaming.state import get_previous_rows


class InvalidLineError(ValueError):
    """Raised in strict mode when an input line is not a valid report."""


def run_traffic_job(
    spark: SparkSession, input_path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Run the detectors on a report file or directory, then overwrite and return the outputs.

    Arrival order is by file name, then by line within each file. Invalid lines are quarantined;
    with `strict`, the first one fails the run before anything is overwritten.
    """
    parsed_df = with_line_numbers(parse_lines(read_lines(spark, input_path)))
    if strict and (invalid_row := rejected(parsed_df).orderBy("line_no").first()):
        raise InvalidLineError(
            f"input line {invalid_row.line_no}, in {invalid_row.file_name}, is {invalid_row.reason}: {invalid_row.line!r}"
        )

    def write_output(output: DetectorOutput) -> None:
        output.detector(to_position_reports(parsed_df)).write.csv(
            output.path(output_dir), mode="overwrite"
        )

    in_parallel(
        spark,
        lambda: rejected(parsed_df).write.parquet(
            f"{output_dir}/{REJECTS}", mode="overwrite"
        ),
        *[partial(write_output, output) for output in OUTPUTS],
    )
    return read_outputs(spark, output_dir)


class TrafficStream(StatefulForeachBatchJob):
    """Streaming job that appends to the three outputs as `text_files.stream_lines` reads files.

    Files in the same micro-batch are processed in file name order.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._counter = LineNumberAssigner(spark, self.work_path("lines"))
        self._rejects = AppendTable(spark, f"{output_dir}/{REJECTS}", REJECT_SCHEMA)
        self._fines = AppendTable(
            spark, SPEED_FINES.path(output_dir), SPEED_FINES.schema, "csv"
        )
        self._accidents = AppendTable(
            spark, ACCIDENTS.path(output_dir), ACCIDENTS.schema, "csv"
        )
        self._visits = AverageSpeeds(
            spark, AVERAGE_SPEEDS.path(output_dir), file_format="csv"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Union the parsed lines with their vehicles' latest reports from earlier batches."""
        parsed_df = parse_lines(stream_df)
        state_cols = ["vid", "time_s", *SEGMENT_KEYS, "pos"]
        lookback_rows = STOP_REPORTS - 1
        reports_df = select_valid_lines(parsed_df)
        order_cols = ["split_start"]
        previous_df = get_previous_rows(
            reports_df, "vid", order_cols, state_cols, lookback_rows, file="file_name"
        )
        return union_by_name(parsed_df, previous_df)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        parsed_df = self._counter.number(batch_df, batch)
        n_lines = self._counter.n_lines(batch)
        with_history_df = to_position_reports(parsed_df).withColumn(
            "seq", coalesce("seq", -col("age"))
        )
        reports_df = (
            to_position_reports(parsed_df)
            .filter("age IS NULL")
            .drop("file_name", "age")
        )
        batch.in_parallel(
            lambda: self._visits.process(
                batch.keep(self._visits.narrow(reports_df)), batch
            ),
            lambda: self._accidents.append(
                accidents(with_history_df, n_rows=n_lines), batch.number
            ),
            lambda: self._fines.append(speed_fines(reports_df), batch.number),
            lambda: self._rejects.append(rejected(parsed_df), batch.number),
        )

    def finish(self) -> None:
        self._visits.finish()

    def result(self) -> DataFrame:
        return read_outputs(self.spark, self.folder)

    def _begin(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        # Line numbering already materializes the whole batch, which commits the streaming state,
        # so a second copy is unnecessary.
        self.process(batch_df, batch)
