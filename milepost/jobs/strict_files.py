"""Run the detectors on each input file independently. One invalid line fails the whole file."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when, zeroifnull

from milepost.analytics.parsing import to_position_reports
from milepost.jobs.outputs import ACCIDENTS, AVERAGE_SPEEDS, SPEED_FINES, DetectorOutput
from milepost.operators.combine import union_by_name
from milepost.operators.ranges import BROADCAST_ROWS
from milepost.sources.parallel import in_parallel
from milepost.sources.scratch import materialize

_OUTPUTS_BY_COUNT_COLUMN = {
    "n_fines": SPEED_FINES,
    "n_accidents": ACCIDENTS,
    "n_average_speeds": AVERAGE_SPEEDS,
}


def run_strict_file_job(
    parsed_df: DataFrame, output_dir: str, all_files_df: DataFrame | None = None
) -> DataFrame:
    """Write the detector results for valid files and return the outcome of every file.

    `parsed_df` is the materialized output of `parse_lines`. All files are processed in one pass,
    with the file name as part of every key, and share the three outputs. The returned table is
    written to `outcomes`. A rerun overwrites all of these, removing the results of any file that
    now fails. `all_files_df` lists every `file_name`, so that empty files also get an outcome.
    """
    spark = parsed_df.sparkSession
    is_invalid_line = col("reason").isNotNull()
    is_valid_file = col("first_bad_line_no").isNull()
    combined_df = (
        parsed_df if all_files_df is None else union_by_name(parsed_df, all_files_df)
    )
    file_stats_df = materialize(
        combined_df.groupBy("file_name").agg(
            count("line_no").alias("n_lines"),
            F.min(when(is_invalid_line, col("line_no"))).alias("first_bad_line_no"),
        )
    )
    reports_df = _filter_by_files(
        to_position_reports(parsed_df), file_stats_df.filter(is_valid_file)
    )

    def write_and_count(output: DetectorOutput) -> DataFrame:
        detections_df = materialize(output.detector(reports_df, within=["file_name"]))
        detections_df.drop("file_name").write.csv(
            output.path(output_dir), mode="overwrite"
        )
        return detections_df.groupBy("file_name").count()

    count_dfs = in_parallel(
        spark,
        *[
            partial(write_and_count, output)
            for output in _OUTPUTS_BY_COUNT_COLUMN.values()
        ],
    )
    status = when(is_valid_file, "ok").otherwise("failed").alias("status")
    outcomes_df = file_stats_df.select(
        "file_name", status, "n_lines", "first_bad_line_no"
    )
    for count_col, counts_df in zip(_OUTPUTS_BY_COUNT_COLUMN, count_dfs):
        outcomes_df = (
            outcomes_df.join(counts_df, "file_name", "left")
            .withColumn(count_col, when(is_valid_file, zeroifnull("count")))
            .drop("count")
        )

    outcomes_path = f"{output_dir}/outcomes"
    outcomes_df.write.parquet(outcomes_path, mode="overwrite")
    return spark.read.schema(outcomes_df.schema).parquet(outcomes_path)


def _filter_by_files(reports_df: DataFrame, files_df: DataFrame) -> DataFrame:
    if files_df.count() <= BROADCAST_ROWS:
        return reports_df.join(broadcast(files_df), "file_name", "semi")
    # Materialize, or the detectors would inherit the join's partitioning and process each file in
    # a single task.
    return materialize(reports_df.join(files_df, "file_name", "semi"))
