"""Streaming jobs, each replayed over a stored table with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.archive import split_into_batches
from milepost.sources.scratch import scratch_path
from milepost.sources.tables import read_table
from milepost.streaming.accidents import Accidents, AccidentWarnings
from milepost.streaming.corridor import (
    AverageSpeeds,
    LateReports,
    backfill_average_speeds,
)
from milepost.streaming.ingest import ReportIngest
from milepost.streaming.job import StreamJob
from milepost.streaming.replay import replay_rows
from milepost.streaming.reports import (
    LastPositions,
    SegmentSpeeds,
    SilentVehicles,
    SpeedFines,
)
from milepost.streaming.tolls import CongestionTolls
from milepost.streaming.words import FrequentWords, RunningWordCounts, WordTotals


def stream_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit speed fines as reports arrive."""
    return _replay_table(
        SpeedFines, read_table(spark, data_dir, "position_reports"), "seq"
    )


def stream_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each accident when its fourth report arrives."""
    return _replay_table(
        Accidents, read_table(spark, data_dir, "position_reports"), "seq"
    )


def stream_average_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit average speeds as visits close, dropping late reports."""
    return _replay_table(
        AverageSpeeds, read_table(spark, data_dir, "position_reports"), "seq"
    )


def stream_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the corridor reports that arrived too late for the streaming average-speed job."""
    return _replay_table(
        LateReports, read_table(spark, data_dir, "position_reports"), "seq"
    )


def replay_average_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill average speeds in event-time order so that no report is late."""
    archive_df = read_table(spark, data_dir, "position_reports")
    return backfill_average_speeds(archive_df, scratch_path(spark, "backfill"))


def stream_accident_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit warnings for vehicles approaching a recently stopped vehicle."""
    return _replay_table(
        AccidentWarnings, read_table(spark, data_dir, "position_reports"), "time_s"
    )


def stream_congestion_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a toll for each entry into a congested segment, with the vehicle's running balance."""
    return _replay_table(
        CongestionTolls, read_table(spark, data_dir, "position_reports"), "time_s"
    )


def stream_silent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for vehicles that stop reporting for five minutes without exiting the road."""
    return _replay_table(
        SilentVehicles, read_table(spark, data_dir, "position_reports"), "time_s"
    )


def stream_last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each vehicle's last known position."""
    return _replay_table(
        LastPositions, read_table(spark, data_dir, "position_reports"), "seq"
    )


def stream_segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed and speeding per segment over a five-minute sliding window."""
    return _replay_table(
        SegmentSpeeds, read_table(spark, data_dir, "position_reports"), "seq"
    )


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest report lines into a typed table, deduplicating resent reports."""
    return _replay_table(
        ReportIngest, read_table(spark, data_dir, "report_lines"), "line_no"
    )


def stream_running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a word's running count at each occurrence."""
    return _replay_table(
        RunningWordCounts, read_table(spark, data_dir, "text_lines"), "line_no"
    )


def stream_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of word totals per feed."""
    return _replay_table(
        WordTotals, read_table(spark, data_dir, "text_lines"), "line_no"
    )


def stream_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most frequent words in bounded state, independent of vocabulary size."""
    return _replay_table(
        FrequentWords, read_table(spark, data_dir, "text_lines"), "line_no"
    )


def _replay_table(
    job_class: type[StreamJob], df: DataFrame, order_col: str
) -> DataFrame:
    spark = df.sparkSession
    return replay_rows(
        job_class(spark, scratch_path(spark, "stream")),
        split_into_batches(df, order_col),
    )
