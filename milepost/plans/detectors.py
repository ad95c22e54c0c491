"""Batch queries for the three detectors and their underlying windows and corridor visits."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import corridor, detectors
from milepost.sources.tables import read_reports


def speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports with a speed above 90 mph."""
    return detectors.speed_fines(read_reports(spark, data_dir))


def accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each window of four consecutive reports from a vehicle at the same position."""
    return detectors.accidents(read_reports(spark, data_dir))


def average_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average speed of each visit that covers segments 52 to 56."""
    return detectors.average_speeds(read_reports(spark, data_dir))


def report_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vehicle's movement over a sliding window of four reports."""
    return detectors.report_count_windows(read_reports(spark, data_dir))


def corridor_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corridor visit with its missing segments."""
    return corridor.corridor_visits(read_reports(spark, data_dir))


def vehicle_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the results of the three detectors per vehicle."""
    return detectors.vehicle_scorecard(read_reports(spark, data_dir))
