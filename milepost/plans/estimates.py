"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import estimates
from milepost.sources.scratch import scratch_path
from milepost.sources.tables import read_reports


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per road and day, per road and overall from stored daily sketches."""
    reports_df = read_reports(spark, data_dir)
    sketches_df = estimates.store_vehicle_sketches(
        reports_df, scratch_path(spark, "sketches")
    )
    return estimates.distinct_vehicles(sketches_df)


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 15th, 50th and 85th percentile speeds of moving vehicles per segment."""
    return estimates.speed_percentiles(read_reports(spark, data_dir))


def approx_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how far out of order each road's reports arrive."""
    return estimates.feed_lag(read_reports(spark, data_dir))


def vehicle_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports for a deterministic 10% sample of vehicles."""
    return estimates.vehicle_sample(read_reports(spark, data_dir))
