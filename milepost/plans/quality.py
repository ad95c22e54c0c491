"""Data quality checks and repairs for the report feed and reporting devices."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import lateness, quality, repair
from milepost.sources.tables import read_reports


def report_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize implausible, duplicate and conflicting reports per day and road."""
    return quality.report_domain_audit(read_reports(spark, data_dir))


def shared_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shared vehicle ids from positions that imply an impossible speed."""
    return quality.shared_vehicle_ids(read_reports(spark, data_dir))


def reception_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segments where reporting gaps begin."""
    return quality.reception_gaps(read_reports(spark, data_dir))


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the complete visits that the streaming job would retain at each allowed lateness."""
    return lateness.lateness_sweep(read_reports(spark, data_dir))


def speedometer_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's reported speed with the speed derived from its positions."""
    return quality.speedometer_mismatch(read_reports(spark, data_dir))


def wrong_way_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect vehicles that consistently move against their reported direction."""
    return quality.wrong_way_runs(read_reports(spark, data_dir))


def track_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's true path and speed, separating vehicles that share an id."""
    return repair.track_repair(read_reports(spark, data_dir))
