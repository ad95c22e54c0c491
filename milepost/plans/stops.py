"""Queries on vehicle stops, their causes and effects, and their grouping into incidents."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import incidents, stops
from milepost.sources.tables import read_reports, read_table


def accident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stop, with its full duration."""
    return stops.accident_episodes(read_reports(spark, data_dir))


def speeding_before_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vehicle's driving in the five minutes before it stopped."""
    reports_df = read_reports(spark, data_dir)
    return stops.speeding_before_accidents(
        reports_df, stops.materialize_stop_episodes(reports_df)
    )


def accident_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the speed upstream of each stop with that road section's baseline speed."""
    reports_df = read_reports(spark, data_dir)
    return stops.accident_slowdowns(
        reports_df, stops.materialize_stop_episodes(reports_df)
    )


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each road's segments by stop frequency."""
    reports_df = read_reports(spark, data_dir)
    return stops.accident_hotspots(
        reports_df, stops.materialize_stop_episodes(reports_df)
    )


def accident_detector_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stop detector against the patrol logs for windows of two to eight reports."""
    patrol_logs_df = read_table(spark, data_dir, "patrol_logs")
    return stops.accident_detector_recall(read_reports(spark, data_dir), patrol_logs_df)


def collision_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles stopped at the same location at the same time."""
    return incidents.collision_pairs(
        stops.materialize_stop_episodes(read_reports(spark, data_dir))
    )


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops into incidents by location and time."""
    return incidents.incident_clusters(
        stops.materialize_stop_episodes(read_reports(spark, data_dir))
    )


def secondary_accident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stop back to the root of its chain of secondary accidents."""
    return incidents.secondary_accident_chains(
        stops.materialize_stop_episodes(read_reports(spark, data_dir))
    )
