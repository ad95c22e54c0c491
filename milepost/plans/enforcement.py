"""Offences, notices and enforcement statistics."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import enforcement
from milepost.sources.tables import read_reports, read_table


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one offence per continuous period of speeding."""
    return enforcement.speeding_episodes(read_reports(spark, data_dir))


def zone_average_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average speeds for each configured control zone."""
    zones_df = read_table(spark, data_dir, "control_zones")
    return enforcement.zone_average_speeds(read_reports(spark, data_dir), zones_df)


def section_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corridor traversals whose speed, computed as distance over time, exceeds the limit."""
    return enforcement.section_speed_fines(read_reports(spark, data_dir))


def posted_limit_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that exceed the speed limit in effect at their location and time."""
    speed_limits_df = read_table(spark, data_dir, "speed_limits")
    return enforcement.posted_limit_fines(
        read_reports(spark, data_dir), speed_limits_df
    )


def fine_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fine with the registered keeper at the time, or the reason it cannot be served."""
    registrations_df = read_table(spark, data_dir, "vehicle_registrations")
    return enforcement.fine_notices(read_reports(spark, data_dir), registrations_df)


def fleet_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fines and fined vehicles per registered keeper."""
    return enforcement.fleet_fines(fine_notices(spark, data_dir))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles fined on three or more days within a seven-day window."""
    return enforcement.repeat_offenders(read_reports(spark, data_dir))


def top_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-fined vehicles per day and road."""
    return enforcement.top_speeders(read_reports(spark, data_dir))


def speeding_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up speeding statistics by segment, direction and road, with a grand total."""
    return enforcement.speeding_rollup(read_reports(spark, data_dir))


def speed_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fines that each candidate speed limit would produce on each road."""
    return enforcement.speed_limit_sweep(read_reports(spark, data_dir))
