"""Journeys, tracks and traffic conditions."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import (
    convoys,
    corridor,
    flow,
    journey_times,
    journeys,
    queues,
    tracks,
)
from milepost.sources.tables import read_reports


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route, distance and speed of each journey."""
    return journeys.trips(read_reports(spark, data_dir))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the journey count and median duration for each pair of entry and exit segments."""
    return journeys.origin_destination_matrix(
        journeys.trips(read_reports(spark, data_dir))
    )


def congestion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's periods of congestion and their durations."""
    return flow.congestion_spells(read_reports(spark, data_dir))


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect five-minute windows in which a segment's speed deviates sharply from its baseline."""
    return flow.speed_anomalies(read_reports(spark, data_dir))


def harsh_braking_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments where harsh braking occurs, with its frequency."""
    return flow.harsh_braking_spots(read_reports(spark, data_dir))


def queue_tail_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the position and upstream speed of each traffic queue's tail per minute."""
    return queues.queue_tail_tracking(read_reports(spark, data_dir))


def corridor_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and high-percentile corridor travel times by carriageway and hour of day."""
    return corridor.corridor_travel_times(read_reports(spark, data_dir))


def corridor_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent vehicles in each carriageway's corridor."""
    return corridor.corridor_peak_occupancy(read_reports(spark, data_dir))


def journey_time_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate end-to-end travel time per carriageway and departure hour."""
    return journey_times.journey_time_estimates(read_reports(spark, data_dir))


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vehicles that travel close together over long distances."""
    return convoys.convoy_groups(read_reports(spark, data_dir))


def track_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all vehicle tracks to a common one-minute interval."""
    return tracks.track_resampling(read_reports(spark, data_dir))


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports needed to reconstruct each track within a 264-foot tolerance."""
    return tracks.track_simplification(read_reports(spark, data_dir))
