"""Models trained on the stored tables and applied to held-out rows."""

from pyspark.sql import DataFrame, SparkSession

from milepost.models import (
    corridor_time,
    driving_style,
    speed_forecast,
    stop_cause,
    vehicle_class,
)
from milepost.sources.tables import read_reports, read_table


def corridor_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual corridor travel times for visits from day 21 onward."""
    return corridor_time.corridor_time_model(read_reports(spark, data_dir))


def segment_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual five-minute speeds per segment from day 21 onward."""
    return speed_forecast.segment_speed_forecast(read_reports(spark, data_dir))


def stop_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and logged cause of each stop from day 21 onward."""
    patrol_logs_df = read_table(spark, data_dir, "patrol_logs")
    return stop_cause.stop_cause_classifier(
        read_reports(spark, data_dir), patrol_logs_df
    )


def vehicle_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's registered class and the class predicted from its driving behaviour."""
    registrations_df = read_table(spark, data_dir, "vehicle_registrations")
    return vehicle_class.vehicle_class_model(
        read_reports(spark, data_dir), registrations_df
    )


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vehicle to one of four driving style clusters."""
    return driving_style.driving_style_clusters(read_reports(spark, data_dir))
