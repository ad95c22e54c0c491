"""Traffic conditions per road segment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    lit,
    when,
)

from milepost.analytics.corridor import mean_speed
from milepost.analytics.steps import is_same_carriageway_step, with_steps
from milepost.functions.clock import HOUR_S, SLOT_S, slot_start
from milepost.functions.numbers import abs_diff, as_bigint
from milepost.functions.road import SEGMENT_KEYS, along, has_plausible_speed
from milepost.operators import measures as M
from milepost.operators.sessions import merge_spans
from milepost.rules import REPORT_GAP_S, SEGMENT_FT

# Tolerance for a step's implied speed to fall outside the range of its two reported speeds.
_PACE_SLACK_MPH = 10


def congestion_spells(
    reports: DataFrame, below_mph: int = 40, min_vehicles: int = 3
) -> DataFrame:
    """Merge each segment's consecutive congested time slots into intervals.

    A slot is congested if it has at least `min_vehicles` and a mean speed under `below_mph`.
    """
    congested_slots = (
        reports.groupBy(*SEGMENT_KEYS, slot_start().alias("time1"))
        .agg(
            count("*").alias("n_reports"),
            F.sum("spd").alias("spd_sum"),
            count_distinct("vid").alias("peak_vehicles"),
        )
        .filter((col("peak_vehicles") >= min_vehicles) & (mean_speed() < below_mph))
        .withColumn("time2", col("time1") + SLOT_S)
    )
    measures = {
        "n_reports": M.total("n_reports"),
        "spd_sum": M.total("spd_sum"),
        "peak_vehicles": M.max_of("peak_vehicles"),
    }
    return (
        merge_spans(congested_slots, SEGMENT_KEYS, 0, measures)
        .select(
            *SEGMENT_KEYS, "time1", "time2", "n_reports", mean_speed(), "peak_vehicles"
        )
        .withColumnsRenamed({"time1": "from_s", "time2": "to_s"})
    )


def speed_anomalies(
    reports: DataFrame, min_mph: int = 10, mad_multiplier: int = 5
) -> DataFrame:
    """Find slots whose median speed is a segment outlier by median absolute deviation (MAD)."""
    slots = reports.groupBy(*SEGMENT_KEYS, slot_start().alias("from_s")).agg(
        count("*").alias("n_reports"),
        _lower_median("spd").cast("int").alias("slot_spd"),
    )
    # Each window partition has at most 288 slots per day, regardless of traffic volume.
    segment_window = Window.partitionBy(*SEGMENT_KEYS)
    return (
        slots.withColumn(
            "usual_spd", _lower_median("slot_spd").over(segment_window).cast("int")
        )
        .withColumn("deviation", abs_diff("slot_spd", "usual_spd"))
        .withColumn(
            "spread", as_bigint(_lower_median("deviation").over(segment_window))
        )
        .filter(
            col("deviation") > greatest(lit(min_mph), mad_multiplier * col("spread"))
        )
        .drop("deviation")
    )


def harsh_braking_spots(reports: DataFrame, min_drop_mph: int = 25) -> DataFrame:
    """Find segments where vehicles slow by at least `min_drop_mph` between consecutive reports.

    Harsh braking is far more common than accidents, so it reveals dangerous locations sooner.
    A step counts only if its distance is consistent with its two reported speeds. This excludes
    report pairs that do not describe one vehicle's motion, such as when two vehicles share an id.
    """
    lower_mph = least("spd", "prev_spd").cast("long") - _PACE_SLACK_MPH
    upper_mph = greatest("spd", "prev_spd").cast("long") + _PACE_SLACK_MPH
    scale_factor = col("step_s") * SEGMENT_FT
    is_consistent = (along("step_ft") * HOUR_S).between(
        lower_mph * scale_factor, upper_mph * scale_factor
    )
    drop_mph = as_bigint("prev_spd") - col("spd")
    is_harsh = drop_mph >= min_drop_mph
    return (
        with_steps(reports, REPORT_GAP_S)
        .filter(
            is_same_carriageway_step()
            & has_plausible_speed()
            & has_plausible_speed("prev_spd")
            & is_consistent
        )
        .groupBy(*SEGMENT_KEYS)
        .agg(
            count("*").alias("n_steps"),
            count_if(is_harsh).alias("n_harsh"),
            count_distinct(when(is_harsh, col("vid"))).alias("n_vehicles"),
            F.max(drop_mph).alias("max_drop_mph"),
        )
        .filter(col("n_harsh") > 0)
        .withColumn("harsh_share", col("n_harsh") / col("n_steps"))
    )


def _lower_median(col_name: str) -> Column:
    return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col_name})")
