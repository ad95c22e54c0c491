"""Congestion charging: a vehicle pays for entering a segment in which traffic has been slow."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lead,
    least,
    sequence,
    struct,
    when,
)

from milepost.analytics.corridor import mean_speed
from milepost.analytics.steps import TIME_ORDER
from milepost.functions.clock import MINUTE_S
from milepost.functions.numbers import floor_div, as_bigint
from milepost.functions.road import SEGMENT_KEYS
from milepost.operators.ranges import broadcast_if_small
from milepost.operators.windows import with_lag
from milepost.rules import TRIP_GAP_S

CHARGE_SCHEMA = (
    "seq BIGINT, vid BIGINT, time_s INT, xway BIGINT, dir INT, seg INT, n_vehicles BIGINT,"
    " avg_spd DOUBLE"
)


@dataclass(frozen=True)
class Tariff:
    """Thresholds that determine when a congestion charge applies.

    A segment is congested in a given minute if, in the preceding `minutes`, at least `min_vehicles`
    reported there at a mean speed below `slow_mph`. A report from the same segment counts as a new
    entry if it comes more than `gap_s` seconds after the vehicle's previous report.
    """

    minutes: int = 5
    min_vehicles: int = 3
    slow_mph: int = 40
    gap_s: int = TRIP_GAP_S

    def __post_init__(self) -> None:
        if self.minutes < 1:
            raise ValueError("congestion is judged on at least one minute")

    def looks_back_to(self, time_s: int) -> int:
        """Return the earliest report time that can affect a charge at `time_s` or later."""
        return min((time_s // MINUTE_S - self.minutes) * MINUTE_S, time_s - self.gap_s)


TARIFF = Tariff()


def congested_minutes(reports: DataFrame, tariff: Tariff = TARIFF) -> DataFrame:
    """Return each congested segment and `minute`, with trailing `n_vehicles` and `avg_spd`.

    A vehicle is counted only at its last occurrence in a window. This turns the distinct count into
    a sum that supports partial aggregation before the shuffle. The time range limits skew: a
    vehicle has at most one row per segment and minute, and a segment has only a few subtotals per
    minute, which a single task aggregates into sliding windows.
    """
    report_minute = col("seen")
    next_report_minute = lead(report_minute).over(
        Window.partitionBy(*SEGMENT_KEYS, "vid").orderBy(report_minute)
    )
    is_last_in_window = col("minute") <= col("last_until")
    agg_exprs = [F.sum(name).alias(name) for name in ("n_reports", "spd_sum")]
    return (
        reports.groupBy(
            *SEGMENT_KEYS, "vid", floor_div("time_s", MINUTE_S).alias("seen")
        )
        .agg(count("*").alias("n_reports"), F.sum("spd").alias("spd_sum"))
        .withColumn(
            "last_until", least(next_report_minute, report_minute + tariff.minutes)
        )
        .groupBy(*SEGMENT_KEYS, "seen", "last_until")
        .agg(count("*").alias("n_vehicles"), *agg_exprs)
        .repartition(*SEGMENT_KEYS)
        .withColumn(
            "minute",
            explode(sequence(report_minute + 1, report_minute + tariff.minutes)),
        )
        .groupBy(*SEGMENT_KEYS, "minute")
        .agg(
            F.sum(when(is_last_in_window, col("n_vehicles"))).alias("n_vehicles"),
            *agg_exprs,
        )
        .filter(col("n_vehicles") >= tariff.min_vehicles)
        .filter(col("spd_sum") < tariff.slow_mph * col("n_reports"))
        .select(*SEGMENT_KEYS, "minute", "n_vehicles", mean_speed())
    )


def segment_entries(
    reports: DataFrame, tariff: Tariff = TARIFF, n_rows: int | None = None
) -> DataFrame:
    """Return the reports where a vehicle enters a segment, based on (time_s, seq) order.

    Triggers a count of `reports` unless `n_rows` provides an estimate.
    """
    is_same_segment = struct(*SEGMENT_KEYS) == struct(
        *(col(f"prev_{key}").alias(key) for key in SEGMENT_KEYS)
    )
    is_continuation = is_same_segment & (
        as_bigint("time_s") - col("prev_time_s") <= tariff.gap_s
    )
    return (
        with_lag(reports, ["vid"], TIME_ORDER, ["time_s", *SEGMENT_KEYS], n_rows)
        .filter(~is_continuation.eqNullSafe(True))
        .select(*reports.columns)
    )


def compute_charges(entries: DataFrame, congestion: DataFrame) -> DataFrame:
    """Join segment entries to congested minutes and their stats. Counts `congestion` eagerly."""
    congestion = broadcast_if_small(congestion, congestion.count())
    entries_with_minute = entries.withColumn("minute", floor_div("time_s", MINUTE_S))
    return entries_with_minute.join(congestion, [*SEGMENT_KEYS, "minute"]).drop(
        "minute"
    )
