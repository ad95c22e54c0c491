"""Sessionize reports into control-corridor visits and compute travel times and occupancy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from milepost.functions.clock import DAY_S, day_no, hour_of_day
from milepost.functions.numbers import as_bigint
from milepost.functions.road import CARRIAGEWAY_KEYS
from milepost.operators import measures as M
from milepost.operators.sessions import sessionize
from milepost.rules import CORRIDOR, Corridor

VISIT_SCHEMA = (
    "vid BIGINT, time1 INT, time2 INT, n_reports BIGINT, spd_sum BIGINT, seq BIGINT, xway BIGINT,"
    " dir INT, seen_segs BIGINT"
)


def filter_to_corridor(reports: DataFrame, corridor: Corridor = CORRIDOR) -> DataFrame:
    return reports.filter(col("seg").between(corridor.first_seg, corridor.last_seg))


def speed_measures() -> M.Measures:
    """Return measures for mean speed and for the road and direction of the last report by `seq`."""
    return {
        "n_reports": M.count(),
        "spd_sum": M.total("spd"),
        "seq": M.max_of("seq"),
        "xway": M.max_by("xway", "seq"),
        "dir": M.max_by("dir", "seq"),
    }


def visit_measures(corridor: Corridor = CORRIDOR) -> M.Measures:
    """Return `speed_measures` plus `seen_segs`, a bitmask of the segments that have a report."""
    segment_bit = call_function(
        "shiftleft", as_bigint(lit(1)), col("seg") - corridor.first_seg
    )
    return {**speed_measures(), "seen_segs": M.Measure(segment_bit, bit_or)}


def mean_speed() -> Column:
    """Compute mean speed from exact totals, so the result is independent of partitioning."""
    return (col("spd_sum") / col("n_reports")).alias("avg_spd")


def duration() -> Column:
    return as_bigint("time2") - col("time1")


def aggregate_visits(
    reports: DataFrame, corridor: Corridor = CORRIDOR, within: Sequence[str] = ()
) -> DataFrame:
    """Return all visits, complete or not, as partial aggregates that can merge later reports."""
    corridor_reports = filter_to_corridor(reports, corridor)
    return sessionize(
        corridor_reports, [*within, "vid"], corridor.gap_s, visit_measures(corridor)
    )


def is_complete(corridor: Corridor = CORRIDOR) -> Column:
    """Return whether a visit has a report from every corridor segment."""
    return bit_count("seen_segs") == len(corridor.segments)


def corridor_visits(reports: DataFrame, corridor: Corridor = CORRIDOR) -> DataFrame:
    """Return each visit with its missing segments."""
    missing_segments = [
        when(bit_get("seen_segs", lit(bit)) == 0, str(seg))
        for bit, seg in enumerate(corridor.segments)
    ]
    return aggregate_visits(reports, corridor).select(
        "vid",
        "time1",
        "time2",
        "xway",
        "dir",
        "n_reports",
        mean_speed(),
        concat_ws(",", *missing_segments).alias("missing_segs"),
        is_complete(corridor).alias("complete"),
    )


def corridor_travel_times(
    reports: DataFrame, corridor: Corridor = CORRIDOR
) -> DataFrame:
    """Compute the mean, median and p95 duration of complete visits by carriageway and hour."""
    # Spark's exact percentiles merge counts per distinct value rather than collecting all visits.
    percentiles = [
        as_bigint(
            expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY duration_s)")
        ).alias(name)
        for name, quantile in (("p50_s", 0.5), ("p95_s", 0.95))
    ]
    return (
        aggregate_visits(reports, corridor)
        .filter(is_complete(corridor))
        .withColumn("duration_s", duration())
        .groupBy(*CARRIAGEWAY_KEYS, hour_of_day("time1").alias("hour_of_day"))
        .agg(
            count("*").alias("n_visits"),
            avg("duration_s").alias("mean_s"),
            *percentiles,
        )
    )


def corridor_peak_occupancy(
    reports: DataFrame, corridor: Corridor = CORRIDOR
) -> DataFrame:
    """Return the peak concurrent vehicle count in each carriageway's corridor and its time.

    Sessions are split at midnight, so the running count starts at zero each day and the window
    can be partitioned by day.
    """
    sessions = sessionize(
        filter_to_corridor(reports, corridor),
        ["vid", *CARRIAGEWAY_KEYS],
        corridor.gap_s,
        {},
    )
    day_start = as_bigint("day_no") * DAY_S

    def make_event(time: Column, delta: int, is_new: Column) -> Column:
        return struct(
            time.alias("time_s"), lit(delta).alias("change"), is_new.alias("new")
        )

    entry_event = make_event(
        greatest(as_bigint("time1"), day_start), 1, col("time1") >= day_start
    )
    exit_event = make_event(
        least(as_bigint("time2") + 1, day_start + DAY_S), -1, lit(False)
    )
    deltas = (
        sessions.withColumn(
            "day_no", explode(sequence(day_no("time1"), day_no("time2")))
        )
        .select(*CARRIAGEWAY_KEYS, "day_no", inline(array(entry_event, exit_event)))
        .groupBy(*CARRIAGEWAY_KEYS, "day_no", "time_s")
        .agg(F.sum("change").alias("change"), count_if("new").alias("n_stays"))
    )
    day_window = Window.partitionBy(*CARRIAGEWAY_KEYS, "day_no").orderBy("time_s")
    occupancy = deltas.withColumns(
        {
            "inside": F.sum("change").over(day_window),
            "lasts_s": lead("time_s").over(day_window) - col("time_s"),
        }
    )
    return occupancy.groupBy(*CARRIAGEWAY_KEYS).agg(
        F.sum("n_stays").alias("n_stays"),
        F.max("inside").alias("peak_vehicles"),
        min_by("time_s", struct(-col("inside"), "time_s"))
        .cast("int")
        .alias("peak_time_s"),
        F.sum(when(col("inside") > 0, col("lasts_s"))).alias("occupied_s"),
    )
