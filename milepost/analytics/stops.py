"""Stop analytics: detect stopped vehicles, their prior driving and their impact on traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    max_by,
    rank,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from milepost.analytics.corridor import duration
from milepost.analytics.steps import TIME_ORDER
from milepost.functions.numbers import floor_div, as_bigint
from milepost.functions.road import (
    CARRIAGEWAY_KEYS,
    SEGMENT_KEYS,
    direction_sign,
    is_speeding,
)
from milepost.functions.text import normalize_label
from milepost.operators import measures as M
from milepost.operators.combine import union_by_name
from milepost.operators.ranges import (
    BROADCAST_ROWS,
    join_on_grid,
    split_into_disjoint_slots,
)
from milepost.operators.runs import first, last, aggregate_runs
from milepost.operators.tiles import join_on_tiles, totals_in_ranges
from milepost.rules import STOP_REPORTS
from milepost.sources.scratch import materialize

# Causes in the patrol logs that the stop detector is meant to find.
EMERGENCIES = ("collision", "breakdown")


def accident_episodes(reports: DataFrame, min_reports: int = STOP_REPORTS) -> DataFrame:
    """Return one row per stop: at least `min_reports` consecutive reports at the same position.

    Reports are ordered by time. `n_moving` counts those that still have a positive speed, which
    indicates a frozen device.
    """
    return stop_runs(reports, min_reports, {"n_moving": M.total(col("spd") > 0)})


def stop_runs(
    reports: DataFrame, min_reports: int, extra_measures: M.Measures
) -> DataFrame:
    """Return each stop's id, time range, location, report count and any `extra_measures`."""
    measures = {
        "episode_id": first("seq"),
        "time1": first("time_s"),
        "time2": last("time_s"),
        **{name: first(name) for name in (*SEGMENT_KEYS, "pos")},
        "n_reports": M.count(),
        **extra_measures,
    }
    stops = aggregate_runs(
        reports,
        ["vid"],
        TIME_ORDER,
        measures,
        lambda prev, curr: prev("pos") == curr("pos"),
        min_rows=min_reports,
    )
    episode_id, *other_cols = measures
    return stops.select(episode_id, "vid", *other_cols)


def materialize_stop_episodes(reports: DataFrame) -> DataFrame:
    """Materialize the stops as a scratch table, for analyses that read them more than once."""
    return materialize(accident_episodes(reports))


def speeding_before_accidents(
    reports: DataFrame, episodes: DataFrame, lookback_s: int = 300
) -> DataFrame:
    """Summarize each stopped vehicle's speed in the `lookback_s` seconds before its stop."""
    stop_keys = ["vid", "time1"]
    window_start = as_bigint("time1") - lookback_s
    window_end = as_bigint("time1") - 1
    lookback_cells = (
        episodes.select(*stop_keys)
        .distinct()
        .withColumn(
            "cell",
            explode(
                sequence(
                    floor_div(window_start, lookback_s),
                    floor_div(window_end, lookback_s),
                )
            ),
        )
    )
    reports = reports.withColumn("cell", floor_div("time_s", lookback_s))
    if 2 * episodes.count() <= BROADCAST_ROWS:
        reports = reports.join(broadcast(lookback_cells), ["vid", "cell"], "semi")

    # Pre-aggregate per second to keep each window small, even if thousands of devices share an id.
    per_second_stats = reports.groupBy("vid", "cell", "time_s").agg(
        count("*").alias("n_reports"),
        count_if(is_speeding()).alias("n_fines"),
        F.max("spd").alias("max_spd"),
        max_by("spd", "seq").alias("last_spd"),
    )
    lookback_stats = (
        lookback_cells.join(per_second_stats, ["vid", "cell"])
        .filter(col("time_s").between(window_start, window_end))
        .groupBy(*stop_keys)
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.sum("n_fines").alias("n_fines"),
            F.max("max_spd").alias("max_spd"),
            max_by("last_spd", "time_s").alias("last_spd"),
        )
    )
    return (
        episodes.select("episode_id", *stop_keys)
        .join(lookback_stats, stop_keys, "left")
        .select("episode_id", *lookback_stats.columns)
        .fillna(0, ["n_reports", "n_fines"])
    )


def accident_slowdowns(
    reports: DataFrame, episodes: DataFrame, upstream_segs: int = 2
) -> DataFrame:
    """Compare other vehicles' speed during each stop, in and behind its segment, to the baseline.

    Joining reports to stops directly would produce a cross product in a pile-up. Instead, traffic
    is aggregated per road section and time range, and the stopped vehicle's contribution is
    subtracted. Time is split into slots with a constant set of active stops, so each vehicle has
    one row per slot.
    """
    section_keys = [*CARRIAGEWAY_KEYS, "stop_seg"]
    slot_range_cols = ["slot1", "slot2"]
    stops = episodes.withColumnRenamed("seg", "stop_seg")
    segments = explode(
        sequence(
            as_bigint("stop_seg"),
            as_bigint("stop_seg") - upstream_segs * direction_sign(),
        )
    )
    agg_exprs = [count("*").alias("n"), F.sum("spd").alias("spd_sum")]

    slots = materialize(
        split_into_disjoint_slots(stops, section_keys, "time1", "time2")
    )
    for bound_col, time_col, slot_col in zip(
        ("slot_first", "slot_last"), ("time1", "time2"), slot_range_cols
    ):
        slot_lookup = slots.select(
            *section_keys, col(bound_col).alias(time_col), col("slot").alias(slot_col)
        )
        stops = stops.join(slot_lookup, [*section_keys, time_col])
    stops = materialize(
        stops.select("episode_id", "vid", *section_keys, *slot_range_cols)
    )

    segment_slots = slots.withColumn("seg", segments)
    vehicle_slot_totals = materialize(
        join_on_grid(
            reports, segment_slots, SEGMENT_KEYS, "time_s", "slot_first", "slot_last"
        )
        .groupBy(*section_keys, "vid", "slot")
        .agg(*agg_exprs)
    )
    traffic_totals = totals_in_ranges(
        vehicle_slot_totals,
        stops,
        section_keys,
        "slot",
        *slot_range_cols,
        ["n", "spd_sum"],
        "vid",
    )

    stop_keys = [*section_keys, "vid", *slot_range_cols]
    stop_ranges = stops.select(*stop_keys).distinct()
    stopped_vehicle_totals = (
        join_on_grid(
            vehicle_slot_totals,
            stop_ranges,
            [*section_keys, "vid"],
            "slot",
            *slot_range_cols,
        )
        .groupBy(*stop_keys)
        .agg(F.sum("n").alias("own_n"), F.sum("spd_sum").alias("own_spd_sum"))
    )
    baseline_speeds = (
        stops.select(*section_keys)
        .distinct()
        .withColumn("seg", segments)
        .join(reports.groupBy(*SEGMENT_KEYS).agg(*agg_exprs), SEGMENT_KEYS)
        .groupBy(*section_keys)
        .agg((F.sum("spd_sum") / F.sum("n")).alias("usual_spd"))
    )
    n_other_reports = col("n") - col("own_n")
    return (
        stops.join(traffic_totals, [*section_keys, *slot_range_cols])
        .join(stopped_vehicle_totals, stop_keys)
        .join(baseline_speeds, section_keys)
        .select(
            "episode_id",
            *CARRIAGEWAY_KEYS,
            col("stop_seg").alias("seg"),
            n_other_reports.alias("n_reports"),
            (col("n_members") - 1).alias("n_vehicles"),
            try_divide(col("spd_sum") - col("own_spd_sum"), n_other_reports).alias(
                "avg_spd"
            ),
            "usual_spd",
        )
    )


def accident_hotspots(reports: DataFrame, episodes: DataFrame) -> DataFrame:
    """Rank each expressway's segments by stop count, with vehicle and speeding counts."""
    stop_stats = episodes.groupBy(*SEGMENT_KEYS).agg(
        count("*").alias("n_episodes"), F.sum(duration()).alias("stopped_s")
    )
    traffic_stats = reports.groupBy(*SEGMENT_KEYS).agg(
        count_distinct("vid").alias("n_vehicles"),
        count_if(is_speeding()).alias("n_fines"),
    )
    return stop_stats.join(traffic_stats, SEGMENT_KEYS).withColumns(
        {
            "per_1000_vehicles": 1000 * col("n_episodes") / col("n_vehicles"),
            "rank_no": rank().over(
                Window.partitionBy("xway").orderBy(desc("n_episodes"))
            ),
        }
    )


def accident_detector_recall(
    reports: DataFrame, patrol_logs: DataFrame, thresholds: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Compute the stop detector's precision and recall against the patrol logs, per threshold.

    A threshold is the minimum number of reports in a stop. A stop of n reports meets every
    threshold up to n, so all thresholds are evaluated in one pass.
    """
    stop_keys = ["vid", "time1", "time2", "length"]
    incident_keys = ["vid", "time_s"]
    stops = materialize(
        stop_runs(reports, min(thresholds), {})
        .withColumn("length", least("n_reports", lit(max(thresholds))))
        .groupBy(*stop_keys)
        .agg(count("*").alias("n_stops"))
    )
    incidents = (
        patrol_logs.filter(normalize_label("cause").isin(*EMERGENCIES))
        .groupBy(*incident_keys)
        .agg(count_distinct("log_id").alias("n_logged"))
    )
    matches = materialize(
        join_on_tiles(incidents, stops, ["vid"], "time_s", "time1", "time2")
    )
    counts = union_by_name(
        stops,
        incidents.withColumn("length", lit(max(thresholds))),
        matches.groupBy(*stop_keys).agg(F.max("n_stops").alias("n_confirmed")),
        matches.groupBy(*incident_keys).agg(
            F.max("length").alias("length"), F.max("n_logged").alias("n_found")
        ),
    )

    def sum_counts_at(threshold: int) -> Column:
        totals = [
            zeroifnull(F.sum(when(col("length") >= threshold, col(name)))).alias(name)
            for name in ("n_stops", "n_confirmed", "n_logged", "n_found")
        ]
        return struct(lit(threshold).alias("min_reports"), *totals)

    return (
        counts.agg(array(*map(sum_counts_at, thresholds)).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumns(
            {
                "confirmed_share": try_divide("n_confirmed", "n_stops"),
                "found_share": try_divide("n_found", "n_logged"),
            }
        )
    )
