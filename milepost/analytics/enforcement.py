"""Derive offences, fine notices and enforcement statistics from speed measurements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    get,
    inline,
    lead,
    least,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from milepost.analytics.corridor import (
    duration,
    filter_to_corridor,
    is_complete,
    mean_speed,
    speed_measures,
    visit_measures,
)
from milepost.analytics.detectors import average_speeds
from milepost.analytics.steps import TIME_ORDER
from milepost.functions.clock import HOUR_S, day_no
from milepost.functions.numbers import abs_diff, floor_div, as_bigint
from milepost.functions.report_line import FIELDS
from milepost.functions.road import CARRIAGEWAY_KEYS, SEGMENT_KEYS, is_speeding, mph
from milepost.operators import measures as M
from milepost.operators.combine import union_by_name
from milepost.operators.ranges import join_on_grid
from milepost.operators.ranking import top_n_per_key
from milepost.operators.runs import first, last, aggregate_runs
from milepost.operators.sessions import sessionize
from milepost.operators.sizing import estimate_num_tasks
from milepost.operators.windows import join_as_of
from milepost.rules import CORRIDOR, REPORT_GAP_S, SEGMENT_FT, SPEED_LIMIT, Corridor


def speeding_episodes(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Merge each uninterrupted run of a vehicle's speeding reports into one offence."""
    measures = {
        "offence_id": first("seq"),
        "time1": first("time_s"),
        "time2": last("time_s"),
        "xway": first("xway"),
        "dir": first("dir"),
        "first_seg": first("seg"),
        "last_seg": last("seg"),
        "n_reports": M.count(),
        "max_spd": M.max_of("spd"),
    }
    offences = aggregate_runs(
        reports,
        ["vid"],
        TIME_ORDER,
        measures,
        lambda prev, curr: as_bigint(curr("time1")) - prev("time2") <= REPORT_GAP_S,
        member=is_speeding(limit),
    )
    id_col, *detail_cols = measures
    return offences.select(id_col, "vid", *detail_cols)


def zone_average_speeds(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Run average-speed control for all zones. A zone with a null `xway` applies to every road."""
    zone_reports = join_on_grid(
        reports,
        zones.withColumnRenamed("xway", "zone_xway"),
        [],
        "seg",
        "first_seg",
        "last_seg",
    ).filter(col("zone_xway").isNull() | (col("zone_xway") == col("xway")))

    # Zones can span any number of segments, so track them in a set rather than a bitmask.
    seen_segments = M.Measure(
        col("seg"), collect_set, lambda sets: array_distinct(flatten(collect_set(sets)))
    )
    measures = {
        **speed_measures(),
        "seen_segs": seen_segments,
        "n_segs": M.max_of(as_bigint("last_seg") - col("first_seg") + 1),
        "limit_mph": M.max_of("limit_mph"),
    }
    return (
        sessionize(zone_reports, ["zone_id", "vid"], REPORT_GAP_S, measures)
        .filter(size("seen_segs") == col("n_segs"))
        .select(
            "zone_id", "vid", "time1", "time2", "xway", "dir", mean_speed(), "limit_mph"
        )
        .withColumn("over_limit", col("avg_spd") > col("limit_mph"))
        .drop("limit_mph")
    )


def section_speed_fines(
    reports: DataFrame, limit: int = SPEED_LIMIT, corridor: Corridor = CORRIDOR
) -> DataFrame:
    """Return complete corridor visits whose speed, computed as distance / time, exceeds the limit.

    This does not rely on the reported speed, so it also catches devices that under-report. Reports
    whose position lies outside their segment are ignored. Before fining a vehicle id, check that
    it is not in `quality.shared_vehicle_ids`.
    """
    valid_reports = filter_to_corridor(reports, corridor).filter(
        col("seg") == floor_div("pos", SEGMENT_FT)
    )
    timed_position = struct(*TIME_ORDER, "pos")
    measures = {
        **visit_measures(corridor),
        "entry": M.min_of(timed_position),
        "exit": M.max_of(timed_position),
        "max_spd": M.max_of("spd"),
    }
    measures = {
        name: measure
        for name, measure in measures.items()
        if name not in CARRIAGEWAY_KEYS
    }
    distance_ft = abs_diff("exit.pos", "entry.pos")
    return (
        sessionize(valid_reports, ["vid", *CARRIAGEWAY_KEYS], corridor.gap_s, measures)
        .filter(is_complete(corridor) & (duration() > 0))
        .filter(distance_ft * HOUR_S > duration() * limit * SEGMENT_FT)
        .select(
            "time1",
            "time2",
            "vid",
            *CARRIAGEWAY_KEYS,
            distance_ft.alias("distance_ft"),
            mph(distance_ft / duration()).alias("section_spd"),
            mean_speed(),
            (col("max_spd") <= limit).alias("escaped_spot_fines"),
        )
    )


def posted_limit_fines(
    reports: DataFrame, signs: DataFrame, default_limit: int = SPEED_LIMIT
) -> DataFrame:
    """Return reports above the posted limit for their segment and time, or the default if none."""
    lowest_limit, last_change_s = signs.agg(
        least(F.min("limit_mph"), lit(default_limit)), zeroifnull(F.max("valid_from_s"))
    ).first()

    # Limits are constant after the last sign change, so clamp later lookups to that time. A sign
    # that is superseded within the same second gets an empty validity interval.
    sign_window = Window.partitionBy(*SEGMENT_KEYS).orderBy("valid_from_s", "limit_id")
    valid_until = coalesce(
        as_bigint(lead("valid_from_s").over(sign_window)) - 1, lit(last_change_s)
    )
    reports_with_sign = join_on_grid(
        reports.filter(is_speeding(lowest_limit)),
        signs.withColumn("valid_until_s", valid_until),
        SEGMENT_KEYS,
        least("time_s", lit(last_change_s)),
        "valid_from_s",
        "valid_until_s",
        how="left",
    )
    return (
        reports_with_sign.withColumn(
            "limit_mph", coalesce("limit_mph", lit(default_limit))
        )
        .select(
            "seq", "time_s", "vid", "xway", "seg", "dir", "spd", "limit_id", "limit_mph"
        )
        .withColumn("excess", as_bigint("spd") - col("limit_mph"))
        .filter(col("excess") > 0)
    )


def fine_notices(
    reports: DataFrame, registrations: DataFrame, limit: int = SPEED_LIMIT
) -> DataFrame:
    """Deduplicate resent speeding reports and as-of join each fine to the vehicle's owner."""
    fines = (
        reports.filter(is_speeding(limit))
        .groupBy(*FIELDS)
        .agg(F.min("seq").alias("seq"))
        .select("seq", "time_s", "vid", "xway", "seg", "spd")
    )
    changes = registrations.select(
        "vid", "valid_from_s", "change_id", "deleted", "owner_id"
    )
    status = (
        when(col("change_id").isNull(), "unregistered")
        .when(col("deleted"), "deregistered")
        .when(col("owner_id").isNull(), "no_owner")
        .otherwise("addressed")
    )
    return join_as_of(
        fines,
        changes.distinct(),
        ["vid"],
        ("time_s", "seq"),
        ("valid_from_s", "change_id"),
    ).select(
        *fines.columns,
        status.alias("status"),
        when(~col("deleted"), col("owner_id")).alias("owner_id"),
    )


def fleet_fines(notices: DataFrame) -> DataFrame:
    """Aggregate the addressed `fine_notices` per owner, so that a fleet gets one statement."""
    return (
        notices.filter(col("status") == "addressed")
        .groupBy("owner_id")
        .agg(
            count("*").alias("n_fines"),
            count_distinct("vid").alias("n_vehicles"),
            F.max("spd").alias("max_spd"),
            F.min("time_s").alias("first_fine_s"),
            F.max("time_s").alias("last_fine_s"),
        )
    )


def repeat_offenders(
    reports: DataFrame, min_days: int = 3, within_days: int = 7
) -> DataFrame:
    """Return offence days where a vehicle has fines on `min_days`+ of the last `within_days`."""
    rolling_window = (
        Window.partitionBy("vid").orderBy("day_no").rangeBetween(1 - within_days, 0)
    )
    return (
        _aggregate_daily_fines(reports, "vid")
        .select(
            "vid",
            "day_no",
            count("*").over(rolling_window).cast("int").alias("n_days"),
            F.sum("n_fines").over(rolling_window).alias("n_fines"),
            F.max("max_spd").over(rolling_window).alias("max_spd"),
        )
        .filter(col("n_days") >= min_days)
    )


def top_speeders(reports: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most-fined vehicles per day and road."""
    order_by = [desc("n_fines"), desc("max_spd"), "vid"]
    daily_fines = _aggregate_daily_fines(reports, "xway", "vid")
    return top_n_per_key(
        daily_fines, ["day_no", "xway"], order_by, top_n, "rank_no"
    ).select("day_no", "xway", "rank_no", "vid", "n_fines", "max_spd")


def speeding_rollup(reports: DataFrame) -> DataFrame:
    """Roll up reports, fines and exact distinct vehicles by segment, direction, road and overall.

    Reports are pre-aggregated to one row per vehicle and segment, so each vehicle's window
    partition is bounded by the size of the road network. With these rows sorted, a vehicle is
    counted only at its first row in each group, which makes the distinct counts additive.
    """
    grains = ["all", "road", "direction", "segment"]
    n_tasks = estimate_num_tasks(reports)
    is_fined = col("n_fines") > 0
    depth = col("depth")
    preceding_window = (
        Window.partitionBy("vid")
        .orderBy(*SEGMENT_KEYS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def first_occurrence_depth(condition: Column) -> Column:
        """Return the lowest rollup depth whose group has no earlier row matching `condition`."""
        prev_keys = F.last(when(condition, struct(*SEGMENT_KEYS)), True).over(
            preceding_window
        )
        min_depth = when(prev_keys.isNull(), 0)
        for n, name in enumerate(SEGMENT_KEYS, 1):
            min_depth = min_depth.when(~prev_keys[name].eqNullSafe(col(name)), n)
        return min_depth

    sums = [F.sum(name).alias(name) for name in ("n_reports", "n_fines")]
    depth_cols = {
        "seen_from": first_occurrence_depth(lit(True)),
        "fined_from": when(is_fined, first_occurrence_depth(is_fined)),
    }
    partial_counts = (
        reports.repartition(n_tasks, *SEGMENT_KEYS, "vid")
        .groupBy(*SEGMENT_KEYS, "vid")
        .agg(count("*").alias("n_reports"), count_if(is_speeding()).alias("n_fines"))
        .repartition(n_tasks, "vid")
        .withColumns(depth_cols)
        .groupBy(*SEGMENT_KEYS, *depth_cols)
        .agg(*sums, count("*").alias("n_vehicles"))
        .withColumn("depth", explode(lit(list(range(len(grains))))))
        .withColumns(
            {name: when(depth > n, col(name)) for n, name in enumerate(SEGMENT_KEYS)}
        )
    )

    def count_vehicles(depth_col: str) -> Column:
        return F.sum(when(depth >= col(depth_col), col("n_vehicles")).otherwise(0))

    n_keys = sum(col(name).isNotNull().cast("int") for name in SEGMENT_KEYS)
    return partial_counts.groupBy(
        get(lit(grains), n_keys).alias("grain"), *SEGMENT_KEYS
    ).agg(
        *sums,
        (F.sum("n_fines") / F.sum("n_reports")).alias("fine_share"),
        count_vehicles("seen_from").alias("n_vehicles"),
        count_vehicles("fined_from").alias("n_fined_vehicles"),
    )


def speed_limit_sweep(
    reports: DataFrame, limits: Sequence[int] = range(50, 101, 5)
) -> DataFrame:
    """Count spot fines, fined vehicles and average-speed fines per road and candidate limit."""
    fines_per_vehicle = reports.groupBy("xway", "vid").agg(
        *[count_if(is_speeding(limit)).alias(f"over_{limit}") for limit in limits]
    )
    visit_speeds = average_speeds(reports).select("xway", "avg_spd")

    def aggregate_for_limit(limit: int) -> Column:
        return struct(
            lit(limit).alias("limit_mph"),
            F.sum(f"over_{limit}").alias("n_fines"),
            count_if(col(f"over_{limit}") > 0).alias("n_vehicles"),
            count_if(col("avg_spd") > limit).alias("n_average_fines"),
        )

    return (
        union_by_name(fines_per_vehicle, visit_speeds)
        .groupBy("xway")
        .agg(array(*map(aggregate_for_limit, limits)).alias("outcomes"))
        .select("xway", inline("outcomes"))
    )


def _aggregate_daily_fines(reports: DataFrame, *keys: str) -> DataFrame:
    return (
        reports.filter(is_speeding())
        .groupBy(day_no().alias("day_no"), *keys)
        .agg(count("*").alias("n_fines"), F.max("spd").alias("max_spd"))
    )
