"""Data quality checks for the report feed and the reporting devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, greatest, min_by, when, zeroifnull

from milepost.analytics.parsing import select_valid_lines
from milepost.analytics.steps import TIME_ORDER, is_same_carriageway_step, with_steps
from milepost.functions.clock import HOUR_S, day_no
from milepost.functions.numbers import abs_diff, floor_div, as_bigint
from milepost.functions.report_line import FIELDS, REASONS
from milepost.functions.road import (
    SEGMENT_KEYS,
    along,
    has_plausible_speed,
    is_on_road,
    mph,
)
from milepost.operators import measures as M
from milepost.operators.sessions import merge_spans
from milepost.operators.windows import TIME_BLOCK_COL, with_lag
from milepost.rules import EXIT_LANE, REPORT_GAP_S, SEGMENT_FT, SEGMENTS, TRIP_GAP_S


def report_file_health(parsed: DataFrame) -> DataFrame:
    """Count invalid and duplicate lines per raw file, to identify faulty gateways.

    `parsed` is the output of `parse_lines`. A line is a duplicate (`n_resent`) if an earlier line
    in any file contains the same report.
    """
    original_counts = (
        select_valid_lines(parsed)
        .groupBy(*FIELDS)
        .agg(min_by("file_name", "line_no").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count("*").alias("n_originals"))
    )
    error_counts = {
        f"n_{reason}": count_if(col("reason") == reason) for reason in REASONS
    }
    valid_time = when(col("reason").isNull(), col("time_s"))
    file_stats = parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *[count.alias(name) for name, count in error_counts.items()],
        F.count(valid_time).alias("n_valid"),
        F.min(valid_time).alias("first_time_s"),
        F.max(valid_time).alias("last_time_s"),
    )
    n_resent = (col("n_valid") - zeroifnull("n_originals")).alias("n_resent")
    return file_stats.join(original_counts, "file_name", "left").select(
        "file_name", "n_lines", *error_counts, n_resent, "first_time_s", "last_time_s"
    )


def report_domain_audit(reports: DataFrame) -> DataFrame:
    """Count implausible, duplicate and conflicting reports per day and road."""
    violations = {
        "bad_spd": ~has_plausible_speed(),
        "bad_lane": ~col("lane").between(0, EXIT_LANE),
        "bad_dir": ~col("dir").isin(0, 1),
        "bad_seg": ~col("seg").between(0, SEGMENTS - 1),
        "bad_pos": ~is_on_road(),
        "seg_mismatch": col("seg") != floor_div("pos", SEGMENT_FT),
    }
    distinct_reports = reports.groupBy(*FIELDS).agg(F.count("*").alias("copies"))
    per_vehicle_second = distinct_reports.groupBy("xway", "vid", "time_s").agg(
        F.count("*").alias("n_versions"),
        F.sum("copies").alias("n_reports"),
        *[
            F.sum(as_bigint(cond) * col("copies")).alias(name)
            for name, cond in violations.items()
        ],
    )
    return per_vehicle_second.groupBy(day_no().alias("day_no"), "xway").agg(
        *[F.sum(name).alias(name) for name in ("n_reports", *violations)],
        F.sum(col("n_reports") - col("n_versions")).alias("n_resent"),
        count_if(col("n_versions") > 1).alias("n_conflicts"),
    )


def shared_vehicle_ids(
    reports: DataFrame, tolerance_ft: int = SEGMENT_FT, max_ft_per_s: int = 220
) -> DataFrame:
    """Find vehicle IDs with impossible position jumps (cloned, unconfigured or faulty devices)."""
    steps = with_lag(reports, ["vid"], TIME_ORDER, ["time_s", "pos"])
    step_ft = abs_diff("pos", "prev_pos")
    is_jump = step_ft > tolerance_ft + max_ft_per_s * abs_diff("time_s", "prev_time_s")
    return (
        steps.groupBy("vid")
        .agg(
            F.count("prev_pos").alias("n_steps"),
            count_if(is_jump).alias("n_jumps"),
            F.min(when(is_jump, col("time_s"))).alias("first_jump_s"),
            F.max(when(is_jump, col("time_s"))).alias("last_jump_s"),
            F.max(when(is_jump, step_ft)).alias("max_jump_ft"),
        )
        .filter(col("n_jumps") > 0)
    )


def reception_gaps(reports: DataFrame) -> DataFrame:
    """Measure how often a reporting gap follows each segment. Gaps split average-speed visits."""
    is_gap = col("step_s") > REPORT_GAP_S
    return (
        with_steps(reports, TRIP_GAP_S)
        .filter(col("step_s").isNotNull())
        .groupBy(*[col(f"prev_{name}").alias(name) for name in SEGMENT_KEYS])
        .agg(
            F.count("*").alias("n_steps"),
            count_if(is_gap).alias("n_gaps"),
            (count_if(is_gap) / F.count("*")).alias("gap_share"),
            F.max(when(is_gap, col("step_s"))).cast("int").alias("longest_gap_s"),
        )
    )


def speedometer_mismatch(reports: DataFrame, tolerance_mph: int = 10) -> DataFrame:
    """Compare reported speed with position-implied speed to flag devices that under-report."""
    distance_ft = F.abs("step_ft")
    allowed_mph = as_bigint(greatest("spd", "prev_spd")) + tolerance_mph
    # Cross-multiply to avoid rounding errors for steps exactly at the tolerance.
    is_underreported = distance_ft * HOUR_S > allowed_mph * SEGMENT_FT * col("step_s")
    return (
        with_steps(reports, REPORT_GAP_S)
        .filter(is_same_carriageway_step() & (distance_ft > 0))
        .groupBy("vid")
        .agg(
            F.count("*").alias("n_steps"),
            count_if(is_underreported).alias("n_low"),
            avg("prev_spd").alias("reported_spd"),
            avg(mph(distance_ft / col("step_s"))).alias("implied_spd"),
        )
        .withColumn("suspect", 2 * col("n_low") > col("n_steps"))
    )


def wrong_way_runs(reports: DataFrame, min_steps: int = 3) -> DataFrame:
    """Find runs of at least `min_steps` consecutive steps against the reported direction."""
    measures = {
        "xway": M.min_of("xway"),
        "dir": M.min_of("dir"),
        "from_along": M.max_of(along("prev_pos")),
        "to_along": M.min_of(along("pos")),
        "n_steps": M.count(),
    }
    wrong_way_steps = (
        with_steps(reports, REPORT_GAP_S)
        .filter(
            is_same_carriageway_step() & col("dir").isin(0, 1) & (along("step_ft") < 0)
        )
        .select(
            "vid",
            TIME_BLOCK_COL,
            col("prev_time_s").alias("time1"),
            col("time_s").alias("time2"),
            *[measure.value.alias(name) for name, measure in measures.items()],
        )
    )
    # Two steps are consecutive if and only if they share a timestamp, so merge with a zero gap.
    partial_runs = merge_spans(wrong_way_steps, ["vid", TIME_BLOCK_COL], 0, measures)
    return (
        merge_spans(partial_runs, ["vid"], 0, measures)
        .filter(col("n_steps") >= min_steps)
        .select(
            "vid",
            "time1",
            "time2",
            "xway",
            "dir",
            along("from_along").cast("int").alias("first_pos"),
            along("to_along").cast("int").alias("last_pos"),
            (col("n_steps") + 1).alias("n_reports"),
        )
    )
