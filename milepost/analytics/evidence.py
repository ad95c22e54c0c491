"""Trace the results of the three detectors back to their source reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
)

from milepost.analytics.corridor import (
    filter_to_corridor,
    is_complete,
    aggregate_visits,
)
from milepost.functions.road import is_speeding
from milepost.operators.combine import union_by_name
from milepost.operators.ranges import join_on_grid
from milepost.operators.windows import WindowValues, sliding_count_windows
from milepost.rules import CORRIDOR, SPEED_LIMIT, STOP_REPORTS, Corridor
from milepost.sources.scratch import materialize

EVIDENCE_FLAGS = ["for_fine", "for_accident", "for_average"]


def with_evidence_flags(
    reports: DataFrame,
    limit: int = SPEED_LIMIT,
    size: int = STOP_REPORTS,
    corridor: Corridor = CORRIDOR,
) -> DataFrame:
    """Add non-null flags marking reports as evidence for a fine, an accident or an average speed.

    Evidence is computed on a narrow projection and joined back on the unique `seq`, so no vehicle
    can skew that join. `reports` is scanned several times and should be materialized.
    """
    reports = reports.drop(*EVIDENCE_FLAGS)
    joined_flags = ["for_accident", "for_average"]
    evidence = (
        union_by_name(
            _get_accident_report_seqs(reports, size).withColumn(
                "for_accident", lit(True)
            ),
            _get_complete_visit_seqs(reports, corridor).withColumn(
                "for_average", lit(True)
            ),
        )
        .groupBy("seq")
        .agg(*(bool_or(flag).alias(flag) for flag in joined_flags))
    )
    return reports.join(evidence, "seq", "left").select(
        *reports.columns,
        is_speeding(limit).alias("for_fine"),
        *(col(flag).eqNullSafe(True).alias(flag) for flag in joined_flags),
    )


def _get_accident_report_seqs(reports: DataFrame, size: int) -> DataFrame:
    """Return each report's `seq` once for every accident window that contains it."""

    def summarize(values: WindowValues) -> list[Column]:
        is_stationary = least(*values("pos")) == greatest(*values("pos"))
        return [when(is_stationary, array(*values("seq"))).alias("members")]

    windows = sliding_count_windows(
        reports.select("vid", "seq", "pos"), ["vid"], ["seq"], size, summarize
    )
    return windows.select(explode("members").alias("seq"))


def _get_complete_visit_seqs(reports: DataFrame, corridor: Corridor) -> DataFrame:
    """Return the `seq` of every report that belongs to a complete corridor visit."""
    complete_visits = aggregate_visits(reports, corridor).filter(is_complete(corridor))
    visit_intervals = materialize(complete_visits.select("vid", "time1", "time2"))
    corridor_reports = filter_to_corridor(reports, corridor).select(
        "seq", "vid", "time_s"
    )
    return join_on_grid(
        corridor_reports, visit_intervals, ["vid"], "time_s", "time1", "time2", "semi"
    ).select("seq")
