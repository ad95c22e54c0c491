"""Sessionize each vehicle's reports into journeys, split on long inactivity gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, median, when

from milepost.analytics.corridor import duration, mean_speed
from milepost.analytics.steps import TIME_ORDER
from milepost.functions.numbers import abs_diff, as_bigint
from milepost.functions.road import is_speeding
from milepost.operators import measures as M
from milepost.operators.runs import RowAccessor, first, last, aggregate_runs
from milepost.rules import TRIP_GAP_S

ORIGIN_DESTINATION_COLUMNS = ["from_xway", "from_seg", "to_xway", "to_seg"]


def trips(reports: DataFrame, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Return each journey's endpoints, distance and mean speed. Road changes add no distance."""
    measures = {
        "time1": first("time_s"),
        "time2": last("time_s"),
        **{f"from_{name}": first(name) for name in ("xway", "seg", "pos")},
        **{f"to_{name}": last(name) for name in ("xway", "seg", "pos")},
        "n_reports": M.count(),
        "n_fines": M.total(is_speeding()),
        "spd_sum": M.total("spd"),
    }

    def step_distance_ft(prev: RowAccessor, curr: RowAccessor) -> Column:
        is_same_road = prev("to_xway") == curr("from_xway")
        return when(is_same_road, abs_diff(prev("to_pos"), curr("from_pos"))).otherwise(
            0
        )

    return aggregate_runs(
        reports,
        ["vid"],
        TIME_ORDER,
        measures,
        lambda prev, curr: as_bigint(curr("time1")) - prev("time2") <= gap_s,
        step_totals={"distance_ft": step_distance_ft},
    ).select(
        "vid",
        "time1",
        "time2",
        *ORIGIN_DESTINATION_COLUMNS,
        "n_reports",
        "n_fines",
        mean_speed(),
        "distance_ft",
    )


def origin_destination_matrix(journeys: DataFrame) -> DataFrame:
    """Return trip count, vehicle count and exact median duration per origin-destination pair."""
    return journeys.groupBy(*ORIGIN_DESTINATION_COLUMNS).agg(
        count("*").alias("n_trips"),
        count_distinct("vid").alias("n_vehicles"),
        median(duration()).alias("median_s"),
    )
