"""The three detectors: speed fines, accidents and average speeds.

Each takes position reports. The `within` columns, such as a file name, partition the reports
into independent groups and appear first in the output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from milepost.analytics.corridor import is_complete, mean_speed, aggregate_visits
from milepost.functions.numbers import as_bigint
from milepost.functions.road import is_speeding
from milepost.operators.combine import union_by_name
from milepost.operators.windows import WindowValues, sliding_count_windows
from milepost.rules import CORRIDOR, SPEED_LIMIT, STOP_REPORTS, Corridor

SPEED_FINE_SCHEMA = "time_s INT, vid BIGINT, xway BIGINT, seg INT, dir INT, spd INT"
ACCIDENT_SCHEMA = (
    "time1 INT, time2 INT, vid BIGINT, xway BIGINT, seg INT, dir INT, pos INT"
)
AVERAGE_SPEED_SCHEMA = (
    "time1 INT, time2 INT, vid BIGINT, xway BIGINT, dir INT, avg_spd DOUBLE"
)


def speed_fines(
    reports: DataFrame, limit: int = SPEED_LIMIT, within: Sequence[str] = ()
) -> DataFrame:
    """Return reports above the speed limit. Accepts a batch or streaming DataFrame."""
    return reports.filter(is_speeding(limit)).select(
        *within, "time_s", "vid", "xway", "seg", "dir", "spd"
    )


def accidents(
    reports: DataFrame,
    size: int = STOP_REPORTS,
    within: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Detect `size` consecutive reports of a vehicle, in arrival order, at the same position.

    Only `pos` is compared. Windows overlap, and each takes its location from its first report.
    Pass an estimated row count as `n_rows` to avoid counting the input.
    """

    def summarize(values: WindowValues) -> list[Column | str]:
        location_cols = [values(name)[0].alias(name) for name in ("xway", "seg", "dir")]
        return [
            *within,
            *_time_range_columns(values),
            "vid",
            *location_cols,
            "pos",
            _pos_span(values),
        ]

    windows = sliding_count_windows(
        reports,
        [*within, "vid"],
        ["seq"],
        _validate_window_size(size),
        summarize,
        n_rows,
    )
    return windows.filter(col("pos_span") == 0).drop("pos_span")


def average_speeds(
    reports: DataFrame, corridor: Corridor = CORRIDOR, within: Sequence[str] = ()
) -> DataFrame:
    """Return the mean reported speed of every complete corridor visit, speeding or not.

    Accepts a batch DataFrame, or a stream in event-time order.
    """
    return average_speeds_from_visits(
        aggregate_visits(reports, corridor, within), corridor, within
    )


def average_speeds_from_visits(
    visits: DataFrame, corridor: Corridor = CORRIDOR, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the `average_speeds` output from pre-aggregated visits."""
    return visits.filter(is_complete(corridor)).select(
        *within, "time1", "time2", "vid", "xway", "dir", mean_speed()
    )


def report_count_windows(reports: DataFrame, size: int = STOP_REPORTS) -> DataFrame:
    """Summarize vehicle movement over each full sliding window of `size` reports by `seq`."""

    def summarize(values: WindowValues) -> list[Column | str]:
        speeds = [as_bigint(speed) for speed in values("spd")]
        return [
            "seq",
            "vid",
            *_time_range_columns(values),
            (sum(speeds) / size).alias("avg_spd"),
            (speeds[-1] - speeds[0]).alias("spd_change"),
            _pos_span(values),
        ]

    return sliding_count_windows(
        reports, ["vid"], ["seq"], _validate_window_size(size), summarize
    )


def vehicle_scorecard(reports: DataFrame) -> DataFrame:
    """Aggregate the results of the three detectors per vehicle."""
    detections = union_by_name(
        reports.select("vid", is_speeding().alias("fined")),
        accidents(reports).select("vid", "pos"),
        average_speeds(reports).select("vid", "avg_spd"),
    )
    return detections.groupBy("vid").agg(
        count("fined").alias("n_reports"),
        count_if("fined").alias("n_fines"),
        count("pos").alias("n_accidents"),
        count("avg_spd").alias("n_passages"),
        F.max("avg_spd").alias("max_avg_spd"),
    )


def _validate_window_size(size: int) -> int:
    if size < 2:
        raise ValueError("it takes at least two reports to compare positions")
    return size


def _time_range_columns(values: WindowValues) -> list[Column]:
    times = values("time_s")
    return [least(*times).alias("time1"), greatest(*times).alias("time2")]


def _pos_span(values: WindowValues) -> Column:
    positions = values("pos")
    return (as_bigint(greatest(*positions)) - least(*positions)).alias("pos_span")
