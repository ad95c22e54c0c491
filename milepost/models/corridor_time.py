"""Predict a vehicle's travel time through the control corridor at the moment it enters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    nullifzero,
    sequence,
    struct,
    when,
)

from milepost.analytics.corridor import (
    duration,
    filter_to_corridor,
    is_complete,
    visit_measures,
)
from milepost.analytics.steps import TIME_ORDER
from milepost.functions.clock import HOUR_S, MINUTE_S
from milepost.functions.numbers import floor_div
from milepost.functions.road import CARRIAGEWAY_KEYS, has_plausible_speed
from milepost.models.training import CUTOFF_S, fit_ridge_regression
from milepost.operators import measures as M
from milepost.operators.sessions import sessionize
from milepost.rules import CORRIDOR, TOP_SPEED, Corridor
from milepost.sources.scratch import materialize

_DEFAULT_MPH = 60
_CRAWL_MPH = 30
_LOOKBACK_MINUTES = 2
_OUTLIER_FACTOR = 1.5
_FEATURES = [
    "log_entry_spd",
    "log_traffic_spd",
    "crawl_share",
    "stop_share",
    "enters_slowly",
]


def corridor_time_model(
    reports: DataFrame, cutoff_s: int = CUTOFF_S, corridor: Corridor = CORRIDOR
) -> DataFrame:
    """Train on complete visits that closed before `cutoff_s` and score those starting from then on.

    The baseline is the travel time at the entry speed. The model learns a multiplicative
    correction to it, given the corridor traffic in the preceding minutes.
    """
    corridor_reports = filter_to_corridor(reports, corridor)
    entry_report = M.min_of(struct(*TIME_ORDER, *CARRIAGEWAY_KEYS, "spd"))
    measures = {**visit_measures(corridor), "entry": entry_report}
    entry_spd = when(col("spd").between(1, TOP_SPEED), col("spd")).otherwise(
        _DEFAULT_MPH
    )
    visits = materialize(
        sessionize(corridor_reports, ["vid"], corridor.gap_s, measures)
        .filter(is_complete(corridor))
        .select(
            "vid",
            "time1",
            "time2",
            "entry.*",
            floor_div("time1", MINUTE_S).alias("minute"),
        )
        .join(
            _aggregate_recent_traffic(corridor_reports),
            [*CARRIAGEWAY_KEYS, "minute"],
            "left",
        )
        .fillna(0, ["crawl_share", "stop_share"])
        .withColumns(
            {
                "log_entry_spd": _log_speed(entry_spd),
                "log_traffic_spd": _log_speed(
                    coalesce("traffic_spd", lit(_DEFAULT_MPH))
                ),
                "enters_slowly": (entry_spd < _CRAWL_MPH).cast("int"),
            }
        )
    )

    baseline_s = len(corridor.segments) * HOUR_S / exp("log_entry_spd")
    log_factor = log(greatest(duration(), lit(1)) / baseline_s)
    train_df = visits.filter(col("time2") < cutoff_s - corridor.gap_s)
    # Long stops by individual vehicles are unpredictable and would bias every prediction upwards,
    # so use the residuals of an initial fit to remove these outliers.
    residual = log_factor - fit_ridge_regression(train_df, _FEATURES, log_factor)
    inliers = train_df.filter(exp(F.abs(residual)) < _OUTLIER_FACTOR)
    predicted_s = baseline_s * exp(fit_ridge_regression(inliers, _FEATURES, log_factor))
    return visits.filter(col("time1") >= cutoff_s).select(
        "vid", "time1", duration().alias("actual_s"), predicted_s.alias("predicted_s")
    )


def _aggregate_recent_traffic(corridor_reports: DataFrame) -> DataFrame:
    """Aggregate traffic per carriageway and minute over the preceding `_LOOKBACK_MINUTES` full minutes."""
    minute = floor_div("time_s", MINUTE_S)
    return (
        corridor_reports.filter(has_plausible_speed())
        .withColumn("minute", explode(sequence(minute + 1, minute + _LOOKBACK_MINUTES)))
        .groupBy(*CARRIAGEWAY_KEYS, "minute")
        .agg(
            avg(nullifzero("spd")).alias("traffic_spd"),
            avg(col("spd").between(1, _CRAWL_MPH).cast("int")).alias("crawl_share"),
            avg((col("spd") == 0).cast("int")).alias("stop_share"),
        )
    )


def _log_speed(speed: Column) -> Column:
    return log(greatest(speed, lit(_CRAWL_MPH / 2)))
