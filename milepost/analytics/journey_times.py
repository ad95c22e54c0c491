"""Estimate end-to-end travel times from the segment speeds observed along the route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
)

from milepost.functions.clock import DAY_S, HOUR_S, slot_start
from milepost.functions.kernels import simulate_journeys
from milepost.functions.numbers import floor_div
from milepost.functions.road import CARRIAGEWAY_KEYS
from milepost.rules import SEGMENTS
from milepost.sources.scratch import materialize

_WEEK_S = 7 * DAY_S
# Upper bound: at the minimum speed considered, 1 mph, each segment takes an hour.
_MAX_JOURNEY_S = SEGMENTS * HOUR_S


def journey_time_estimates(
    reports: DataFrame, slot_s: int = 900, default_mph: int = 60
) -> DataFrame:
    """Estimate full-carriageway travel time, departing at the start of each hour with traffic.

    Each segment uses its mean speed for the time slot in which it is entered, falling back to its
    overall mean and then to `default_mph`. Each crossing depends on the previous one, so departures
    are cogrouped by week with the slots they can reach and simulated together. `slot_s` must divide
    an hour evenly.
    """
    stage = when(col("dir") == 0, col("seg")).otherwise(SEGMENTS - 1 - col("seg"))
    moving_reports = reports.where(
        (col("spd") > 0) & col("dir").isin(0, 1) & col("seg").between(0, SEGMENTS - 1)
    )
    slot_stats = materialize(
        moving_reports.groupBy(
            *CARRIAGEWAY_KEYS,
            stage.alias("stage"),
            floor_div("time_s", slot_s).alias("slot"),
        ).agg(count("*").alias("n"), F.sum("spd").alias("spd_sum"))
    )
    from_s = col("slot") * slot_s
    departures = (
        slot_stats.select(
            *CARRIAGEWAY_KEYS, slot_start(from_s, HOUR_S).alias("depart_s")
        )
        .distinct()
        .join(_typical_crossing_seconds(slot_stats, default_mph), CARRIAGEWAY_KEYS)
        .withColumn("week", floor_div("depart_s", _WEEK_S))
    )
    weeks = sequence(
        floor_div(from_s - _MAX_JOURNEY_S, _WEEK_S), floor_div(from_s, _WEEK_S)
    )
    crossings = slot_stats.select(
        *[col(name).alias(name) for name in CARRIAGEWAY_KEYS],
        explode(weeks).alias("week"),
        "slot",
        "stage",
        _crossing_seconds(col("n"), col("spd_sum")).alias("seconds"),
    )
    return (
        departures.groupBy(*CARRIAGEWAY_KEYS, "week")
        .cogroup(crossings.groupBy(*CARRIAGEWAY_KEYS, "week"))
        .applyInPandas(
            lambda departure_pdf, crossing_pdf: simulate_journeys(
                departure_pdf, crossing_pdf, slot_s
            ),
            "xway BIGINT, dir INT, depart_s BIGINT, travel_s BIGINT, n_observed INT",
        )
    )


def _typical_crossing_seconds(slot_stats: DataFrame, default_mph: int) -> DataFrame:
    """Return an array of typical segment crossing times per carriageway, in driving order."""
    seconds_by_stage = map_from_entries(collect_list(struct("stage", "seconds")))
    default_s = _crossing_seconds(lit(1), lit(default_mph))
    stages = sequence(lit(0), lit(SEGMENTS - 1))
    typical_s = transform(
        stages, lambda stage: coalesce(col("known")[stage], default_s)
    )
    return (
        slot_stats.groupBy(*CARRIAGEWAY_KEYS, "stage")
        .agg(_crossing_seconds(F.sum("n"), F.sum("spd_sum")).alias("seconds"))
        .groupBy(*CARRIAGEWAY_KEYS)
        .agg(seconds_by_stage.alias("known"))
        .select(*CARRIAGEWAY_KEYS, typical_s.alias("usual_seconds"))
    )


def _crossing_seconds(n_reports: Column, spd_sum: Column) -> Column:
    """Return seconds per mile at the mean speed, using integer ceiling division."""
    return call_function("div", HOUR_S * n_reports + spd_sum - 1, spd_sum)
