"""Forecast each road segment's mean speed for the next five minutes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from milepost.functions.clock import HOUR_S, SLOT_S, slot_start
from milepost.functions.numbers import as_bigint
from milepost.functions.road import SEGMENT_KEYS, has_plausible_speed, direction_sign
from milepost.models.training import CUTOFF_S, fit_ridge_regression
from milepost.rules import REPORT_GAP_S, TOP_SPEED
from milepost.sources.scratch import materialize

_SLOT_KEYS = [*SEGMENT_KEYS, "from_s"]
_DEFAULT_MPH = 60.0
# Weight, in slots, of the prior that shrinks a segment's baseline speed towards the global mean.
_PRIOR_SLOTS = 10


def segment_speed_forecast(reports: DataFrame, cutoff_s: int = CUTOFF_S) -> DataFrame:
    """Train on the slots before `cutoff_s`, which must be a slot boundary, and forecast the rest.

    A forecast adjusts the segment's baseline speed using two signals from the previous slot: the
    speed in the segment itself and the speed of the vehicles approaching it.
    """
    valid_reports = reports.filter(has_plausible_speed()).withColumn(
        "from_s", slot_start()
    )
    slots = materialize(
        valid_reports.groupBy(*_SLOT_KEYS).agg(avg("spd").alias("actual_spd"))
    )
    is_training = col("from_s") < cutoff_s

    (global_mean,) = slots.filter(is_training).agg(avg("actual_spd")).first()
    global_mean = _DEFAULT_MPH if global_mean is None else global_mean
    smoothed_mean = (F.sum("actual_spd") + _PRIOR_SLOTS * global_mean) / (
        count("*") + _PRIOR_SLOTS
    )
    baselines = (
        slots.filter(is_training)
        .groupBy(*SEGMENT_KEYS)
        .agg(smoothed_mean.alias("usual_spd"))
    )
    lagged_slots = slots.withColumn("from_s", col("from_s") + SLOT_S).toDF(
        *_SLOT_KEYS, "previous_spd"
    )

    baseline_spd, previous_spd, incoming_spd = map(
        col, ["usual_spd", "previous_spd", "coming_spd"]
    )
    features = {
        "place_effect": baseline_spd - global_mean,
        "previous": previous_spd - baseline_spd,
        "coming": incoming_spd - baseline_spd,
        "previous_if_both": when(incoming_spd.isNotNull(), previous_spd - baseline_spd),
        "coming_if_both": when(previous_spd.isNotNull(), incoming_spd - baseline_spd),
    }
    features_df = materialize(
        slots.join(lagged_slots, _SLOT_KEYS, "left")
        .join(_estimate_incoming_speeds(valid_reports), _SLOT_KEYS, "left")
        .join(baselines, SEGMENT_KEYS, "left")
        .fillna(global_mean, ["usual_spd"])
        .withColumns({name: zeroifnull(value) for name, value in features.items()})
    )
    actual_delta = col("actual_spd") - baseline_spd
    predicted_delta = fit_ridge_regression(
        features_df.filter(is_training), list(features), actual_delta
    )
    predicted_spd = least(
        greatest(baseline_spd + predicted_delta, lit(0.0)), lit(float(TOP_SPEED))
    )
    return features_df.filter(~is_training).select(
        *_SLOT_KEYS, "actual_spd", predicted_spd.alias("predicted_spd")
    )


def _estimate_incoming_speeds(reports: DataFrame) -> DataFrame:
    """Average the end-of-slot speeds of vehicles that can reach each segment in the next slot."""
    reachable_segs = F.round(col("spd") * SLOT_S / HOUR_S).cast("int")
    return (
        reports.filter(col("time_s") >= col("from_s") + SLOT_S - REPORT_GAP_S)
        .withColumn("from_s", col("from_s") + SLOT_S)
        .withColumn(
            "seg",
            explode(
                sequence(
                    as_bigint("seg"),
                    as_bigint("seg") + reachable_segs * direction_sign(),
                )
            ),
        )
        .groupBy(*_SLOT_KEYS)
        .agg(avg("spd").alias("coming_spd"))
    )
