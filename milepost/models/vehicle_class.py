"""Predict a vehicle's class from its driving behaviour."""

import functools

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    log,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from milepost.analytics.steps import deduplicate_reports
from milepost.functions.text import normalize_label
from milepost.models.training import fit_and_classify
from milepost.operators.combine import union_by_name
from milepost.operators.windows import with_lag_within
from milepost.rules import REPORT_GAP_S, TOP_SPEED
from milepost.sources.parallel import in_parallel
from milepost.sources.scratch import materialize

CLASSES = ("car", "van", "truck", "bus", "motorcycle")

_CRUISING_MPH = 35
_TRAVEL_LANES = (1, 3)


def vehicle_class_model(
    reports: DataFrame, registrations: DataFrame, n_folds: int = 3
) -> DataFrame:
    """Return every reporting vehicle with its registered class, if any, and its predicted class.

    Predictions are out-of-fold: vehicles are hashed by id into `n_folds` folds, each scored by a
    model trained on the others. This stops an incorrect registration leaking into its own prediction.
    """
    features_df = _compute_driving_features(reports)
    feature_cols = [name for name in features_df.columns if name != "vid"]
    vehicles = materialize(
        features_df.join(_get_registered_classes(registrations), "vid", "left")
    )
    fold = pmod(xxhash64("vid"), lit(n_folds))

    def classify_fold(fold_idx: int) -> DataFrame:
        return fit_and_classify(
            LogisticRegression(regParam=1e-3, maxIter=20),
            vehicles.filter(fold != fold_idx),
            vehicles.filter(fold == fold_idx),
            feature_cols,
            "registered_class",
            CLASSES,
            "predicted_class",
        )

    predictions = in_parallel(
        reports.sparkSession,
        *[functools.partial(classify_fold, i) for i in range(n_folds)]
    )
    return union_by_name(*predictions).select(
        "vid", "registered_class", "predicted_class"
    )


def _get_registered_classes(registrations: DataFrame) -> DataFrame:
    latest_class = max_by("vehicle_class", struct("valid_from_s", "change_id"))
    return (
        registrations.withColumn("vehicle_class", normalize_label("vehicle_class"))
        .filter(col("vehicle_class").isin(*CLASSES))
        .groupBy("vid")
        .agg(latest_class.alias("registered_class"))
    )


def _compute_driving_features(reports: DataFrame) -> DataFrame:
    """Compute each vehicle's cruising speed, speed stability and lane usage."""

    def is_cruising(speed_col: str) -> Column:
        return col(speed_col).between(_CRUISING_MPH, TOP_SPEED)

    def in_travel_lane(lane_col: str) -> Column:
        return col(lane_col).between(*_TRAVEL_LANES)

    def smoothed_mean(value: Column, condition: Column, prior: float) -> Column:
        """Return a conditional mean that counts `prior` as one observation, so it is never null."""
        filtered_value = when(condition, value.cast("long"))
        return (zeroifnull(F.sum(filtered_value)) + prior) / (count(filtered_value) + 1)

    spd, lane = col("spd"), col("lane")
    # Cap the speed change, as larger changes reflect traffic rather than driving style.
    spd_delta = least(F.abs(spd - col("prev_spd").cast("long")), lit(6))
    is_lane_change = lane != col("prev_lane")
    return (
        with_lag_within(
            deduplicate_reports(reports), ["vid"], ["spd", "lane"], REPORT_GAP_S
        )
        .groupBy("vid")
        .agg(
            smoothed_mean(spd, is_cruising("spd"), 60.0).alias("cruising_spd"),
            log(
                smoothed_mean(
                    spd_delta, is_cruising("spd") & is_cruising("prev_spd"), 2.0
                )
            ).alias("log_wobble"),
            smoothed_mean(
                spd_delta <= 1, is_cruising("spd") & is_cruising("prev_spd"), 0.5
            ).alias("steady_share"),
            smoothed_mean(lane == _TRAVEL_LANES[1], in_travel_lane("lane"), 0.3).alias(
                "slow_lane_share"
            ),
            smoothed_mean(
                is_lane_change,
                in_travel_lane("lane") & in_travel_lane("prev_lane"),
                0.1,
            ).alias("lane_changes"),
        )
    )
