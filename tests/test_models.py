"""Tests for model accuracy on held-out data and for the absence of data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, when

from milepost.analytics.detectors import average_speeds
from milepost.models.corridor_time import corridor_time_model
from milepost.models.driving_style import driving_style_clusters
from milepost.models.speed_forecast import segment_speed_forecast
from milepost.models.stop_cause import CAUSES, stop_cause_classifier
from milepost.models.training import CUTOFF_S, fit_ridge_regression
from milepost.models.vehicle_class import CLASSES, vehicle_class_model
from milepost.sources.tables import read_reports, read_table
from tests.support import (
    assert_same_rows,
    make_df,
    make_report,
    reports,
    make_stop_reports,
)


@pytest.fixture(scope="module")
def small(spark, data_root):
    return read_reports(spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def large(spark, data_root):
    return read_reports(spark, data_root / "sf0.1")


def perturb_future_reports(reports_df, from_s, col_name, value):
    """Set `col_name` to `value` in reports with a valid speed at or after `from_s`."""
    should_perturb = (col("time_s") >= from_s) & col("spd").between(0, 100)
    return reports_df.withColumn(
        col_name, when(should_perturb, value).otherwise(col(col_name))
    )


def test_corridor_time_model_beats_median_baseline(large):
    traversals = average_speeds(large).toPandas().eval("actual_s = time2 - time1")
    predictions = corridor_time_model(large).toPandas()
    columns = ["vid", "time1", "actual_s"]
    assert_same_rows(
        predictions[columns].values,
        traversals[traversals.time1 >= CUTOFF_S][columns].values,
    )

    median = traversals[traversals.time2 < CUTOFF_S].actual_s.median()
    mae = (predictions.predicted_s - predictions.actual_s).abs().mean()
    assert mae < 0.8 * (median - predictions.actual_s).abs().mean()


def test_corridor_time_model_does_not_leak_data_after_entry(small):
    predictions_df = corridor_time_model(small).drop("actual_s")
    entry_s = predictions_df.agg(percentile_approx("time1", 0.5)).first()[0]
    slowed_df = perturb_future_reports(small, entry_s + 1, "spd", 7)
    perturbed_df = perturb_future_reports(slowed_df, entry_s + 60, "xway", 77)
    is_at_or_before_entry = col("time1") <= entry_s
    rescored_df = corridor_time_model(perturbed_df).drop("actual_s")
    assert_same_rows(
        rescored_df.where(is_at_or_before_entry),
        predictions_df.where(is_at_or_before_entry),
    )


def test_speed_forecast_beats_segment_mean_baseline(small):
    segment_keys = ["xway", "dir", "seg"]
    valid_reports = (
        small.toPandas().query("0 <= spd <= 100").eval("from_s = time_s // 300 * 300")
    )
    slot_speeds = valid_reports.groupby(
        [*segment_keys, "from_s"], as_index=False
    ).spd.mean()
    predictions = segment_speed_forecast(small).toPandas()
    assert_same_rows(
        predictions.values[:, :5], slot_speeds[slot_speeds.from_s >= CUTOFF_S].values
    )

    training = slot_speeds[slot_speeds.from_s < CUTOFF_S]
    segment_means = training.groupby(segment_keys).spd.mean()
    baseline = predictions.join(segment_means, on=segment_keys).spd.fillna(
        training.spd.mean()
    )
    mae = (predictions.predicted_spd - predictions.actual_spd).abs().mean()
    assert predictions.predicted_spd.between(0, 100).all()
    assert mae < 0.8 * (baseline - predictions.actual_spd).abs().mean()


def test_speed_forecast_does_not_leak_data_from_target_slot(small):
    predictions_df = segment_speed_forecast(small).drop("actual_spd")
    slot_s = predictions_df.agg(percentile_approx("from_s", 0.5)).first()[0]
    perturbed_df = perturb_future_reports(small, slot_s, "spd", 7)
    is_at_or_before_slot = col("from_s") <= slot_s
    rescored_df = segment_speed_forecast(perturbed_df).drop("actual_spd")
    assert_same_rows(
        rescored_df.where(is_at_or_before_slot),
        predictions_df.where(is_at_or_before_slot),
    )


def test_stop_cause_classifier_meets_accuracy_threshold(spark, data_root, large):
    logs_df = read_table(spark, data_root / "sf0.1", "patrol_logs")
    predictions = stop_cause_classifier(large, logs_df).toPandas()
    labelled = predictions.dropna(subset="logged_cause")
    assert predictions.predicted_cause.isin(CAUSES).all()
    assert len(labelled) > 100
    assert (labelled.logged_cause == labelled.predicted_cause).mean() > 0.85


def test_stop_cause_uses_latest_log_entry_and_does_not_train_past_cutoff(spark):
    rows = (
        make_stop_reports(0, 1)
        + make_stop_reports(CUTOFF_S, 2)
        + make_stop_reports(CUTOFF_S, 3)
    )
    rows += make_stop_reports(CUTOFF_S - 30, 4)
    logs = [
        (1, 1, 90, "pause"),
        (2, 2, CUTOFF_S + 90, "collision"),
        (3, 2, CUTOFF_S, " BREAKDOWN "),
        (4, 2, CUTOFF_S, "unknown"),
        (5, 3, CUTOFF_S + 91, "collision"),
        (6, None, CUTOFF_S, "collision"),
        (7, 4, CUTOFF_S, "collision"),
    ]
    predictions_df = stop_cause_classifier(
        reports(spark, rows), make_df(spark, "patrol_logs", logs * 2)
    )
    assert_same_rows(
        predictions_df, [(5, 2, "breakdown", "pause"), (9, 3, None, "pause")]
    )


def test_vehicle_class_model_meets_accuracy_threshold(spark, data_root, small):
    registrations_df = read_table(spark, data_root / "sf0.01", "vehicle_registrations")
    predictions = vehicle_class_model(small, registrations_df).toPandas()
    registered = predictions.dropna(subset="registered_class")
    assert_same_rows(zip(predictions.vid), small.select("vid").distinct())
    assert predictions.predicted_class.isin(CLASSES).all()
    assert (registered.registered_class == registered.predicted_class).mean() > 0.75


def test_vehicle_class_model_does_not_leak_own_registration_label(spark):
    registrations = [
        (1, 1, 50, True, None, " BUS"),
        (2, 1, 10, False, 7, "van"),
        (3, 1, 90, False, 7, ""),
    ]
    reports_df = reports(spark, [make_report(0, vid) for vid in range(1, 20)])
    predictions_df = vehicle_class_model(
        reports_df, make_df(spark, "vehicle_registrations", registrations)
    )
    assert_same_rows(predictions_df.where("vid = 1"), [(1, "bus", "car")])
    assert predictions_df.where("predicted_class = 'bus'").count() > 0


def test_driving_style_clusters_are_compact_and_ordered_by_speed(small):
    styles = driving_style_clusters(small).toPandas().set_index("vid").sort_index()
    speeds = small.toPandas().query("1 <= spd <= 100").groupby("vid").spd
    features = np.c_[
        speeds.mean(), speeds.std(ddof=0), speeds.agg(lambda spd: (spd > 90).mean())
    ]
    np.testing.assert_allclose(
        styles[["avg_spd", "sd_spd", "fine_share"]], features, atol=1e-9
    )

    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([scaled[styles.style_no == n].mean(axis=0) for n in range(4)])
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(axis=1) == styles.style_no).mean() > 0.98
    assert ((scaled - centroids[styles.style_no]) ** 2).sum() < 0.45 * (scaled**2).sum()


@pytest.mark.parametrize("speeds", [[50], [50, 60], [20, 50, 51, 95]])
@pytest.mark.parametrize("copies", [0, 500])
def test_few_distinct_feature_vectors_get_one_cluster_each(spark, speeds, copies):
    rows = [
        make_report(0, vid, spd=spd)
        for vid, spd in enumerate(speeds + speeds[:1] * copies)
    ]
    styles_df = (
        driving_style_clusters(reports(spark, rows))
        .select("style_no", "avg_spd")
        .distinct()
    )
    assert_same_rows(styles_df, enumerate(map(float, speeds)))


@pytest.mark.parametrize("n_rows", [2, 10])
def test_ridge_regression_fits_small_training_set(spark, n_rows):
    training_df = spark.range(n_rows).selectExpr(
        "id a", "id * id b", "id % 3 c", "1 d", "-id e"
    )
    target = 3.0 * col("a") + 5
    abs_error = F.abs(
        fit_ridge_regression(training_df, training_df.columns, target) - target
    )
    assert training_df.agg(F.max(abs_error)).first()[0] < 0.1
