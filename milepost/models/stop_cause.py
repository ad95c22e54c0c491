"""Classify the cause of detected stops, using patrol logs as labels."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by

from milepost.analytics.corridor import duration
from milepost.analytics.stops import speeding_before_accidents, stop_runs
from milepost.functions.text import normalize_label
from milepost.models.training import CUTOFF_S, fit_and_classify
from milepost.operators import measures as M
from milepost.operators.ranking import get_latest_rows
from milepost.operators.tiles import join_on_tiles
from milepost.rules import EXIT_LANE, STOP_REPORTS
from milepost.sources.scratch import materialize

CAUSES = ("collision", "breakdown", "pause", "device_fault")


def stop_cause_classifier(
    reports: DataFrame, patrol_logs: DataFrame, cutoff_s: int = CUTOFF_S
) -> DataFrame:
    """Train on logged stops that ended before `cutoff_s` and classify all stops starting from then on.

    The model is a shallow decision tree. Its features are the stop duration, the share of reports
    in the exit lane, the share still reporting a positive speed, and the speed before the stop.
    """
    count_measures = {
        "n_moving": M.total(col("spd") > 0),
        "n_pulled_over": M.total(col("lane") == EXIT_LANE),
    }
    episodes = materialize(stop_runs(reports, STOP_REPORTS, count_measures))
    pre_stop_speeds = speeding_before_accidents(reports, episodes).select(
        "episode_id", "last_spd"
    )
    features = {
        "duration_s": duration(),
        "moving_share": col("n_moving") / col("n_reports"),
        "pulled_over_share": col("n_pulled_over") / col("n_reports"),
        "spd_before": coalesce("last_spd", lit(-1)),
    }
    stops = materialize(
        episodes.join(pre_stop_speeds, "episode_id")
        .join(_get_logged_causes(episodes, patrol_logs), "episode_id", "left")
        .withColumns(features)
    )
    return fit_and_classify(
        DecisionTreeClassifier(maxDepth=4, minInstancesPerNode=3, seed=0),
        stops.filter(col("time2") < cutoff_s),
        stops.filter(col("time1") >= cutoff_s),
        list(features),
        "logged_cause",
        CAUSES,
        "predicted_cause",
    ).select("episode_id", "vid", "logged_cause", "predicted_cause")


def _get_logged_causes(episodes: DataFrame, patrol_logs: DataFrame) -> DataFrame:
    """Return the latest valid cause logged for the vehicle during each stop."""
    valid_logs = patrol_logs.withColumn("cause", normalize_label("cause")).filter(
        col("cause").isin(*CAUSES)
    )
    latest_logs = get_latest_rows(valid_logs, ["vid", "time_s"], "log_id")
    return (
        join_on_tiles(latest_logs, episodes, ["vid"], "time_s", "time1", "time2")
        .groupBy("episode_id")
        .agg(max_by("cause", "log_id").alias("logged_cause"))
    )
