"""Sessionization: split each key's rows wherever the gap in `time_s` exceeds a threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, session_window, when

from milepost.functions.clock import event_time
from milepost.functions.numbers import floor_div, as_bigint
from milepost.operators import measures as M
from milepost.operators.measures import Measures

_TIME_BUCKET_S = 900


def sessionize(
    df: DataFrame, keys: Sequence[str], gap_s: int, measures: Measures
) -> DataFrame:
    """Return one row per session with the keys, start and end times (time1, time2) and measures.

    A gap of exactly `gap_s` does not split a session. On a stream, rows must arrive in event-time
    order, and a session is emitted once any row is more than `gap_s` newer than the session's end.
    """
    if df.isStreaming:
        # Without the one-second watermark delay, a session could close just before a row that is
        # exactly `gap_s` later, and the result would depend on micro-batch boundaries.
        events_df = df.withColumn("_at", event_time()).withWatermark("_at", "1 second")
        return _aggregate_session_windows(events_df, keys, gap_s, measures)
    return merge_spans(
        build_partial_sessions(df, keys, gap_s, measures), keys, gap_s, measures
    )


def repartition_for_sessions(
    df: DataFrame, keys: Sequence[str], n_tasks: int
) -> DataFrame:
    """Repartition so that `build_partial_sessions` on these keys or a superset needs no shuffle."""
    return df.repartition(n_tasks, *keys, floor_div("time_s", _TIME_BUCKET_S))


def build_partial_sessions(
    df: DataFrame, keys: Sequence[str], gap_s: int, measures: Measures
) -> DataFrame:
    """Sessionize within 15-minute buckets, producing partial sessions for `merge_spans`.

    Bucketing spreads a hot key over many tasks. The key's output size is bounded by its time range,
    at one partial session per `gap_s` seconds, regardless of its input row count.
    """
    events_df = df.withColumns(
        {"_at": event_time(), "_piece": floor_div("time_s", _TIME_BUCKET_S)}
    )
    return _aggregate_session_windows(
        events_df, [*keys, "_piece"], gap_s, measures
    ).drop("_piece")


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    measures: Measures,
    bound_cols: tuple[str, str] = ("time1", "time2"),
) -> DataFrame:
    """Merge a key's spans that overlap or are at most `max_gap` apart.

    The spans hold partial aggregates of `measures`. All spans of a key are processed in one task,
    so they must be pre-aggregated to a count bounded by the time range or the road length.
    """
    start_col, end_col = bound_cols
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(as_bigint(start_col) - prev_max_end > max_gap, lit(True))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans_df.withColumn("_start", when(is_new_span, col(start_col)))
        .withColumn("_start", F.max("_start").over(running_window))
        .groupBy(*keys, col("_start").alias(start_col))
        .agg(
            F.max(end_col).alias(end_col),
            *M.build_agg_columns(M.to_merge_measures(measures)),
        )
    )


def _aggregate_session_windows(
    events_df: DataFrame, keys: Sequence[str], gap_s: int, measures: Measures
) -> DataFrame:
    time_bounds = {"time1": M.min_of("time_s"), "time2": M.max_of("time_s")}
    return (
        events_df.groupBy(*keys, session_window("_at", f"{gap_s} seconds"))
        .agg(*M.build_agg_columns({**time_bounds, **measures}))
        .drop("session_window")
    )
