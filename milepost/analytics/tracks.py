"""Resample vehicle tracks to a fixed interval and simplify them for archiving."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, when

from milepost.analytics.steps import is_same_carriageway_step, with_steps
from milepost.functions.clock import MINUTE_S
from milepost.functions.numbers import ceil_div, floor_div, as_bigint
from milepost.functions.polyline import simplify_tracks
from milepost.operators.windows import TIME_BLOCK_COL
from milepost.rules import TRIP_GAP_S
from milepost.sources.scratch import materialize


def track_resampling(reports: DataFrame, tick_s: int = MINUTE_S) -> DataFrame:
    """Resample each vehicle's position and speed at fixed ticks, interpolating short gaps."""
    start_s = when(is_same_carriageway_step(), as_bigint("prev_time_s") + 1).otherwise(
        col("time_s")
    )
    first_tick = ceil_div(start_s, tick_s)
    last_tick = floor_div("time_s", tick_s)

    def interpolate(name: str) -> Column:
        prev = as_bigint(f"prev_{name}")
        curr = as_bigint(name)
        elapsed = col("tick_s") - as_bigint("prev_time_s")
        interpolated = prev + (curr - prev) * elapsed / col("step_s")
        return (
            when(col("tick_s") == col("time_s"), curr)
            .otherwise(interpolated)
            .alias(name)
        )

    return (
        with_steps(reports, TRIP_GAP_S)
        .where(first_tick <= last_tick)
        .withColumn("tick", explode(sequence(first_tick, last_tick)))
        .withColumn("tick_s", (col("tick") * tick_s).cast("int"))
        .select("vid", "tick_s", "xway", "dir", interpolate("pos"), interpolate("spd"))
    )


def track_simplification(reports: DataFrame, tolerance_ft: int = 264) -> DataFrame:
    """Simplify each track with Douglas-Peucker, keeping the position error within `tolerance_ft`.

    A track has at most one point per second, regardless of how many reports share its id. Each
    track is processed by a single task in worst-case O(n log n) time.
    """
    points = _track_points(reports)
    track_keys = ["vid", "track_start_s"]
    return (
        points.repartition(*track_keys)
        .sortWithinPartitions(*track_keys, "time_s")
        .mapInPandas(
            lambda batches: simplify_tracks(batches, tolerance_ft), points.schema
        )
    )


def _track_points(reports: DataFrame) -> DataFrame:
    """Add `track_start_s` to the corrected reports. A gap or carriageway change ends a track."""
    columns = ["vid", "time_s", "xway", "dir", "pos", "track_start_s"]
    block_window = Window.partitionBy("vid", TIME_BLOCK_COL).orderBy("time_s")
    track_start = F.max(when(~is_same_carriageway_step(), col("time_s"))).over(
        block_window
    )
    points = materialize(
        with_steps(reports, TRIP_GAP_S)
        .withColumn("track_start_s", track_start)
        .select(*columns, TIME_BLOCK_COL)
    )

    # Forward-fill from earlier blocks for points with no preceding track start in their own block.
    prev_blocks_window = Window.partitionBy("vid").orderBy(TIME_BLOCK_COL)
    prev_blocks_window = prev_blocks_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_starts = (
        points.groupBy("vid", TIME_BLOCK_COL)
        .agg(F.max("track_start_s").alias("track_start_s"))
        .withColumn("track_start_s", F.max("track_start_s").over(prev_blocks_window))
    )
    has_start = col("track_start_s").isNotNull()
    filled_points = (
        points.where(~has_start)
        .drop("track_start_s")
        .join(prev_starts, ["vid", TIME_BLOCK_COL])
    )
    return (
        points.where(has_start).select(*columns).union(filled_points.select(*columns))
    )
