"""Track traffic queues minute by minute, to warn drivers before they reach the tail."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    first,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    regr_slope,
    sequence,
    struct,
    when,
)

from milepost.analytics.corridor import mean_speed
from milepost.functions.clock import MINUTE_S, slot_start
from milepost.functions.numbers import floor_div
from milepost.functions.road import (
    CARRIAGEWAY_KEYS,
    along,
    has_plausible_speed,
    is_on_road,
    mph,
)
from milepost.operators import measures as M
from milepost.operators.graph import find_forest_roots
from milepost.operators.ranking import top_n_per_key
from milepost.operators.sessions import merge_spans
from milepost.rules import EXIT_LANE, SEGMENT_FT
from milepost.sources.scratch import materialize

_CELL_FT = SEGMENT_FT // 4
# Not every vehicle reports, so tolerate gaps of up to this length and duration within a queue.
_MAX_GAP_FT = SEGMENT_FT // 2
_MAX_GAP_S = MINUTE_S
# Free-flowing traffic within this distance upstream of a jam confirms its tail position.
_MATCH_RANGE_FT = SEGMENT_FT
# Tail observations older than this are stale.
_LOOKBACK_S = 3 * MINUTE_S
# Half-width of the centered window used to fit the tail's speed.
_TREND_S = 4 * MINUTE_S
_TREND_OBSERVATIONS = 3


def queue_tail_tracking(reports: DataFrame, threshold_mph: int = 35) -> DataFrame:
    """Return each queue's head, tail and upstream tail speed, one row per queue and minute.

    A jam is a stretch of road where at least two vehicles average below `threshold_mph` in one
    minute. Each jam is linked to the most recent earlier jam it overlaps, preferring the largest
    overlap. Linked jams form a queue, whose ID is the minimum `seq` in its first jam.

    The rearmost slow report counts as a tail observation (`tail_seen`) only if there is faster
    traffic close behind it. Otherwise the vehicle may just be moving through the queue, so the tail
    is extended back to its last observed position for up to three minutes. After that, only slow
    reports determine the queue's extent. If a queue splits, the row describes its rearmost jam,
    which drivers reach first; free-flowing road between jams never counts as part of the queue.

    `tail_upstream_mph` is a linear fit of the tail observations only, and is negative while the
    queue shrinks. It is null with fewer than three observations, or if its magnitude reaches
    `threshold_mph`, which is implausible for a tail.
    """
    jams = materialize(_detect_jams(reports, threshold_mph))
    roots = find_forest_roots(_link_consecutive_jams(jams)).withColumnRenamed(
        "node", "jam_id"
    )
    queue_id = coalesce("root", "jam_id")
    labeled_jams = jams.join(roots, "jam_id", "left").withColumn("queue_id", queue_id)
    rearmost_jams = top_n_per_key(labeled_jams, ["queue_id", "from_s"], ["tail"], 1)
    queue_window = Window.partitionBy("queue_id").orderBy("from_s")
    trend_window = queue_window.rangeBetween(-_TREND_S, _TREND_S)
    observed_tail = when(F.col("tail_seen"), F.col("tail"))
    upstream_mph = mph(regr_slope(-observed_tail, "from_s").over(trend_window))
    has_enough_observations = (
        count(observed_tail).over(trend_window) >= _TREND_OBSERVATIONS
    )
    is_valid_trend = has_enough_observations & (F.abs(upstream_mph) < threshold_mph)
    last_tail = last(observed_tail, True).over(
        queue_window.rangeBetween(-_LOOKBACK_S, 0)
    )
    return rearmost_jams.withColumn("tail", least("tail", last_tail)).select(
        "queue_id",
        *CARRIAGEWAY_KEYS,
        "from_s",
        (F.col("from_s") - first("from_s").over(queue_window)).alias("age_s"),
        along("head").cast("int").alias("head_pos"),
        along("tail").cast("int").alias("tail_pos"),
        (F.col("head") - F.col("tail")).alias("length_ft"),
        "n_reports",
        mean_speed(),
        "tail_seen",
        when(is_valid_trend, upstream_mph).alias("tail_upstream_mph"),
    )


def _cell_measures() -> M.Measures:
    return {
        "jam_id": M.min_of("seq"),
        "tail": M.min_of(along("pos")),
        "head": M.max_of(along("pos")),
        "n_reports": M.count(),
        "spd_sum": M.total("spd"),
        "least_vid": M.min_of("vid"),
        "greatest_vid": M.max_of("vid"),
    }


def _jam_measures() -> M.Measures:
    tail_seen = M.Measure(F.col("tail_seen"), lambda col: min_by(col, "tail"))
    return {**_cell_measures(), "tail_seen": tail_seen}


def _detect_jams(reports: DataFrame, threshold_mph: int) -> DataFrame:
    """Merge nearby slow quarter-mile cells into jams for each minute. A road has 400 cells."""
    keys = [*CARRIAGEWAY_KEYS, "from_s"]
    is_mainline = F.col("dir").isin(0, 1) & (F.col("lane") != EXIT_LANE)
    is_slow = mean_speed() < threshold_mph
    free_flow_end = lag(when(~is_slow, F.col("head")))
    free_flow_gap_ft = F.col("tail") - free_flow_end.over(
        Window.partitionBy(*keys).orderBy("tail")
    )
    slow_cells = (
        reports.filter(is_mainline & is_on_road() & has_plausible_speed())
        .withColumn("from_s", slot_start(length_s=MINUTE_S))
        .groupBy(*keys, floor_div("pos", _CELL_FT))
        .agg(*M.build_agg_columns(_cell_measures()))
        .withColumn(
            "tail_seen", coalesce(free_flow_gap_ft <= _MATCH_RANGE_FT, lit(False))
        )
        .filter(is_slow)
    )
    span_cols = ("tail", "head")
    measures = {
        name: measure
        for name, measure in _jam_measures().items()
        if name not in span_cols
    }
    return merge_spans(slow_cells, keys, _MAX_GAP_FT, measures, span_cols).filter(
        F.col("least_vid") < F.col("greatest_vid")
    )


def _link_consecutive_jams(jams: DataFrame) -> DataFrame:
    """Return (node, parent) edges from jams to their predecessors, via a join binned by mile."""

    def explode_by_mile(margin_ft: int, alias: str) -> DataFrame:
        miles = sequence(
            floor_div(F.col("tail") - margin_ft, SEGMENT_FT),
            floor_div(F.col("head") + margin_ft, SEGMENT_FT),
        )
        jam = struct("jam_id", "from_s", "tail", "head").alias(alias)
        return jams.select(
            *CARRIAGEWAY_KEYS, "from_s", explode(miles).alias("mile"), jam
        )

    next_minute = F.col("from_s") + MINUTE_S
    earlier_jams = explode_by_mile(_MAX_GAP_FT, "old").withColumn(
        "from_s", explode(array(next_minute, next_minute + _MAX_GAP_S))
    )
    new, old = F.col("new"), F.col("old")
    overlap_ft = least(new["head"], old["head"]) - greatest(new["tail"], old["tail"])
    return (
        explode_by_mile(0, "new")
        .join(earlier_jams.hint("merge"), [*CARRIAGEWAY_KEYS, "from_s", "mile"])
        .filter(overlap_ft >= -_MAX_GAP_FT)
        .groupBy(new.jam_id.alias("node"))
        .agg(
            max_by(old.jam_id, struct(old.from_s, overlap_ft, old.jam_id)).alias(
                "parent"
            )
        )
    )
