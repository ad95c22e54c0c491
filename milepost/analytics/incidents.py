"""Link vehicle stops into collision pairs, incident clusters and secondary accident chains.

Every function takes the materialized output of `stops.accident_episodes`. Stops that overlap in
time are matched on the time tiles of `operators.tiles` and reduced before they are compared.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    explode,
    greatest,
    last,
    least,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from milepost.functions.numbers import abs_diff, floor_div, as_bigint
from milepost.functions.road import CARRIAGEWAY_KEYS, along
from milepost.operators import measures as M
from milepost.operators.combine import union_by_name
from milepost.operators.graph import find_forest_roots, with_connected_component
from milepost.operators.groups import with_group_totals
from milepost.operators.ranking import top_n_per_key
from milepost.operators.tiles import TILE_KEYS, join_on_tiles, explode_to_tiles
from milepost.rules import SEGMENT_FT
from milepost.sources.scratch import materialize


def collision_pairs(episodes: DataFrame) -> DataFrame:
    """Return pairs of vehicles that were stopped at the same position at the same time.

    Two intervals overlap if and only if one starts within the other. A vehicle's identical
    intervals are deduplicated before the range join, so the cost scales with the output size.
    """
    location_keys = [*CARRIAGEWAY_KEYS, "pos"]
    stops = episodes.select(
        *location_keys, struct("time1", "time2", "vid").alias("stay"), "episode_id"
    )
    intervals = stops.drop("episode_id").distinct()
    stop_starts = intervals.toDF(*location_keys, "later")
    active_stops = intervals.toDF(*location_keys, "earlier")

    later, earlier = col("later"), col("earlier")
    pair_members = [
        struct(col(f"{side}_id").alias("episode_id"), f"{side}.vid")
        for side in ("earlier", "later")
    ]
    a = least(*pair_members)
    b = greatest(*pair_members)
    return (
        join_on_tiles(
            stop_starts,
            active_stops,
            location_keys,
            "later.time1",
            "earlier.time1",
            "earlier.time2",
        )
        .filter((earlier < later) & (earlier.vid != later.vid))
        .join(
            stops.toDF(*location_keys, "earlier", "earlier_id"),
            [*location_keys, "earlier"],
        )
        .join(
            stops.toDF(*location_keys, "later", "later_id"), [*location_keys, "later"]
        )
        .select(
            a.episode_id.alias("episode_a"),
            b.episode_id.alias("episode_b"),
            a.vid.alias("vid_a"),
            b.vid.alias("vid_b"),
            *location_keys,
            later.time1.alias("from_s"),
            least(earlier.time2, later.time2).alias("to_s"),
        )
    )


def incident_clusters(
    episodes: DataFrame, max_distance_ft: int = SEGMENT_FT
) -> DataFrame:
    """Cluster stops into incidents using connected components.

    Two stops are connected if they overlap in time and are at most `max_distance_ft` apart.
    """
    members = materialize(
        with_connected_component(
            episodes,
            "episode_id",
            _build_incident_edges(episodes, max_distance_ft),
            "incident_id",
        )
    )
    measures = {
        "n_episodes": M.count(),
        "from_s": M.min_of("time1"),
        "to_s": M.max_of("time2"),
    }
    return with_group_totals(members, ["incident_id"], measures, "episode_id").select(
        "episode_id", "vid", "incident_id", *measures
    )


def secondary_accident_chains(
    episodes: DataFrame, max_distance_ft: int = 2 * SEGMENT_FT
) -> DataFrame:
    """Link each stop to an earlier, still active stop ahead of it and find the chain's root."""
    parents = materialize(_find_parent_stops(episodes, max_distance_ft))
    roots = find_forest_roots(parents.toDF("node", "parent")).toDF(
        "episode_id", "root_id", "depth"
    )
    return (
        episodes.join(parents, "episode_id", "left")
        .join(roots, "episode_id", "left")
        .select(
            "episode_id",
            "parent_id",
            coalesce("root_id", "episode_id").alias("root_id"),
            zeroifnull("depth").alias("depth"),
        )
    )


def _build_incident_edges(episodes: DataFrame, max_distance_ft: int) -> DataFrame:
    """Build at most three edges per stop, preserving the full graph's connected components.

    Positions are bucketed (`stretch`) so that all concurrent stops in a bucket are within range of
    each other. A new stop therefore only needs an edge to the oldest active stop in its own bucket
    and to the nearest one in each of the two adjacent buckets.
    """
    stops = episodes.withColumn("stretch", floor_div("pos", max_distance_ft + 1))
    cell_keys = [*CARRIAGEWAY_KEYS, "stretch", *TILE_KEYS]
    neighbor = struct("pos", "episode_id")
    # Each bucket's candidate neighbors for the previous bucket, itself and the next bucket.
    candidates = array(
        F.min(neighbor),
        min_by(neighbor, struct("time1", "episode_id")),
        F.max(neighbor),
    )
    stop_starts, active_stops = explode_to_tiles(
        stops, stops, "time1", "time1", "time2"
    )
    neighbors = (
        active_stops.groupBy(*cell_keys)
        .agg(candidates.alias("offers"))
        .select(*cell_keys, posexplode("offers").alias("index", "partner"))
        .withColumn("stretch", col("stretch") + col("index") - 1)
    )
    return (
        stop_starts.join(neighbors.hint("merge"), cell_keys)
        .filter(abs_diff("pos", "partner.pos") <= max_distance_ft)
        .select(col("episode_id").alias("a"), col("partner.episode_id").alias("b"))
    )


def _find_parent_stops(episodes: DataFrame, max_distance_ft: int) -> DataFrame:
    """Find each stop's parent, if any: the nearest already active stop of another vehicle ahead.

    Within each tile, a window scans positions against the direction of travel and tracks the last
    two stops seen. Two are enough because at most one can belong to the probing vehicle. Each
    window partition covers two adjacent position buckets with at most three rows per foot, however
    many vehicles are stopped there.
    """
    stops = episodes.withColumn("along", along("pos"))
    join_keys = [*CARRIAGEWAY_KEYS, *TILE_KEYS, "along"]
    bucket = floor_div("along", max_distance_ft)

    stop_starts, active_stops = explode_to_tiles(
        stops, stops, "time1", as_bigint("time1") + 1, "time2"
    )
    candidates = top_n_per_key(active_stops, join_keys, ["episode_id"], 2).select(
        *join_keys,
        explode(array(bucket, bucket - 1)).alias("stretch"),
        struct("along", "episode_id", "vid").alias("candidate"),
    )
    probes = stop_starts.select(*join_keys, bucket.alias("stretch")).distinct()

    ahead_window = (
        Window.partitionBy(*CARRIAGEWAY_KEYS, *TILE_KEYS, "stretch")
        .orderBy(desc("along"), desc_nulls_first("candidate"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_probe = col("candidate").isNull()
    nearest_stops = (
        union_by_name(candidates, probes)
        .withColumn("nearest", last("candidate", True).over(ahead_window))
        .withColumn(
            "second", last(when(~is_probe, col("nearest")), True).over(ahead_window)
        )
        .filter(is_probe & col("nearest").isNotNull())
    )
    parent = when(col("nearest.vid") != col("vid"), col("nearest"))
    return (
        stop_starts.join(nearest_stops.hint("merge"), join_keys)
        .withColumn("parent", coalesce(parent, "second"))
        .filter(col("parent.along") - col("along") <= max_distance_ft)
        .groupBy("episode_id")
        .agg(F.min("parent").episode_id.alias("parent_id"))
    )
