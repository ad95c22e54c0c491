"""Range joins and aggregations of points and 32-bit ranges, keyed on segment tree nodes (tiles).

A tile is an aligned interval whose size is a power of four. A point lies in one tile of each size,
and an inclusive range is covered exactly by at most six tiles of each size. A point lies in a
range if and only if they share a tile, and they never share more than one. Either side can
therefore be pre-aggregated per tile before the join, however many ranges overlap a point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    zeroifnull,
)

from milepost.functions.numbers import ColumnOrName, ceil_div, floor_div, as_bigint
from milepost.operators.combine import union_by_name

# Key columns of a tile, which covers `_tile_size` integers starting at `_tile_size * _tile_no`.
TILE_KEYS = ["_tile_size", "_tile_no"]

_FANOUT = 4
_SENTINEL_TILE = -(2**32)


def explode_to_tiles(
    points: DataFrame,
    ranges: DataFrame,
    at: ColumnOrName,
    first: ColumnOrName,
    last: ColumnOrName,
) -> tuple[DataFrame, DataFrame]:
    """Explode points and ranges to one row per tile. Runs a Spark job to find the longest range.

    Join the results with a "merge" hint, as Spark underestimates the size of exploded rows.
    """
    start = as_bigint(first)
    stop = as_bigint(last) + 1
    (max_length,) = ranges.agg(greatest(F.max(stop - start), lit(1))).first()
    tile_sizes = explode(
        lit([_FANOUT**n for n in range(17) if _FANOUT**n <= max_length])
    )

    tile_size, tile_no = (col(name) for name in TILE_KEYS)
    first_tile = ceil_div(start, tile_size)
    last_tile = floor_div(stop, tile_size) - 1
    edge_tiles = array_union(
        sequence(first_tile, least(first_tile + _FANOUT - 2, last_tile)),
        sequence(greatest(last_tile - _FANOUT + 2, first_tile), last_tile),
    )
    parent_start = floor_div(tile_no, _FANOUT) * _FANOUT * tile_size
    is_parent_in_range = (parent_start >= start) & (
        parent_start + _FANOUT * as_bigint(tile_size) <= stop
    )
    return (
        points.withColumn(TILE_KEYS[0], tile_sizes).withColumn(
            TILE_KEYS[1], floor_div(at, tile_size)
        ),
        ranges.withColumn(TILE_KEYS[0], tile_sizes)
        .filter(first_tile <= last_tile)
        .withColumn(TILE_KEYS[1], explode(edge_tiles))
        .filter(~is_parent_in_range),
    )


def join_on_tiles(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    at: str,
    first: str,
    last: str,
) -> DataFrame:
    """Join each point to the ranges of its key that contain it, generating only matching pairs."""
    point_tiles_df, range_tiles_df = explode_to_tiles(points, ranges, at, first, last)
    return point_tiles_df.join(range_tiles_df.hint("merge"), [*keys, *TILE_KEYS]).drop(
        *TILE_KEYS
    )


def totals_in_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    at: str,
    first: str,
    last: str,
    totals: Sequence[str],
    member: str,
) -> DataFrame:
    """Sum `totals` and count distinct members (`n_members`) over the points in each distinct range.

    Points must be unique per key, `member` and `at`. Individual points are never joined to ranges.
    A member is counted at its first point in a range, which is the one whose previous position lies
    before the range. Points are therefore sorted by previous position within each tile, and each
    range looks up the running count just before its start.
    """
    prev_position = lag(as_bigint(at), default=_SENTINEL_TILE).over(
        Window.partitionBy(*keys, member).orderBy(at)
    )
    point_tiles_df, range_tiles_df = explode_to_tiles(
        points.withColumn("_seen", prev_position),
        ranges.select(*keys, first, last).distinct(),
        at,
        first,
        last,
    )
    partition_cols = [*keys, *TILE_KEYS]
    tile_start = col(TILE_KEYS[0]) * col(TILE_KEYS[1])
    range_queries_df = range_tiles_df.withColumn("_seen", as_bigint(first) - 1)
    tile_window = Window.partitionBy(*partition_cols)
    tile_totals_df = (
        union_by_name(
            point_tiles_df.withColumn("_seen", least("_seen", tile_start)),
            range_queries_df,
        )
        .groupBy(*partition_cols, "_seen")
        .agg(
            count(first).alias("n_questions"),
            count(member).alias("n_members"),
            *[F.sum(name).alias(name) for name in totals],
        )
        .withColumn("n_members", F.sum("n_members").over(tile_window.orderBy("_seen")))
        .withColumns({name: F.sum(name).over(tile_window) for name in totals})
        .filter(col("n_questions") > 0)
    )
    return (
        range_queries_df.join(tile_totals_df.hint("merge"), [*partition_cols, "_seen"])
        .groupBy(*keys, first, last)
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in (*totals, "n_members")])
    )
