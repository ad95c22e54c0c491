"""Detect convoys: vehicles that enter many segments within seconds of each other on one day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from milepost.functions.clock import day_no
from milepost.functions.numbers import abs_diff, floor_div, as_bigint
from milepost.functions.road import SEGMENT_KEYS
from milepost.operators import measures as M
from milepost.operators.graph import with_connected_component
from milepost.operators.groups import with_group_totals
from milepost.sources.scratch import materialize

_VEHICLE_DAY_KEYS = ["day_no", "vid"]


def convoy_groups(
    reports: DataFrame, within_s: int = 5, min_segments: int = 10
) -> DataFrame:
    """Return each convoy member with its convoy id (lowest vid), size and direct partner count.

    Two optimizations reduce the cost in dense traffic without changing the result. Vehicles with
    identical segment entries are collapsed to one representative, and a pair is compared only if
    it co-occurs in two segments miles apart.
    """
    if min_segments < 2:
        raise ValueError("a convoy must meet in at least two places")
    entries = materialize(
        reports.groupBy(day_no().alias("day_no"), "vid", *SEGMENT_KEYS).agg(
            F.min("time_s").alias("time_s")
        )
    )
    vehicle_groups = materialize(_group_identical_vehicles(entries, min_segments))
    leaders = vehicle_groups.filter(col("vid") == col("leader")).drop("leader")
    co_occurrences = materialize(
        _filter_co_occurring_entries(
            entries.join(leaders, _VEHICLE_DAY_KEYS, "semi"), within_s
        )
    )
    candidates = find_convoy_candidates(co_occurrences, within_s, min_segments)
    verified_pairs = materialize(
        _verified(candidates, co_occurrences, within_s, min_segments)
    )

    size_measures = {"convoy_size": M.total("n_twins")}
    convoys = with_group_totals(
        _assign_convoy_ids(leaders, verified_pairs),
        ["day_no", "convoy_id"],
        size_measures,
        "vid",
    )
    return vehicle_groups.join(
        convoys.withColumnRenamed("vid", "leader"), ["day_no", "leader"]
    ).select(*_VEHICLE_DAY_KEYS, "convoy_id", "convoy_size", "n_partners")


def _assign_convoy_ids(leaders: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `n_partners` and `convoy_id` to leaders that have an identical or paired vehicle."""

    def node_id(vid_col: str) -> Column:
        return struct("day_no", col(vid_col).alias("vid"))

    symmetric_pairs = pairs.toDF("day_no", "own", "vid").union(
        pairs.select("day_no", "b", "a")
    )
    neighbor_counts = (
        symmetric_pairs.join(leaders, _VEHICLE_DAY_KEYS)
        .groupBy("day_no", col("own").alias("vid"))
        .agg(F.sum("n_twins").alias("n_linked"))
    )
    members = (
        leaders.join(neighbor_counts, _VEHICLE_DAY_KEYS, "left")
        .withColumn("n_partners", col("n_twins") - 1 + zeroifnull("n_linked"))
        .filter(col("n_partners") > 0)
        .withColumn("node", node_id("vid"))
    )
    edges = pairs.select(node_id("a").alias("a"), node_id("b").alias("b"))
    return materialize(
        with_connected_component(members, "node", edges, "convoy").select(
            *_VEHICLE_DAY_KEYS,
            "n_twins",
            "n_partners",
            col("convoy.vid").alias("convoy_id"),
        )
    )


def _group_identical_vehicles(entries: DataFrame, min_segments: int) -> DataFrame:
    """Map each vehicle to its `leader`, the lowest vid with an identical set of entries.

    Vehicles with fewer than `min_segments` entries are dropped. Sets of entries are compared by
    a 128-bit fingerprint.
    """
    fingerprint = array(
        *[bit_xor(xxhash64(lit(seed), *SEGMENT_KEYS, "time_s")) for seed in range(2)]
    )
    trajectories = (
        entries.groupBy(*_VEHICLE_DAY_KEYS)
        .agg(count("*").alias("n_places"), fingerprint.alias("fingerprint"))
        .filter(col("n_places") >= min_segments)
    )
    measures = {"leader": M.min_of("vid"), "n_twins": M.count()}
    trajectory_keys = ["day_no", "n_places", "fingerprint"]
    return with_group_totals(trajectories, trajectory_keys, measures, "vid").select(
        *_VEHICLE_DAY_KEYS, *measures
    )


def _filter_co_occurring_entries(entries: DataFrame, within_s: int) -> DataFrame:
    """Keep entries that have another entry in the same segment within `within_s` seconds.

    Entries are pre-aggregated, so each window partition has at most one row per second.
    """
    segment_time_keys = ["day_no", *SEGMENT_KEYS, "time_s"]
    segment_window = Window.partitionBy("day_no", *SEGMENT_KEYS).orderBy(
        as_bigint("time_s")
    )
    co_occurring_times = (
        entries.groupBy(*segment_time_keys)
        .count()
        .withColumn(
            "count",
            F.sum("count").over(segment_window.rangeBetween(-within_s, within_s)),
        )
        .filter(col("count") > 1)
    )
    return entries.join(co_occurring_times, segment_time_keys, "semi")


def find_convoy_candidates(
    entries: DataFrame, within_s: int, min_segments: int
) -> DataFrame:
    """Return a superset of the pairs (day_no, a, b), a < b, that co-occur in enough segments.

    Segments are assigned round-robin to `min_segments - 1` buckets, so by the pigeonhole principle
    a qualifying pair co-occurs twice in some bucket. Each pair of a vehicle's entries in one bucket
    forms a signature, and vehicles are joined on whole signatures. A single co-occurrence produces
    no candidates, however many vehicles are involved.
    """
    cell_s = 4 * within_s + 1
    bucketed = entries.select(
        *_VEHICLE_DAY_KEYS,
        pmod("seg", lit(min_segments - 1)).alias("class"),
        struct(
            xxhash64(*SEGMENT_KEYS).alias("place"), as_bigint("time_s").alias("time_s")
        ).alias("one"),
    )
    entry1, entry2 = col("one"), col("two")
    signatures = (
        bucketed.join(
            bucketed.withColumnRenamed("one", "two"), [*_VEHICLE_DAY_KEYS, "class"]
        )
        .filter(entry1 < entry2)
        .select(
            "day_no",
            xxhash64(entry1.place, entry2.place).alias("places"),
            struct(
                "vid", entry1.time_s.alias("time1"), entry2.time_s.alias("time2")
            ).alias("own"),
        )
    )
    left_df = signatures
    right_df = signatures.withColumnRenamed("own", "other")
    left_sig = col("own")
    right_sig = col("other")
    is_close = lit(True)
    for time_field in ("time1", "time2"):
        cell_bounds = (
            floor_div(left_sig[time_field] + offset_s, cell_s)
            for offset_s in (-within_s, within_s)
        )
        left_df = left_df.withColumn(
            f"cell_{time_field}", explode(sequence(*cell_bounds))
        )
        right_df = right_df.withColumn(
            f"cell_{time_field}", floor_div(right_sig[time_field], cell_s)
        )
        is_close &= abs_diff(left_sig[time_field], right_sig[time_field]) <= within_s
    return (
        left_df.join(
            right_df.hint("merge"), ["day_no", "places", "cell_time1", "cell_time2"]
        )
        .filter(is_close & (left_sig.vid < right_sig.vid))
        .select("day_no", left_sig.vid.alias("a"), right_sig.vid.alias("b"))
        .distinct()
    )


def _verified(
    pairs: DataFrame, entries: DataFrame, within_s: int, min_segments: int
) -> DataFrame:
    """Keep the candidate pairs (day_no, a, b) that co-occur in at least `min_segments` segments."""

    def alias_entries(side: str) -> DataFrame:
        return entries.withColumnsRenamed({"vid": side, "time_s": f"time_{side}"})

    return (
        pairs.join(alias_entries("a"), ["day_no", "a"])
        .join(alias_entries("b"), ["day_no", "b", *SEGMENT_KEYS])
        .filter(abs_diff("time_a", "time_b") <= within_s)
        .groupBy("day_no", "a", "b")
        .count()
        .filter(col("count") >= min_segments)
        .drop("count")
    )
