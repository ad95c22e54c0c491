"""Test the generic operators against plain Python reference results on skewed data."""

import itertools
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, when

from milepost.operators import measures as M
from milepost.operators import ranges
from milepost.operators.blocks import BLOCK_COL, IS_SPLIT_COL, split_hot_keys
from milepost.operators.graph import find_forest_roots, with_connected_component
from milepost.operators.groups import with_group_totals
from milepost.operators.ranges import explode_range, join_on_grid
from milepost.operators.runs import first, last, aggregate_runs
from milepost.operators.sessions import sessionize
from milepost.operators.tiles import join_on_tiles, totals_in_ranges
from milepost.operators.windows import (
    sliding_count_windows,
    join_as_of,
    with_lag,
    with_lag_within,
    with_running_aggregate,
)
from tests.support import INT_MAX, INT_MIN, assert_same_rows, make_df, collect_sorted

SERIES_SCHEMA = "key BIGINT, n BIGINT, value INT"

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Return shuffled rows with runs of equal values, from one row to several blocks long."""
    rng = random.Random(1)
    values = [rng.randrange(3) for _ in range(90)]
    values = [value for value in values for _ in range(rng.choice([1, 1, 2, 5, 25]))]
    rows = [
        (rng.choice([0] * 30 + [1] * 8 + [n]), 3 * n - 99, v)
        for n, v in enumerate(values)
    ]
    return rng.sample(rows, len(rows))


def group_by_key(rows):
    return [
        list(group) for _, group in itertools.groupby(sorted(rows), lambda row: row[0])
    ]


def test_hot_key_is_split_evenly_when_all_rows_share_a_timestamp(spark):
    n = col("id")
    df = spark.range(600_000).select(
        when(n % 3 == 0, 0).otherwise(n % 5000 + 1).alias("key"),
        lit(7).alias("time_s"),
        (n * n).alias("seq"),
    )
    blocked_df, has_split_keys = split_hot_keys(df, ["key"], ["time_s", "seq"])
    blocks = blocked_df.filter(IS_SPLIT_COL).groupBy("key", BLOCK_COL)
    block_stats = collect_sorted(blocks.agg(F.min("seq"), F.max("seq"), count("*")))

    assert has_split_keys
    assert {key for key, *_ in block_stats} == {0}
    assert sum(size for *_, size in block_stats) == 200_000
    assert max(size for *_, size in block_stats) < 20_000
    assert all(
        a[1] + 1 == b[1] and a[3] < b[2] for a, b in itertools.pairwise(block_stats)
    )


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(600_000).withColumn("key", col("id") % 5000)
    assert not split_hot_keys(df, ["key"], ["id"]).has_seams


@pytest.mark.parametrize("size", [1, 4, 40])
def test_sliding_count_windows(spark, small_blocks, series, size):
    windows_df = sliding_count_windows(
        make_df(spark, SERIES_SCHEMA, series),
        ["key"],
        ["n"],
        size,
        lambda values: ["n", array(*values("value")).alias("values")],
    )
    expected = [
        (rows[end - 1][1], [row[2] for row in rows[end - size : end]])
        for rows in group_by_key(series)
        for end in range(size, len(rows) + 1)
    ]
    assert_same_rows(windows_df, expected)


def test_with_lag(spark, small_blocks, series):
    expected = [
        (*row, rows[i - 1][1] if i else None)
        for rows in group_by_key(series)
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        with_lag(make_df(spark, SERIES_SCHEMA, series), ["key"], ["n"], ["n"]), expected
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_total(spark, small_blocks, series, keys):
    groups = group_by_key(series) if keys else [sorted(series, key=lambda row: row[1])]
    expected = [
        (*row, total)
        for rows in groups
        for row, total in zip(rows, itertools.accumulate(row[2] for row in rows))
    ]
    totals_df = with_running_aggregate(
        make_df(spark, SERIES_SCHEMA, series), keys, ["n"], "total", F.sum, col("value")
    )
    assert_same_rows(totals_df, expected)


def test_group_totals(spark, series):
    measures = {"size": M.count(), "last_n": M.max_of("n")}
    expected = [
        (*row, len(rows), rows[-1][1]) for rows in group_by_key(series) for row in rows
    ]
    totals_df = with_group_totals(
        make_df(spark, SERIES_SCHEMA, series), ["key"], measures, "n"
    )
    assert_same_rows(totals_df, expected)


@pytest.mark.parametrize("min_rows", [1, 2, 12])
def test_aggregates_runs_of_equal_values(spark, small_blocks, series, min_rows):
    runs_df = aggregate_runs(
        make_df(spark, SERIES_SCHEMA, series),
        ["key"],
        ["n"],
        {"from_n": first("n"), "to_n": last("n"), "value": first("value")},
        lambda prev, curr: prev("value") == curr("value"),
        min_rows=min_rows,
        step_totals={"length": lambda prev, curr: curr("from_n") - prev("to_n")},
    )
    groups = [
        list(run)
        for _, run in itertools.groupby(sorted(series), lambda r: (r[0], r[2]))
    ]
    expected = [
        (run[0][0], run[0][1], run[-1][1], run[0][2], run[-1][1] - run[0][1], len(run))
        for run in groups
        if len(run) >= min_rows
    ]
    assert_same_rows(runs_df, expected)


def test_non_member_rows_break_runs_even_when_they_fill_whole_blocks(
    spark, small_blocks, series
):
    runs_df = aggregate_runs(
        make_df(spark, SERIES_SCHEMA, series),
        ["key"],
        ["n"],
        {"from_n": first("n")},
        lambda prev, curr: lit(True),
        member=col("value") > 0,
    )
    groups = [
        list(run)
        for _, run in itertools.groupby(sorted(series), lambda r: (r[0], r[2] > 0))
    ]
    assert_same_rows(
        runs_df, [(*run[0][:2], len(run)) for run in groups if run[0][2] > 0]
    )


@few_examples
@given(
    st.lists(
        st.sampled_from([0, 1, 30, 31, 31, 31, 32, 900]), min_size=60, max_size=200
    )
)
def test_sessions_split_only_when_gap_exceeds_threshold(spark, gaps):
    times = list(itertools.accumulate(gaps, initial=-1000))
    starts = [0] + [i + 1 for i, gap in enumerate(gaps) if gap > 31] + [len(times)]
    expected = [
        (0, times[a], times[b - 1], b - a) for a, b in itertools.pairwise(starts)
    ]
    df = make_df(spark, "key INT, time_s INT", [(0, time) for time in reversed(times)])
    assert_same_rows(sessionize(df, ["key"], 31, {"n": M.count()}), expected)


def test_with_lag_within_crosses_time_block_boundaries(spark):
    times = [INT_MIN, -300, 0, 301, 86_399, 86_699, 86_700, INT_MAX - 1, INT_MAX]
    df = make_df(spark, "key INT, time_s INT", [(0, time) for time in times])
    lagged_df = with_lag_within(df, ["key"], ["time_s"], 300).select(
        "time_s", "prev_time_s"
    )
    prev_times = [None, None, -300, None, None, 86_399, 86_699, None, INT_MAX - 1]
    assert_same_rows(lagged_df, zip(times, prev_times))


def test_join_as_of(spark, small_blocks):
    rng = random.Random(2)
    rows = [(rng.choice([0, 0, 0, 1, 2]), rng.randrange(40), n) for n in range(150)]
    changes = [
        (rng.choice([0, 0, 1]), rng.randrange(5, 40), n, rng.choice([None, n]))
        for n in range(60)
    ]
    joined_df = join_as_of(
        make_df(spark, "key INT, at INT, id INT", rows),
        make_df(spark, "key INT, since INT, change INT, value INT", changes),
        ["key"],
        ("at", "id"),
        ("since", "change"),
    )

    def get_latest_change(key, as_of):
        return max(
            (c[1:] for c in changes if c[0] == key and c[1] <= as_of),
            default=(None,) * 3,
        )

    assert_same_rows(joined_df, [(*row, *get_latest_change(*row[:2])) for row in rows])


@pytest.mark.parametrize("join", [join_on_grid, join_on_tiles])
@pytest.mark.parametrize("extremes", [[], [INT_MIN, INT_MIN + 1, INT_MAX - 1, INT_MAX]])
def test_range_joins(spark, join, extremes):
    rng = random.Random(3)
    numbers = [*range(-70, 70), *extremes * 5]
    points = [(key, position) for key in (0, 1) for position in set(numbers)]
    intervals = [
        (rng.randrange(2), rng.choice(numbers), rng.choice(numbers)) for _ in range(200)
    ]
    joined_df = join(
        make_df(spark, "key INT, at INT", points),
        make_df(spark, "key INT, low INT, high INT", intervals),
        ["key"],
        "at",
        "low",
        "high",
    )
    expected = [
        (key, position, low, high)
        for key, position in points
        for interval_key, low, high in intervals
        if interval_key == key and low <= position <= high
    ]
    assert_same_rows(joined_df, expected)


def test_sums_and_distinct_counts_in_overlapping_ranges(spark):
    rng = random.Random(8)
    numbers = [*range(-150, 150), INT_MIN, INT_MAX]
    visits = {
        (rng.randrange(2), rng.randrange(25), rng.choice(numbers)) for _ in range(600)
    }
    points = [(*visit, rng.randrange(100)) for visit in visits]
    intervals = [
        (rng.randrange(3), *sorted(rng.choices(numbers, k=2))) for _ in range(300)
    ]
    intervals += [(0, INT_MIN, INT_MAX), (0, 5, 5)] * 2
    totals_df = totals_in_ranges(
        make_df(spark, "key INT, who INT, at INT, value INT", points),
        make_df(spark, "key INT, low INT, high INT", intervals),
        ["key"],
        "at",
        "low",
        "high",
        ["value"],
        "who",
    )

    def compute_expected_row(key, low, high):
        in_range = [
            point for point in points if point[0] == key and low <= point[2] <= high
        ]
        return (
            key,
            low,
            high,
            sum(p[3] for p in in_range),
            len({p[1] for p in in_range}),
        )

    assert_same_rows(
        totals_df, {compute_expected_row(*interval) for interval in intervals}
    )


def test_left_grid_join_keeps_unmatched_points_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(ranges, "BROADCAST_ROWS", 0)
    points_df = make_df(spark, "at INT", [(1,), (9,)])
    intervals_df = make_df(spark, "a INT, b INT", [(0, 4)])
    joined_df = join_on_grid(points_df, intervals_df, [], "at", "a", "b", how="left")
    assert_same_rows(joined_df, [(1, 0, 4), (9, None, None)])


def test_explode_range_crosses_chunks_and_skips_empty_ranges(spark):
    intervals_df = make_df(spark, "a INT, b INT", [(-5, 25_000), (3, 2)])
    exploded_df = explode_range(
        intervals_df, "n", col("a"), col("b"), spread=True
    ).select("n")
    assert collect_sorted(exploded_df) == [(n,) for n in range(-5, 25_001)]


def test_find_forest_roots_resolves_long_chains(spark):
    edges = [(n + 1, n) for n in range(300)] + [(-n, -1) for n in range(2, 50)]
    expected = [(n, 0, n) for n in range(1, 301)] + [(-n, -1, 1) for n in range(2, 50)]
    assert_same_rows(
        find_forest_roots(make_df(spark, "node INT, parent INT", edges)), expected
    )


def test_connected_components_of_path_cycle_star_and_isolated_node(spark):
    nodes = random.Random(4).sample(range(1000), 200)
    components = [nodes[:120], nodes[120:150], nodes[150:199], nodes[199:]]
    edges = [
        *itertools.pairwise(components[0]),
        *itertools.pairwise(components[1] + components[1][:1]),
    ]
    edges += [(max(components[2]), node) for node in components[2]]
    labelled_df = with_connected_component(
        make_df(spark, "node INT", zip(nodes)),
        "node",
        make_df(spark, "a INT, b INT", edges),
        "label",
    )
    assert_same_rows(
        labelled_df,
        [(node, min(component)) for component in components for node in component],
    )
