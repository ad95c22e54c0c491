"""Tests that compare sketch-based estimates and samples with exact results."""

import bisect
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from milepost.analytics import estimates
from milepost.plans import expected_sql
from milepost.plans.estimates import approx_distinct_vehicles
from milepost.plans.streams import stream_frequent_words
from milepost.sources.tables import read_reports
from tests.awkward_tables import generate_edge_case_tables
from tests.support import connect_duckdb, make_df


@pytest.fixture(scope="module")
def feed(spark, data_root):
    """Return the edge-case reports followed, in arrival order, by the sample reports.

    Far-future edge cases are excluded because they would pin the running max event time.
    """
    edge_cases_df = make_df(
        spark, "position_reports", generate_edge_case_tables()["position_reports"]
    )
    return read_reports(spark, data_root / "sf0.01").union(
        edge_cases_df.filter(col("time_s") < 10**6)
    )


@pytest.fixture(scope="module")
def rows(feed) -> list:
    return sorted(feed.collect())


def assert_percentiles(actual, values, quantiles, relative_error):
    values = sorted(values)
    for value, quantile in zip(actual, quantiles, strict=True):
        min_rank = bisect.bisect_left(values, value) + 1
        max_rank = bisect.bisect_right(values, value)
        tolerance = relative_error * len(values) + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_approx_distinct_vehicles_at_every_grain(spark, data_root):
    vids = defaultdict(list)
    for row in read_reports(spark, data_root / "sf0.01").collect():
        vids["road_day", row.xway, row.time_s // 86400].append(row.vid)
        vids["road", row.xway, None].append(row.vid)
        vids["all", None, None].append(row.vid)

    actual = approx_distinct_vehicles(spark, data_root / "sf0.01").collect()
    assert Counter(row[:3] for row in actual) == Counter(vids.keys())
    for row in actual:
        assert row.n_reports == len(vids[row[:3]])
        assert row.approx_vehicles == pytest.approx(len(set(vids[row[:3]])), rel=0.03)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark, tmp_path):
    reports_df = spark.range(900_000).selectExpr(
        "id % 2 AS xway", "id AS time_s", "id % 200001 AS vid"
    )
    sketches_df = estimates.store_vehicle_sketches(
        reports_df, str(tmp_path / "sketches")
    )
    assert sketches_df.agg(F.max(length("vehicles"))).first()[0] < 17_000
    overall = estimates.distinct_vehicles(sketches_df).filter("grain = 'all'").first()
    assert overall.approx_vehicles == pytest.approx(200_001, rel=0.03)


def test_speed_percentiles(feed, rows):
    speeds = defaultdict(list)
    for row in rows:
        if row.spd > 0:
            speeds[row.xway, row.dir, row.seg].append(row.spd)

    actual = estimates.speed_percentiles(feed).collect()
    assert {row[:3]: row.n_reports for row in actual} == {
        k: len(v) for k, v in speeds.items()
    }
    for row in actual:
        assert_percentiles(row[4:], speeds[row[:3]], (0.15, 0.5, 0.85), 0.002)


def test_feed_lag(feed, rows):
    lags = defaultdict(list)
    max_event_time = -math.inf
    for row in rows:
        max_event_time = max(max_event_time, row.time_s)
        lags[row.xway].append(max_event_time - row.time_s)

    actual = estimates.feed_lag(feed).collect()
    assert len(actual) == len(lags)
    for row in actual:
        positive_lags = [lag for lag in lags[row.xway] if lag > 0]
        assert row[1:4] == (
            len(lags[row.xway]),
            len(positive_lags),
            max(lags[row.xway]),
        )
        if positive_lags:
            assert_percentiles(row[4:], positive_lags, (0.5, 0.9, 0.99), 0.001)
        else:
            assert row[4:] == (None, None, None)


def test_frequent_words_are_within_error_bounds(spark, data_root):
    with connect_duckdb(data_root / "sf0.01") as connection:
        word_counts = Counter(
            word for *_, word in connection.sql(expected_sql("tokenize")).fetchall()
        )
    total = word_counts.total()

    actual = stream_frequent_words(spark, data_root / "sf0.01").collect()
    assert {row.word for row in actual} >= {
        word for word, n in word_counts.items() if n >= 0.002 * total
    }
    for row in actual:
        assert row.total_words == total
        assert word_counts[row.word] >= 0.0015 * total
        assert 0 <= row.approx_count - word_counts[row.word] <= 0.0005 * total


def test_vehicle_sample_keeps_all_rows_per_vehicle_and_is_stable_across_subsets(
    feed, rows
):
    sample = estimates.vehicle_sample(feed).collect()
    sampled_vids = {row.vid for row in sample}
    assert sorted(sample) == [row for row in rows if row.vid in sampled_vids]

    subset_sample = estimates.vehicle_sample(
        feed.filter("time_s < 500000").repartition(5)
    ).collect()
    assert sorted(subset_sample) == [
        row for row in sorted(sample) if row.time_s < 500_000
    ]


@pytest.mark.parametrize("stride", [1, 10, 2**32])
def test_vehicle_sample_selects_ten_percent_regardless_of_id_stride(spark, stride):
    vehicles_df = spark.range(0, 10_000 * stride, stride).toDF("vid")
    assert estimates.vehicle_sample(vehicles_df).count() == pytest.approx(1000, abs=100)
