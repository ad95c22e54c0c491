"""Tests for the speed fine, accident and average speed detectors, with hand-computed results."""

import pytest

from milepost.analytics.corridor import corridor_visits
from milepost.analytics.detectors import accidents, average_speeds, speed_fines
from milepost.rules import Corridor
from tests.support import (
    assert_same_rows,
    make_corridor_reports,
    make_report,
    reports,
    make_stop_reports,
)


def test_speed_fines_exclude_speed_at_limit_and_keep_duplicates(spark):
    rows = [
        make_report(0, spd=90),
        *[make_report(30, 2, spd=91, xway=3, dir=1, seg=7)] * 2,
    ]
    assert_same_rows(speed_fines(reports(spark, rows)), [(30, 2, 3, 7, 1, 91)] * 2)
    assert speed_fines(reports(spark, rows), limit=89).count() == 3


def test_stop_of_n_reports_yields_n_minus_three_accidents(spark):
    rows = [row for n in range(1, 9) for row in make_stop_reports(0, vid=n, n=n)]
    counts_df = accidents(reports(spark, rows)).groupBy("vid").count()
    assert_same_rows(counts_df, [(n, n - 3) for n in range(4, 9)])


def test_no_accident_when_position_changes_within_window(spark):
    rows = [
        make_report(30 * n, pos=pos)
        for n, pos in enumerate([7000, 7001, 7000, 7000, 7000])
    ]
    assert accidents(reports(spark, rows)).count() == 0
    assert accidents(reports(spark, rows), size=3).count() == 1


def test_accidents_use_arrival_order_and_compare_only_position(spark):
    rows = [
        make_report(60, spd=20, xway=2, dir=1, seg=9, pos=16000),
        *[make_report(time, spd=20, xway=4, pos=16000) for time in (9000, -30, 90)],
        make_report(70, pos=17000),
    ]
    assert_same_rows(accidents(reports(spark, rows)), [(-30, 9000, 1, 2, 9, 1, 16000)])


def test_average_speed_is_unrounded_mean_within_corridor(spark):
    rows = [
        make_report(0, spd=99, seg=51),
        *make_corridor_reports(30, spd=20),
        make_report(180, spd=21, seg=56),
        make_report(210, spd=99, seg=57),
    ]
    assert_same_rows(
        average_speeds(reports(spark, rows)), [(30, 180, 1, 0, 0, 121 / 6)]
    )


@pytest.mark.parametrize("start_s", [-500, 850, 2_200_000])
def test_visit_splits_only_when_gap_exceeds_31_seconds(spark, start_s):
    rows = [
        row
        for gap_s in (31, 32)
        for row in make_corridor_reports(start_s, gap_s, segs=[52, 53])
        + make_corridor_reports(start_s + 30 + gap_s, gap_s, segs=[54, 55, 56])
    ]
    expected = [(start_s, start_s + 121, 31, 0, 0, 50.0)]
    assert_same_rows(average_speeds(reports(spark, rows)), expected)


def test_average_speeds_ignore_segment_order_and_take_road_from_last_arrival(spark):
    rows = [
        *make_corridor_reports(30, segs=[54, 52, 56, 53], xway=3),
        make_report(0, seg=55, xway=2, dir=1),
    ]
    assert_same_rows(average_speeds(reports(spark, rows)), [(0, 120, 1, 2, 1, 50.0)])


def test_incomplete_visits_list_missing_segments(spark):
    rows = make_corridor_reports(0) + make_corridor_reports(
        1000, segs=[53, 53, 55, 56, 56]
    )
    visits_df = corridor_visits(reports(spark, rows)).select(
        "time1", "missing_segs", "complete"
    )
    assert_same_rows(visits_df, [(0, "", True), (1000, "52,54", False)])


def test_average_speeds_support_maximum_corridor_width(spark):
    rows = make_corridor_reports(0, 1, segs=range(63)) + make_corridor_reports(
        0, 2, segs=range(62)
    )
    speeds_df = average_speeds(reports(spark, rows), Corridor(0, 62))
    assert_same_rows(speeds_df.select("vid"), [(1,)])


@pytest.mark.parametrize("arguments", [(56, 52), (0, 63), (52, 56, 0)])
def test_invalid_corridor_raises_value_error(arguments):
    with pytest.raises(ValueError):
        Corridor(*arguments)
