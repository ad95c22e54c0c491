"""Test that track repair shuffles little data and gives the same tracks for any partitioning."""

import re

import pytest

from milepost.analytics.repair import track_repair
from milepost.operators.sizing import TASK_ROWS_SETTING
from tests.plans import capture_write_plans
from tests.support import assert_same_rows, make_report, reports, session_settings


def make_cloned_id_reports(start_s: int, reports_per_vehicle: int) -> list[tuple]:
    """Build reports for two vehicles that share an ID and drive at 60 mph on different roads."""
    return [
        make_report(start_s + 7 * xway + 30 * i, spd=60, xway=xway, pos=2640 * i)
        for xway in (0, 1)
        for i in range(reports_per_vehicle)
    ]


def test_exploded_match_candidates_are_not_shuffled(spark, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    track_repair(reports(spark, make_cloned_id_reports(0, 8)))
    (matching_plan,) = [plan for plan in plans if "late_s" in plan]
    plan_after_explode = re.split(r"Generate [^\n]*late_s", matching_plan)[0]
    assert plan_after_explode.rpartition("Exchange ")[2].startswith(
        "hashpartitioning(parent"
    )


def test_pass_count_does_not_grow_with_cloned_id_trip_length(spark, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    track_repair(reports(spark, make_cloned_id_reports(0, 8)))
    n_short_trip_passes = len(plans)
    track_repair(reports(spark, make_cloned_id_reports(0, 150)))
    assert len(plans) == 2 * n_short_trip_passes


@pytest.mark.parametrize("task_rows", ["400", "100000"], ids=["busy id", "ordinary id"])
def test_tracks_continue_across_time_blocks(spark, task_rows):
    cloned_id_rows = make_cloned_id_reports(-900, 60)
    del cloned_id_rows[30]
    single_vehicle_rows = [
        make_report(9000 + 30 * i, spd=60, pos=2640 * i) for i in range(10)
    ]
    with session_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        repaired_df = track_repair(
            reports(spark, cloned_id_rows + single_vehicle_rows + cloned_id_rows[:5])
        )
    tracks_df = repaired_df.groupBy("track_id", "xway", "repairs").count()
    assert_same_rows(tracks_df, [(1, 0, "", 59), (60, 1, "", 60), (120, 0, "", 10)])
