"""Test that analyses of consecutive reports process a bounded number of reports per task."""

from milepost.analytics.quality import speedometer_mismatch
from milepost.analytics.tracks import track_resampling
from milepost.operators.sizing import TASK_ROWS_SETTING
from tests.plans import (
    plan_before_first_shuffle,
    explain_plan,
    get_fixed_partition_counts,
)
from tests.support import assert_same_rows, make_report, reports, session_settings

CORRECTED_TRIP_REPORTS = [
    make_report(30 * n, spd=spd, pos=2640 * n) for spd in (10, 60) for n in range(30)
]


def test_corrections_are_applied_after_repartitioning(spark):
    with session_settings(spark, {TASK_ROWS_SETTING: "10"}):
        result_df = speedometer_mismatch(reports(spark, CORRECTED_TRIP_REPORTS))
    plan = explain_plan(result_df)
    assert (
        "Aggregate" not in plan_before_first_shuffle(plan)
        and get_fixed_partition_counts(plan)[-1] == 6
    )
    assert_same_rows(result_df, [(1, 29, 0, 60.0, 60.0, False)])


def test_resampling_partition_count_scales_with_input_size(spark):
    for copies in (1, 2):
        with session_settings(spark, {TASK_ROWS_SETTING: "10"}):
            resampled_df = track_resampling(
                reports(spark, CORRECTED_TRIP_REPORTS * copies)
            )
        assert (
            get_fixed_partition_counts(explain_plan(resampled_df)) == [6 * copies] * 2
        )
        assert_same_rows(
            resampled_df, [(1, 60 * n, 0, 0, 5280.0 * n, 60.0) for n in range(15)]
        )
