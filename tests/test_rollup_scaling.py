"""Test that the speeding rollup processes a bounded number of vehicles per task."""

from milepost.analytics.enforcement import speeding_rollup
from milepost.operators.sizing import TASK_ROWS_SETTING
from tests.plans import (
    plan_before_first_shuffle,
    explain_plan,
    get_fixed_partition_counts,
)
from tests.support import assert_same_rows, make_report, reports, session_settings


def test_rollup_sizes_partitions_to_input_and_does_not_expand_rows_per_level(spark):
    rows = [
        make_report(
            seg,
            vid,
            xway=xway,
            seg=seg,
            spd=95 if vid < 3 and xway == 1 and seg != 1 else 50,
        )
        for vid in range(10)
        for xway in range(2)
        for seg in range(3)
    ]
    with session_settings(spark, {TASK_ROWS_SETTING: "10"}):
        rollup_df = speeding_rollup(reports(spark, rows))
    plan = explain_plan(rollup_df)
    assert get_fixed_partition_counts(plan) == [6, 6]
    assert "Expand" not in plan and "Aggregate" not in plan_before_first_shuffle(plan)
    assert_same_rows(
        rollup_df.filter("dir IS NULL").select(
            "xway", "n_fines", "n_vehicles", "n_fined_vehicles"
        ),
        [(None, 6, 10, 3), (0, 0, 10, 0), (1, 6, 10, 3)],
    )
