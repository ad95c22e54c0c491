"""Check that the lateness sweep explodes reports only in partitions sized for the exploded rows."""

from milepost.analytics.lateness import lateness_sweep
from milepost.operators.sizing import TASK_ROWS_SETTING
from tests.plans import explain_plan, get_fixed_partition_counts
from tests.support import (
    assert_same_rows,
    make_corridor_reports,
    reports,
    session_settings,
)


def test_no_shuffle_between_explode_and_sessionization(spark):
    reports_df = reports(
        spark, make_corridor_reports(840, 1) + make_corridor_reports(700, 2)
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "5"}):
        sweep_df = lateness_sweep(reports_df, allowances_s=(0, 200, 600))
    plan = explain_plan(sweep_df)
    assert get_fixed_partition_counts(plan) == [6]
    assert (
        "Exchange" not in plan.partition("Generate")[0].rpartition("MergingSessions")[2]
    )
    assert_same_rows(sweep_df, [(0, 5, 1, 1), (200, 8, 2, 1), (600, 10, 2, 2)])
