"""Check that merging a load of corrections into the stored table takes a single shuffle."""

from milepost.incremental.corrections import CorrectedReports
from milepost.operators.sizing import TASK_ROWS_SETTING
from tests.plans import (
    plan_before_first_shuffle,
    capture_write_plans,
    get_fixed_partition_counts,
)
from tests.support import assert_same_rows, make_report, reports, session_settings


def test_single_shuffle_merges_load_and_clusters_by_day(spark, tmp_path, monkeypatch):
    table = CorrectedReports(spark, tmp_path)
    plans = capture_write_plans(monkeypatch)
    times = range(0, 5 * 86_400, 14_400)
    load_df = reports(
        spark, [make_report(time, spd=spd) for spd in (10, 20) for time in times]
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "10"}):
        table.apply(load_df)
    assert plans[-1].count("Exchange") == 1 and get_fixed_partition_counts(
        plans[-1]
    ) == [6]
    assert "Aggregate" not in plan_before_first_shuffle(plans[-1])
    assert len(list(tmp_path.glob("version-*/*/*.parquet"))) < 6 + 5
    assert_same_rows(
        table.read().select("time_s", "spd", "n_received"),
        [(time, 20, 2) for time in times],
    )
