"""Test that streaming jobs make no redundant passes over a micro-batch, whatever its contents."""

from collections.abc import Callable

import pytest
from pyspark.sql.functions import udf

from milepost.analytics.detectors import accidents
from milepost.analytics.tolls import Tariff, congested_minutes
from milepost.jobs.outputs import REJECTS
from milepost.jobs.traffic import TrafficStream
from milepost.sources.inbox import Inbox
from milepost.streaming.accidents import AccidentWarnings
from milepost.streaming.replay import replay_lines, replay_rows
from milepost.streaming.tolls import CongestionTolls
from tests.plans import explain_plan
from tests.support import (
    as_line,
    make_df,
    with_seq_numbers,
    make_corridor_reports,
    make_report,
    reports,
    collect_sorted,
    make_stop_reports,
)


@pytest.fixture
def record(spark, monkeypatch) -> Callable[[str], list[list[str]]]:
    """Return a function that spies on a DataFrame method, listing the columns for each call."""
    df_class = type(spark.range(0))

    def spy_on(method_name: str) -> list[list[str]]:
        calls = []
        original_method = getattr(df_class, method_name)

        def wrapper(df, *args):
            calls.append(df.columns)
            return original_method(df, *args)

        monkeypatch.setattr(df_class, method_name, wrapper)
        return calls

    return spy_on


def make_report_lines_df(spark, *lines: str | None):
    return make_df(
        spark, "report_lines", with_seq_numbers(("gate", line) for line in lines)
    )


def test_line_batch_is_cached_once_and_not_recounted(spark, tmp_path, record):
    persist_calls = record("persist")
    count_calls = record("count")
    batch_df = make_report_lines_df(
        spark, *map(as_line, make_corridor_reports(0) + make_stop_reports(150))
    )
    result_df = replay_lines(TrafficStream(spark, tmp_path), [batch_df])
    assert [row[0] for row in collect_sorted(result_df)] == [
        "accidents",
        "avgspeedfines",
    ]
    assert sum("line" in columns for columns in persist_calls) == 1
    assert not any("time_s" in columns for columns in count_calls)


def test_reports_restored_from_state_are_not_renumbered_or_fined_again(
    spark, tmp_path, small_blocks
):
    # Synthetic lines; some are deliberately null, blank, corrupt or duplicated.
    duplicate_line = "7,1,95,0,1,0,52,6000"
    batches = [
        [duplicate_line, None, duplicate_line, duplicate_line],
        ["", "noise"],
        [],
        [*[duplicate_line] * 20, "7,1"],
    ]
    result_df = replay_lines(
        TrafficStream(spark, tmp_path),
        [make_report_lines_df(spark, *batch) for batch in batches],
    )
    assert collect_sorted(result_df) == [
        *[("accidents", 7, 7, 1, 0, 52, 0, 6000, None, None)] * 20,
        *[("speedfines", 7, None, 1, 0, 52, 0, None, 95, None)] * 23,
    ]
    rejects_df = spark.read.parquet(f"{tmp_path}/{REJECTS}").select("line_no", "line")
    assert collect_sorted(rejects_df) == [(2, ""), (5, ""), (6, "noise"), (27, "7,1")]


@pytest.mark.parametrize("n_rows", [0, 30, 1_000_000])
def test_row_count_hint_does_not_change_result(spark, small_blocks, n_rows):
    accidents_df = accidents(reports(spark, make_stop_reports(0, n=30)), n_rows=n_rows)
    assert collect_sorted(accidents_df.select("time1")) == [
        (30 * n,) for n in range(27)
    ]


def test_tolls_read_each_input_report_once(spark, tmp_path, small_blocks, record):
    rows_read = spark.sparkContext.accumulator(0)
    count_calls = record("count")

    @udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    batch_df = reports(
        spark, [make_report(10 * n, vid=n % 2 * n, spd=5, seg=7) for n in range(30)]
    )
    batch_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = Inbox(spark, f"{tmp_path}/inbox").stream("parquet", batch_df.schema)
    CongestionTolls(spark, tmp_path / "tolls").drain(stream_df.filter(count_row("seq")))
    assert rows_read.value == 30
    assert sum("seq" in columns for columns in count_calls) == 1


def test_tolls_handle_duplicates_nulls_and_empty_batch(spark, tmp_path):
    slow_rows = [
        make_report(0, vid, spd=spd, seg=7)
        for vid, spd in [(1, 45), (2, 45), (None, None)]
    ]
    null_xway_rows = [
        make_report(n, vid=n, spd=0, seg=7, xway=None) for n in (57, 58, 59, 60)
    ]
    batches = [
        reports(spark, slow_rows * 8 + null_xway_rows),
        reports(spark, []),
        make_df(spark, "position_reports", [(50, *make_report(60, vid=9, seg=7))] * 2),
    ]
    tolls_df = replay_rows(CongestionTolls(spark, tmp_path), batches)
    assert collect_sorted(tolls_df) == [(50, 9, 60, 0, 0, 7, 3, 30.0, 3)]


def test_no_shuffle_after_exploding_rows_per_window(spark):
    plan = explain_plan(congested_minutes(reports(spark, make_corridor_reports(0))))
    after_last_shuffle = plan.partition("Exchange")[0]
    assert plan.count("Generate") == after_last_shuffle.count("Generate") == 1


@pytest.mark.parametrize("minutes", [1, 5])
def test_counts_distinct_vehicles_per_window(spark, minutes):
    readings = [(n * n % 1500 - 700, n % 7, n % 5 * 20) for n in range(60)] * 2
    expected = []
    for minute in range(-20, 30):
        window = [
            (vid, spd)
            for time_s, vid, spd in readings
            if 0 < minute - time_s // 60 <= minutes
        ]
        vids = {vid for vid, _ in window}
        speeds = [spd for _, spd in window]
        if len(vids) >= 3 and sum(speeds) < 40 * len(speeds):
            expected.append((0, 0, 7, minute, len(vids), sum(speeds) / len(speeds)))
    reports_df = reports(
        spark,
        [make_report(time_s, vid, spd=spd, seg=7) for time_s, vid, spd in readings],
    )
    assert expected
    assert (
        collect_sorted(congested_minutes(reports_df, Tariff(minutes=minutes)))
        == expected
    )


def test_warnings_call_count_once_per_batch(spark, tmp_path, small_blocks, record):
    count_calls = record("count")
    batch_df = reports(
        spark, [*make_stop_reports(0, n=20), make_report(571, vid=2, seg=0)]
    )
    warnings_df = replay_rows(AccidentWarnings(spark, tmp_path), [batch_df])
    assert collect_sorted(warnings_df) == [(21, 2, 571, 0, 0, 0, 1)]
    assert len(count_calls) == 1


def test_warnings_handle_duplicates_nulls_and_empty_batch(
    spark, tmp_path, small_blocks
):
    approaching_row = (9, *make_report(31, vid=2, seg=0, spd=None, lane=None))
    batches = [
        reports(spark, make_stop_reports(0, n=1) * 3),
        reports(spark, []),
        make_df(
            spark,
            "position_reports",
            [*with_seq_numbers(make_stop_reports(30, n=1), 4), *[approaching_row] * 8],
        ),
    ]
    warnings_df = replay_rows(AccidentWarnings(spark, tmp_path), batches)
    assert collect_sorted(warnings_df) == [(9, 2, 31, 0, 0, 0, 1)]
