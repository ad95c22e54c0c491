"""Test when streaming jobs emit, and that batch boundaries, restarts and crashes do not affect results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from milepost.rules import Corridor
from milepost.sources.archive import split_into_file_batches
from milepost.sources.stored import AppendTable, KeyedTable
from milepost.sources.tables import SCHEMAS
from milepost.streaming.accidents import Accidents, AccidentWarnings
from milepost.streaming.corridor import (
    AverageSpeeds,
    LateReports,
    OrderedAverageSpeeds,
    backfill_average_speeds,
)
from milepost.streaming.ingest import ReportIngest, TextIngest
from milepost.streaming.replay import replay_files
from milepost.streaming.reports import (
    LastPositions,
    SegmentSpeeds,
    SilentVehicles,
    SpeedFines,
)
from milepost.streaming.tolls import CongestionTolls
from milepost.streaming.words import FrequentWords, RunningWordCounts
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    with_seq_numbers,
    make_corridor_reports,
    make_report,
    reports,
    collect_sorted,
    session_settings,
    make_stop_reports,
)


class StreamingJobHarness:
    """Feed rows with sequence numbers to a job, recreating it at each step to simulate a restart."""

    def __init__(
        self, spark, base_dir: Path, job_class, table_name="position_reports", **options
    ):
        self.output = base_dir / "output"
        self.job = lambda: job_class(spark, self.output, **options)
        self._inbox = base_dir / "inbox"
        self._inbox.mkdir()
        self._schema = SCHEMAS[table_name]
        self._next_number = 1
        self.stream = spark.readStream.schema(self._schema).parquet(str(self._inbox))

    def deliver(self, rows: list[tuple]) -> None:
        staging_path = self._inbox / "_draft"
        pq.write_table(
            make_arrow_table(self._schema, with_seq_numbers(rows, self._next_number)),
            staging_path,
        )
        staging_path.rename(self._inbox / f"{self._next_number}.parquet")
        self._next_number += len(rows)

    def send(self, *rows: tuple) -> list[tuple]:
        """Write any given rows to the source, process all available input and return the job's output."""
        if rows:
            self.deliver(rows)
        job = self.job()
        job.drain(self.stream)
        return collect_sorted(job.result())

    def finish(self) -> list[tuple]:
        self.job().finish()
        return collect_sorted(self.job().result())

    def lose_commit(self, batch_id: int) -> None:
        """Delete a batch's commit log entry to simulate a crash just before Spark commits it."""
        for file_name in (f"{batch_id}", f".{batch_id}.crc"):
            for path in self.output.glob(f"_job/checkpoint-*/commits/{file_name}"):
                path.unlink()


def text(line: str) -> tuple:
    return (0, "desk", line)


def test_fines_are_emitted_while_query_is_running(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, SpeedFines)
    job = harness.job()
    (query,) = job.start(harness.stream)
    try:
        for n in (1, 2):
            harness.deliver([make_report(-n, spd=91), make_report(0, spd=90)])
            query.processAllAvailable()
            assert job.result().count() == n
    finally:
        query.stop()


def test_accident_is_emitted_on_fourth_report_regardless_of_lateness(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, Accidents)
    assert (
        harness.send(*make_stop_reports(0, n=1, xway=3), *make_stop_reports(30, n=1))
        == []
    )
    assert harness.send(make_report(9_000_000, vid=2)) == []
    assert harness.send(*make_stop_reports(-60, n=1)) == []
    assert harness.send(*make_stop_reports(9_000_000, n=2)) == [
        (-60, 9_000_000, 1, 3, 1, 0, 6000),
        (-60, 9_000_030, 1, 0, 1, 0, 6000),
    ]


def test_visit_is_emitted_only_when_no_report_can_extend_it(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, AverageSpeeds)
    assert (
        harness.send(*make_corridor_reports(0), make_report(182, vid=2, seg=52)) == []
    )
    assert harness.send(make_report(9000, vid=2, seg=10)) == []
    assert (
        harness.send(make_report(151, spd=110, seg=56), make_report(150, spd=0, seg=56))
        == []
    )
    assert harness.send(make_report(214, vid=2, seg=52)) == [(0, 151, 1, 0, 0, 60.0)]


def test_higher_allowed_lateness_keeps_visit_open_longer(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, AverageSpeeds, lateness_s=600)
    assert (
        harness.send(
            *make_corridor_reports(0, segs=range(52, 56)),
            make_report(720, vid=2, seg=52),
        )
        == []
    )
    assert harness.send(make_report(120, seg=56), make_report(752, vid=2, seg=52)) == [
        (0, 120, 1, 0, 0, 50.0)
    ]


def test_finish_flushes_each_open_visit_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, AverageSpeeds)
    assert harness.finish() == []
    harness.send(*make_corridor_reports(0))
    assert harness.finish() == harness.finish() == [(0, 120, 1, 0, 0, 50.0)]
    harness.send(*make_corridor_reports(1000))
    assert [row[0] for row in harness.finish()] == [0, 1000]


def test_max_event_time_advances_within_batch_and_survives_restart(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LateReports)
    first_batch = [make_report(time_s, seg=52) for time_s in (-500, -100, -131, -132)]
    assert harness.send(*first_batch, make_report(9000, seg=10)) == [
        (4, 1, -132, 52, -100, 32)
    ]
    assert harness.send(make_report(-200, vid=2, seg=56))[1:] == [
        (6, 2, -200, 56, -100, 100)
    ]


def test_visit_spans_31_second_gap_across_event_time_batch_boundary(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, OrderedAverageSpeeds)
    assert (
        harness.send(
            *make_corridor_reports(-500, segs=range(52, 56)),
            make_report(-379, vid=2, seg=52),
        )
        == []
    )
    emitted = harness.send(make_report(-379, seg=56), make_report(-347, vid=2, seg=52))
    assert emitted == [(-500, -379, 1, 0, 0, 50.0)]


def test_backfill_sentinel_is_not_emitted_as_visit_in_single_segment_corridor(
    spark, tmp_path
):
    archive_df = reports(spark, [make_report(5, seg=52)])
    speeds_df = backfill_average_speeds(archive_df, tmp_path, Corridor(52, 52))
    assert_same_rows(speeds_df, [(5, 5, 1, 0, 0, 50.0)])


def test_silent_vehicle_raises_alert_after_timeout(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, SilentVehicles)
    exit_report = make_report(0, vid=2, lane=4)
    active_report = make_report(0, vid=3)
    assert (
        harness.send(
            make_report(0, lane=4),
            make_report(0, pos=9),
            exit_report,
            active_report,
            make_report(300, vid=9),
        )
        == []
    )
    assert harness.send(make_report(300, vid=3), make_report(301, vid=9)) == [
        (1, 0, 300, 0, 0, 0, 9)
    ]


def test_accident_triggers_warnings_for_one_minute_across_batches(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, AccidentWarnings)
    assert (
        harness.send(
            *make_stop_reports(0, pos=10 * 5280), make_report(90, vid=2, seg=9)
        )
        == []
    )
    warnings = harness.send(
        make_report(91, vid=1, seg=10),
        *[make_report(150, vid=seg, seg=seg) for seg in (5, 6, 10, 11)],
        make_report(151, vid=12, seg=9),
    )
    assert [(row[1], row[-1]) for row in warnings] == [(6, 10), (10, 10)]


def test_late_report_updates_its_windows(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, SegmentSpeeds)
    harness.send(make_report(-1, spd=100, seg=3), make_report(900_000, seg=4))
    windows = harness.send(make_report(-60, spd=40, seg=3))
    assert windows[:5] == [
        (0, 0, 3, from_s, 2, 1, 70.0, 40) for from_s in range(-300, 0, 60)
    ]


def test_ingest_deduplicates_and_quarantines_invalid_lines(spark, tmp_path):
    # Synthetic lines; one is deliberately malformed.
    harness = StreamingJobHarness(spark, tmp_path, ReportIngest, "report_lines")
    harness.send(
        ("a", "7,1,0,0,0,0,0,0"),
        ("a", "+07,1,0,0,0,0,0,0"),
        ("a", "9000000,1,0,0,0,0,0,0"),
    )
    stored_rows = harness.send(
        ("b", "7,1,0,0,0,0,0,0,x"), ("b", "7,1,1,0,0,0,0,0"), ("b", "noise")
    )
    assert [row[0] for row in stored_rows] == [1, 3, 5]

    harness.lose_commit(1)
    assert harness.send() == stored_rows
    assert_same_rows(harness.job().quarantine(), [(6, "b", "noise", "short", None)])


def test_frequent_words_have_bounded_state_and_error(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, FrequentWords, "text_lines", share=0.1
    )
    for batch_id, rising_count in enumerate([1, 1, 170]):
        rare_words = " ".join(f"w{batch_id}_{n} " * (n % 3 + 1) for n in range(150))
        frequent_words = harness.send(
            text(rare_words),
            text("steady " * 60 + "rising " * rising_count + "minor " * 20),
        )
        assert harness.job().counters.read().count() <= 40

    total_words = 3 * (300 + 60 + 20) + 172
    assert [(word, n_words) for word, _, n_words in frequent_words] == [
        ("rising", total_words),
        ("steady", total_words),
    ]
    assert 172 <= frequent_words[0][1] <= 172 + total_words / 40
    assert frequent_words[1][1] == 180


@pytest.mark.parametrize("job_class", [Accidents, AccidentWarnings, RunningWordCounts])
def test_small_batch_accesses_state_only_for_its_own_keys(spark, tmp_path, job_class):
    if job_class is RunningWordCounts:
        harness = StreamingJobHarness(spark, tmp_path, job_class, "text_lines")
        multi_key_rows = [text(f"w{n}") for n in range(500)]
        single_key_rows = [text("w7 " * 1000)]
    else:
        harness = StreamingJobHarness(spark, tmp_path, job_class)
        multi_key_rows = [make_report(0, vid=n << 20) for n in range(500)]
        single_key_rows = make_stop_reports(30, vid=0, n=1000)
    harness.send(*multi_key_rows)
    harness.deliver(single_key_rows)
    (query,) = harness.job().start(harness.stream, availableNow=True)
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (500, 1)
    assert state_metrics.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0


def test_hot_key_is_reduced_across_many_chunks(spark, tmp_path_factory):
    word_harness = StreamingJobHarness(
        spark, tmp_path_factory.mktemp("words"), RunningWordCounts, "text_lines"
    )
    accident_harness = StreamingJobHarness(
        spark, tmp_path_factory.mktemp("stops"), Accidents
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        counts = word_harness.send(*[text(f"hot w{n % 400}") for n in range(800)])
        assert (
            accident_harness.send(
                *[make_report(n, pos=n) for n in range(250)],
                *make_stop_reports(300, n=3),
            )
            == []
        )
        assert accident_harness.send(*make_stop_reports(390, n=1)) == [
            (300, 390, 1, 0, 1, 0, 6000)
        ]
    cold_key_counts = [(f"w{n}", count) for n in range(400) for count in (1, 2)]
    assert_same_rows(
        counts, cold_key_counts + [("hot", count + 1) for count in range(800)]
    )


CRASH_CASES = {
    "accidents": (
        Accidents,
        "position_reports",
        [
            make_stop_reports(0, n=3),
            make_stop_reports(90, n=1),
            make_stop_reports(120, n=1),
        ],
        [(0, 90, 1, 0, 1, 0, 6000), (30, 120, 1, 0, 1, 0, 6000)],
    ),
    "visits": (
        AverageSpeeds,
        "position_reports",
        [
            make_corridor_reports(0, segs=[52]),
            make_corridor_reports(30) + make_corridor_reports(500),
            [make_report(900, seg=52)],
        ],
        [(0, 150, 1, 0, 0, 50.0), (500, 620, 1, 0, 0, 50.0)],
    ),
    "words": (
        RunningWordCounts,
        "text_lines",
        [[text("a b a")], [text("A")], [text("b a")]],
        [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 1), ("b", 2)],
    ),
    "positions": (
        LastPositions,
        "position_reports",
        [[make_report(50, pos=1)], [make_report(50, pos=2)], [make_report(10, pos=3)]],
        [(1, 50, 50, 0, 1, 0, 0, 2, 10, 3)],
    ),
}


@pytest.mark.parametrize("case", CRASH_CASES)
def test_batch_is_applied_exactly_once_after_mid_batch_and_pre_commit_crashes(
    spark, tmp_path, monkeypatch, case
):
    job_class, table_name, (first_batch, second_batch, third_batch), expected = (
        CRASH_CASES[case]
    )
    harness = StreamingJobHarness(spark, tmp_path, job_class, table_name)
    harness.send(*first_batch)

    def crash_after(write_fn):
        def write_and_crash(*args, **kwargs):
            write_fn(*args, **kwargs)
            raise OSError("simulated crash")

        return write_and_crash

    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "append", crash_after(AppendTable.append))
        patch.setattr(KeyedTable, "upsert", crash_after(KeyedTable.upsert))
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            harness.send(*second_batch)
    harness.send()
    harness.lose_commit(1)
    harness.send()
    assert harness.send(*third_batch) == expected


def make_slow_traffic_reports(
    time_s: int, *vids: int, spd: int = 39, seg: int = 7
) -> list[tuple]:
    return [make_report(time_s, vid, spd=spd, seg=seg) for vid in vids]


def test_toll_requires_segment_entry_after_three_slow_vehicles(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, CongestionTolls)
    too_few = make_slow_traffic_reports(-60, 11, 12, 12, seg=8)
    too_fast = make_slow_traffic_reports(-60, 21, 22, 23, spd=40, seg=9)
    assert (
        harness.send(
            *make_slow_traffic_reports(-60, 1, 2, 3),
            *too_few,
            *too_fast,
            *make_slow_traffic_reports(-1, 4),
        )
        == []
    )
    assert (
        harness.send(
            *make_slow_traffic_reports(0, 5, seg=8),
            *make_slow_traffic_reports(0, 6, seg=9),
            *make_slow_traffic_reports(240, 1),
        )
        == []
    )
    assert harness.send(
        *make_slow_traffic_reports(241, 2),
        *make_slow_traffic_reports(299, 7),
        *make_slow_traffic_reports(300, 8),
        *make_slow_traffic_reports(660, 9),
    ) == [
        (14, 2, 241, 0, 0, 7, 4, 39.0, 4),
        (15, 7, 299, 0, 0, 7, 4, 39.0, 4),
        (16, 8, 300, 0, 0, 7, 3, 39.0, 3),
    ]


def test_toll_balance_survives_long_inactivity_and_crash(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, CongestionTolls)
    harness.send(
        *make_slow_traffic_reports(0, 1, 2, 3), *make_slow_traffic_reports(60, 9)
    )
    harness.send(
        *make_slow_traffic_reports(61, 9, seg=8),
        *make_slow_traffic_reports(62, 9),
        *make_slow_traffic_reports(62, 9, seg=8),
        *make_slow_traffic_reports(62, 9),
    )
    harness.lose_commit(1)
    tolls = harness.send(
        *make_slow_traffic_reports(9_000_000, 1, 2, 3, 4),
        *make_slow_traffic_reports(9_000_060, 9),
    )
    assert [row[-1] for row in tolls] == [3, 6, 9, 13]


def test_tolls_are_emitted_while_queries_are_running(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, CongestionTolls)
    job = harness.job()
    queries = job.start(harness.stream)
    try:
        harness.deliver(
            [*make_slow_traffic_reports(0, 1, 2, 3), *make_slow_traffic_reports(60, 9)]
        )
        for query in queries:
            query.processAllAvailable()
        assert collect_sorted(job.result()) == [(4, 9, 60, 0, 0, 7, 3, 39.0, 3)]
    finally:
        for query in queries:
            query.stop()


def test_replay_handles_arbitrary_file_names_and_preserves_lines(spark, tmp_path):
    file_names = ["", "_hidden", ".dot", "a/b:c=x41/", "é" * 127, "data.gz"]
    lines = ["\N{BYTE ORDER MARK}1", None, "\N{BYTE ORDER MARK}2"]
    stored_rows = with_seq_numbers(
        (name, line) for line in lines for name in file_names
    )
    job = TextIngest(spark, tmp_path)
    replay_files(
        job,
        split_into_file_batches(make_df(spark, "report_lines", stored_rows), count=2),
    )
    assert collect_sorted(
        job.quarantine().select("file_name", "file_line", "line")
    ) == sorted(
        (name, line_no, line or "")
        for name in file_names
        for line_no, line in enumerate(lines, 1)
    )
