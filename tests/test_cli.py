"""End-to-end tests of the CLI jobs and their output files. All input lines are synthetic."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from milepost.cli import main
from milepost.functions.report_line import FIELDS
from milepost.incremental.corrections import CorrectedReports
from milepost.plans import catalog
from milepost.sources.tables import SCHEMAS
from milepost.sources.text_files import read_socket_lines
from milepost.streaming.ingest import TextIngest
from tests.support import (
    make_arrow_table,
    as_line,
    assert_same_rows,
    with_seq_numbers,
    make_corridor_reports,
    make_report,
    reports,
    collect_sorted,
    session_settings,
    make_stop_reports,
)

INPUT_LINES = [
    as_line(row)
    for row in [
        *make_stop_reports(0, 2),
        make_report(0, 3, spd=95, seg=7),
        *make_corridor_reports(0),
    ]
]
EXPECTED_OUTPUTS = {
    "speedfines.csv": ["0,3,0,7,0,95"],
    "accidents.csv": ["0,90,2,0,1,0,6000"],
    "avgspeedfines.csv": ["0,120,1,0,0,50.0"],
}


@pytest.fixture
def inbox(spark, tmp_path) -> Path:
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "out"


def run(*args) -> int:
    return main([str(arg) for arg in args])


def write(path: Path, lines: list[str], age_days: int = 0) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    backdate(path, age_days)


def write_typed_reports(
    path: Path, rows: list[tuple], first_seq: int, age_days: int = 0
) -> None:
    pq.write_table(
        make_arrow_table(
            SCHEMAS["position_reports"], with_seq_numbers(rows, first_seq)
        ),
        path,
    )
    backdate(path, age_days)


def backdate(path: Path, days: int) -> None:
    os.utime(path, (time.time() - days * 86_400,) * 2)


def read_csv_lines(directory: Path) -> list[str]:
    return sorted(
        line
        for path in directory.rglob("part-*.csv")
        for line in path.read_text().split()
    )


def read_outputs(output: Path) -> dict[str, list[str]]:
    return {name: read_csv_lines(output / name) for name in EXPECTED_OUTPUTS}


def test_traffic_writes_headerless_csv_and_overwrites_on_rerun(spark, inbox, output):
    write(inbox / "a.csv", ["header", *INPUT_LINES])
    assert run("traffic", inbox / "a.csv", output) == 0
    assert read_outputs(output) == EXPECTED_OUTPUTS
    rejects_df = spark.read.parquet(str(output / "rejects")).select(
        "line_no", "line", "reason"
    )
    assert_same_rows(rejects_df, [(1, "header", "short")])

    write(inbox / "a.csv", INPUT_LINES[:4])
    write(output / "notes.txt", ["not the job's"])
    assert run("traffic", inbox, output) == 0
    assert read_outputs(output) == {
        **EXPECTED_OUTPUTS,
        "speedfines.csv": [],
        "avgspeedfines.csv": [],
    }
    assert (output / "notes.txt").exists()


def test_strict_traffic_reports_malformed_line_and_writes_no_output(
    inbox, output, capsys
):
    write(inbox / "a.csv", [*INPUT_LINES, "1,2,3"])
    assert run("traffic", "--strict", inbox, output) == 1
    assert "line 11" in capsys.readouterr().err
    assert not output.exists()


def test_traffic_stream_resumes_and_finishes(spark, inbox, output):
    write(inbox / "1.csv", INPUT_LINES[:2])
    assert run("traffic-stream", "--drain", inbox, output) == 0
    write(inbox / "10.csv", [*INPUT_LINES[7:], "noise"])
    write(inbox / "2.csv", INPUT_LINES[2:7])
    assert run("traffic-stream", "--drain", inbox, output) == 0
    assert read_outputs(output) == {**EXPECTED_OUTPUTS, "avgspeedfines.csv": []}

    assert run("traffic-stream", "--finish", inbox, output) == 0
    assert read_outputs(output) == EXPECTED_OUTPUTS
    rejects_df = spark.read.parquet(str(output / "rejects")).select("line_no", "line")
    assert_same_rows(rejects_df, [(11, "noise")])


@pytest.mark.parametrize("cap", [[], ["--max-files", 1], ["--max-files", 2]])
def test_files_are_processed_in_name_order_regardless_of_mtime(inbox, output, cap):
    write(inbox / "a/9.csv", INPUT_LINES[:2], age_days=1)
    write(inbox / "a/10 [é], {+}.csv", INPUT_LINES[2:7], age_days=2)
    write(inbox / "b.csv", INPUT_LINES[7:], age_days=30)
    assert run("traffic-stream", "--finish", *cap, inbox, output) == 0
    assert read_outputs(output) == EXPECTED_OUTPUTS
    n_batches = len(list(output.glob("_job/checkpoint-batches/commits/[0-9]")))
    assert n_batches == (4 - cap[1] if cap else 1)


def test_stream_state_retains_reports_from_last_file_by_name(inbox, output):
    write(inbox / "9.csv", [as_line(make_report(n, 2, pos=n)) for n in range(5)])
    write(inbox / "10.csv", INPUT_LINES[:3])
    assert run("traffic-stream", "--drain", inbox, output) == 0
    write(inbox / "11.csv", INPUT_LINES[3:4])
    assert run("traffic-stream", "--drain", inbox, output) == 0
    assert read_csv_lines(output / "accidents.csv") == EXPECTED_OUTPUTS["accidents.csv"]


def test_month_old_text_file_is_read_after_restart(inbox, output):
    for name, age_days in (("1.csv", 0), ("2.csv", 30)):
        write(inbox / name, [as_line(make_report(0, spd=95))], age_days)
        assert run("traffic-stream", "--drain", inbox, output / "traffic") == 0
        assert run("running-word-count", "--drain", inbox, output / "words") == 0
    assert len(read_csv_lines(output / "traffic/speedfines.csv")) == 2
    assert "95,2" in read_csv_lines(output / "words")


def test_month_old_parquet_files_are_read_in_order_after_restart(spark, inbox, output):
    write_typed_reports(inbox / "1.parquet", make_corridor_reports(0)[:1], 1)
    assert run("stream", "average-speeds", "--drain", inbox, output) == 0
    write_typed_reports(
        inbox / "2.parquet", make_corridor_reports(0)[1:3], 2, age_days=30
    )
    write_typed_reports(
        inbox / "3.parquet", make_corridor_reports(0)[3:], 4, age_days=31
    )
    assert (
        run("stream", "average-speeds", "--finish", "--max-files", 1, inbox, output)
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(output)).drop("batch"), [(0, 120, 1, 0, 0, 50.0)]
    )


def test_ingest_stream_reads_text_files_across_restart(spark, inbox, output):
    for name, lines in (
        ("1.csv", INPUT_LINES[:2]),
        ("2.csv", [INPUT_LINES[0], "noise", INPUT_LINES[2]]),
    ):
        write(inbox / name, lines)
        assert run("ingest-stream", "--drain", inbox, output) == 0
    job = TextIngest(spark, output)
    sources = [("1.csv", 1), ("1.csv", 2), ("2.csv", 3)]
    assert_same_rows(
        job.result(),
        [(*source, *row) for source, row in zip(sources, make_stop_reports(0, 2))],
    )
    assert_same_rows(job.quarantine(), [("2.csv", 2, "noise", "short", None)])


@pytest.mark.parametrize("cap", [(), ("--max-files", 1)])
def test_ingest_stream_attributes_duplicate_to_first_file_in_byte_order(
    spark, inbox, output, cap
):
    write(inbox / "9.csv", [INPUT_LINES[0], INPUT_LINES[1], ""])
    write(inbox / "10.csv", ["", f"+0{INPUT_LINES[0]}"])
    os.utime(inbox / "9.csv", (0, 1))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        assert run("ingest-stream", "--drain", *cap, inbox, output) == 0
    assert collect_sorted(TextIngest(spark, output).trace().drop(*FIELDS[1:])) == [
        ("10.csv", 1, "rejected", "", None),
        ("10.csv", 2, "stored", None, 0),
        ("9.csv", 2, "stored", None, 30),
        ("9.csv", 3, "rejected", "", None),
    ]


def test_traffic_per_file_records_every_outcome_under_unescaped_file_name(
    spark, inbox, output
):
    write(inbox / "gate é 1+%20.csv", INPUT_LINES)
    (inbox / "empty one.csv").touch()
    assert run("traffic-per-file", inbox, output) == 0
    assert_same_rows(
        spark.read.parquet(str(output / "outcomes")),
        [
            ("empty one.csv", "ok", 0, None, 0, 0, 0),
            ("gate é 1+%20.csv", "ok", 10, None, 1, 1, 1),
        ],
    )


def test_traffic_per_file_isolates_files_and_removes_failed_file_output(
    inbox, output, capsys, monkeypatch
):
    write(inbox / "a.csv", INPUT_LINES)
    write(inbox / "b.csv", INPUT_LINES[1:])
    assert run("traffic-per-file", inbox, output) == 0
    assert [len(lines) for lines in read_outputs(output).values()] == [2, 1, 2]

    monkeypatch.setattr("milepost.jobs.strict_files.BROADCAST_ROWS", 0)
    write(inbox / "b.csv", [*INPUT_LINES[:2], "", *INPUT_LINES[2:]])
    assert run("traffic-per-file", inbox, output) == 1
    assert "b.csv at line 3" in capsys.readouterr().err
    assert read_outputs(output) == EXPECTED_OUTPUTS


def test_ingest_is_idempotent(spark, inbox, output):
    write(inbox / "a.csv", [*INPUT_LINES, " noise,"])
    assert run("ingest", inbox, output) == run("ingest", inbox, output) == 0
    assert spark.read.parquet(str(output / "reports")).count() == len(INPUT_LINES)
    assert_same_rows(
        spark.read.parquet(str(output / "quarantine")).select("line"), [(" noise,",)]
    )


def test_word_count(inbox, output, capsys):
    write(inbox / "a.txt", ["Lane closed, lane open", "", "LANE"])
    assert run("word-count", inbox, output) == 0
    assert read_csv_lines(output) == ["closed,1", "lane,3", "open,1"]
    assert "lane" in capsys.readouterr().out


def test_running_word_count_resumes(inbox, output):
    for name, line in (("1.txt", "a b a"), ("2.txt", "A")):
        write(inbox / name, [line])
        assert run("running-word-count", "--drain", inbox, output) == 0
    assert read_csv_lines(output) == ["a,1", "a,2", "a,3", "b,1"]


def test_stream_runs_single_job_on_parquet_input(spark, inbox, output):
    reports(spark, make_corridor_reports(0)).write.parquet(str(inbox / "delivery"))
    assert run("stream", "average-speeds", "--finish", inbox, output) == 0
    assert_same_rows(
        spark.read.parquet(str(output)).drop("batch"), [(0, 120, 1, 0, 0, 50.0)]
    )


def test_load_is_idempotent(spark, inbox, output):
    reports(spark, make_corridor_reports(0)).write.parquet(str(inbox / "load"))
    for _ in range(2):
        assert run("load", "corrected-reports", inbox / "load", output) == 0
    assert_same_rows(
        CorrectedReports(spark, output).read().select("n_received"), [(1,)] * 5
    )


def test_read_socket_lines_returns_streaming_dataframe(spark):
    lines = read_socket_lines(spark, "localhost", 9999)
    assert lines.isStreaming and lines.columns == ["line"]


def test_query_writes_its_result(spark, data_root, output):
    assert run("query", "speed_fines", data_root / "sf0.001", output) == 0
    expected_df = catalog()["speed_fines"](spark, str(data_root / "sf0.001"))
    assert_same_rows(spark.read.parquet(str(output)), expected_df)


def test_list_describes_every_query(capsys):
    assert run("list") == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in entries if description.endswith(".")] == list(
        catalog()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["traffic", "in"],
        ["running-word-count"],
        ["running-word-count", "socket://localhost", "out"],
        ["running-word-count", "socket://localhost:port", "out"],
        ["query", "unknown", "data"],
    ],
)
def test_invalid_arguments_print_usage(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert "usage: milepost" in capsys.readouterr().err
