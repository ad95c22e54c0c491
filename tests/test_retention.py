"""Tests for report archive purges: retention rules, crash safety and idempotency."""

from pathlib import Path

import pytest

from milepost.analytics.detectors import accidents, average_speeds, speed_fines
from milepost.cli import main
from milepost.functions.clock import DAY_S
from milepost.incremental.archive import ReportArchive
from milepost.sources.stored import CommitLog
from milepost.sources.tables import read_reports
from tests.support import (
    assert_same_rows,
    make_corridor_reports,
    make_report,
    reports,
    collect_sorted,
    make_stop_reports,
)

FINE = (True, False, False)
ACCIDENT = (False, True, False)
AVERAGE = (False, False, True)
NO_EVIDENCE_FLAGS = (False, False, False)


def create_archive(spark, archive_dir: Path, rows: list[tuple]) -> ReportArchive:
    archive = ReportArchive(spark, archive_dir)
    archive.apply(reports(spark, rows))
    return archive


def read_flags_by_seq(archive: ReportArchive) -> dict[int, tuple]:
    return {row[0]: row[-3:] for row in collect_sorted(archive.read())}


@pytest.mark.usefixtures("small_blocks")
def test_evidence_flags_use_reports_on_both_sides_of_cutoff(spark, tmp_path):
    rows = [
        *[
            make_report(-5, 1, spd=91),
            make_report(-4, 1, spd=90),
            make_report(999, 1),
            make_report(1000, 1),
        ],
        *make_stop_reports(910, 2),
        *make_stop_reports(0, 3, n=3),
        *make_corridor_reports(880, 4),
        *make_corridor_reports(0, 5, segs=range(52, 56)),
        make_report(122, 5, seg=56),
        make_report(900, 4, seg=51),
    ]
    archive = create_archive(spark, tmp_path, rows)
    archive.purge(1000)
    assert read_flags_by_seq(archive) == {
        1: FINE,
        4: NO_EVIDENCE_FLAGS,
        **dict.fromkeys(range(5, 9), ACCIDENT),
        **dict.fromkeys(range(12, 17), AVERAGE),
    }


def test_repeated_purge_and_replayed_load_leave_archive_unchanged(spark, tmp_path):
    # Once its third report is purged, this vehicle appears to have stopped.
    rows = [*make_stop_reports(100, n=2), make_report(0), *make_stop_reports(160, n=2)]
    archive = create_archive(spark, tmp_path, rows)
    for operation in (
        archive.purge,
        archive.purge,
        lambda _: archive.apply(reports(spark, rows)),
    ):
        operation(100)
        assert read_flags_by_seq(archive) == dict.fromkeys(
            [1, 2, 4, 5], NO_EVIDENCE_FLAGS
        )


def test_interrupted_purge_loses_no_data(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    archive = create_archive(
        spark, tmp_path, [make_report(0), make_report(1, spd=95), make_report(100)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(CommitLog, "put", fail_commit)
        archive.purge(100)
    reopened_archive = ReportArchive(spark, tmp_path)
    assert list(read_flags_by_seq(reopened_archive)) == [1, 2, 3]
    reopened_archive.purge(100)
    assert read_flags_by_seq(reopened_archive) == {2: FINE, 3: NO_EVIDENCE_FLAGS}


def test_purge_deletes_obsolete_files_from_current_run(spark, tmp_path):
    assert (
        create_archive(spark, tmp_path, [make_report(0), make_report(100)]).purge(100)
        == []
    )
    on_disk_df = spark.read.parquet(*map(str, tmp_path.glob("version-*/*/*.parquet")))
    assert collect_sorted(on_disk_df.select("seq")) == [(2,)]


def test_purge_command_lists_obsolete_files_from_earlier_runs(spark, tmp_path, capsys):
    input_path = str(tmp_path / "load")
    archive_dir = tmp_path / "archive"
    reports(spark, [make_report(0), make_report(100)]).write.parquet(input_path)
    assert main(["load", "report-archive", input_path, str(archive_dir)]) == 0
    (version_dir,) = archive_dir.glob("version-*")
    assert main(["purge", str(archive_dir), "100"]) == 0
    assert capsys.readouterr().out.split() == [str(version_dir)]
    assert version_dir.exists()
    assert read_flags_by_seq(ReportArchive(spark, archive_dir)) == {
        2: NO_EVIDENCE_FLAGS
    }


def test_purge_preserves_detector_results(spark, tmp_path, data_root):
    original_df = read_reports(spark, str(data_root / "sf0.001"))
    archive = ReportArchive(spark, tmp_path)
    archive.apply(original_df)
    archive.purge(21 * DAY_S)
    retained_df = archive.read()
    assert retained_df.count() < original_df.count()
    assert_same_rows(speed_fines(retained_df), speed_fines(original_df))
    assert_same_rows(average_speeds(retained_df), average_speeds(original_df))
    assert accidents(original_df).exceptAll(accidents(retained_df)).isEmpty()
