"""Tests for incremental tables under late, repeated, overlapping and interrupted loads."""

from pathlib import Path

import pytest

from milepost.incremental.average_speeds import StoredAverageSpeeds
from milepost.incremental.corrections import CorrectedReports
from milepost.incremental.registrations import RegistrationHistory
from milepost.sources.stored import CommitLog
from tests.support import (
    assert_same_rows,
    make_df,
    make_corridor_reports,
    make_report,
    reports,
)

REPORT_VERSIONS = [make_report(0, spd=spd, pos=1) for spd in (10, 20, 30, 40, 50)]
EXPECTED_MERGED_ROWS = [(1, 0, 5, 50, 0, 1, 0, 0, 1, 1, 5)]


def test_repeated_overlapping_and_out_of_order_loads_are_merged(spark, tmp_path):
    for first_seq, last_seq in ((4, 5), (1, 2), (1, 2), (2, 4)):
        load_df = reports(
            spark, REPORT_VERSIONS[first_seq - 1 : last_seq], first_seq=first_seq
        )
        CorrectedReports(spark, tmp_path).apply(load_df)
    assert_same_rows(CorrectedReports(spark, tmp_path).read(), EXPECTED_MERGED_ROWS)


def test_interleaved_loads_are_merged(spark, tmp_path):
    table = CorrectedReports(spark, tmp_path)
    versions_df = reports(spark, REPORT_VERSIONS)
    for remainder in (1, 0, 1):
        table.apply(versions_df.filter(f"seq % 2 = {remainder}"))
    assert_same_rows(table.read(), EXPECTED_MERGED_ROWS)


def corrupt_other_partitions(table_dir: Path, but: list[int]) -> dict[Path, bytes]:
    """Corrupt the files of all partitions not in `but` and return their original contents."""
    excluded_dirs = [f"partition={partition_id}" for partition_id in but]
    files = [
        file
        for file in table_dir.glob("version-*/*/*.parquet")
        if file.parent.name not in excluded_dirs
    ]
    backups = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_bytes(b"unreadable")
    return backups


@pytest.mark.parametrize(
    ("kind", "n_rows"), [(CorrectedReports, 140), (StoredAverageSpeeds, 28)]
)
def test_load_with_late_correction_reads_only_affected_day_partitions(
    spark, tmp_path, kind, n_rows
):
    table = kind(spark, tmp_path)
    table.apply(
        reports(
            spark,
            [
                row
                for day in range(27)
                for row in make_corridor_reports(day * 86_400 + 600)
            ],
        )
    )
    backups = corrupt_other_partitions(tmp_path, but=[0])
    load_rows = [
        *make_corridor_reports(27 * 86_400 + 600),
        make_report(600, spd=80, seg=52),
    ]
    table.apply(reports(spark, load_rows, first_seq=1000))
    assert len(backups) == 26 and all(
        file.write_bytes(content) for file, content in backups.items()
    )
    assert table.read().count() == n_rows


def test_small_registration_load_reads_only_affected_bucket(spark, tmp_path):
    def make_changes_df(first_id: int, vids: range):
        rows = [(first_id + vid, vid, first_id, False, 7, "car") for vid in vids]
        return make_df(spark, "vehicle_registrations", rows)

    history = RegistrationHistory(spark, tmp_path)
    history.apply(make_changes_df(0, range(50)))
    small_load_df = make_changes_df(100, range(1))
    backups = corrupt_other_partitions(
        tmp_path, but=list(small_load_df.select(history.partition()).first())
    )
    history.apply(small_load_df)
    assert len(backups) > 15 and all(
        file.write_bytes(content) for file, content in backups.items()
    )
    assert_same_rows(
        history.read().filter("vid = 0").select("valid_to_s"), [(100,), (None,)]
    )


def test_visit_extended_past_midnight_is_not_duplicated(spark, tmp_path):
    table = StoredAverageSpeeds(spark, tmp_path)
    for load_index, start_s in enumerate((86_270, 86_420, 86_570)):
        table.apply(
            reports(spark, make_corridor_reports(start_s), first_seq=10 * load_index)
        )
        assert_same_rows(
            table.read().select("time1", "time2"), [(86_270, start_s + 120)]
        )


def test_load_can_be_retried_after_crash_before_commit(spark, tmp_path, monkeypatch):
    table = CorrectedReports(spark, tmp_path)
    table.apply(reports(spark, REPORT_VERSIONS[:2]))
    second_load_df = reports(spark, REPORT_VERSIONS[2:], first_seq=3)

    def simulate_crash(*args):
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "put", simulate_crash)
        table.apply(second_load_df)
    assert table.read().first().n_received == 2

    table.apply(second_load_df)
    assert_same_rows(table.read(), EXPECTED_MERGED_ROWS)


def test_late_reports_complete_extend_and_merge_visits(spark, tmp_path):
    table = StoredAverageSpeeds(spark, tmp_path)
    loads_and_periods = [
        (
            make_corridor_reports(0, segs=range(52, 56)) + make_corridor_reports(182),
            [(182, 302)],
        ),
        ([make_report(120, seg=56)], [(0, 120), (182, 302)]),
        (
            [make_report(-31, seg=52), make_report(151, seg=10)],
            [(-31, 120), (182, 302)],
        ),
        ([make_report(151, seg=54, spd=62, xway=7)], [(-31, 302)]),
    ]
    for load_index, (load_rows, expected_periods) in enumerate(loads_and_periods):
        table.apply(reports(spark, load_rows, first_seq=100 * load_index))
        assert_same_rows(table.read().select("time1", "time2"), expected_periods)
    assert_same_rows(table.read(), [(-31, 302, 1, 7, 0, 51.0)])


def test_backdated_changes_and_deletions_update_validity_periods(spark, tmp_path):
    history = RegistrationHistory(spark, tmp_path)
    changes_and_periods = [
        ((100, False, 7), [(100, None, 7)]),
        ((300, True, None), [(100, 300, 7)]),
        ((200, False, 8), [(100, 200, 7), (200, 300, 8)]),
        ((100, True, None), [(200, 300, 8)]),
        ((200, False, None), [(200, 300, None)]),
    ]
    for change_id, (change, expected_periods) in enumerate(changes_and_periods):
        history.apply(
            make_df(
                spark, "vehicle_registrations", [(change_id, 1, *change, " Car")] * 2
            )
        )
        assert_same_rows(
            history.read().select("valid_from_s", "valid_to_s", "owner_id"),
            expected_periods,
        )
    assert history.read().first().vehicle_class == "car"
