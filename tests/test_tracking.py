"""Test track, convoy and queue analytics on synthetic traffic with known ground truth."""

import random
import time
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, pmod, when

from milepost.analytics.convoys import find_convoy_candidates, convoy_groups
from milepost.analytics.queues import queue_tail_tracking
from milepost.analytics.repair import track_repair
from milepost.analytics.tracks import track_simplification
from milepost.functions import polyline
from milepost.plans import expected_sql
from tests.support import (
    INT_MAX,
    INT_MIN,
    assert_same_rows,
    connect_duckdb,
    with_seq_numbers,
    make_report,
    reports,
    session_settings,
    make_stop_reports,
    write_tables,
)


def make_constant_speed_reports(start_s, vid, pos, spd, n=30, dir=0):
    step_ft = spd * 44 * (1 - 2 * dir)
    return [
        make_report(start_s + 30 * i, vid, spd=spd, dir=dir, pos=pos + i * step_ft)
        for i in range(n)
    ]


def reference_douglas_peucker(points):
    (t0, p0), (t1, p1) = points[0], points[-1]
    errors = [abs(p - p0 - Fraction((p1 - p0) * (t - t0), t1 - t0)) for t, p in points]
    if max(errors) <= 264:
        return [points[0], points[-1]]
    split_index = errors.index(max(errors))
    return (
        reference_douglas_peucker(points[: split_index + 1])
        + reference_douglas_peucker(points[split_index:])[1:]
    )


def test_simplification_handles_tracks_spanning_arrow_batches(spark):
    rng = random.Random(5)
    curved = [
        (300 * n - 20_000, n * n // 3 + rng.choice([0, 0, 264, 265]))
        for n in range(400)
    ]
    straight = [(30 * n, 1000 * n) for n in range(200)]
    extreme = [(30 * n, [INT_MIN, INT_MAX][n % 2]) for n in range(9)]
    tracks = dict(enumerate([curved, straight, extreme]))
    rows = [
        make_report(time_s, vid, pos=pos)
        for vid, track in tracks.items()
        for time_s, pos in track
    ]
    expected = [
        (vid, time_s, 0, 0, pos, track[0][0])
        for vid, track in tracks.items()
        for time_s, pos in reference_douglas_peucker(track)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        simplified_df = track_simplification(reports(spark, rows))
        assert_same_rows(simplified_df, expected)


def run_simplification(times, positions) -> list[tuple]:
    points_pdf = pd.DataFrame(
        {"time_s": times, "pos": positions, "track_start_s": times[0]}
    )
    simplified_pdf = pd.concat(polyline.simplify_tracks(iter([points_pdf]), 264))
    return list(zip(simplified_pdf.time_s, simplified_pdf.pos))


@pytest.mark.parametrize("array_levels", [0, 2])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 3), st.integers(-4, 4)), min_size=2, max_size=60)
)
def test_convex_hull_simplification_matches_reference_including_ties(
    array_levels, steps
):
    times = list(accumulate(s for s, _ in steps))
    positions = [132 * n for _, n in steps]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(polyline, "_ARRAY_LEVELS", array_levels)
        assert run_simplification(times, positions) == reference_douglas_peucker(
            list(zip(times, positions))
        )


def test_simplifying_jittery_track_takes_near_linear_time():
    def measure_cpu_seconds(n_points: int) -> float:
        times = np.arange(n_points)
        start_time = time.process_time()
        assert len(run_simplification(times, times % 2 * 1000)) == n_points
        return time.process_time() - start_time

    assert measure_cpu_seconds(50_000) < 30 * measure_cpu_seconds(5000)


def test_convoy_candidates_scale_with_convoy_count_not_traffic_density(spark):
    # Vehicles travel in pairs, and in each of nine segments also coincide with about 5% of the others.
    for n_vehicles in (100, 400, 1600):
        entries_df = spark.range(n_vehicles).selectExpr(
            "0 day_no", "id vid", "0 xway", "0 dir", "explode(sequence(0, 9)) seg"
        )
        spread_s = when(col("seg") == 9, 50_000).otherwise(220)
        entries_df = entries_df.withColumn(
            "time_s", pmod(expr("xxhash64(vid DIV 2, seg)"), spread_s)
        )
        assert (
            n_vehicles / 2
            <= find_convoy_candidates(entries_df, 5, 10).count()
            < 0.6 * n_vehicles
        )


def test_signature_filtering_misses_no_convoys(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        make_report(100 * seg + 7 * (vid // 4) + rng.randrange(9), vid, seg=seg)
        for vid in range(40)
        for seg in rng.sample(range(14), 12)
    ]
    rows += [make_report(5000, vid, seg=99) for vid in range(40)]
    rows += [(row[0], row[1] + 100, *row[2:]) for row in rows if row[1] < 5]
    with connect_duckdb(
        write_tables(tmp_path, {"position_reports": with_seq_numbers(rows)})
    ) as connection:
        expected = connection.sql(expected_sql("convoy_groups")).fetchall()
    assert len({row[2] for row in expected}) > 2
    assert_same_rows(convoy_groups(reports(spark, rows)), expected)


@pytest.mark.parametrize("direction", [0, 1])
def test_growing_queue_tail_is_tracked_upstream(spark, direction):
    # Every 30 s another vehicle stops 440 ft behind the last, so the tail moves upstream at 10 mph.
    upstream_sign = 2 * direction - 1
    rows = make_stop_reports(
        0, 99, n=40, pos=100_000, dir=direction
    ) + make_constant_speed_reports(0, 98, 300_000, 60)
    for vid in range(42):
        pos = 200_000 + upstream_sign * 440 * vid
        rows.append(
            make_report(
                30 * vid - 30,
                vid,
                spd=60,
                pos=pos + upstream_sign * 2640,
                dir=direction,
            )
        )
        rows += make_stop_reports(30 * vid, vid, n=40 - vid, pos=pos, dir=direction)

    snapshots = queue_tail_tracking(reports(spark, rows)).orderBy("from_s").collect()
    assert len({snapshot.queue_id for snapshot in snapshots}) == 1
    assert [snapshot.age_s for snapshot in snapshots] == list(range(0, 1200, 60))
    for n, snapshot in enumerate(snapshots):
        assert snapshot.head_pos == 200_000
        assert snapshot.tail_pos == 200_000 + upstream_sign * 440 * (2 * n + 1)
        assert snapshot.tail_upstream_mph == pytest.approx(10)


def test_unobserved_queue_tail_does_not_advance_with_last_vehicles(spark):
    rows = make_constant_speed_reports(
        0, 1, 100_000, 20, n=8
    ) + make_constant_speed_reports(0, 2, 100_500, 20, n=8)
    rows.append(make_report(0, 3, spd=70, pos=97_000))
    tails_df = queue_tail_tracking(reports(spark, rows))
    assert_same_rows(
        tails_df.select("from_s", "tail_pos", "tail_seen", "tail_upstream_mph"),
        [(from_s, 100_000, from_s == 0, None) for from_s in range(0, 240, 60)],
    )


def test_queue_length_is_bounded_for_two_slow_vehicles_on_empty_road(spark):
    rows = make_constant_speed_reports(
        0, 1, 100_000, 30, n=120
    ) + make_constant_speed_reports(0, 2, 100_300, 30, n=120)
    snapshots = queue_tail_tracking(
        reports(spark, [*rows, make_report(0, 3, spd=70, pos=97_000)])
    ).collect()
    assert max(snapshot.length_ft for snapshot in snapshots) == 7 * 1320 + 300
    assert {snapshot.length_ft for snapshot in snapshots if snapshot.age_s > 180} == {
        1320 + 300
    }


def test_queues_separated_in_space_or_time_are_not_merged(spark):
    queue_origins = [(0, 10_000), (0, 50_000), (3600, 10_000)]
    rows = [
        row
        for n, (start_s, pos) in enumerate(queue_origins)
        for vid in (2 * n, 2 * n + 1)
        for row in make_stop_reports(start_s, vid, n=10, pos=pos)
    ]
    queues_df = queue_tail_tracking(reports(spark, rows)).groupBy("queue_id").count()
    assert [queue["count"] for queue in queues_df.collect()] == [5, 5, 5]


def test_repair_restores_corrupted_track(spark):
    ground_truth = make_constant_speed_reports(0, 1, 100_000, 60)
    corruptions = {
        0: {"pos": INT_MIN},
        4: {"pos": 400_000},
        7: {"spd": 999},
        10: {"xway": 99},
        13: {"dir": 2},
        **{n: {"pos": ground_truth[15][-1]} for n in range(16, 21)},
        25: {"spd": 40},
    }
    rows = [
        make_report(row[0], **{"spd": 60, "pos": row[-1], **corruptions.get(n, {})})
        for n, row in enumerate(ground_truth)
    ]
    repaired_df = track_repair(reports(spark, rows + rows[:3]))
    assert_same_rows(
        repaired_df.select(
            "time_s", "track_id", "xway", "dir", "pos", "spd", "repairs"
        ),
        [
            (row[0], 1, 0, 0, row[-1], 60, "".join(corruptions.get(n, "")))
            for n, row in enumerate(ground_truth)
        ],
    )


def test_repair_preserves_genuine_stop(spark):
    rows = (
        make_constant_speed_reports(0, 1, 0, 60, n=5)
        + make_stop_reports(150, n=6, pos=13_200)
        + make_constant_speed_reports(330, 1, 13_200, 60)
    )
    assert track_repair(reports(spark, rows)).where("repairs != ''").count() == 0


def test_repair_separates_vehicles_sharing_an_id(spark):
    slow = make_constant_speed_reports(0, 0, 120_000, 50)
    overtaking = make_constant_speed_reports(7, 0, 100_000, 80)
    oncoming = make_constant_speed_reports(0, 0, 180_000, 60, dir=1)
    del overtaking[9]
    rows = slow + overtaking + oncoming
    tracks_df = (
        track_repair(reports(spark, rows)).groupBy("track_id", "spd", "repairs").count()
    )
    assert_same_rows(tracks_df, [(1, 50, "", 30), (31, 80, "", 29), (60, 60, "", 30)])


@pytest.mark.parametrize("n_trips", [0, 60, 1000])
def test_repair_separates_cloned_id_track_regardless_of_other_trips(spark, n_trips):
    clone_rows = [
        (*row[:3], 1, *row[4:])
        for row in make_constant_speed_reports(15, 1, 300_000, 50)
    ]
    later_trip_rows = [
        row
        for n in range(n_trips)
        for row in make_constant_speed_reports(2000 * (n + 1), 1, 0, 60)
    ]
    repaired_df = track_repair(
        reports(
            spark,
            make_constant_speed_reports(0, 1, 100_000, 60)
            + clone_rows
            + later_trip_rows,
        )
    )
    tracks_df = (
        repaired_df.where("seq <= 60")
        .groupBy("track_id", "xway", "spd", "repairs")
        .count()
    )
    assert_same_rows(tracks_df, [(1, 0, 60, "", 30), (31, 1, 50, "", 30)])


def test_repair_separates_interleaved_vehicles_sharing_an_id_by_position_jumps(spark):
    rows = (
        make_constant_speed_reports(0, 1, 100_000, 60)[::2]
        + make_constant_speed_reports(30, 1, 300_000, 50)[::2]
    )
    tracks_df = (
        track_repair(reports(spark, rows)).groupBy("track_id", "spd", "repairs").count()
    )
    assert_same_rows(tracks_df, [(1, 60, "", 15), (16, 50, "", 15)])


def test_repair_resolves_conflicting_reports_to_one_position_and_correct_speed(spark):
    ground_truth = make_constant_speed_reports(0, 1, 100_000, 60)
    conflicts = [
        make_report(row[0], spd=60, pos=row[-1] + 1500) for row in ground_truth[::14]
    ]
    repaired_df = track_repair(
        reports(spark, [conflicts[1], *ground_truth, *conflicts[::2]])
    )
    assert_same_rows(
        repaired_df.select("time_s", "pos", "spd", "repairs"),
        [(r[0], r[-1], 60, "") for r in ground_truth],
    )
