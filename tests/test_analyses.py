"""Boundary tests for the enforcement and incident analyses, with hand-computed expected results."""

import pytest

from milepost.analytics import enforcement, incidents, stops
from milepost.analytics.journey_times import journey_time_estimates
from tests.support import (
    assert_same_rows,
    make_df,
    make_report,
    reports,
    make_stop_reports,
)


def test_section_control_fines_vehicle_that_underreports_speed(spark):
    def make_trip(vid, ft_per_s):
        return [
            make_report(t, vid, spd=70, pos=52 * 5280 + ft_per_s * t)
            for t in range(0, 181, 30)
        ]

    rows = [*make_trip(1, 132), *make_trip(2, 143), make_report(181, 2, seg=56, pos=0)]
    fines = enforcement.section_speed_fines(reports(spark, rows))
    assert_same_rows(fines, [(0, 180, 2, 0, 0, 25_740, 97.5, 70.0, True)])


def test_null_posted_limit_restores_default_limit(spark):
    limit_history = [
        (1, 0, 0, 5, 100, 70),
        (2, 0, 0, 5, 100, 50),
        (3, 0, 0, 5, 200, None),
    ]
    speeds = {99: 60, 100: 60, 199: 60, 200: 60, 999: 91}
    reports_df = reports(
        spark, [make_report(time, spd=spd, seg=5) for time, spd in speeds.items()]
    )
    fines = enforcement.posted_limit_fines(
        reports_df, make_df(spark, "speed_limits", limit_history)
    )
    assert_same_rows(
        fines.select("time_s", "limit_id", "excess"),
        [(100, 2, 10), (199, 2, 10), (999, 3, 1)],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_speeding_before_accidents_matches_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(stops, "BROADCAST_ROWS", broadcast_rows)
    pre_stop_rows = [
        make_report(-301, spd=100),
        make_report(-300, spd=95),
        make_report(-1, spd=10),
        make_report(-1, spd=20),
    ]
    reports_df = reports(
        spark, pre_stop_rows + make_stop_reports(0) + make_stop_reports(0, vid=2)
    )
    actual = stops.speeding_before_accidents(
        reports_df, stops.materialize_stop_episodes(reports_df)
    )
    assert_same_rows(actual, [(5, 1, 0, 3, 1, 95, 20), (9, 2, 0, 0, 0, None, None)])


def test_long_chain_of_stops_forms_one_incident_with_one_root(spark):
    # Each stop overlaps only its two neighbours, by one second and at the maximum allowed distance.
    rows = [
        row
        for n in range(70)
        for row in make_stop_reports(90 * n, n, pos=500_000 - 5280 * n)
    ]
    episodes = stops.materialize_stop_episodes(reports(spark, rows))
    clusters = (
        incidents.incident_clusters(episodes).drop("episode_id", "vid").distinct()
    )
    assert_same_rows(clusters, [(1, 70, 0, 6300)])
    chains = incidents.secondary_accident_chains(episodes).select("root_id", "depth")
    assert_same_rows(chains, [(1, depth) for depth in range(70)])


def test_parent_selection_skips_stops_of_same_vehicle(spark):
    rows = (
        make_stop_reports(0, 2, pos=9000)
        + make_stop_reports(0, 1, pos=8000)
        + make_stop_reports(90, 1, pos=7000)
    )
    chains = incidents.secondary_accident_chains(
        stops.materialize_stop_episodes(reports(spark, rows))
    )
    assert_same_rows(chains, [(1, None, 1, 0), (5, None, 5, 0), (9, 1, 1, 1)])


def test_journey_crossing_week_boundary_uses_next_week_speeds(spark):
    # The journey departs in the last hour of a week and, at 1 mph, enters the last segment 99 hours later.
    depart_s = -3600
    rows = [make_report(depart_s, spd=1, seg=seg) for seg in range(100)]
    rows.append(make_report(depart_s + 99 * 3600, spd=7, seg=99))
    journeys = journey_time_estimates(reports(spark, rows)).filter(
        f"depart_s = {depart_s}"
    )
    assert_same_rows(journeys, [(0, 0, depart_s, 99 * 3600 + 515, 2)])
