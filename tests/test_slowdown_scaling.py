"""Test that traffic behind stops is pre-aggregated before the range join with stop episodes."""

from milepost.analytics import stops
from tests.support import assert_same_rows, make_report, reports, make_stop_reports


def test_preaggregates_to_one_row_per_vehicle_while_active_stops_are_unchanged(
    spark, monkeypatch
):
    point_counts = []
    original_totals_in_ranges = stops.totals_in_ranges

    def spy_totals_in_ranges(points_df, *args):
        point_counts.append(points_df.count())
        return original_totals_in_ranges(points_df, *args)

    monkeypatch.setattr(stops, "totals_in_ranges", spy_totals_in_ranges)
    slow_rows = [
        make_report(second, 3, spd=6, pos=100 + second) for second in range(-20, 200)
    ]
    reports_df = reports(
        spark, make_stop_reports(0, 1) + make_stop_reports(60, 2) + slow_rows
    )
    slowdowns_df = stops.accident_slowdowns(
        reports_df, stops.materialize_stop_episodes(reports_df)
    )
    assert_same_rows(
        slowdowns_df.select("episode_id", "n_reports", "n_vehicles", "avg_spd"),
        [(episode_id, 93, 2, 6 * 91 / 93) for episode_id in (1, 5)],
    )
    assert point_counts == [7]
