"""Boundary-case tests for queries, using small synthetic inputs and hand-computed results."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from milepost.plans import catalog
from tests.support import (
    INT_MAX,
    INT_MIN,
    assert_same_rows,
    with_seq_numbers,
    make_corridor_reports,
    make_report,
    collect_sorted,
    make_stop_reports,
    write_tables,
)

DAY = 86_400


class QueryCase(NamedTuple):
    """Position reports in arrival order, the expected rows, and any additional input tables."""

    reports: list[tuple]
    expected: list[tuple]
    tables: dict[str, list[tuple]] = {}


def make_trip_reports(vid: int, *points: tuple, **fields) -> list[tuple]:
    """Build one report per (time, position) or (time, position, speed) point."""
    return [
        make_report(t, vid, **dict(zip(("pos", "spd"), rest)), **fields)
        for t, *rest in points
    ]


def make_speeding_report(time_s: int, vid: int = 1, spd: int = 91, **fields) -> tuple:
    return make_report(time_s, vid, spd=spd, **{"seg": 3, **fields})


REGISTRATION_TABLES = {
    "vehicle_registrations": [
        (1, 1, 100, False, 70, "car"),
        (2, 1, 100, False, 71, "car"),
        (2, 1, 100, False, 71, "car"),
        (3, 1, 200, True, 71, "car"),
        (4, 1, 300, False, None, "car"),
        (5, 2, 0, False, 71, "van"),
        (6, 2, 500, False, 72, "van"),
    ]
}
SPEEDING_REPORTS = [
    make_speeding_report(99),
    make_speeding_report(100),
    make_speeding_report(100),
    make_speeding_report(199, spd=95),
    make_speeding_report(200),
    make_speeding_report(300),
    make_speeding_report(150, spd=90),
]
SPEEDING_REPORTS += [make_speeding_report(499, 2), make_speeding_report(500, 2)]

DATA_QUALITY_CASES = {
    "report_file_health": QueryCase(
        [],
        [
            ("a", 3, 1, 0, 0, 1, 7, 7),
            ("b", 4, 0, 1, 1, 1, -5, 7),
            ("c", 1, 1, 0, 0, 0, None, None),
        ],
        {
            "report_lines": [
                (1, "a", "7,1,0,0,0,0,0,0"),
                (2, "a", "+07,1,0,0,0,0,0,0,extra"),
                (3, "a", "7,1,0,0,0,0,0"),
                (4, "b", "7,1,0,0,0,0,0,0"),
                (5, "b", "-5,1,0,0,0,0,0,2147483647"),
                (6, "b", "99,1,0,0,0,0,0,2147483648"),
                (7, "b", "99, 1,0,0,0,0,0,0"),
                (8, "c", None),
            ]
        },
    ),
    "lateness_sweep": QueryCase(
        # The second corridor visit starts 31 s behind the max event time seen, the third 32 s.
        make_corridor_reports(0, 1)
        + make_corridor_reports(89, 2)
        + make_corridor_reports(177, 3),
        [
            (0, 11, 3, 1),
            (31, 14, 3, 2),
            *[(s, 15, 3, 3) for s in (120, 600, 3600, DAY)],
        ],
    ),
    "report_domain_audit": QueryCase(
        [
            make_report(0, spd=100, lane=4, dir=1, pos=527_999),
            make_report(0, spd=100, lane=4, dir=1, pos=527_999),
            make_report(0, spd=0, lane=0, pos=0),
            make_report(DAY - 1, spd=101, lane=5, dir=2, pos=528_000),
            make_report(-1, spd=-1, lane=-1, seg=0, pos=-1),
        ],
        [(-1, 0, 1, 1, 1, 0, 0, 1, 1, 0, 0), (0, 0, 4, 1, 1, 1, 1, 1, 0, 1, 1)],
    ),
    "shared_vehicle_ids": QueryCase(
        make_trip_reports(1, (0, 0), (30, 11_880), (30, 6600))
        + make_trip_reports(
            2, (0, 0), (30, 11_881), (60, 12_000), (90, INT_MAX), (90, INT_MIN)
        ),
        [(2, 4, 3, 30, 90, 2**32 - 1)],
    ),
    "reception_gaps": QueryCase(
        # Vehicle ID 2 is shared: of its two reports at time 0, the later arrival is used.
        make_trip_reports(1, (0, 0), (31, 10), (63, 5280), (363, 10_560), (664, 10_570))
        + make_trip_reports(2, (0, 99_000), (0, 15_840), (30, 15_900)),
        [
            (0, 0, 0, 2, 1, 0.5, 32),
            (0, 0, 1, 1, 1, 1.0, 300),
            (0, 0, 3, 1, 0, 0.0, None),
        ],
    ),
    "speedometer_mismatch": QueryCase(
        # 2,640 ft in 30 s is 60 mph. ID 3 is shared by cars on two roads, so it has no valid step.
        make_trip_reports(
            1, (0, 0, 50), (30, 2640, 49), (60, 5280, 49), (90, 5280, 0), (122, 9000, 0)
        )
        + make_trip_reports(2, (0, 2728, 10), (31, 0, 20))
        + make_trip_reports(3, (0, 0), (30, 2640))
        + make_trip_reports(3, (15, 0), (45, 2640), xway=1),
        [(1, 2, 1, 49.5, 60.0, False), (2, 1, 1, 10.0, 60.0, True)],
    ),
    "wrong_way_runs": QueryCase(
        make_trip_reports(1, (0, 900), (31, 800), (62, 700), (93, 600), (125, 500))
        + make_trip_reports(
            2, (0, 100), (30, 200), (60, 300), (90, 300), (120, 400), dir=1
        )
        + make_trip_reports(
            3, (0, 100), (30, 200), (60, 300), (90, 400), (120, 500), dir=1
        )
        # Another car with the same ID interrupts this run.
        + make_trip_reports(4, (0, 900), (30, 800), (60, 700), (90, 600))
        + make_trip_reports(4, (45, 750), xway=1),
        [(1, 0, 93, 0, 0, 900, 600, 4), (3, 0, 120, 0, 1, 100, 500, 5)],
    ),
}

DETECTOR_AND_WORD_CASES = {
    "report_count_windows": QueryCase(
        make_trip_reports(
            1, (90, 5, 10), (0, 5, 20), (30, 5, 30), (60, 5, 41), (-9, INT_MIN, 0)
        )
        + make_stop_reports(0, 2, n=3),
        [(4, 1, 0, 90, 25.25, 31, 0), (5, 1, -9, 60, 22.75, -20, 2**31 + 5)],
    ),
    "vehicle_scorecard": QueryCase(
        make_corridor_reports(0, spd=90)
        + make_corridor_reports(152, spd=91)
        + make_stop_reports(900, n=5)
        + make_stop_reports(0, 2, n=3),
        [(1, 15, 5, 2, 2, 91.0), (2, 3, 0, 0, 0, None)],
    ),
    "trending_words": QueryCase(
        [],
        [
            (-1, 1, "fog", 2, 0, 2),
            (-1, 2, "ice", 1, 0, 1),
            (0, 1, "ice", 3, 1, 2),
            (0, 2, "caf", 1, 0, 1),
            *[(2, rank, word, 1, 0, 1) for rank, word in enumerate("9_abcdefgh", 1)],
        ],
        {
            "text_lines": [
                (1, -1, "desk", "Fog, fog ice"),
                (2, 0, "desk", "ICE ice fog café"),
                (3, DAY - 1, None, "ice fog"),
                (4, None, "desk", "lost"),
                (5, 2 * DAY, "desk", "ice h g f e d c b a _ 9"),
            ]
        },
    ),
    "stream_word_totals": QueryCase(
        [],
        [
            (None, "fog", 2, 9),
            ("Desk", "fog", 1, 6),
            ("desk", "fog", 3, 8),
            ("desk", "t", 1, 1),
        ],
        {
            "text_lines": [
                (1, 50, "desk", "Fog été fog"),
                (4, None, None, "fog"),
                (5, 0, "desk", None),
                (6, 0, "Desk", "fog"),
                (8, -DAY, "desk", "FOG"),
                (9, 0, None, "fog"),
            ]
        },
    ),
}

ENFORCEMENT_CASES = {
    "speeding_episodes": QueryCase(
        # The non-speeding report at time 70 comes from another car with the same ID.
        [
            make_speeding_report(31, spd=99, seg=4, xway=1),
            make_speeding_report(0),
            make_speeding_report(63),
            make_speeding_report(70, spd=90, xway=5),
            make_speeding_report(93),
        ],
        [(2, 1, 0, 31, 0, 0, 3, 4, 2, 99), (3, 1, 63, 63, 0, 0, 3, 3, 1, 91)]
        + [(5, 1, 93, 93, 0, 0, 3, 3, 1, 91)],
    ),
    "zone_average_speeds": QueryCase(
        [
            make_report(0, spd=60, seg=2),
            make_report(31, spd=61, seg=1, xway=4),
            make_report(63, spd=60, seg=2),
        ],
        [(1, 1, 0, 31, 4, 0, 60.5, True), (2, 1, 0, 31, 4, 0, 60.5, None)]
        + [(5, 1, 0, 0, 0, 0, 60.0, False), (5, 1, 63, 63, 0, 0, 60.0, False)],
        {
            "control_zones": [
                (1, None, 1, 2, 60),
                (2, None, 1, 2, None),
                (3, 0, 1, 2, 60),
                (4, None, 2, 1, 60),
                (5, 0, 2, 2, 60),
            ]
        },
    ),
    "fine_notices": QueryCase(
        SPEEDING_REPORTS,
        [
            (1, 99, 1, 0, 3, 91, "unregistered", None),
            (2, 100, 1, 0, 3, 91, "addressed", 71),
            (4, 199, 1, 0, 3, 95, "addressed", 71),
            (5, 200, 1, 0, 3, 91, "deregistered", None),
            (6, 300, 1, 0, 3, 91, "no_owner", None),
            (8, 499, 2, 0, 3, 91, "addressed", 71),
            (9, 500, 2, 0, 3, 91, "addressed", 72),
        ],
        REGISTRATION_TABLES,
    ),
    "fleet_fines": QueryCase(
        SPEEDING_REPORTS,
        [(71, 3, 2, 95, 100, 499), (72, 1, 1, 91, 500, 500)],
        REGISTRATION_TABLES,
    ),
    "repeat_offenders": QueryCase(
        [
            make_speeding_report(-1, spd=99),
            make_speeding_report(0),
            make_speeding_report(0),
            make_speeding_report(6 * DAY - 1),
            make_speeding_report(6 * DAY),
            make_speeding_report(12 * DAY),
        ]
        + [make_speeding_report(11 * DAY, spd=90)],
        [(1, 5, 3, 4, 99), (1, 6, 3, 4, 91)],
    ),
    "top_speeders": QueryCase(
        [make_speeding_report(0, vid) for vid in range(12)]
        + [
            make_speeding_report(0, 11),
            make_speeding_report(DAY - 1, 20, 99),
            make_speeding_report(-1, 30),
        ],
        [(-1, 0, 1, 30, 1, 91), (0, 0, 1, 11, 2, 91), (0, 0, 2, 20, 1, 99)]
        + [(0, 0, vid + 3, vid, 1, 91) for vid in range(8)],
    ),
    "speeding_rollup": QueryCase(
        [
            make_speeding_report(0),
            make_speeding_report(0),
            make_speeding_report(30, seg=4),
            make_speeding_report(0, 2, 90, dir=7),
        ],
        [
            ("all", None, None, None, 4, 3, 0.75, 2, 1),
            ("road", 0, None, None, 4, 3, 0.75, 2, 1),
            ("direction", 0, 0, None, 3, 3, 1.0, 1, 1),
            ("direction", 0, 7, None, 1, 0, 0.0, 1, 0),
            ("segment", 0, 0, 3, 2, 2, 1.0, 1, 1),
            ("segment", 0, 0, 4, 1, 1, 1.0, 1, 1),
            ("segment", 0, 7, 3, 1, 0, 0.0, 1, 0),
        ],
    ),
    "speed_limit_sweep": QueryCase(
        make_corridor_reports(0, spd=55) + [make_speeding_report(0, 2, 61)],
        [(0, 50, 6, 2, 1), (0, 55, 1, 1, 0), (0, 60, 1, 1, 0)]
        + [(0, limit, 0, 0, 0) for limit in range(65, 101, 5)],
    ),
}

STOP_CASES = {
    "accident_episodes": QueryCase(
        # ID 2 is shared: a late report from the other car splits its stop into two short ones.
        make_stop_reports(30, n=3)
        + [make_report(0, spd=40, xway=2, pos=6000), make_report(9000, spd=0, pos=6000)]
        + make_stop_reports(0, 2, n=6)
        + [make_report(75, 2, pos=99_000)],
        [(4, 1, 0, 9000, 2, 0, 1, 6000, 5, 1)],
    ),
    "accident_slowdowns": QueryCase(
        make_stop_reports(0, pos=5 * 5280)
        + make_stop_reports(0, 2, pos=5 * 5280, dir=1)
        + [
            make_report(0, 3, spd=10, seg=3),
            make_report(90, 3, spd=30, seg=5),
            make_report(91, 4, spd=100, seg=4),
        ]
        + [
            make_report(50, 5, seg=2),
            make_report(50, 6, seg=6),
            make_report(50, 7, seg=4, dir=1),
        ],
        [(1, 0, 0, 5, 2, 1, 20.0, 20.0), (5, 0, 1, 5, 0, 0, None, 0.0)],
    ),
    "accident_hotspots": QueryCase(
        make_stop_reports(0, 1)
        + make_stop_reports(0, 2, n=5)
        + make_stop_reports(0, 3, pos=11_000)
        + make_stop_reports(0, 4, pos=11_000, dir=1)
        + [make_speeding_report(0, 5, seg=1), make_speeding_report(0, 6, 90, seg=1)],
        [(0, 0, 1, 2, 210, 4, 1, 500.0, 1), (0, 0, 2, 1, 90, 1, 0, 1000.0, 2)]
        + [(0, 1, 2, 1, 90, 1, 0, 1000.0, 2)],
    ),
    "accident_detector_recall": QueryCase(
        make_stop_reports(0, 1, n=2)
        + make_stop_reports(0, 2, n=3)
        + make_stop_reports(0, 3, n=4),
        [
            (2, 3, 2, 4, 2, 2 / 3, 0.5),
            (3, 2, 1, 4, 1, 0.5, 0.25),
            (4, 1, 1, 4, 1, 1.0, 0.25),
        ]
        + [(n, 0, 0, 4, 0, None, 0.0) for n in range(5, 9)],
        {
            "patrol_logs": [
                (1, 1, 0, " Collision "),
                (2, 2, 61, "breakdown"),
                (3, 2, 30, "pause"),
                (4, 3, 90, "breakdown"),
                (4, 3, 90, "breakdown"),
                (5, None, 0, "collision"),
            ]
        },
    ),
    "collision_pairs": QueryCase(
        make_stop_reports(90, 7)
        + make_stop_reports(0, 8)
        + make_stop_reports(91, 9)
        + make_stop_reports(90, 5, pos=6001)
        + make_stop_reports(90, 6, dir=1),
        [(1, 5, 7, 8, 0, 0, 6000, 90, 90), (1, 9, 7, 9, 0, 0, 6000, 91, 180)],
    ),
}

TRAFFIC_CASES = {
    "harsh_braking_spots": QueryCase(
        # Two cars at constant speed share ID 0. Later only one reports, and it does brake.
        make_trip_reports(0, (0, 100_000, 70), (30, 103_080, 70), (60, 106_160, 70))
        + make_trip_reports(0, (15, 300_000, 40), (45, 301_760, 40), (75, 303_520, 40))
        + make_trip_reports(0, (900, 0, 70), (930, 2500, 45), (960, 4000, 21))
        + make_trip_reports(1, (0, 5280, 60), (30, 8360, 0))
        + make_trip_reports(2, (0, 5280, 60), (30, 8361, 0)),
        [(0, 0, 0, 2, 1, 1, 25, 0.5), (0, 0, 1, 1, 1, 1, 60, 1.0)],
    ),
    "trips": QueryCase(
        # The report on road 1 comes from another car with the same ID.
        make_trip_reports(
            1, (0, 0, 91), (300, 6000, 90), (330, 5000, 0), (360, 9000, 9), (661, 0, 7)
        )
        + make_trip_reports(1, (345, 99_000, 10), xway=1),
        [
            (1, 0, 360, 0, 0, 0, 1, 5, 1, 40.0, 7000),
            (1, 661, 661, 0, 0, 0, 0, 1, 0, 7.0, 0),
        ],
    ),
    "origin_destination_matrix": QueryCase(
        make_trip_reports(1, (0, 0), (300, 5280), (601, 0), (632, 5280))
        + make_trip_reports(2, (0, 0)),
        [(0, 0, 0, 0, 1, 1, 0.0), (0, 0, 0, 1, 2, 1, 165.5)],
    ),
    "congestion_spells": QueryCase(
        [
            make_report(time_s, vid, spd=spd, seg=1)
            for time_s, spd, vids in [
                (-1, 39, [1, 2, 3]),
                (299, 11, [1, 2, 3, 4]),
                (300, 40, [1, 2, 3]),
                (600, 0, [1, 2, 2]),
                (900, 0, [1, 2, 3]),
            ]
            for vid in vids
        ],
        [(0, 0, 1, -300, 300, 7, 23.0, 4), (0, 0, 1, 900, 1200, 3, 0.0, 3)],
    ),
    "speed_anomalies": QueryCase(
        [
            make_report(300 * n, spd=spd, seg=1)
            for n, spd in enumerate([60, 60, 60, 70, 71], -4)
        ]
        + [make_report(299, spd=99, seg=1)]
        + [
            make_report(300 * n, spd=spd, seg=2)
            for n, spd in enumerate([44, 57, 60, 63, 75])
        ],
        [(0, 0, 1, 0, 2, 71, 60, 0), (0, 0, 2, 0, 1, 44, 60, 3)],
    ),
    "corridor_travel_times": QueryCase(
        make_corridor_reports(-1, 1)
        + make_corridor_reports(0, 2)
        + make_corridor_reports(DAY + 3599, 3, segs=[52, 53, 54, 55, 56, 56])
        + make_corridor_reports(0, 4, segs=range(52, 56)),
        [(0, 0, 0, 2, 135.0, 120, 150), (0, 0, 23, 1, 120.0, 120, 120)],
    ),
    "corridor_peak_occupancy": QueryCase(
        [
            make_report(t, vid, seg=52)
            for t, vid in [(0, 1), (31, 1), (63, 1), (31, 2), (40, 2), (63, 3)]
        ]
        + [make_report(31, 4, seg=51), make_report(10, 1, seg=56, dir=1)],
        [(0, 0, 4, 2, 31, 42), (0, 1, 1, 1, 10, 1)],
    ),
    "track_resampling": QueryCase(
        make_trip_reports(1, (-61, 0, 10), (-57, 10, 20), (244, 0), (600, 7, 8))
        + make_trip_reports(2, (1, 0, 0), (301, 300, 0))
        # ID 3 is shared by cars on two roads, so nothing is interpolated between its reports.
        + make_trip_reports(3, (50, 0)) + make_trip_reports(3, (70, 0), xway=1),
        [(1, -60, 0, 0, 2.5, 12.5), (1, 600, 0, 0, 7.0, 8.0)]
        + [(2, tick, 0, 0, tick - 1.0, 0.0) for tick in range(60, 301, 60)],
    ),
}

CASES = (
    DATA_QUALITY_CASES
    | DETECTOR_AND_WORD_CASES
    | ENFORCEMENT_CASES
    | STOP_CASES
    | TRAFFIC_CASES
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently and yield futures of their rows, keyed by name."""

    def run_query(name: str, data_dir) -> list[tuple]:
        tables = {
            "position_reports": with_seq_numbers(CASES[name].reports),
            **CASES[name].tables,
        }
        return collect_sorted(
            catalog()[name](spark, str(write_tables(data_dir, tables)))
        )

    names = [
        t.callspec.params["name"]
        for t in request.session.items
        if t.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), CASES[name].expected)
