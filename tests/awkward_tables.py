"""Small synthetic test tables with many edge cases and corrupt values."""

import random

from tests.support import (
    INT_MAX,
    INT_MIN,
    as_line,
    make_corridor_reports,
    make_report,
    make_stop_reports,
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    reports = _generate_feed(rng)
    texts = [_generate_text(rng) for _ in range(120)]
    return {
        "position_reports": _shuffled(
            rng, [(7 * i - 900, *row) for i, row in enumerate(reports)]
        ),
        "report_lines": _shuffled(rng, _generate_report_lines(rng, reports)),
        "text_lines": [
            (
                3 * i - 50,
                rng.choice([None, -86401, -1, 0, 86400, 300000]),
                rng.choice(_FEEDS),
                text,
            )
            for i, text in enumerate(texts)
        ],
        "documents": list(enumerate(texts)),
        "vehicle_registrations": _with_duplicates(
            rng, [_generate_registration_change(rng, i, reports) for i in range(90)]
        ),
        "patrol_logs": _with_duplicates(
            rng, [_generate_patrol_log(rng, i, reports) for i in range(150)]
        ),
        "control_zones": _ZONES,
        "speed_limits": [_generate_speed_limit(rng, i, reports) for i in range(200)],
    }


_FEEDS = ["north", "North", "", None]
_WORDS = [
    "stop",
    "stop",
    "STOP",
    "Lane_2",
    "it's",
    "Größe",
    "İki",
    "\u212am",
    "42",
    "🚗",
    "x" * 300,
]
_LABELS = [None, "", "  ", " Car", "VAN ", "truck", "collision", " Breakdown ", "pause"]
_INVALID_FIELDS = [
    "",
    " 5",
    "5 ",
    '"5"',
    "5.0",
    "1e3",
    "+-5",
    "-",
    "٥",
    "5\u2028",
    2**31,
    "9" * 40,
]
_ZONES = [
    (1, None, 52, 56, None),
    (2, 0, 53, 55, 60),
    (3, 0, 53, 55, 80),
    (4, 1, 54, 54, 50),
    (5, None, 56, 52, 70),
    (6, 40, 10, 14, 70),
    (7, None, INT_MIN, INT_MAX, 70),
    (8, 2, -3, 70, 55),
]


def _generate_feed(rng: random.Random) -> list[tuple]:
    """Generate reports in arrival order, clustered around day boundaries.

    Includes duplicates, conflicting records and late data.
    """
    rows = []
    for midnight_s in (-86400, 0, 86400, 3 * 86400, 7 * 86400):
        for _ in range(16):
            rows += _generate_trip(
                rng,
                rng.choice([0, 0, 0, *range(1, 9)]),
                midnight_s - rng.randrange(900),
            )
    lead_vehicle_reports = make_corridor_reports(50_000, segs=range(-3, 71), xway=2)
    for vid, delay_s in ((20, 0), (21, 0), (22, 5), (23, 10), (24, 16)):
        rows += [(row[0] + delay_s, vid, *row[2:]) for row in lead_vehicle_reports]
    for i in range(30):
        pos = 280_000 + rng.choice([0, 0, 1, 5280, 5281, 10560, 10561, 15000, 25000])
        start_s, vid = 172_500 + 30 * rng.randrange(20), 30 + i % 22
        rows += make_stop_reports(
            start_s, vid, n=rng.randint(4, 9), pos=pos, dir=rng.choice([0, 1])
        )
    rows += make_stop_reports(
        INT_MIN, 60, pos=INT_MIN, seg=INT_MIN
    ) + make_corridor_reports(INT_MIN, 61, spd=INT_MAX)
    rows += make_stop_reports(
        INT_MIN + 5, 62, pos=INT_MAX, seg=INT_MAX, dir=1, spd=INT_MIN
    )

    rows += [
        (*row[:2], rng.choice([row[2], 95]), *row[3:]) for row in rng.sample(rows, 150)
    ]
    rows.sort(key=lambda row: row[0] + rng.choice([0] * 20 + [31, 32, 70, 100_000]))
    return (
        rows
        + make_corridor_reports(INT_MAX - 120, 61)
        + make_stop_reports(INT_MAX - 90, 60, pos=INT_MAX, seg=3)
    )


def _generate_trip(rng: random.Random, vid: int, time_s: int) -> list[tuple]:
    xway = rng.choice([0, 0, 1])
    direction = rng.choice([0, 1])
    pos, rows = (269_000, 305_000)[direction], []
    for _ in range(rng.randint(2, 7)):
        spd = rng.choice([0, 0, 25, 60, 80, 90, 91, 100])
        reported_fields = {"dir": direction, "spd": spd, "xway": xway}
        if rng.random() < 0.3:
            reported_fields |= rng.choice(
                [{"dir": 1 - direction}, {"dir": 2}, {"spd": 40}, {"xway": 3}]
            )
        for _ in range(rng.randint(1, 6)):
            fields = {
                **reported_fields,
                "pos": pos,
                "seg": pos // 5280,
                "lane": rng.randint(0, 4),
            }
            if rng.random() < 0.03:
                corrupt_field = rng.choice(["pos", "spd", "seg", "lane"])
                fields[corrupt_field] = rng.choice([INT_MIN, -1, INT_MAX])
            rows.append(make_report(time_s, vid, **fields))
            time_s += rng.choice([30] * 30 + [0, 1, 29, 31, 31, 32, 300, 301])
            pos += spd * 44 * (1 - 2 * direction)
    return rows


def _generate_report_lines(rng: random.Random, reports: list[tuple]) -> list[tuple]:
    lines = []
    for i, row in enumerate(reports):
        fields = [f"{value:+025d}" if rng.random() < 0.01 else value for value in row]
        suffix = rng.choice([""] * 9 + [",", ',"note",x'])
        lines.append((f"gate {i // 400 % 4}/é=%.csv", as_line(fields) + suffix))
        if i // 400 % 4 == 1 and rng.random() < 0.2:
            fields[rng.randrange(8)] = rng.choice(_INVALID_FIELDS)
            incomplete_lines = [None, "", ",,,,,,,,", as_line(row[:7])]
            lines.append(
                (
                    lines[-1][0],
                    rng.choice([as_line(fields) + suffix] * 4 + incomplete_lines),
                )
            )
    return [
        (5 * i - 40, *line)
        for i, line in enumerate(lines + [("", as_line(reports[0]))])
    ]


def _generate_text(rng: random.Random) -> str | None:
    words = [
        rng.choice([*_WORDS, f"w{rng.randrange(30)}", "w1"])
        for _ in range(rng.randrange(9))
    ]
    return (
        None
        if rng.random() < 0.1
        else rng.choice([" ", "\t", "--", "\u00a0"]).join(words)
    )


def _generate_registration_change(
    rng: random.Random, change_id: int, reports: list[tuple]
) -> tuple:
    time_s, vid, *_ = rng.choice([row for row in reports if row[2] > 90][::25])
    owner = rng.choice([None, 1, 2, 3])
    valid_from_s = time_s + rng.randint(0, 1)
    return (
        change_id,
        vid,
        valid_from_s,
        rng.random() < 0.2,
        owner,
        rng.choice(_LABELS),
    )


def _generate_patrol_log(
    rng: random.Random, log_id: int, reports: list[tuple]
) -> tuple:
    time_s, vid, *_ = rng.choice([row for row in reports[:-4] if row[2] == 0])
    return (
        log_id,
        rng.choice([vid] * 9 + [None]),
        time_s + rng.randint(0, 1),
        rng.choice(_LABELS),
    )


def _generate_speed_limit(
    rng: random.Random, limit_id: int, reports: list[tuple]
) -> tuple:
    time_s, _, _, xway, _, direction, seg, _ = rng.choice(reports[20:-20:15])
    return (limit_id, xway, direction, seg, time_s, rng.choice([None, 25, 60, 100]))


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return _shuffled(rng, rows + rng.sample(rows, len(rows) // 5))


def _shuffled(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rng.sample(rows, len(rows))
