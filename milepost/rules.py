"""Business rules for the road network. Speeds are in mph, positions in feet, times in seconds."""

from dataclasses import dataclass

# Thresholds for the three detectors.
SPEED_LIMIT = 90
STOP_REPORTS = 4
CORRIDOR_FIRST_SEG = 52
CORRIDOR_LAST_SEG = 56
REPORT_GAP_S = 31

# Allowed lateness: the streaming average-speed job drops reports that are later than this.
LATENESS_S = 31

# A gap between reports longer than this ends a journey.
TRIP_GAP_S = 300

# Layout of an expressway.
SEGMENT_FT = 5280
SEGMENTS = 100
ROAD_FT = SEGMENTS * SEGMENT_FT
EXIT_LANE = 4

# The highest speed that a working device reports.
TOP_SPEED = 100


@dataclass(frozen=True)
class Corridor:
    """A road section under average-speed control. A reporting gap over `gap_s` ends a visit."""

    first_seg: int = CORRIDOR_FIRST_SEG
    last_seg: int = CORRIDOR_LAST_SEG
    gap_s: int = REPORT_GAP_S

    def __post_init__(self) -> None:
        # The segments covered by a visit are stored as a bitmask in a single BIGINT.
        if not 1 <= len(self.segments) <= 63:
            raise ValueError(
                "a corridor has 1 to 63 segments; use a control zone for more"
            )
        if self.gap_s < 1:
            raise ValueError("gap_s must be at least one second")

    @property
    def segments(self) -> range:
        return range(self.first_seg, self.last_seg + 1)


CORRIDOR = Corridor()
