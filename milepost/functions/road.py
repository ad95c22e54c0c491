"""Keys and column expressions for expressway positions, directions and speeds."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from milepost.functions.clock import HOUR_S
from milepost.functions.numbers import ColumnOrName, column, as_bigint
from milepost.rules import ROAD_FT, SEGMENT_FT, SPEED_LIMIT, TOP_SPEED

CARRIAGEWAY_KEYS = ["xway", "dir"]
SEGMENT_KEYS = ["xway", "dir", "seg"]


def direction_sign() -> Column:
    """Return 1 if positions increase in the direction of travel (dir 0), otherwise -1."""
    return when(col("dir") == 0, 1).otherwise(-1)


def along(value: ColumnOrName) -> Column:
    """Sign a position or segment so it increases in the direction of travel. Self-inverse."""
    return as_bigint(value) * direction_sign()


def mph(feet_per_second: ColumnOrName) -> Column:
    return column(feet_per_second) * HOUR_S / SEGMENT_FT


def ft_per_s(speed_mph: ColumnOrName) -> Column:
    return column(speed_mph) * SEGMENT_FT / HOUR_S


def is_speeding(limit: int = SPEED_LIMIT) -> Column:
    return col("spd") > limit


def has_plausible_speed(speed_col: str = "spd") -> Column:
    return col(speed_col).between(0, TOP_SPEED)


def is_on_road() -> Column:
    return col("pos").between(0, ROAD_FT - 1)
