"""Helpers for network time: integer seconds since midnight of day 0, possibly negative."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, timestamp_seconds, unix_seconds

from milepost.functions.numbers import ColumnOrName, floor_div, as_bigint

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400

# Traffic conditions are aggregated in five-minute slots.
SLOT_S = 300

# The earliest time that fits in a signed 32-bit integer.
MIN_TIME_S = -(2**31)

# Watermarks start at the epoch and would drop negative times, so event time is shifted by enough
# whole days to put MIN_TIME_S after the epoch.
_EVENT_TIME_SHIFT_S = 25_000 * DAY_S


def day_no(time_col: ColumnOrName = "time_s") -> Column:
    return floor_div(time_col, DAY_S).cast("int")


def hour_of_day(time_col: ColumnOrName = "time_s") -> Column:
    return pmod(floor_div(time_col, HOUR_S), lit(24)).cast("int")


def slot_start(time_col: ColumnOrName = "time_s", length_s: int = SLOT_S) -> Column:
    """Round `time_col` down to a multiple of `length_s`."""
    return floor_div(time_col, length_s) * length_s


def event_time(time_col: ColumnOrName = "time_s") -> Column:
    """Convert network time to a shifted timestamp for Spark's windows and watermarks."""
    return timestamp_seconds(as_bigint(time_col) + _EVENT_TIME_SHIFT_S)


def clock_seconds(timestamp: ColumnOrName) -> Column:
    """Convert an `event_time` timestamp back to network time in seconds."""
    return unix_seconds(timestamp) - _EVENT_TIME_SHIFT_S
