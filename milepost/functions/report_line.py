"""The text format of a position report: eight comma-separated 32-bit integers, never quoted."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    get,
    lit,
    split,
    struct,
    transform,
    when,
)

# The fields of a line, in order, with their storage types.
FIELD_TYPES = {
    "time_s": "int",
    "vid": "bigint",
    "spd": "int",
    "xway": "bigint",
    "lane": "int",
    "dir": "int",
    "seg": "int",
    "pos": "int",
}
FIELDS = list(FIELD_TYPES)

# Reason codes for invalid lines.
REASONS = SHORT, NOT_INTEGER, OUT_OF_RANGE = "short", "not_integer", "out_of_range"

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
# Trailing empty fields are ignored, so some text must follow the seventh comma.
_MIN_FIELDS_PATTERN = r"\A(?:[^,]*+,){7},*+[^,]"
# Nine digits always fit in 32 bits. Nearly every line matches and skips per-field validation.
_FAST_PATH_PATTERN = r"\A(?:[+-]?[0-9]{1,9}+,){7}[+-]?[0-9]{1,9}+(?:,|\z)"


def split_fields(line: Column) -> Column:
    """Split a line into its first eight fields, followed by the unsplit remainder, if any."""
    return split(line, ",", len(FIELDS) + 1)


def line_validation_error(line: Column) -> Column:
    """Return a line's first error as a struct of `reason` and `field_no`, or null if valid."""

    def build_error(reason: str, field_no: Column) -> Column:
        return struct(
            lit(reason).alias("reason"), field_no.cast("int").alias("field_no")
        )

    def validate_field(field: Column, index: Column) -> Column:
        return when(
            ~field.rlike(_INTEGER_PATTERN), build_error(NOT_INTEGER, index + 1)
        ).when(field.try_cast("int").isNull(), build_error(OUT_OF_RANGE, index + 1))

    field_errors = transform(
        F.slice(split_fields(line), 1, len(FIELDS)), validate_field
    )
    return (
        when(line.rlike(_FAST_PATH_PATTERN), None)
        .when(line.rlike(_MIN_FIELDS_PATTERN), get(array_compact(field_errors), 0))
        .otherwise(build_error(SHORT, lit(None)))
    )
