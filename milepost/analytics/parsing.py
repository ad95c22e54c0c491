"""Parse raw report lines into typed reports. Supports both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, when

from milepost.functions.report_line import (
    FIELD_TYPES,
    FIELDS,
    split_fields,
    line_validation_error,
)

REJECT_SCHEMA = (
    "line_no BIGINT, file_name STRING, line STRING, reason STRING, field_no INT"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate the `line` column, preserving all rows and other columns.

    A valid line is replaced by its eight fields. An invalid line keeps its raw text and gets a
    `reason` ('short', 'not_integer' or 'out_of_range') and the `field_no` that failed validation.
    """
    line = col("line")
    field_columns = {
        name: get("_texts", index).try_cast("int").cast(data_type)
        for index, (name, data_type) in enumerate(FIELD_TYPES.items())
    }
    error_columns = {
        "reason": col("_fault.reason"),
        "field_no": col("_fault.field_no"),
        "line": when(col("_fault").isNotNull(), line),
    }
    return (
        lines.withColumns(
            {"_fault": line_validation_error(line), "_texts": split_fields(line)}
        )
        .withColumns(field_columns | error_columns)
        .drop("_fault", "_texts")
    )


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines with their typed fields."""
    return parsed.filter(col("reason").isNull()).drop("line", "reason", "field_no")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text, rejection reason and failing field."""
    return parsed.filter(col("reason").isNotNull()).drop(*FIELDS)


def to_position_reports(parsed: DataFrame) -> DataFrame:
    """Convert valid lines to position reports, using `line_no` as the arrival order (`seq`)."""
    return select_valid_lines(parsed).withColumnRenamed("line_no", "seq")
