"""Integer arithmetic that is safe over the full 32-bit range, including negative values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def as_bigint(value: ColumnOrName) -> Column:
    """Cast to BIGINT so that sums and differences of 32-bit fields cannot overflow."""
    return column(value).cast("long")


def floor_div(value: ColumnOrName, divisor: int | Column) -> Column:
    return floor(column(value) / divisor)


def ceil_div(value: ColumnOrName, divisor: int | Column) -> Column:
    return ceil(column(value) / divisor)


def abs_diff(a: ColumnOrName, b: ColumnOrName) -> Column:
    return F.abs(as_bigint(a) - as_bigint(b))
