"""Split a stored table into ordered batches to simulate incremental arrival."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

DEFAULT_NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, order_col: str, count: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split the rows into at most `count` consecutive, equal-width ranges of `order_col`."""
    min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
    if min_value is None:
        return [df]
    width = (max_value - min_value) // count + 1
    return [
        df.filter(col(order_col).between(start, min(start + width - 1, max_value)))
        for start in range(min_value, max_value + 1, width)
    ]


def split_into_file_batches(
    lines_df: DataFrame, count: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split the lines into at most `count` batches of whole files, in byte order of file name."""
    name_col = col("file_name")
    file_names_df = (
        lines_df.select(name_col).distinct().repartitionByRange(count, name_col)
    )
    partition_mins = (
        file_names_df.groupBy(spark_partition_id())
        .agg(F.min(name_col).alias("name"))
        .collect()
    )
    lower_bounds = sorted(row.name for row in partition_mins)
    if not lower_bounds:
        return [lines_df]
    bounded_batches = [
        lines_df.filter((name_col >= start) & (name_col < end))
        for start, end in pairwise(lower_bounds)
    ]
    return [*bounded_batches, lines_df.filter(name_col >= lower_bounds[-1])]
