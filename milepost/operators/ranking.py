"""Select the top rows of each group, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number

from milepost.functions.numbers import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the top `n` rows per key, adding a 1-based row number as column `rank` if given."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked_df = df.withColumn("_rank", row_number().over(window)).filter(
        col("_rank") <= n
    )
    return (
        ranked_df.withColumnRenamed("_rank", rank) if rank else ranked_df.drop("_rank")
    )


def get_latest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the largest `order_col` per key. Tied rows must be exact duplicates."""
    value_cols = [name for name in df.columns if name not in (*keys, order_col)]
    return (
        df.groupBy(*keys)
        .agg(
            F.max(order_col).alias(order_col),
            *[max_by(name, order_col).alias(name) for name in value_cols]
        )
        .select(*df.columns)
    )
