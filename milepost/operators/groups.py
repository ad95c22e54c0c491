"""Add group-level aggregates to every row of a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

from milepost.operators import measures as M

_SALT_BUCKETS = 4096


def with_group_totals(
    df: DataFrame, keys: Sequence[str], measures: M.Measures, row_id_col: str
) -> DataFrame:
    """Add `measures` like an unordered window over `keys`, salting by `row_id_col` to avoid skew.

    Only a group's partial aggregates, one per salt, are shuffled to a single task. `df` is read twice.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(row_id_col), lit(_SALT_BUCKETS)))
    window = Window.partitionBy(*keys)
    merge_exprs = {
        name: measure.aggregate(measure.value).over(window)
        for name, measure in M.to_merge_measures(measures).items()
    }
    totals = (
        salted_df.groupBy(*keys, "_salt")
        .agg(*M.build_agg_columns(measures))
        .withColumns(merge_exprs)
    )
    return salted_df.join(totals, [*keys, "_salt"]).select(*df.columns, *measures)
