"""Skew-resistant window functions that never process an entire hot key in one task.

Unless stated otherwise, inputs must meet the preconditions of `blocks.split_hot_keys`, which counts
the input rows unless `n_rows` is provided.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lag, lit, sequence, struct, when

from milepost.functions.clock import HOUR_S
from milepost.functions.numbers import floor_div, as_bigint
from milepost.operators.blocks import BLOCK_COL, IS_SPLIT_COL, split_hot_keys
from milepost.operators.combine import union_by_name
from milepost.operators.ranking import top_n_per_key
from milepost.sources.scratch import materialize

TIME_BLOCK_COL = "_clock_block"

_IS_OVERLAP_COL = "_borrowed"
_TIME_BLOCK_S = 4 * HOUR_S

WindowValues = Callable[[str], list[Column]]


def sliding_count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    size: int,
    summarize: Callable[[WindowValues], Sequence[Column | str]],
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per window of `size` consecutive rows of a key, sliding by one row.

    `summarize` returns the output columns. It receives a function that lists a column's values in
    the window, oldest first. Plain column names refer to the window's last row.
    """
    if size < 1:
        raise ValueError("a window holds at least one row")
    window = Window.partitionBy(*keys, BLOCK_COL).orderBy(*order_by)
    lag_cols: dict[str, Column] = {}

    def get_window_values(name: str) -> list[Column]:
        column_lags = {
            f"_{name}_{n}": lag(name, n).over(window) for n in range(size - 1, 0, -1)
        }
        lag_cols.update(column_lags)
        return [col(column) for column in (*column_lags, name)]

    # Overlap rows sort first in their block, so none of them ends a full window.
    is_full = get_window_values(order_by[0])[0].isNotNull()
    output_cols = summarize(get_window_values)
    blocks_df = _split_with_overlap(df, keys, order_by, size - 1, n_rows)
    return blocks_df.withColumns(lag_cols).filter(is_full).select(*output_cols)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """Add `prev_<column>` from the key's preceding row; null for its first row."""
    window = Window.partitionBy(*keys, BLOCK_COL).orderBy(*order_by)
    return (
        _split_with_overlap(df, keys, order_by, 1, n_rows)
        .withColumns({f"prev_{name}": lag(name).over(window) for name in columns})
        .filter(~col(_IS_OVERLAP_COL))
        .drop(BLOCK_COL, IS_SPLIT_COL, _IS_OVERLAP_COL)
    )


def with_lag_within(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    lookback_s: int,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add `prev_<column>` from the key's preceding row if that row is at most `lookback_s` older.

    Rows must be unique per key and `time_s`. A few hours of one key then always fit in a task, so
    blocks are fixed time buckets and the input is read only once. The result is partitioned by the
    keys and the added `TIME_BLOCK_COL`, so further windows over those columns need no shuffle. If
    `n_tasks` is omitted, Spark chooses the number of partitions.
    """
    source_block = floor_div("time_s", _TIME_BLOCK_S)
    last_block = floor_div(as_bigint("time_s") + lookback_s, _TIME_BLOCK_S)
    window = Window.partitionBy(*keys, TIME_BLOCK_COL).orderBy("time_s")
    is_recent = as_bigint("time_s") - lag("time_s").over(window) <= lookback_s
    lag_cols = {
        f"prev_{name}": when(is_recent, lag(name).over(window)) for name in columns
    }
    blocks_df = df.withColumn(
        TIME_BLOCK_COL, explode(sequence(source_block, last_block))
    )
    if n_tasks:
        blocks_df = blocks_df.repartition(n_tasks, *keys, TIME_BLOCK_COL)
    return blocks_df.withColumns(lag_cols).filter(col(TIME_BLOCK_COL) == source_block)


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    n_rows: int | None = None,
) -> DataFrame:
    """Add `output_col`, the running aggregate of `value` per key, including the current row.

    `agg_func` must be able to merge its own partial results, as `sum`, `min` and `max` can. If
    `keys` is empty, the whole table is treated as one sequence.
    """
    blocks_df, has_split_keys = split_hot_keys(
        df.withColumn(output_col, value), keys, order_by, n_rows=n_rows
    )
    if has_split_keys:
        # Add a carry-over row to each block with the aggregate of all earlier blocks. Its ordering
        # columns are null, so it sorts first.
        carryover_df = (
            blocks_df.filter(IS_SPLIT_COL)
            .groupBy(*keys, BLOCK_COL)
            .agg(agg_func(output_col).alias(output_col))
            .withColumn(
                output_col,
                agg_func(output_col).over(Window.partitionBy(*keys).orderBy(BLOCK_COL)),
            )
            .withColumn(BLOCK_COL, col(BLOCK_COL) + 1)
        )
        blocks_df = union_by_name(blocks_df, carryover_df)
    running_window = (
        Window.partitionBy(*keys, BLOCK_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks_df.withColumn(output_col, agg_func(output_col).over(running_window))
        .filter(col(order_by[0]).isNotNull())
        .drop(BLOCK_COL, IS_SPLIT_COL)
    )


def join_as_of(
    df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    row_order: tuple[str, str],
    change_order: tuple[str, str],
) -> DataFrame:
    """Left-join each row to the latest change for its key at or before the row's time.

    `row_order` and `change_order` each name a time column and a unique id column. Ties on time go
    to the change with the highest id. The two sides are unioned and forward-filled instead of
    joined, so the work is linear even for a key with many rows and many changes.
    """
    value_cols = [
        name for name in changes_df.columns if name not in (*keys, *change_order)
    ]
    order_by = ["_time", "_is_row", "_id"]

    def build_sort_columns(time_col: str, id_col: str, is_row: bool) -> list[Column]:
        values = [as_bigint(time_col), lit(is_row), as_bigint(id_col)]
        return [value.alias(name) for value, name in zip(values, order_by)]

    change_struct = struct(*change_order, *value_cols).alias("_change")
    timeline_df = union_by_name(
        df.select("*", *build_sort_columns(*row_order, is_row=True)),
        changes_df.select(
            *keys, *build_sort_columns(*change_order, is_row=False), change_struct
        ),
    )
    return (
        with_running_aggregate(
            materialize(timeline_df), keys, order_by, "_change", F.max, col("_change")
        )
        .filter("_is_row")
        .select(*df.columns, "_change.*")
    )


def _split_with_overlap(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    overlap_rows: int,
    n_rows: int | None = None,
) -> DataFrame:
    """Split hot keys into blocks and copy each block's last `overlap_rows` rows into the next."""
    flagged_df = df.withColumn(_IS_OVERLAP_COL, lit(False))
    blocks_df, has_split_keys = split_hot_keys(
        flagged_df, keys, order_by, overlap_rows, n_rows
    )
    if not has_split_keys:
        return blocks_df
    descending_order = [desc(name) for name in order_by]
    overlap_df = top_n_per_key(
        blocks_df.filter(IS_SPLIT_COL),
        [*keys, BLOCK_COL],
        descending_order,
        overlap_rows,
    )
    return blocks_df.unionByName(
        overlap_df.withColumns(
            {BLOCK_COL: col(BLOCK_COL) + 1, _IS_OVERLAP_COL: lit(True)}
        )
    )
