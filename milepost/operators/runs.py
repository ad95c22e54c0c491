"""Gaps-and-islands aggregation: a run is a maximal sequence of consecutive matching rows per key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from milepost.functions.numbers import ColumnOrName, column
from milepost.operators import measures as M
from milepost.operators.blocks import BLOCK_COL, IS_SPLIT_COL, split_hot_keys
from milepost.operators.measures import Measure, Measures

_POSITION_COL = "_position"

# A RowAccessor looks up a row's measures by name. The row may be an input row or an aggregated
# partial run, so a RowPairExpression should compare the end of one with the start of the next.
RowAccessor = Callable[[str], Column]
RowPairExpression = Callable[[RowAccessor, RowAccessor], Column]


def first(value: ColumnOrName) -> Measure:
    """Return a measure that takes the value from a run's first row."""
    return Measure(column(value), lambda values: min_by(values, _POSITION_COL))


def last(value: ColumnOrName) -> Measure:
    """Return a measure that takes the value from a run's last row."""
    return Measure(column(value), lambda values: max_by(values, _POSITION_COL))


def aggregate_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Measures,
    continues_run: RowPairExpression,
    *,
    member: Column | None = None,
    min_rows: int = 1,
    step_totals: Mapping[str, RowPairExpression] | None = None,
) -> DataFrame:
    """Return one row per run of at least `min_rows` rows, with the keys, `n_rows` and the measures.

    Rows that fail the `member` predicate end the current run and are excluded. Each expression in
    `step_totals` is summed over the adjacent row pairs of a run. Runs are detected within blocks
    (see `blocks.split_hot_keys`) and then merged across block boundaries, a step that involves at
    most two partial runs per key and block.
    """
    step_totals = step_totals or {}
    measures = {
        **measures,
        **{name: M.total(lit(0)) for name in step_totals},
        "n_rows": M.count(),
    }
    blocks_df, has_split_keys = split_hot_keys(df, keys, order_by)

    window = Window.partitionBy(*keys, BLOCK_COL).orderBy(*order_by)
    prev_row, curr_row, next_row = (
        _make_row_accessor(measures, window, offset) for offset in (-1, 0, 1)
    )
    member = col(order_by[0]).isNotNull() if member is None else member
    # Flag whether each row is first (_opens) or last (_closes) in a block of a split key, continues
    # the previous row (_joins), or is continued by the next row (_joined).
    marked_df = blocks_df.withColumns(
        {
            "_opens": col(IS_SPLIT_COL) & lag(order_by[0]).over(window).isNull(),
            "_closes": col(IS_SPLIT_COL) & lead(order_by[0]).over(window).isNull(),
            "_joins": lag(member).over(window) & continues_run(prev_row, curr_row),
            "_joined": continues_run(curr_row, next_row),
            **{
                f"_step_{name}": step(prev_row, curr_row)
                for name, step in step_totals.items()
            },
        }
    )
    # Single-row runs are often the majority; if they are too short, drop them before aggregating.
    is_candidate = (
        lit(min_rows <= 1) | col("_joins") | col("_joined") | _is_at_block_boundary()
    )
    boundary_flags = {"_opens": first("_opens"), "_closes": last("_closes")}
    runs_df = _aggregate_marked_runs(
        marked_df.filter(member & is_candidate),
        [*keys, BLOCK_COL],
        window,
        measures | boundary_flags,
        step_totals,
    )

    has_min_rows = col("n_rows") >= min_rows
    if has_split_keys:
        partial_runs_df = runs_df.filter(has_min_rows | _is_at_block_boundary())
        runs_df = _merge_across_blocks(
            partial_runs_df,
            keys,
            M.to_merge_measures(measures),
            continues_run,
            step_totals,
        )
    return runs_df.filter(has_min_rows).select(*keys, *measures)


def _is_at_block_boundary() -> Column:
    return col("_opens") | col("_closes")


def _merge_across_blocks(
    partial_runs_df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    continues_run: RowPairExpression,
    step_totals: Mapping[str, RowPairExpression],
) -> DataFrame:
    """Merge partial runs that continue across a block boundary.

    A key's boundary runs share one window partition; its other runs stay partitioned by block.
    """
    window = Window.partitionBy(*keys, "_group").orderBy(BLOCK_COL, "_run")
    prev_row, curr_row = (
        _make_row_accessor(measures, window, offset) for offset in (-1, 0)
    )
    is_adjacent = (
        col("_opens")
        & lag("_closes").over(window)
        & (lag(BLOCK_COL).over(window) == col(BLOCK_COL) - 1)
    )
    marked_df = partial_runs_df.withColumn(
        "_group", when(~_is_at_block_boundary(), col(BLOCK_COL))
    ).withColumns(
        {
            "_joins": is_adjacent & continues_run(prev_row, curr_row),
            **{
                f"_step_{name}": step(prev_row, curr_row)
                for name, step in step_totals.items()
            },
        }
    )
    return _aggregate_marked_runs(
        marked_df, [*keys, "_group"], window, measures, step_totals
    )


def _make_row_accessor(
    measures: Measures, window: WindowSpec, offset: int
) -> RowAccessor:
    """Return an accessor for the measures of the row at `offset` from the current row."""
    if offset == 0:
        return lambda name: measures[name].value
    return lambda name: lead(measures[name].value, offset).over(window)


def _aggregate_marked_runs(
    marked_df: DataFrame,
    group_cols: Sequence[str],
    window: WindowSpec,
    measures: Measures,
    step_totals: Mapping[str, RowPairExpression],
) -> DataFrame:
    """Start a new `_run` id at each row not marked `_joins`, then aggregate by run."""
    continues_previous = coalesce("_joins", lit(False))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step_measures = {
        name: M.total(
            measures[name].value
            + when(continues_previous, col(f"_step_{name}")).otherwise(0)
        )
        for name in step_totals
    }
    return (
        marked_df.withColumns(
            {
                "_run": count_if(~continues_previous).over(running_window),
                _POSITION_COL: count("*").over(running_window),
            }
        )
        .groupBy(*group_cols, "_run")
        .agg(*M.build_agg_columns({**measures, **step_measures}))
    )
