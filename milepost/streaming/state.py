"""Non-expiring state backed by Spark's state store, which looks up only the keys in each batch.

A stateful operator processes all rows of a key in one task. To limit skew, each task first reduces
its rows map-side to a few per key, and only those are shuffled.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, max_by, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from milepost.sources.inbox import natural_sort_key

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keys that differ only in this many low-order bits share one state store row and one Python call.
_PAGE_BITS = 10

# A chunk ends at whichever limit is reached first. Reducing it uses several times its size in memory.
_MAX_BATCHES_PER_CHUNK = 100
_MAX_BYTES_PER_CHUNK = 2 << 20


def current_batch_id() -> Column:
    """Return a column containing the ID of the current micro-batch."""

    @arrow_udf("long")
    def batch_id_udf(placeholder: pa.Array) -> pa.Array:
        return pa.array(np.full(len(placeholder), _get_task_batch_id()))

    return batch_id_udf(lit(True))


def running_totals(
    stream_df: DataFrame, key_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return the batch count (`added`) and cumulative count (`total`) for each key in the batch.

    Intended for update mode. If `weight_col` is given, sum that integer column instead of counting.
    """

    def sum_by_key(table: pa.Table) -> pa.Table:
        totals = table.group_by(key_col, use_threads=False).aggregate([("n", "sum")])
        batch_ids = np.full(len(totals), _get_task_batch_id())
        return pa.table(
            {key_col: totals[key_col], "n": totals["n_sum"], "batch": batch_ids}
        )

    one = lit(1).cast("long")
    weight = col(weight_col).cast("long") if weight_col else one
    weighted_df = stream_df.select(key_col, weight.alias("n"), one.alias("batch"))
    schema = weighted_df.schema
    return (
        weighted_df.mapInArrow(
            lambda batches: _reduce_in_chunks(batches, sum_by_key), schema
        )
        .repartition(key_col)
        # Each key must reduce to exactly one row, which holds its full increment for this batch.
        .mapInArrow(
            lambda batches: _reduce_in_chunks(batches, sum_by_key, to_the_end=True),
            schema,
        )
        .groupBy(key_col)
        .agg(max_by("n", "batch").alias("added"), F.sum("n").alias("total"))
    )


def get_previous_rows(
    stream_df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    columns: Sequence[str],
    depth: int,
    file: str | None = None,
) -> DataFrame:
    """Return the last `depth` rows from earlier batches for each key in the current batch.

    Intended for append mode. `order_cols` sorts the rows within a batch; tied rows must come from
    the same task, and keep their input order. The result contains `columns`, which must include the
    key and be non-null integers, plus `age`, which is 1 for the latest row. `file` names a column
    of file names whose natural sort order takes precedence over `order_cols`. That sort key is
    expensive, so it is computed only for the rows that remain after the map-side reduction.
    """
    group_cols = [key_col, file] if file else [key_col]
    projected_df = stream_df.select(
        *dict.fromkeys([*columns, *group_cols, *order_cols])
    )
    order_cols = [*group_cols[1:], *order_cols, "_row"]

    def take_latest_rows(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in (key_col, *order_cols)])
        is_superseded = np.arange(len(table)) < len(table) - depth
        for name in group_cols if is_superseded.any() else []:
            is_superseded[:-depth] &= pc.equal(
                table[name][:-depth], table[name][depth:]
            ).to_numpy()
        return table.filter(~is_superseded)

    def sort_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(["_file_order", *order_cols])

    def merge_latest_rows(acc: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        return (
            sort_rows(pd.concat([acc, pdf], ignore_index=True))
            .groupby(key_col)
            .tail(depth)
        )

    def update_state(
        _, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_rows = sort_rows(reduce(merge_latest_rows, pdfs))[list(columns)].to_numpy(
            np.int64
        )
        state_rows = np.frombuffer(state.get[0] if state.exists else b"", np.int64)
        state_rows = state_rows.reshape(-1, len(columns))
        key_idx = columns.index(key_col)
        all_rows = np.concatenate([state_rows, new_rows])
        all_rows = all_rows[np.argsort(all_rows[:, key_idx], kind="stable")]
        state.update(
            (all_rows[_reverse_row_numbers(all_rows[:, key_idx]) <= depth].tobytes(),)
        )
        is_key_in_batch = np.isin(state_rows[:, key_idx], new_rows[:, key_idx])
        if is_key_in_batch.any():
            rows_with_age = np.column_stack(
                [state_rows, _reverse_row_numbers(state_rows[:, key_idx])]
            )
            yield pd.DataFrame(
                rows_with_age[is_key_in_batch], columns=[*columns, "age"]
            )

    reduced_schema = projected_df.withColumn("_row", lit(0).cast("long")).schema
    result_schema = stream_df.select(*columns, lit(0).alias("age")).schema.toNullable()
    return (
        projected_df.mapInArrow(
            lambda batches: _reduce_in_chunks(
                _with_row_numbers(batches), take_latest_rows
            ),
            reduced_schema,
        )
        .withColumn("_file_order", natural_sort_key(col(file)) if file else lit(0))
        .withColumn("_page", shiftright(key_col, _PAGE_BITS))
        .groupBy("_page")
        .applyInPandasWithState(
            update_state,
            result_schema,
            "rows BINARY",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _reduce_in_chunks(
    batches: Iterable[pa.RecordBatch],
    reduce_fn: Callable[[pa.Table], pa.Table],
    to_the_end: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition in bounded chunks, combining each chunk with the accumulated result.

    The accumulator is flushed once it reaches the chunk size limit. With `to_the_end`, it is
    emitted only after the whole partition has been consumed.
    """
    batches = iter(batches)
    acc_batches = []
    acc_bytes = 0
    while chunk := _take_chunk(batches, max(_MAX_BYTES_PER_CHUNK, acc_bytes)):
        table = pa.Table.from_batches(acc_batches + chunk)
        table = reduce_fn(table).cast(table.schema)
        acc_batches = table.to_batches()
        acc_bytes = table.nbytes
        if acc_bytes >= _MAX_BYTES_PER_CHUNK and not to_the_end:
            yield from acc_batches
            acc_batches, acc_bytes = [], 0
    yield from acc_batches


def _take_chunk(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> list[pa.RecordBatch]:
    """Take record batches until they total at least `n_bytes` or reach the batch count limit."""
    chunk = []
    for batch in islice(batches, _MAX_BATCHES_PER_CHUNK):
        chunk.append(batch)
        n_bytes -= batch.nbytes
        if n_bytes <= 0:
            break
    return chunk


def _with_row_numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        yield batch.append_column(
            "_row", pa.array(np.arange(offset, offset + len(batch)))
        )
        offset += len(batch)


def _reverse_row_numbers(sorted_keys: np.ndarray) -> np.ndarray:
    """Return 1-based row numbers within each key, counting back from the key's last row."""
    return np.searchsorted(sorted_keys, sorted_keys, "right") - np.arange(
        len(sorted_keys)
    )


def _get_task_batch_id() -> int:
    return int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
