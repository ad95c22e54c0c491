"""Apply vectorised functions to a DataFrame in size-bounded slices of Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text that a task processes at a time. A longer text gets its own slice.
SLICE_SIZE = 2 << 20

BATCH_SETTINGS = {
    # A batch includes the row that exceeds this limit, so leave headroom for it to fit one slice.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_SIZE * 15 // 16),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def use_small_batches(spark: SparkSession) -> None:
    """Configure Spark to read texts and send them to Python in batches of about one slice.

    Default batches have thousands of rows, which for documents is tens of megabytes. An executor
    holds several copies of each batch, on-heap and off-heap, and retains that memory for later jobs.

    The settings stay on the session because Spark only reads them when an action runs. Values
    already set on the session are not overridden.
    """
    for key, value in BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def add_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return the `keep` columns (default: all) followed by those `compute` derives from `source`.

    `compute` receives a slice of the strings or lists in `source` and returns one value per row
    for each field of `schema`. New columns replace existing ones of the same name. Does not shuffle.
    """
    use_small_batches(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    added_names = {name.lower() for name in added_schema.names}
    passthrough_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in added_names
    ]
    input_df = df.select(source, *map(column, passthrough_cols)).toDF(
        *(f"_{i}" for i in range(len(passthrough_cols) + 1))
    )
    output_schema = StructType([*input_df.schema.fields[1:], *added_schema.fields])
    arrow_types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, slice_size):
            values = map(_to_arrow_array, compute(batch.column(0)), arrow_types)
            yield pa.record_batch(
                [*batch.columns[1:], *values], names=output_schema.names
            )

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def flat_map_slices(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Map each slice of `df` to zero or more rows. The first column must hold strings or lists.

    `compute` receives the slice's columns and returns the columns of `schema`.
    """
    use_small_batches(df.sparkSession)
    make_table = make_table_builder(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, slice_size):
            yield from make_table(*compute(*batch.columns)).to_batches()

    return df.mapInArrow(process_batches, schema)


def make_table_builder(schema: str) -> Callable[..., pa.Table]:
    """Return a function that tasks can use to build an Arrow table from one sequence per field."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda *columns: pa.table(
        list(map(_to_arrow_array, columns, arrow_schema.types)), schema=arrow_schema
    )


def bounded_slices(
    batches: Iterable[pa.RecordBatch], max_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about `max_size` bytes or elements in the first column."""
    for batch in batches:
        first_column = batch.column(0)
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(first_column.type)
            else pc.binary_length
        )
        for start, end in bounded_ranges(
            length_fn(first_column).fill_null(0).to_numpy(), max_size
        ):
            yield batch.slice(start, end - start)


def bounded_ranges(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges that total at most `max_size`, or hold one oversized item."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield start, end
        start = end


def broadcast_per_worker(spark: SparkSession, factory: Callable, *args) -> Broadcast:
    """Create a broadcast variable whose value inside tasks is `factory(*args)`.

    Each Python worker builds the value once and reuses it, including its caches, across tasks.
    """
    return spark.sparkContext.broadcast(_PortableDeferredCall(factory, args))


def column(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class _DeferredCall:
    """An object that unpickles to the result of `func(*args)`."""

    def __init__(self, func: Callable, args: tuple):
        self._call = func, args

    def __reduce__(self):
        return self._call


class _PortableDeferredCall(_DeferredCall):
    """A deferred call serialised with cloudpickle, as a broadcast's plain pickle omits the code."""

    def __init__(self, func: Callable, args: tuple):
        super().__init__(pickle.loads, (cloudpickle.dumps(_DeferredCall(func, args)),))


def _to_arrow_array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
