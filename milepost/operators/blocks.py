"""Range-partition the rows of hot keys into blocks that are contiguous in a sort order.

Salting distributes a hot key randomly, which breaks order-dependent operations such as windows
and run detection. Blocks keep adjacent rows together, so only block boundaries need special handling.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

# Columns added by `split_hot_keys`: the row's block id, and whether its key was split.
BLOCK_COL = "_block"
IS_SPLIT_COL = "_is_cut"

# Spark config key that overrides the target number of rows per block.
BLOCK_ROWS_SETTING = "spark.milepost.blockRows"

# Up to this many rows, processing in a single task is faster than sampling and splitting.
_MIN_ROWS_TO_SPLIT = 250_000
_TARGET_BLOCKS = 100
_MAX_BLOCK_ROWS = 4_000_000
_MAX_BLOCKS = 50_000
_SAMPLES_PER_BLOCK = 32


class BlockedRows(NamedTuple):
    """Rows with their block ids. `has_seams` is true if any key was split across blocks."""

    rows: DataFrame
    has_seams: bool


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    min_block_rows: int = 1,
    n_rows: int | None = None,
) -> BlockedRows:
    """Split hot keys into consecutively numbered blocks. A key that fits in one task gets one block.

    Every block of a key except the last has at least `min_block_rows` rows. The `keys` and `order_by`
    columns must be non-null integers, booleans or strings, and together must uniquely identify a row.
    `df` is counted and sampled eagerly, so it should be materialized or cheap to recompute.
    Pass `n_rows` to skip the count. It is only used to size the blocks, so an estimate is enough.
    """
    if df.isStreaming:
        raise ValueError(
            "this needs a table; for a stream, use a job from milepost.streaming"
        )
    unsplit = BlockedRows(
        df.withColumns({BLOCK_COL: lit(0), IS_SPLIT_COL: lit(False)}), has_seams=False
    )
    if n_rows is None:
        n_rows = df.count()
    block_size = max(_choose_block_size(df, n_rows), min_block_rows)
    if n_rows <= block_size:
        return unsplit

    # Every `stride`-th sampled row of a key ends a block. Rare keys have too few samples to be split.
    stride = max(min(_SAMPLES_PER_BLOCK, block_size), min_block_rows)
    sample_df = df.select(*keys, *order_by).sample(stride / block_size, seed=0)
    sort_key = struct(*keys, *order_by)
    key_hash = xxhash64(*keys) if keys else lit(0)
    boundary_rows = (
        sample_df.withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(col("_rank") % stride == 0)
        .select(sort_key.alias("place"), key_hash.alias("key_hash"))
        .collect()
    )
    if not boundary_rows:
        return unsplit

    flagged_df = df.withColumn(
        IS_SPLIT_COL, key_hash.isin(sorted({row.key_hash for row in boundary_rows}))
    )
    boundaries = [row.place.asDict() for row in sorted(boundary_rows)]
    blocked_df = _assign_block_ids(
        flagged_df, when(col(IS_SPLIT_COL), sort_key), boundaries, sample_df.schema
    )
    return BlockedRows(blocked_df, has_seams=True)


def _choose_block_size(df: DataFrame, n_rows: int) -> int:
    """Return a block size that limits the boundaries collected to the driver to about `_MAX_BLOCKS`."""
    if configured_size := df.sparkSession.conf.get(BLOCK_ROWS_SETTING, None):
        target_size = int(configured_size)
    elif n_rows <= _MIN_ROWS_TO_SPLIT:
        target_size = n_rows
    else:
        target_size = min(n_rows // _TARGET_BLOCKS, _MAX_BLOCK_ROWS)
    return max(target_size, n_rows // _MAX_BLOCKS)


def _assign_block_ids(
    df: DataFrame, sort_key: Column, boundaries: list[dict], sort_key_schema: StructType
) -> DataFrame:
    """Set `BLOCK_COL` to the number of sorted `boundaries` that are less than `sort_key`.

    Uses a binary search with one projection per level, because a higher-order function would
    disable whole-stage codegen. Filter on `IS_SPLIT_COL` rather than `BLOCK_COL`: predicate
    pushdown inlines each level twice into the next, so the expression grows exponentially.
    """
    df = df.withColumns({"_place": sort_key, BLOCK_COL: lit(0)})
    for height in reversed(range(len(boundaries).bit_length())):
        level_pivots = boundaries[2**height - 1 :: 2 ** (height + 1)]
        pivot = get(
            from_json(lit(json.dumps(level_pivots)), ArrayType(sort_key_schema)),
            BLOCK_COL,
        )
        branch_bit = when(pivot < col("_place"), 1).otherwise(0)
        df = df.withColumn(BLOCK_COL, 2 * col(BLOCK_COL) + branch_bit)
    return df.drop("_place")
