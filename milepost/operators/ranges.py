"""Range join of a large table of points to integer ranges, as an equi-join on grid cells.

Ranges are inclusive at both ends. For heavily overlapping ranges, see `tiles`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from milepost.functions.numbers import ColumnOrName, floor_div, as_bigint

# Maximum row count at which a narrow table is broadcast.
BROADCAST_ROWS = 1_000_000

CELL_COL = "_cell"

_CELLS_PER_RANGE = 8
_EXPLODE_CHUNK_SIZE = 10_000


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if the guaranteed bound `max_rows` allows it, else a sort-merge join.

    Spark's own choice is unsafe after an explode, as it estimates the size from the unexploded input.
    """
    return rows.hint("broadcast" if max_rows <= BROADCAST_ROWS else "merge")


def explode_range(
    rows: DataFrame, name: str, first: Column, last: Column, spread: bool = False
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last`, dropping empty ranges.

    Long ranges are expanded in chunks, so no row holds a large array. With `spread`, the chunks
    are repartitioned first to distribute a long range across tasks.
    """
    chunks = rows.filter(first <= last).withColumn(
        "_chunk",
        explode(
            sequence(
                as_bigint(first), as_bigint(last), as_bigint(lit(_EXPLODE_CHUNK_SIZE))
            )
        ),
    )
    if spread:
        chunks = chunks.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    chunk_values = sequence(
        col("_chunk"), least(col("_chunk") + _EXPLODE_CHUNK_SIZE - 1, as_bigint(last))
    )
    return chunks.withColumn(name, explode(chunk_values)).drop("_chunk")


def split_into_disjoint_slots(
    ranges: DataFrame, keys: Sequence[str], first: str, last: str
) -> DataFrame:
    """Split each key's ranges at all endpoints into disjoint slots from `slot_first` to `slot_last`.

    Each range covers a run of consecutive `slot` numbers, and there are at most twice as many slots
    as ranges. Only a key's distinct endpoints are shuffled to a single task.
    """

    def build_endpoint(position: Column, delta: int) -> Column:
        return struct(position.alias("slot_first"), lit(delta).alias("change"))

    window = Window.partitionBy(*keys).orderBy("slot_first")
    return (
        ranges.filter(col(first) <= col(last))
        .select(
            *keys,
            inline(
                array(
                    build_endpoint(as_bigint(first), 1),
                    build_endpoint(as_bigint(last) + 1, -1),
                )
            ),
        )
        .groupBy(*keys, "slot_first")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "slot": row_number().over(window),
                "slot_last": lead("slot_first").over(window) - 1,
                "n_ranges": F.sum("change").over(window),
            }
        )
        .filter(col("n_ranges") > 0)
        .select(*keys, "slot", "slot_first", "slot_last")
    )


class RangeGrid:
    """Fixed-width grid sized to a set of ranges. The constructor runs a Spark job to measure them.

    The cell width is proportional to the mean range length. As a result `cells`, which has one row
    per range and overlapping cell (`CELL_COL`), has at most `most_rows` rows (ten times the number
    of ranges), however long individual ranges are.
    """

    def __init__(self, ranges: DataFrame, first: str, last: str):
        ranges = ranges.filter(col(first) <= col(last))
        n_ranges, mean_length = ranges.agg(
            count("*"), avg(as_bigint(last) - as_bigint(first) + 1)
        ).first()
        self._width = math.ceil((mean_length or 1) / _CELLS_PER_RANGE)
        self.most_rows = n_ranges * (_CELLS_PER_RANGE + 2)
        self.cells = explode_range(
            ranges, CELL_COL, self.cell_of(first), self.cell_of(last)
        )

    def cell_of(self, at: ColumnOrName) -> Column:
        return floor_div(at, self._width)


def join_on_grid(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    at: ColumnOrName,
    first: str,
    last: str,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the ranges with the same key that contain it.

    Each point maps to one cell, so the large side is never exploded, nor shuffled if the ranges
    are small enough to broadcast. The two sides must share no column names other than `keys`.
    """
    grid = RangeGrid(ranges, first, last)
    key_aliases = {name: f"_range_{name}" for name in keys}
    cells = broadcast_if_small(
        grid.cells.withColumnsRenamed(key_aliases), grid.most_rows
    )
    join_conditions = [
        *(col(name) == col(alias) for name, alias in key_aliases.items()),
        grid.cell_of(at) == col(CELL_COL),
        as_bigint(at).between(col(first), col(last)),
    ]
    return points.join(cells, join_conditions, how).drop(
        CELL_COL, *key_aliases.values()
    )
