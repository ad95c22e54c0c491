"""Mergeable aggregates for two-phase (partial, then final) aggregation."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from milepost.functions.numbers import ColumnOrName, column, as_bigint


@dataclass(frozen=True)
class Measure:
    """A per-row value, its aggregate function and, if different, a function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column], Column] | None = None


Measures = Mapping[str, Measure]


def total(value: ColumnOrName) -> Measure:
    """Sum an integer column, or count the rows where a boolean condition is true."""
    return Measure(as_bigint(value), F.sum)


def count() -> Measure:
    return total(lit(1))


def min_of(value: ColumnOrName) -> Measure:
    return Measure(column(value), F.min)


def max_of(value: ColumnOrName) -> Measure:
    return Measure(column(value), F.max)


def max_by(value: ColumnOrName, order_col: str) -> Measure:
    """Take `value` from the row with the largest `order_col`.

    The measures must also include `max_of(order_col)`, under the same name as that column.
    """
    return Measure(column(value), lambda values: F.max_by(values, order_col))


def build_agg_columns(measures: Measures) -> list[Column]:
    return [
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    ]


def to_merge_measures(measures: Measures) -> Measures:
    """Return measures that merge the partial aggregates produced by `measures`."""
    return {
        name: Measure(col(name), measure.merge or measure.aggregate)
        for name, measure in measures.items()
    }
