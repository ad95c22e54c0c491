"""Shared test data builders and assertion helpers."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from milepost.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
}

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or a table name in `SCHEMAS`."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def make_report(
    time_s, vid=1, *, spd=50, xway=0, lane=1, dir=0, seg=None, pos=None
) -> tuple:
    """Build an eight-field position report. If `seg` or `pos` is omitted, derive it from the other."""
    pos = (seg or 0) * 5280 + time_s % 5280 if pos is None else pos
    return (time_s, vid, spd, xway, lane, dir, pos // 5280 if seg is None else seg, pos)


def make_corridor_reports(
    start_s, vid=1, *, segs=range(52, 57), **fields
) -> list[tuple]:
    """Build reports for a vehicle driving through the corridor, one every 30 seconds."""
    return [
        make_report(start_s + 30 * n, vid, seg=seg, **fields)
        for n, seg in enumerate(segs)
    ]


def make_stop_reports(start_s, vid=1, *, n=4, pos=6000, spd=0, **fields) -> list[tuple]:
    return [
        make_report(start_s + 30 * i, vid, pos=pos, spd=spd, **fields) for i in range(n)
    ]


def with_seq_numbers(rows: Iterable[tuple], first_seq: int = 1) -> list[tuple]:
    return [(seq, *row) for seq, row in enumerate(rows, first_seq)]


def reports(
    spark: SparkSession, rows: Iterable[tuple], first_seq: int = 1
) -> DataFrame:
    """Create a position reports DataFrame with sequence numbers assigned in input order."""
    return make_df(spark, "position_reports", with_seq_numbers(rows, first_seq))


def as_line(fields: Sequence) -> str:
    return ",".join(map(str, fields))


def write_tables(data_dir: Path, tables: dict[str, list]) -> Path:
    """Write every table in `SCHEMAS` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings.

    The keys are unset on exit, so only use settings that the test session leaves at their defaults.
    """
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as plain tuples in ascending order, nulls first."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point columns."""
    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
