"""Check every catalog query against its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from milepost.operators.blocks import BLOCK_ROWS_SETTING
from milepost.plans import catalog, expected_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted,
    session_settings,
    write_tables,
)

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def kind(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def data_dir(kind, data_root, tmp_path_factory) -> Path:
    if kind == "sample":
        return data_root / "sf0.001"
    tables = generate_edge_case_tables() if kind == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(kind), tables)


@pytest.fixture(scope="module")
def results(request, spark, kind, data_dir) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently and yield futures of their dtypes and rows.

    The edge-case tables use a block size of 5, so all but the smallest keys are split into blocks.
    """

    def run_query(name: str) -> tuple[list, list]:
        result_df = catalog()[name](spark, str(data_dir))
        return result_df.dtypes, collect_sorted(result_df)

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    names = [case["name"] for case in cases if case["kind"] == kind]
    settings = {BLOCK_ROWS_SETTING: "5"} if kind == "awkward" else {}
    with session_settings(spark, settings), ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in catalog() if expected_sql(name)])
def test_query_matches_reference_sql(results, kind, data_dir, name):
    dtypes, rows = results[name].result()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(expected_sql(name))
        expected_types = [
            SPARK_TYPES.get(type_name, type_name.lower())
            for type_name in map(str, expected.types)
        ]
        assert dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(rows, expected.fetchall())
    if kind == "awkward":
        assert rows


@pytest.mark.parametrize("name", [name for name in catalog() if not expected_sql(name)])
def test_query_without_reference_sql_returns_rows_unless_input_is_empty(
    results, kind, name
):
    _, rows = results[name].result()
    assert bool(rows) == (kind != "empty")
