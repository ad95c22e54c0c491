"""Helpers for inspecting the physical plans of query results and intermediate table writes."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def capture_write_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that collects the physical plan of every subsequent Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(explain_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def get_fixed_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each shuffle that Spark is not allowed to coalesce."""
    return [int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)]


def plan_before_first_shuffle(plan: str) -> str:
    return plan.rpartition("Exchange")[2]
