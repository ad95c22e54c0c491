"""Tests for the physical plan properties that determine how queries scale."""

import contextlib
import io
import re

import pytest

from milepost.plans import catalog
from tests.support import session_settings


def get_query_plan(spark, data_root, query_name: str) -> str:
    with (
        session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}),
        contextlib.redirect_stdout(io.StringIO()) as stdout,
    ):
        catalog()[query_name](spark, str(data_root / "sf0.001")).explain()
    return stdout.getvalue()


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("speed_fines", 0),
        ("report_rejects", 0),
        ("vehicle_sample", 0),
        ("accidents", 1),
        ("report_count_windows", 1),
        ("accident_episodes", 1),
        ("trips", 1),
        ("word_counts", 1),
        ("average_speeds", 2),
        ("track_resampling", 2),
    ],
)
def test_core_queries_have_expected_shuffles_and_no_python_udfs(
    spark, data_root, name, shuffles
):
    plan = get_query_plan(spark, data_root, name)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Pandas|SinglePartition", plan)


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        ("speed_fines", "GreaterThan(spd,90)", "pos"),
        ("average_speeds", "GreaterThanOrEqual(seg,52)", "pos"),
        ("posted_limit_fines", "GreaterThan(spd,", "lane"),
        ("top_speeders", "GreaterThan(spd,90)", "seq"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_root, name, pushed, unread
):
    (scan,) = re.findall(
        "FileScan.*position_reports.*", get_query_plan(spark, data_root, name)
    )
    assert pushed in scan
    assert f"{unread}:" not in scan.partition("ReadSchema")[2]


@pytest.mark.parametrize(
    "name",
    [
        "zone_average_speeds",
        "posted_limit_fines",
        "speed_limit_sweep",
        "collision_pairs",
        "accident_slowdowns",
        "speeding_before_accidents",
    ],
)
def test_range_conditions_run_as_equi_joins(spark, data_root, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_query_plan(spark, data_root, name)
    )


@pytest.mark.parametrize(
    "name", ["accidents", "trips", "shared_vehicle_ids", "running_word_counts"]
)
def test_windows_on_hot_keys_are_partitioned_by_block(
    spark, small_blocks, data_root, name
):
    assert re.search(
        r"hashpartitioning\((vid|word)#\w+, _block",
        get_query_plan(spark, data_root, name),
    )
