"""Tests for text file I/O, scratch storage and stored tables."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, length, raise_error, when

from milepost.analytics.parsing import parse_lines, rejected
from milepost.operators.graph import with_connected_component
from milepost.sources.archive import split_into_batches
from milepost.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    scratch_path,
    scratch_scope,
)
from milepost.sources.stored import AppendTable, KeyedTable
from milepost.sources.text_files import with_line_numbers, read_lines, write_lines
from tests.support import assert_same_rows, make_df, collect_sorted, session_settings

KEY_VALUE_SCHEMA = "key STRING, value INT"


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    def encode_lines(numbers, line_ending="\n"):
        return "".join(f"{n}{line_ending}" for n in numbers).encode()

    (tmp_path / "day10.txt").write_bytes(
        encode_lines(range(3004, 3010), "\r\n").rstrip()
    )
    (tmp_path / "day9.txt").write_bytes(encode_lines(range(4, 3004)))
    (tmp_path / "day08.txt.gz").write_bytes(gzip.compress(encode_lines(range(1, 4))))
    (tmp_path / "day7.txt").touch()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 10
        numbered_df = with_line_numbers(lines_df).select("line_no", "line")
        per_file_df = with_line_numbers(lines_df, per_file=True)
    assert_same_rows(numbered_df, [(n, str(n)) for n in range(1, 3010)])
    assert_same_rows(
        per_file_df.filter("line_no = 2").select("file_name", "line"),
        [("day08.txt.gz", "2"), ("day9.txt", "5"), ("day10.txt", "3005")],
    )


def test_file_names_are_relative_to_input_path(spark, tmp_path):
    input_dir = tmp_path / "two words"
    (input_dir / "gate").mkdir(parents=True)
    (input_dir / "gate" / "a.txt").write_text("x")
    assert read_lines(spark, f"{input_dir}/").first().file_name == "gate/a.txt"
    assert read_lines(spark, f"{input_dir}/gate/a.txt").first().file_name == "a.txt"


def test_written_lines_are_read_back_in_order(spark, tmp_path):
    lines_df = make_df(
        spark, "line_no BIGINT, line STRING", [(30, ' "c" '), (-5, "a"), (7, None)]
    )
    write_lines(lines_df, str(tmp_path / "files"))
    restored_df = with_line_numbers(read_lines(spark, str(tmp_path / "files"))).select(
        "line_no", "line"
    )
    assert_same_rows(restored_df, [(1, "a"), (2, ""), (3, ' "c" ')])


def test_line_with_byte_order_mark_is_still_rejected_after_round_trip(spark, tmp_path):
    # Synthetic report, deliberately corrupted.
    line = "\N{BYTE ORDER MARK}0,1,95,0,1,0,10,52800"
    write_lines(
        make_df(spark, "line_no BIGINT, line STRING", [(1, line)]),
        str(tmp_path / "files"),
    )
    assert (
        rejected(parse_lines(read_lines(spark, str(tmp_path / "files")))).count() == 1
    )


@pytest.mark.parametrize("numbers", [[5], [1, 2], [-(2**63), -1, 0, 0, 7, 2**63 - 1]])
def test_batches_contain_every_row_exactly_once_in_order(spark, numbers):
    batches = split_into_batches(make_df(spark, "n BIGINT", zip(numbers)), "n")
    assert [n for batch_df in batches for (n,) in collect_sorted(batch_df)] == numbers


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_scratch_folder_cleanup_deletes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    with scratch_folder(spark, "work") as scratch_dir:
        scratch_dir.write_text("note", "text")
    assert not scratch_dir.exists()
    assert materialized_df.count() == 3


def test_iteration_keeps_only_final_result_and_scope_exit_deletes_it(spark):
    run_dir = Path(scratch_path(spark, "unused")).parent
    initial_paths = set(run_dir.iterdir())
    with scratch_scope():
        edges_df = spark.range(40).selectExpr(
            "id * 7 % 41 AS a", "(id + 1) * 7 % 41 AS b"
        )
        assert (
            with_connected_component(spark.range(41), "id", edges_df, "part")
            .filter("part = 0")
            .count()
            == 41
        )
        assert len(set(run_dir.iterdir()) - initial_paths) == 1
    assert set(run_dir.iterdir()) == initial_paths


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "log", KEY_VALUE_SCHEMA, "csv")
    assert table.read().count() == 0
    for batch_id in (0, 1, 1):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", batch_id)]), batch_id)
    table.append(make_df(spark, KEY_VALUE_SCHEMA, []), 2)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])
    assert sorted(path.name for path in (tmp_path / "log").iterdir()) == [
        "batch=0",
        "batch=1",
    ]


def test_keyed_table_inserts_updates_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    initial_rows = [("a", 1), ("b", 1), ("c", 1), (None, 1)]
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, initial_rows), 0)
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 2), (None, 2)]),
        1,
        make_df(spark, KEY_VALUE_SCHEMA, initial_rows[:2]),
    )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("ignored", 3)]), 1)

    assert_same_rows(table.read(), [("a", 2), ("c", 1), (None, 2)])
    assert_same_rows(table.read(0), initial_rows)
    assert_same_rows(
        table.read(matching=make_df(spark, "key STRING", zip("ab"))), [("a", 2)]
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), 0)
    updates_df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 2), ("b", 2)]).repartition(2)
    failing_col = when(col("key") == "b", raise_error("lost")).otherwise(col("value"))
    with pytest.raises(Exception, match="lost"):
        table.upsert(updates_df.withColumn("value", failing_col), 1)

    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(updates_df, 1)
    assert_same_rows(table.read(), updates_df)


def test_compaction_preserves_rows_and_deletes_only_current_run_dirs(spark, tmp_path):
    KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"]).upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("old", 0)]), 0
    )
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], fanout=2, history=1)
    for version in range(1, 7):
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [("ab"[version % 2], version)]), version
        )
        assert table.read(version - 1).count() == min(version, 3)

    assert_same_rows(table.read(), [("old", 0), ("a", 6), ("b", 5)])
    assert sorted(
        path.name.split("-")[1] for path in tmp_path.glob("version-*")
    ) == list("0356")
    assert sorted(path.stem for path in tmp_path.glob("ledger/*.json")) == list("056")


def test_deleted_key_stays_deleted_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], fanout=2)
    for version in range(6):
        deletes_df = (
            make_df(spark, KEY_VALUE_SCHEMA, [("0", 0)]) if version == 4 else None
        )
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [(str(version), version)]),
            version,
            deletes_df,
        )
    assert_same_rows(table.read(), [(str(n), n) for n in range(1, 6)])


def test_only_changed_partitions_are_compacted(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], fanout=2, partition=length("key")
    )
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 0), ("bb", 0)]), 0, partitions=[1, 2]
    )
    for version in (1, 2, 3):
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", version)]), version, partitions=[1]
        )
    assert_same_rows(table.read(), [("a", 3), ("bb", 0)])
    assert len(table.read().inputFiles()) == 2
    assert len(list(tmp_path.glob("version-*/partition=2"))) == 1
