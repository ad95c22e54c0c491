"""Text file I/O with deterministic line numbers, despite Spark's parallel, unordered reads."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    substring,
    unhex,
    when,
    zeroifnull,
)

from milepost.operators.ranges import broadcast_if_small
from milepost.sources.inbox import Inbox, file_name, natural_sort_key
from milepost.sources.scratch import materialize

_SPLIT_KEYS = ["file_name", "split_start"]
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Maximum number of file name bytes that fit in one directory name once hex-encoded.
_MAX_NAME_BYTES = 120


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` of a file, or of all files under a directory, with source file metadata.

    `file_name` is relative to the directory, and `split_start` is the byte offset of the input
    split that contains the line.
    """
    return _with_file_metadata(spark.read.text(path, recursiveFileLookup=True), path)


def stream_lines(inbox: Inbox) -> DataFrame:
    """Stream lines from files as they arrive, with the same columns as `read_lines`."""
    return _with_file_metadata(inbox.stream("text"), inbox.path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name` of every file that `read_lines` reads, including empty files."""
    uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    uris_df = spark.createDataFrame(
        [(uri.replace(":///", ":/", 1),) for uri in uris], "uri STRING"
    )
    return uris_df.select(file_name(spark, path, "uri").alias("file_name"))


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. This source cannot replay data after a restart."""
    return (
        spark.readStream.format("socket")
        .options(host=host, port=port)
        .load()
        .toDF("line")
    )


def with_line_numbers(
    lines: DataFrame,
    after: int = 0,
    per_file: bool = False,
    keep: Callable[[DataFrame], DataFrame] = materialize,
    on_counted: Callable[[int], None] | None = None,
) -> DataFrame:
    """Replace `split_start` with `line_no`, numbering from `after` + 1 in natural file name order.

    `lines` is the result of `read_lines` or a micro-batch of `stream_lines`. Its columns may have
    been transformed, but rows must not have been added, dropped or reordered. `keep` persists it so
    the text is read only once. The lines are not shuffled: only the line counts, one row per
    split, are sorted. `on_counted` is called with the total line count. Rows with no source file
    may be unioned after the lines; they are persisted too and get a null `line_no`.
    """
    # The IDs are deterministic because a retried task reads the same splits in the same order.
    lines = keep(lines.withColumn("_row", monotonically_increasing_id()))
    cumulative_window = Window.partitionBy(
        *(["file_name"] if per_file else [])
    ).orderBy(natural_sort_key(col("file_name")), *_SPLIT_KEYS)
    lines_before = F.sum("_lines").over(cumulative_window) - col("_lines") + after
    offsets_df = keep(
        lines.filter(col("split_start").isNotNull())
        .groupBy(*_SPLIT_KEYS)
        .agg(count("*").alias("_lines"), F.min("_row").alias("_first_row"))
        .select(
            *_SPLIT_KEYS,
            "_lines",
            (lines_before + 1 - col("_first_row")).alias("_shift"),
        )
    )
    n_splits, n_lines = offsets_df.agg(count("*"), zeroifnull(F.sum("_lines"))).first()
    if on_counted:
        on_counted(n_lines)
    return (
        lines.join(
            broadcast_if_small(offsets_df.drop("_lines"), n_splits), _SPLIT_KEYS, "left"
        )
        .select((col("_row") + col("_shift")).alias("line_no"), "*")
        .drop("split_start", "_row", "_shift")
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the lines to new text files that read back in `line_no` order.

    Two kinds of invalid line do not round-trip exactly, but remain invalid. A null line is written
    as a blank line. A leading byte order mark (BOM) is doubled, because readers strip one at the
    start of a file.
    """
    lines.orderBy("line_no").select(
        _escape_leading_bom(may_open_file=lit(True))
    ).write.text(folder)


def restore_files(lines: DataFrame, folder: str) -> None:
    """Write the lines to one new text file per `file_name`. Null lines become blank lines.

    A `file_name` can be any string, including one that Spark treats as hidden or that is not a
    valid path. It is therefore hex-encoded into partition directory names, which
    `stream_restored` decodes.
    """
    (max_name_length,) = lines.agg(zeroifnull(F.max(octet_length("file_name")))).first()
    name_bytes = col("file_name").cast("binary")
    partition_cols = {
        f"name{n}": concat(
            lit("x"),
            F.hex(substring(name_bytes, n * _MAX_NAME_BYTES + 1, _MAX_NAME_BYTES)),
        )
        for n in range(max_name_length // _MAX_NAME_BYTES + 1)
    }
    is_first_line = (
        lag("line_no")
        .over(Window.partitionBy(*partition_cols).orderBy("line_no"))
        .isNull()
    )
    (
        lines.withColumns(partition_cols)
        .withColumn("line", _escape_leading_bom(is_first_line))
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line")
        .write.partitionBy(*partition_cols)
        .text(folder)
    )


def stream_restored(inbox: Inbox) -> DataFrame:
    """Stream lines from files written by `restore_files`, decoding the original file names."""
    hex_chunks = regexp_extract_all("file_name", lit("=x([0-9A-F]*)/"))
    return stream_lines(inbox).withColumn(
        "file_name", unhex(array_join(hex_chunks, "")).cast("string")
    )


def _escape_leading_bom(may_open_file: Column) -> Column:
    """Double a leading BOM on lines that may start a file, where a reader would strip it."""
    line = col("line")
    needs_escape = may_open_file & line.startswith(_BYTE_ORDER_MARK)
    return when(needs_escape, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line)


def _with_file_metadata(text_df: DataFrame, path: str) -> DataFrame:
    return text_df.select(
        file_name(text_df.sparkSession, path).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )
