"""Input table schemas and readers. Each table is a Parquet file or directory, `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.folders import HadoopFolder

SCHEMAS = {
    "position_reports": (
        "seq BIGINT, time_s INT, vid BIGINT, spd INT, xway BIGINT, lane INT, dir INT, seg INT,"
        " pos INT"
    ),
    "report_lines": "line_no BIGINT, file_name STRING, line STRING",
    "text_lines": "line_no BIGINT, time_s INT, feed STRING, line STRING",
    "documents": "doc_id BIGINT, text STRING",
    "vehicle_registrations": (
        "change_id BIGINT, vid BIGINT, valid_from_s INT, deleted BOOLEAN, owner_id BIGINT,"
        " vehicle_class STRING"
    ),
    "patrol_logs": "log_id BIGINT, vid BIGINT, time_s INT, cause STRING",
    "control_zones": "zone_id BIGINT, xway BIGINT, first_seg INT, last_seg INT, limit_mph INT",
    "speed_limits": (
        "limit_id BIGINT, xway BIGINT, dir INT, seg INT, valid_from_s INT, limit_mph INT"
    ),
}

_SMALL_TABLE_BYTES = 24 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "position_reports")


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it if it is small."""
    return repartition_if_small(
        read_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` across all cores if its source files at `path` are small.

    A small file usually has a single row group, so one task would process all of it. Larger
    tables are returned unchanged.
    """
    spark = df.sparkSession
    is_small = HadoopFolder(spark, path).size() < _SMALL_TABLE_BYTES
    return df.repartition(spark.sparkContext.defaultParallelism) if is_small else df
