"""Load raw report lines into a typed table."""

from pyspark.sql import DataFrame

from milepost.analytics.parsing import select_valid_lines, rejected
from milepost.sources.parallel import in_parallel


def run_ingest_job(parsed_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the `reports` and `quarantine` Parquet tables, and return `reports`.

    `parsed_df` is the output of `parse_lines`. Each line is written to exactly one of the tables.
    """
    spark = parsed_df.sparkSession
    reports_df = select_valid_lines(parsed_df)
    reports_path = f"{output_dir}/reports"
    in_parallel(
        spark,
        lambda: reports_df.write.parquet(reports_path, mode="overwrite"),
        lambda: rejected(parsed_df).write.parquet(
            f"{output_dir}/quarantine", mode="overwrite"
        ),
    )
    return spark.read.schema(reports_df.schema).parquet(reports_path)
