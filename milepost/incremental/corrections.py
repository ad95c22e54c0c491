"""Upsert reports by vehicle and second, keeping the latest arrival."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from milepost.functions.clock import day_no
from milepost.incremental.loads import (
    Changes,
    IncrementalTable,
    collect_partition_values,
)
from milepost.operators.sizing import estimate_num_tasks


class CorrectedReports(IncrementalTable):
    """Stores each report's latest version, its first `seq` and the number of versions received."""

    schema = (
        "vid BIGINT, time_s INT, seq BIGINT, spd INT, xway BIGINT, lane INT, dir INT, seg INT,"
        " pos INT, first_seq BIGINT, n_received BIGINT"
    )
    keys = ["time_s", "vid"]
    arrival = "seq"

    def partition(self) -> Column:
        return day_no()

    def changes(self, batch: DataFrame) -> Changes:
        days = collect_partition_values(batch, self.partition())
        existing = self.table.read(
            matching=batch.select(*self.keys).distinct(), partitions=days
        )
        incoming = batch.withColumns({"first_seq": col("seq"), "n_received": lit(1)})
        value_cols = ["spd", "xway", "lane", "dir", "seg", "pos"]
        # Range partitioning by time co-locates a report's versions and a day's rows in one shuffle.
        merged = (
            incoming.unionByName(existing)
            .repartitionByRange(estimate_num_tasks(batch, at_least=1), *self.keys)
            .groupBy(*self.keys)
            .agg(
                F.max("seq").alias("seq"),
                *[max_by(name, "seq").alias(name) for name in value_cols],
                F.min("first_seq").alias("first_seq"),
                F.sum("n_received").alias("n_received"),
            )
        )
        return Changes(merged, days, is_grouped=True)
