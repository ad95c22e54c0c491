"""Apply each row of each incremental batch to a persisted table exactly once."""

import uuid
from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.sources.folders import HadoopFolder
from milepost.sources.scratch import materialize, scratch_scope
from milepost.sources.stored import KeyedTable


class Changes(NamedTuple):
    """The rows to upsert, the affected partitions, and the superseded rows to delete.

    `is_grouped` indicates that each task already holds rows from only a few table partitions.
    """

    rows: DataFrame
    partitions: list[int]
    superseded: DataFrame | None = None
    is_grouped: bool = False


class IncrementalTable(ABC):
    """A persisted table updated in batches. Each batch reads only the partitions it affects.

    A batch's arrival IDs are committed together with its changes, so loading is idempotent:
    batches may arrive out of order, repeat, overlap, interleave, or be retried after a crash. The
    IDs of an earlier batch are read only if its ID range overlaps the new one. Concurrent writers
    are not supported.
    """

    schema: str
    keys: list[str]
    arrival: str

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = KeyedTable(
            spark, table_dir, self.schema, self.keys, partition=self.partition()
        )
        self._arrivals = HadoopFolder(spark, f"{table_dir}/arrivals")

    @abstractmethod
    def partition(self) -> Column:
        """Return the expression that assigns a row to a table partition."""

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> Changes:
        """Compute the table changes for rows that have not been applied yet."""

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, batch_df: DataFrame) -> None:
        min_id, max_id = batch_df.agg(F.min(self.arrival), F.max(self.arrival)).first()
        if min_id is None:
            return
        version = self.table.ledger.latest()
        applied = self.table.ledger.get(version).get("applied", [])
        overlapping = [
            batch_name
            for start, end, batch_name in applied
            if start <= max_id and min_id <= end
        ]
        with scratch_scope():
            if overlapping:
                applied_ids_df = batch_df.sparkSession.read.parquet(
                    *map(self._arrivals.child, overlapping)
                )
                batch_df = materialize(
                    batch_df.join(applied_ids_df, self.arrival, "anti")
                )
                if batch_df.isEmpty():
                    return
            batch_name = uuid.uuid4().hex
            batch_df.select(self.arrival).write.parquet(
                self._arrivals.child(batch_name)
            )
            upserts_df, partitions, superseded_df, is_grouped = self.changes(batch_df)
            applied = [*applied, [min_id, max_id, batch_name]]
            self.table.upsert(
                upserts_df,
                version + 1,
                superseded_df,
                partitions,
                is_grouped,
                applied=applied,
            )


def collect_partition_values(df: DataFrame, partition_col: Column) -> list[int]:
    """Collect the distinct values of a low-cardinality partition column (a day or a bucket)."""
    return [value for (value,) in df.select(partition_col).distinct().collect()]
