"""Output tables written as a sequence of numbered, idempotent commits.

Superseded files are deleted only by the instance that wrote them. Files from earlier runs are
never modified or deleted.
"""

import json
import uuid
from collections import deque
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.types import StructType

from milepost.operators.ranking import top_n_per_key
from milepost.sources.folders import HadoopFolder

# Number of versions before the latest that stay readable, for slow readers and retried batches.
RETAINED_VERSIONS = 10

_PARTITION_COL = "partition"


class CommitLog:
    """One JSON metadata file per commit, numbered from 0. Version -1 is the empty initial state."""

    def __init__(
        self, spark: SparkSession, path: str, history: int = RETAINED_VERSIONS
    ):
        self._folder = HadoopFolder(spark, path)
        self._history = history
        self._written: deque[int] = deque()

    def has(self, version: int) -> bool:
        return self._folder.has(f"{version}.json")

    def latest(self) -> int:
        names = (name.removesuffix(".json") for name in self._folder.names())
        return max((int(name) for name in names if name.isdigit()), default=-1)

    def get(self, version: int) -> dict:
        return (
            json.loads(self._folder.read_text(f"{version}.json"))
            if version >= 0
            else {}
        )

    def put(self, version: int, metadata: dict) -> None:
        """Commit a version. The first write wins, since a retry produces the same result."""
        if self.has(version):
            return
        self._folder.write_text(f"{version}.json", json.dumps(metadata))
        self._written.append(version)
        while self._written[0] < version - self._history:
            self._folder.remove(f"{self._written.popleft()}.json")


class AppendTable:
    """Append-only table with one `batch=<id>` directory per non-empty batch.

    Appends are atomic and idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self._folder = HadoopFolder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._format = file_format

    def has(self, batch_id: int | str) -> bool:
        return self._folder.has(f"batch={batch_id}")

    def append(self, rows: DataFrame, batch_id: int | str) -> None:
        if self.has(batch_id):
            return
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        observation = Observation()
        rows = rows.select(*self._schema.names).observe(
            observation, count("*").alias("n_rows")
        )
        rows.write.save(self._folder.child(staging_dir), self._format)
        if observation.get["n_rows"]:
            self._folder.rename(staging_dir, f"batch={batch_id}")
        else:
            self._folder.remove(staging_dir)

    def read(self) -> DataFrame:
        spark = self._folder.spark
        if not self._folder.exists():
            return _create_empty_df(spark, self._schema)
        df = spark.read.load(self._folder.path, self._format, self._schema)
        return df.select(*self._schema.names)


class _PartitionDelta(NamedTuple):
    """The files one version wrote for one partition, covering `n_versions` versions of changes."""

    partition: int
    n_versions: int
    folder: str


class KeyedTable:
    """A merge-on-read Parquet table with one row per key and versions numbered from 0.

    Each version writes only its changed rows to a new directory and becomes visible once it is
    recorded in the commit log. Partial writes are therefore never read, and a committed version is
    never applied twice. Reads resolve each key to its latest version. Tiered compaction limits the
    number of directories: every `fanout` deltas of a partition are merged into one, every `fanout`
    of those are merged again, and so on.

    `partition` is an integer expression over the row; without it the table has a single partition.
    With empty `keys`, the table is append-only and reads need no shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: list[str],
        fanout: int = 8,
        history: int = RETAINED_VERSIONS,
        partition: Column | None = None,
    ):
        if fanout < 2 or history < 1:
            raise ValueError("fanout must be at least 2 and history at least 1")
        self._folder = HadoopFolder(spark, path)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _removed BOOLEAN, _version BIGINT"
        )
        self._columns = self._stored_schema.names[:-2]
        self._keys = keys
        self._fanout = fanout
        self._history = history
        self._partition = partition
        self._written: dict[str, int] = {}
        self.ledger = CommitLog(spark, self._folder.child("ledger"), history)

    def read(
        self,
        version: int | None = None,
        matching: DataFrame | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest.

        `partitions` prunes the scan to those partitions. `matching` filters the rows with a semi
        join and must contain only key columns.
        """
        deltas = self._parts(self.ledger.latest() if version is None else version)
        deltas = [
            delta
            for delta in deltas
            if partitions is None or delta.partition in partitions
        ]
        df = self._scan(deltas)
        if matching is not None:
            df = df.join(matching, matching.columns, "semi")
        if len(deltas) > len({delta.partition for delta in deltas}):
            df = self._newest(df)
        return df.filter(~col("_removed")).select(*self._columns)

    def upsert(
        self,
        rows: DataFrame,
        version: int,
        removed: DataFrame | None = None,
        partitions: Collection[int] = (0,),
        is_clustered: bool = False,
        **metadata,
    ) -> None:
        """Commit the next version: delete the rows in `removed`, then upsert `rows`.

        `partitions` lists the affected partitions; no others are read or compacted. Set
        `is_clustered` if each task holds rows of only a few partitions, to skip the shuffle before
        writing.
        """
        changes_df = self._stamped(rows, version)
        if removed is not None:
            changes_df = changes_df.union(self._stamped(removed, version, removed=True))
        deltas = self._parts(version - 1)
        compacted_deltas = [
            delta
            for partition_id in partitions
            for delta in self._due(deltas, partition_id)
        ]
        if compacted_deltas:
            changes_df = self._newest(self._scan(compacted_deltas).union(changes_df))
        retained_deltas = [delta for delta in deltas if delta not in compacted_deltas]
        self._commit(
            changes_df,
            version,
            retained_deltas,
            compacted_deltas,
            metadata,
            is_clustered and not compacted_deltas,
        )

    def replace(self, rows: DataFrame, version: int, **metadata) -> None:
        """Commit the next version, overwriting the table with `rows`."""
        self._commit(self._stamped(rows, version), version, [], [], metadata)

    def drop_history(self) -> list[str]:
        """Expire all versions except the latest.

        Returns the unreferenced directories written by other instances, which are not deleted.
        """
        referenced_dirs = {delta.folder for delta in self._parts(self.ledger.latest())}
        self._remove(self._written.keys() - referenced_dirs)
        version_dirs = (
            name for name in self._folder.names() if name.startswith("version-")
        )
        return sorted(
            self._folder.child(name)
            for name in version_dirs
            if name not in referenced_dirs
        )

    def _due(
        self, deltas: list[_PartitionDelta], partition: int
    ) -> list[_PartitionDelta]:
        """Return the most recent deltas of a partition that its next write should compact."""
        partition_deltas = [delta for delta in deltas if delta.partition == partition]
        n_changes, tier_size = (
            sum(delta.n_versions for delta in partition_deltas) + 1,
            1,
        )
        while n_changes % (tier_size * self._fanout) == 0:
            tier_size *= self._fanout
        return [delta for delta in partition_deltas if delta.n_versions < tier_size]

    def _commit(
        self,
        rows: DataFrame,
        version: int,
        retained_deltas: list[_PartitionDelta],
        compacted_deltas: list[_PartitionDelta],
        metadata: dict,
        is_clustered: bool = False,
    ) -> None:
        if self.ledger.has(version):
            return
        version_dir = f"version-{version}-{uuid.uuid4().hex[:8]}"
        new_deltas = [
            _PartitionDelta(
                partition_id,
                1
                + sum(
                    d.n_versions
                    for d in compacted_deltas
                    if d.partition == partition_id
                ),
                version_dir,
            )
            for partition_id in self._write(
                rows, self._folder.child(version_dir), is_clustered
            )
        ]
        self.ledger.put(version, {**metadata, "parts": retained_deltas + new_deltas})
        self._written[version_dir] = version

        oldest_readable = version - self._history
        if expired_dirs := {
            name
            for name, dir_version in self._written.items()
            if dir_version < oldest_readable
        }:
            self._remove(
                expired_dirs.difference(
                    delta.folder for delta in self._parts(oldest_readable)
                )
            )

    def _remove(self, version_dirs: set[str]) -> None:
        for name in version_dirs:
            del self._written[name]
            self._folder.remove(name)

    def _write(self, rows: DataFrame, path: str, is_clustered: bool) -> list[int]:
        """Write one subdirectory per partition and return the partition IDs."""
        if self._partition is None:
            rows.write.parquet(f"{path}/{_PARTITION_COL}=0")
            return [0]
        rows = rows.withColumn(_PARTITION_COL, self._partition)
        if is_clustered:
            # The writer sorts by partition anyway, and also sorting by key produces smaller files.
            clustered_df = rows.sortWithinPartitions(_PARTITION_COL, *self._keys)
        else:
            clustered_df = rows.hint("rebalance", _PARTITION_COL)
        clustered_df.write.partitionBy(_PARTITION_COL).parquet(path)
        names = HadoopFolder(self._folder.spark, path).names()
        return [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(_PARTITION_COL)
        ]

    def _parts(self, version: int) -> list[_PartitionDelta]:
        return [
            _PartitionDelta(*entry)
            for entry in self.ledger.get(version).get("parts", [])
        ]

    def _scan(self, deltas: list[_PartitionDelta]) -> DataFrame:
        spark = self._folder.spark
        if not deltas:
            return _create_empty_df(spark, self._stored_schema)
        paths = [
            self._folder.child(f"{d.folder}/{_PARTITION_COL}={d.partition}")
            for d in deltas
        ]
        return spark.read.schema(self._stored_schema).parquet(*paths)

    def _stamped(
        self, rows: DataFrame, version: int, removed: bool = False
    ) -> DataFrame:
        return rows.select(
            *self._columns,
            lit(removed).alias("_removed"),
            lit(version).cast("long").alias("_version"),
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Deduplicate to the latest row per key and partition.

        A key that moves to another partition leaves a tombstone in the old one.
        """
        if not self._keys:
            return rows
        dedup_keys = (
            self._keys if self._partition is None else [*self._keys, self._partition]
        )
        return top_n_per_key(rows, dedup_keys, [desc("_version"), "_removed"], 1)


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)
