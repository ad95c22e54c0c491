"""Base classes for streaming jobs: directory layout, query lifecycle and access to results."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milepost.sources.folders import HadoopFolder
from milepost.sources.inbox import Inbox
from milepost.sources.parallel import in_parallel
from milepost.sources.stored import AppendTable, KeyedTable

# Applied to a job's queries unless already set on the session.
_STREAM_DEFAULTS = {
    # Keep non-expiring state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reduce a hot key to a few sessions per task before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A job that writes output to `output_dir`, and checkpoints and state to `output_dir/_job`.

    A new job with the same directory and source resumes where the previous one stopped.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = str(output_dir)

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, with no trigger or checkpoint configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far as a batch DataFrame."""

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        """Prune the rows and columns that the job does not use. Must be idempotent."""
        return stream_df

    def finish(self) -> None:
        """Signal the end of input so that pending results are emitted. Call after `drain`."""

    def start(self, stream_df: DataFrame, **trigger_options) -> list[StreamingQuery]:
        """Start the queries in the background, passing any options to `DataStreamWriter.trigger`."""
        queries = []
        with _QUERY_START_LOCK, _apply_default_settings(
            stream_df.sparkSession, _STREAM_DEFAULTS
        ):
            for name, writer in self.writers(stream_df).items():
                writer = writer.option(
                    "checkpointLocation", self.work_path(f"checkpoint-{name}")
                )
                queries.append(
                    (
                        writer.trigger(**trigger_options) if trigger_options else writer
                    ).start()
                )
        return queries

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        with ExitStack() as exit_stack:
            queries = self.start(stream_df, availableNow=True)
            for query in queries:
                exit_stack.callback(query.stop)
            for query in queries:
                query.awaitTermination()

    def work_path(self, name: str) -> str:
        return f"{self.folder}/_job/{name}"


class AppendJob(StreamJob):
    """Appends the rows of a streaming query to Parquet files, exactly once."""

    schema: str

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the query to run in append mode."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"rows": parquet_writer(self.transform(stream_df), self.folder)}

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder)


class UpsertJob(StreamJob):
    """Upserts the changed rows of a streaming aggregation into a stored table."""

    schema: str
    keys: list[str]

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._table = KeyedTable(spark, output_dir, self.schema, self.keys)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the aggregation to run in update mode."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        updates_df = self.transform(stream_df)
        return {
            "changes": update_writer(
                updates_df, self._table.upsert, self._table.ledger.has
            )
        }

    def result(self) -> DataFrame:
        return self._table.read()


class MicroBatch:
    """Context for the current micro-batch. `n_rows` is set only if counted before `process`."""

    def __init__(self, spark: SparkSession, batch_id: int, exit_stack: ExitStack):
        self.number = batch_id
        self.n_rows: int | None = None
        self._spark = spark
        self._cleanup = exit_stack

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache `df` until the batch ends."""
        self._cleanup.callback(df.unpersist)
        return df.persist()

    def keep_on_disk(self, df: DataFrame) -> DataFrame:
        """Like `keep`, but persist to executor disk only, leaving memory available for tasks."""
        self._cleanup.callback(df.unpersist)
        return df.persist(StorageLevel.DISK_ONLY)

    def in_parallel(self, *actions: Callable[[], None]) -> None:
        in_parallel(self._spark, *actions)


class ForeachBatchJob(StreamJob):
    """Runs batch operators on each micro-batch, for logic that depends on arrival order.

    Spark's stateful functions send all rows of a key to one task, and its watermark advances only
    between batches. These jobs instead keep small state in stored tables, one version per batch.
    `process` must read the previous batch's versions and write the current batch's, so that
    retrying a batch after a crash produces the same output.
    """

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Process one micro-batch."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "batches": self.narrow(stream_df).writeStream.foreachBatch(self._run_batch)
        }

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as exit_stack:
            self._begin(
                batch_df, MicroBatch(batch_df.sparkSession, batch_id, exit_stack)
            )

    def _begin(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.process(batch_df, batch)


class StatefulForeachBatchJob(ForeachBatchJob):
    """Calls `process` on the output of a query that reads and updates Spark's state store."""

    output_mode = "append"

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the stateful query."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.transform(self.narrow(stream_df)).writeStream.outputMode(
            self.output_mode
        )
        return {"batches": writer.foreachBatch(self._run_batch)}

    def _begin(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        # Materializing the batch commits the state. This must happen exactly once, regardless of
        # what `process` reads.
        batch_df = batch.keep(batch_df)
        batch.n_rows = batch_df.count()
        self.process(batch_df, batch)


class TwoStageJob(ForeachBatchJob):
    """Passes each batch's output to a downstream job, which produces the final result.

    Batch operators cannot feed the state store of their own query. Their output, which matches
    `schema`, is therefore appended to a staging table that `downstream_job` reads as a stream, in
    order and in whole batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        schema: str,
        downstream_job: StreamJob,
    ):
        super().__init__(spark, output_dir)
        self._schema = schema
        self._follower = downstream_job
        self._relay = HadoopFolder(spark, self.work_path("relay"))

    def hand_over(self, df: DataFrame, batch: MicroBatch) -> None:
        AppendTable(self.spark, self._relay.path, self._schema).append(df, batch.number)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            f"relay-{name}": writer
            for name, writer in super().writers(stream_df).items()
        }

    def start(self, stream_df: DataFrame, **trigger_options) -> list[StreamingQuery]:
        upstream_queries = super().start(stream_df, **trigger_options)
        if trigger_options.get("availableNow"):
            for query in upstream_queries:
                query.awaitTermination()
        self._relay.create()
        staged_df = Inbox(self.spark, self._relay.path).stream("parquet", self._schema)
        return upstream_queries + self._follower.start(staged_df, **trigger_options)

    def result(self) -> DataFrame:
        return self._follower.result()


def parquet_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer for Spark's Parquet file sink, whose log commits each batch exactly once."""
    return stream_df.writeStream.format("parquet").option("path", path)


def update_writer(
    aggregated_df: DataFrame,
    write_fn: Callable[[DataFrame, int], None],
    is_committed: Callable[[int], bool],
) -> DataStreamWriter:
    """Return a writer that passes each batch's updated rows and ID to `write_fn` exactly once."""

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if is_committed(batch_id):
            # Spark commits the aggregation state only when the batch is materialized.
            updates_df.write.format("noop").mode("append").save()
        else:
            write_fn(updates_df, batch_id)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. Queries started in this context retain them."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
