"""Streaming average-speed control, with late-report capture and backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from milepost.analytics.corridor import VISIT_SCHEMA, filter_to_corridor, visit_measures
from milepost.analytics.detectors import (
    AVERAGE_SPEED_SCHEMA,
    average_speeds,
    average_speeds_from_visits,
)
from milepost.analytics.lateness import with_event_clock
from milepost.functions.clock import MIN_TIME_S
from milepost.functions.numbers import as_bigint
from milepost.operators.sessions import merge_spans, build_partial_sessions
from milepost.rules import CORRIDOR, LATENESS_S, Corridor
from milepost.sources.archive import DEFAULT_NUM_BATCHES, split_into_batches
from milepost.sources.stored import AppendTable, KeyedTable, CommitLog
from milepost.streaming.job import AppendJob, ForeachBatchJob, MicroBatch
from milepost.streaming.replay import replay_rows


class EventClock:
    """Persists the clock (max event time seen) of `lateness.with_event_clock` across batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = CommitLog(spark, path)

    def after(self, batch_id: int) -> int:
        return self._ledger.get(batch_id).get("clock_s", MIN_TIME_S)

    def stamp(self, reports_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Advance the clock and add the `clock_s` and `behind_s` columns to the reports."""
        previous_clock_s = self.after(batch.number - 1)
        max_event_time = greatest(F.max("time_s"), lit(previous_clock_s))
        n_rows, new_clock_s = reports_df.agg(count("*"), max_event_time).first()
        self._ledger.put(batch.number, {"clock_s": new_clock_s})
        return with_event_clock(reports_df, previous_clock_s, n_rows)


class LateReports(ForeachBatchJob):
    """Appends the late corridor reports that `AverageSpeeds` drops, along with their lateness."""

    _SCHEMA = (
        "seq BIGINT, vid BIGINT, time_s INT, seg INT, clock_s INT, behind_s BIGINT"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        corridor: Corridor = CORRIDOR,
        lateness_s: int = LATENESS_S,
    ):
        super().__init__(spark, folder)
        self._corridor = corridor
        self._lateness_s = lateness_s
        self._clock = EventClock(spark, self.work_path("clock"))
        self._output = AppendTable(spark, folder, self._SCHEMA)

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return filter_to_corridor(stream_df, self._corridor).select(
            "seq", "vid", "time_s", "seg"
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        late_df = self._clock.stamp(batch_df, batch).filter(
            col("behind_s") > self._lateness_s
        )
        self._output.append(late_df, batch.number)

    def result(self) -> DataFrame:
        return self._output.read()


class AverageSpeeds(ForeachBatchJob):
    """Appends each complete visit exactly once, when no future report can change it.

    Reports must arrive in `seq` order. Those more than `lateness_s` behind the event clock are
    dropped. The only state is the clock and one row per open visit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        corridor: Corridor = CORRIDOR,
        lateness_s: int = LATENESS_S,
        file_format: str = "parquet",
    ):
        super().__init__(spark, folder)
        self._corridor = corridor
        self._lateness_s = lateness_s
        self._clock = EventClock(spark, self.work_path("clock"))
        self._open = KeyedTable(
            spark, self.work_path("open"), VISIT_SCHEMA, ["vid", "time1"]
        )
        self._finished = CommitLog(spark, self.work_path("finished"))
        self._output = AppendTable(spark, folder, AVERAGE_SPEED_SCHEMA, file_format)

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return filter_to_corridor(stream_df, self._corridor).drop("lane", "pos")

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        gap_s = self._corridor.gap_s
        measures = visit_measures(self._corridor)
        on_time_df = self._clock.stamp(batch_df, batch).filter(
            col("behind_s") <= self._lateness_s
        )
        partial_sessions_df = build_partial_sessions(
            on_time_df, ["vid"], gap_s, measures
        )
        if not self._finished.has(batch.number - 1):
            partial_sessions_df = partial_sessions_df.unionByName(
                self._open.read(batch.number - 1)
            )
        visits_df = batch.keep(
            merge_spans(partial_sessions_df, ["vid"], gap_s, measures)
        )
        # Populate the cache first, or both concurrent writes would compute the visits.
        visits_df.count()

        watermark_s = self._clock.after(batch.number) - self._lateness_s
        is_open = as_bigint("time2") + gap_s >= watermark_s
        finalized_df = average_speeds_from_visits(
            visits_df.filter(~is_open), self._corridor
        )
        batch.in_parallel(
            lambda: self._output.append(finalized_df, batch.number),
            lambda: self._open.replace(visits_df.filter(is_open), batch.number),
        )

    def finish(self) -> None:
        """Flush the open visits. Any reports that arrive afterwards start new visits."""
        last_batch_id = self._open.ledger.latest()
        if last_batch_id >= 0 and not self._finished.has(last_batch_id):
            remaining_df = average_speeds_from_visits(
                self._open.read(last_batch_id), self._corridor
            )
            self._output.append(remaining_df, f"{last_batch_id}-end")
            self._finished.put(last_batch_id, {})

    def result(self) -> DataFrame:
        return self._output.read()


class OrderedAverageSpeeds(AppendJob):
    """Average-speed control for reports that arrive in event-time order.

    Such a stream has no late data, so Spark's built-in session windows and watermark suffice.
    """

    schema = AVERAGE_SPEED_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, corridor: Corridor = CORRIDOR):
        super().__init__(spark, folder)
        self._corridor = corridor

    def transform(self, stream_df: DataFrame) -> DataFrame:
        time_cols = {name: col(name).cast("int") for name in ("time1", "time2")}
        return average_speeds(stream_df, self._corridor).withColumns(time_cols)

    def with_end_mark(self, batches: list[DataFrame]) -> list[DataFrame]:
        """Append a sentinel row to the last batch to advance the watermark and close all visits.

        The sentinel's timestamp is beyond the 32-bit range. Its own session never closes, so it
        never reaches the output.
        """
        *earlier_batches, last_batch = [
            df.withColumn("time_s", as_bigint("time_s")) for df in batches
        ]
        sentinel_df = self.spark.range(1, numPartitions=1).select(
            lit(2**33).alias("time_s"), lit(self._corridor.first_seg).alias("seg")
        )
        return [
            *earlier_batches,
            last_batch.unionByName(sentinel_df, allowMissingColumns=True),
        ]


def backfill_average_speeds(
    archive_df: DataFrame,
    folder: str,
    corridor: Corridor = CORRIDOR,
    n_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay archived reports in event-time order into a new output directory.

    No report is dropped as late, and visits still open at the end are flushed.
    """
    job = OrderedAverageSpeeds(archive_df.sparkSession, folder, corridor)
    batches = split_into_batches(
        filter_to_corridor(archive_df, corridor), "time_s", n_batches
    )
    return replay_rows(job, job.with_end_mark(batches))
