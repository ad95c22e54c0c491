"""Streaming detection of stopped vehicles, and warnings for approaching traffic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
)

from milepost.analytics.detectors import ACCIDENT_SCHEMA, accidents
from milepost.analytics.steps import TIME_ORDER
from milepost.functions.numbers import floor_div, as_bigint
from milepost.functions.road import SEGMENT_KEYS, along, direction_sign
from milepost.operators.combine import union_by_name
from milepost.operators.ranges import broadcast_if_small
from milepost.operators.windows import WindowValues, sliding_count_windows
from milepost.rules import STOP_REPORTS
from milepost.sources.stored import AppendTable, KeyedTable
from milepost.streaming.job import MicroBatch, StatefulForeachBatchJob
from milepost.streaming.state import get_previous_rows

_REPORT_COLUMNS = ["seq", "vid", "time_s", *SEGMENT_KEYS, "pos"]


def with_report_history(
    stream_df: DataFrame, order_cols: list[str], depth: int
) -> DataFrame:
    """Union each micro-batch with the previous `depth` reports of each vehicle in it.

    Only the previous reports have a non-null `age`. Every window of `depth` + 1 reports then ends
    in the current batch, so no window is processed twice.
    """
    return union_by_name(
        stream_df,
        get_previous_rows(stream_df, "vid", order_cols, _REPORT_COLUMNS, depth),
    )


class Accidents(StatefulForeachBatchJob):
    """Appends each accident when its last report arrives. Reports must arrive in `seq` order."""

    def __init__(self, spark: SparkSession, folder: str, size: int = STOP_REPORTS):
        super().__init__(spark, folder)
        self._size = size
        self._output = AppendTable(spark, folder, ACCIDENT_SCHEMA)

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_REPORT_COLUMNS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_report_history(stream_df, ["seq"], self._size - 1)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self._output.append(accidents(batch_df.drop("age"), self._size), batch.number)

    def result(self) -> DataFrame:
        return self._output.read()


class AccidentWarnings(StatefulForeachBatchJob):
    """Appends a warning for each report up to `upstream_segs` behind another vehicle's alarm.

    An alarm is a report that completes a stop, and it stays active for `alarm_ttl_s` seconds.
    Reports must arrive in (time_s, seq) order.
    """

    _SCHEMA = "seq BIGINT, vid BIGINT, time_s INT, xway BIGINT, dir INT, seg INT, accident_seg INT"
    # One row per segment and second. The min and max vid suffice to detect another vehicle's alarm.
    _ALARMS = "xway BIGINT, dir INT, seg INT, time_s INT, least_vid BIGINT, greatest_vid BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        upstream_segs: int = 4,
        alarm_ttl_s: int = 60,
    ):
        super().__init__(spark, folder)
        self._reach_segs = upstream_segs
        self._fresh_s = alarm_ttl_s
        self._alarms = KeyedTable(
            spark, self.work_path("alarms"), self._ALARMS, [*SEGMENT_KEYS, "time_s"]
        )
        self._output = AppendTable(spark, folder, self._SCHEMA)

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_REPORT_COLUMNS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_report_history(stream_df, TIME_ORDER, STOP_REPORTS - 1)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        new_reports_df = batch_df.filter(col("age").isNull())
        alarms_df = batch.keep(
            _alarms(batch_df.drop("age"), batch.n_rows)
            .unionByName(self._alarms.read(batch.number - 1))
            .groupBy(*SEGMENT_KEYS, "time_s")
            .agg(
                F.min("least_vid").alias("least_vid"),
                F.max("greatest_vid").alias("greatest_vid"),
            )
        )
        n_alarms, latest_alarm_s = alarms_df.agg(count("*"), F.max("time_s")).first()
        active_alarms_df = alarms_df.filter(
            as_bigint("time_s") + self._fresh_s >= lit(latest_alarm_s)
        )
        batch.in_parallel(
            lambda: self._output.append(
                self._warnings(new_reports_df, alarms_df, n_alarms), batch.number
            ),
            lambda: self._alarms.replace(active_alarms_df, batch.number),
        )

    def result(self) -> DataFrame:
        return self._output.read()

    def _warnings(
        self, reports_df: DataFrame, alarms_df: DataFrame, n_alarms: int
    ) -> DataFrame:
        """Explode each alarm to the segments and time buckets it covers, then join on those."""
        from_s = as_bigint("alarm_s") + 1
        to_s = as_bigint("alarm_s") + self._fresh_s
        time_buckets = sequence(
            floor_div(from_s, self._fresh_s), floor_div(to_s, self._fresh_s)
        )
        accident_seg = as_bigint("accident_seg")
        affected_segs = sequence(
            accident_seg, accident_seg - self._reach_segs * direction_sign()
        )
        zones_df = (
            alarms_df.withColumnsRenamed({"seg": "accident_seg", "time_s": "alarm_s"})
            .withColumn("seg", explode(affected_segs))
            .withColumn("cell", explode(time_buckets))
        )
        max_zone_rows = n_alarms * (self._reach_segs + 1) * 2
        is_other_vehicle = (col("least_vid") != col("vid")) | (
            col("greatest_vid") != col("vid")
        )
        return (
            reports_df.withColumn("cell", floor_div("time_s", self._fresh_s))
            .join(broadcast_if_small(zones_df, max_zone_rows), [*SEGMENT_KEYS, "cell"])
            .filter(col("time_s").between(from_s, to_s) & is_other_vehicle)
            .groupBy("seq", "vid", "time_s", *SEGMENT_KEYS)
            .agg(min_by("accident_seg", along("accident_seg")).alias("accident_seg"))
        )


def _alarms(reports_df: DataFrame, n_rows: int | None) -> DataFrame:
    def summarize_window(values: WindowValues) -> list[Column | str]:
        is_stopped = least(*values("pos")) == greatest(*values("pos"))
        vid_cols = [col("vid").alias(name) for name in ("least_vid", "greatest_vid")]
        return [*SEGMENT_KEYS, "time_s", *vid_cols, is_stopped.alias("stands")]

    windows_df = sliding_count_windows(
        reports_df, ["vid"], TIME_ORDER, STOP_REPORTS, summarize_window, n_rows
    )
    return windows_df.filter("stands").drop("stands")
