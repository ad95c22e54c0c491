"""Streaming jobs on position reports that use Spark's built-in streaming operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct

from milepost.analytics.detectors import SPEED_FINE_SCHEMA, speed_fines
from milepost.analytics.steps import TIME_ORDER
from milepost.functions.clock import MINUTE_S, SLOT_S, clock_seconds, event_time
from milepost.functions.numbers import as_bigint
from milepost.functions.road import SEGMENT_KEYS, is_speeding
from milepost.operators import measures as M
from milepost.operators.sessions import sessionize
from milepost.rules import EXIT_LANE, SPEED_LIMIT, TRIP_GAP_S
from milepost.streaming.job import AppendJob, UpsertJob


class SpeedFines(AppendJob):
    """Emits a fine for each incoming report that exceeds the speed limit."""

    schema = SPEED_FINE_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str, limit: int = SPEED_LIMIT):
        super().__init__(spark, output_dir)
        self._limit = limit

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("seq", "lane", "pos")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return speed_fines(stream_df, self._limit)


class SilentVehicles(AppendJob):
    """Emits an alert when a vehicle stops reporting outside the exit lane.

    Reports must arrive in event-time order. An inactivity gap closes the vehicle's session, which
    is emitted as soon as any other report advances the watermark past the alert's due time.
    """

    schema = (
        "vid BIGINT, time_s INT, due_s BIGINT, xway BIGINT, dir INT, seg INT, pos INT"
    )

    def __init__(
        self, spark: SparkSession, output_dir: str, session_gap_s: int = TRIP_GAP_S
    ):
        super().__init__(spark, output_dir)
        self._silence_s = session_gap_s

    def transform(self, stream_df: DataFrame) -> DataFrame:
        last_report = M.max_of(struct(*TIME_ORDER, "lane", *SEGMENT_KEYS, "pos"))
        due_s = as_bigint("time_s") + self._silence_s
        return (
            sessionize(stream_df, ["vid"], self._silence_s, {"last": last_report})
            .select("vid", "last.*")
            .filter(col("lane") != EXIT_LANE)
            .select("vid", "time_s", due_s.alias("due_s"), *SEGMENT_KEYS, "pos")
        )


class LastPositions(UpsertJob):
    """Maintains the latest report per vehicle. Late data never overwrites a newer position."""

    schema = (
        "vid BIGINT, time_s INT, spd INT, xway BIGINT, lane INT, dir INT, seg INT, pos INT,"
        " first_time_s INT, n_reports BIGINT"
    )
    keys = ["vid"]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.groupBy("vid")
            .agg(
                F.max(struct(*TIME_ORDER, "spd", "lane", *SEGMENT_KEYS, "pos")).alias(
                    "last"
                ),
                F.min("time_s").alias("first_time_s"),
                count("*").alias("n_reports"),
            )
            .select("vid", "last.*", "first_time_s", "n_reports")
        )


class SegmentSpeeds(UpsertJob):
    """Maintains per-segment traffic statistics over five-minute windows that slide every minute.

    There is no watermark, so a report updates its windows no matter how late it arrives.
    """

    schema = (
        "xway BIGINT, dir INT, seg INT, from_s BIGINT, n_reports BIGINT, n_fines BIGINT,"
        " avg_spd DOUBLE, min_spd INT"
    )
    keys = ["from_s", *SEGMENT_KEYS]

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("time_s", "spd", *SEGMENT_KEYS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        window = F.window(event_time(), f"{SLOT_S} seconds", f"{MINUTE_S} seconds")
        return (
            stream_df.groupBy(*SEGMENT_KEYS, window)
            .agg(
                count("*").alias("n_reports"),
                count_if(is_speeding()).alias("n_fines"),
                avg("spd").alias("avg_spd"),
                F.min("spd").alias("min_spd"),
            )
            .withColumn("from_s", clock_seconds("window.start"))
        )
