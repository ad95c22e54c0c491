"""Streaming congestion tolls with a running balance per vehicle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from milepost.analytics.steps import TIME_ORDER
from milepost.analytics.tolls import (
    CHARGE_SCHEMA,
    TARIFF,
    Tariff,
    compute_charges,
    congested_minutes,
    segment_entries,
)
from milepost.functions.clock import MIN_TIME_S
from milepost.functions.numbers import as_bigint
from milepost.functions.road import SEGMENT_KEYS
from milepost.operators.combine import union_by_name
from milepost.operators.windows import with_running_aggregate
from milepost.sources.stored import AppendTable, KeyedTable
from milepost.streaming.job import MicroBatch, TwoStageJob, StatefulForeachBatchJob
from milepost.streaming.state import running_totals


class CongestionTolls(TwoStageJob):
    """Appends a charge, with the new balance, whenever a vehicle enters a congested segment.

    Reports must arrive in (time_s, seq) order. Only the last few minutes of reports are retained
    as state between batches.
    """

    _RECENT = (
        "seq BIGINT, vid BIGINT, time_s INT, spd INT, xway BIGINT, dir INT, seg INT"
    )

    def __init__(self, spark: SparkSession, output_dir: str, tariff: Tariff = TARIFF):
        super().__init__(
            spark, output_dir, CHARGE_SCHEMA, TollBalances(spark, output_dir)
        )
        self._tariff = tariff
        self._recent = KeyedTable(
            spark, self.work_path("recent"), self._RECENT, ["seq"]
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("seq", "vid", "time_s", "spd", *SEGMENT_KEYS)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        # Persist so that Spark does not rescan every column of the batch's files on each pass below.
        batch_df = batch.keep_on_disk(batch_df)
        reports_df = union_by_name(
            batch_df.withColumn("is_new", lit(True)),
            self._recent.read(batch.number - 1),
        )
        max_time_expr = coalesce(F.max("time_s"), lit(MIN_TIME_S))
        n_reports, max_time_s = reports_df.agg(count("*"), max_time_expr).first()

        def write_charges() -> None:
            congested_df = batch.keep(congested_minutes(reports_df, self._tariff))
            entries_df = segment_entries(reports_df, self._tariff, n_reports).filter(
                "is_new"
            )
            self.hand_over(compute_charges(entries_df, congested_df), batch)

        def save_recent_reports() -> None:
            recent_df = reports_df.filter(
                as_bigint("time_s") >= self._tariff.looks_back_to(max_time_s)
            )
            self._recent.replace(recent_df, batch.number)

        batch.in_parallel(write_charges, save_recent_reports)


class TollBalances(StatefulForeachBatchJob):
    """Appends each incoming charge with its vehicle's running `balance_cents`, which never expires.

    The amount of a charge is `n_vehicles` cents. Charges must arrive in (time_s, seq) order.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._output = AppendTable(
            spark, output_dir, f"{CHARGE_SCHEMA}, balance_cents BIGINT"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Return the batch's charges plus one opening balance row per charged vehicle."""
        charges_df = stream_df.withColumns(
            {"cents": col("n_vehicles"), "is_charge": lit(True)}
        )
        opening_balances_df = running_totals(charges_df, "vid", "cents").select(
            "vid",
            (col("total") - col("added")).alias("cents"),
            lit(False).alias("is_charge"),
            *(lit(0).alias(name) for name in TIME_ORDER),
        )
        return union_by_name(charges_df, opening_balances_df)

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        order_cols = ["is_charge", *TIME_ORDER]
        cents = col("cents")
        balances_df = with_running_aggregate(
            batch_df, ["vid"], order_cols, "balance_cents", F.sum, cents, batch.n_rows
        )
        self._output.append(balances_df.filter("is_charge"), batch.number)

    def result(self) -> DataFrame:
        return self._output.read()
