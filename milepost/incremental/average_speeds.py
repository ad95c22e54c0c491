"""Incremental average speeds, where late reports can extend, complete or merge stored visits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, when

from milepost.analytics.corridor import VISIT_SCHEMA, visit_measures, aggregate_visits
from milepost.analytics.detectors import average_speeds_from_visits
from milepost.functions.clock import day_no
from milepost.functions.numbers import as_bigint
from milepost.incremental.loads import (
    Changes,
    IncrementalTable,
    collect_partition_values,
)
from milepost.operators.sessions import merge_spans
from milepost.rules import CORRIDOR, Corridor
from milepost.sources.scratch import materialize

# Sentinel partition for the few visits that span midnight. It is outside the valid day range.
_OVERNIGHT_PARTITION = 99_999


class StoredAverageSpeeds(IncrementalTable):
    """Stores aggregates for all visits, even incomplete ones, so old reports are never reread."""

    schema = VISIT_SCHEMA
    keys = ["time1", "vid"]
    arrival = "seq"

    def __init__(self, spark: SparkSession, folder: str, corridor: Corridor = CORRIDOR):
        super().__init__(spark, folder)
        self._corridor = corridor

    def read(self) -> DataFrame:
        return average_speeds_from_visits(self.table.read(), self._corridor)

    def partition(self) -> Column:
        return when(day_no("time1") == day_no("time2"), day_no("time1")).otherwise(
            _OVERNIGHT_PARTITION
        )

    def changes(self, batch: DataFrame) -> Changes:
        gap_s = self._corridor.gap_s
        new_visits = materialize(aggregate_visits(batch, self._corridor))
        from_s = as_bigint("time1") - gap_s
        to_s = as_bigint("time2") + gap_s
        days = collect_partition_values(
            new_visits, explode(sequence(day_no(from_s), day_no(to_s)))
        )
        partitions = [*days, _OVERNIGHT_PARTITION]
        time_bounds = new_visits.groupBy("vid").agg(
            F.min(from_s).alias("from_s"), F.max(to_s).alias("to_s")
        )
        affected_visits = materialize(
            self.table.read(matching=time_bounds.select("vid"), partitions=partitions)
            .join(time_bounds, "vid")
            .filter((col("time2") >= col("from_s")) & (col("time1") <= col("to_s")))
            .drop("from_s", "to_s")
        )
        measures = visit_measures(self._corridor)
        merged = merge_spans(
            new_visits.unionByName(affected_visits), ["vid"], gap_s, measures
        )
        return Changes(merged, partitions, affected_visits)
