"""Measure how dropping late reports affects average-speed enforcement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, greatest, lit

from milepost.analytics.corridor import (
    filter_to_corridor,
    is_complete,
    aggregate_visits,
)
from milepost.functions.clock import MIN_TIME_S
from milepost.functions.numbers import as_bigint
from milepost.operators.sessions import repartition_for_sessions
from milepost.operators.sizing import estimate_num_tasks
from milepost.operators.windows import with_running_aggregate
from milepost.rules import CORRIDOR, Corridor


def with_event_clock(
    reports: DataFrame, start_s: int = MIN_TIME_S, n_rows: int | None = None
) -> DataFrame:
    """Add `clock_s`, the running maximum event time, and `behind_s`, each report's lateness.

    The clock starts at `start_s` and advances per report in `seq` order. Unlike with a watermark,
    a report's lateness is therefore independent of batch boundaries. Triggers a count of `reports`
    unless `n_rows` provides an estimate.
    """
    event_time = greatest("time_s", lit(start_s))
    return with_running_aggregate(
        reports, [], ["seq"], "clock_s", F.max, event_time, n_rows
    ).withColumn("behind_s", as_bigint("clock_s") - col("time_s"))


def lateness_sweep(
    reports: DataFrame,
    allowances_s: Sequence[int] = (0, 31, 120, 600, 3600, 86400),
    corridor: Corridor = CORRIDOR,
) -> DataFrame:
    """Count the reports, visits and complete visits live enforcement retains per allowed lateness.

    Reports are exploded by allowance only after the shuffle, with partitions sized for the
    exploded row count.
    """
    corridor_reports = filter_to_corridor(reports, corridor)
    n_tasks = estimate_num_tasks(corridor_reports, weight=len(allowances_s))
    accepted_reports = (
        repartition_for_sessions(with_event_clock(corridor_reports), ["vid"], n_tasks)
        .withColumn("lateness_s", explode(lit(list(allowances_s))))
        .filter(col("behind_s") <= col("lateness_s"))
    )
    return (
        aggregate_visits(accepted_reports, corridor, within=["lateness_s"])
        .groupBy("lateness_s")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            count("*").alias("n_visits"),
            count_if(is_complete(corridor)).alias("n_complete"),
        )
    )
