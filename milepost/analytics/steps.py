"""Compute steps: the time and position deltas between a vehicle's consecutive reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from milepost.functions.numbers import as_bigint
from milepost.operators.ranking import get_latest_rows
from milepost.operators.sizing import estimate_num_tasks
from milepost.operators.windows import with_lag_within

# Break timestamp ties by arrival order.
TIME_ORDER = ["time_s", "seq"]


def deduplicate_reports(reports: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Keep the last report to arrive for each vehicle and timestamp.

    Duplicates are rare, so map-side deduplication would buffer nearly all of a task's input.
    Reports are therefore repartitioned first, which triggers a count unless `n_tasks` is given.
    """
    keys = ["vid", "time_s"]
    return get_latest_rows(
        reports.repartition(n_tasks or estimate_num_tasks(reports), *keys), keys, "seq"
    )


def with_steps(reports: DataFrame, max_gap_s: int) -> DataFrame:
    """Deduplicate reports and add the step from each vehicle's previous report.

    `step_s`, `step_ft` and the `prev_` columns are null after a gap longer than `max_gap_s`.
    """
    lag_columns = ["time_s", "spd", "xway", "dir", "seg", "pos"]
    n_tasks = estimate_num_tasks(reports)
    deduplicated = deduplicate_reports(reports, n_tasks)
    return with_lag_within(
        deduplicated, ["vid"], lag_columns, max_gap_s, n_tasks
    ).withColumns(
        {
            "step_s": as_bigint("time_s") - col("prev_time_s"),
            "step_ft": as_bigint("pos") - col("prev_pos"),
        }
    )


def is_same_carriageway_step() -> Column:
    """Check that a previous report exists and has the same road and direction."""
    return col("xway").eqNullSafe(col("prev_xway")) & col("dir").eqNullSafe(
        col("prev_dir")
    )
