"""Choose the number of tasks from a target row count per task.

Spark sizes tasks by compressed bytes, which is a poor estimate of memory use for a task that
explodes its rows, sorts them several times, or aggregates them by high-cardinality keys.
Repartitioning by row count first keeps per-task memory constant as the input grows.
"""

import math

from pyspark.sql import DataFrame

# Spark config key that overrides the target number of narrow rows per task.
TASK_ROWS_SETTING = "spark.milepost.taskRows"

_DEFAULT_TASK_ROWS = 500_000


def task_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, None) or _DEFAULT_TASK_ROWS)


def estimate_num_tasks(
    df: DataFrame, weight: int = 1, at_least: int | None = None
) -> int:
    """Estimate the tasks needed when each row uses as much memory as `weight` narrow rows.

    This triggers a count of `df`, so it should be a stored table or a cheap view of one.
    """
    required_tasks = math.ceil(df.count() * weight / task_rows(df))
    return max(
        required_tasks, at_least or df.sparkSession.sparkContext.defaultParallelism
    )
