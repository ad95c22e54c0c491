"""Named queries: functions of (spark, data_dir) that apply the library to the stored tables.

Queries that write output or keep state do so in scratch space, then read back the result.
The `sql` directory holds an independent DuckDB reference implementation of each exact query.
In those files, `$name` expands to the statement of the same name.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import (
    detectors,
    enforcement,
    estimates,
    files,
    incremental,
    models,
    quality,
    stops,
    streams,
    traffic,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    files,
    detectors,
    words,
    streams,
    incremental,
    quality,
    enforcement,
    stops,
    traffic,
    estimates,
    models,
)

# Alternative implementations that produce the same result as another query and share its SQL.
_EQUIVALENT_QUERIES = {
    "stream_speed_fines": "speed_fines",
    "stream_accidents": "accidents",
    "replay_average_speeds": "average_speeds",
    "incremental_average_speeds": "average_speeds",
}


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None. The SQL reads views named after the tables."""
    path = (
        resources.files(__name__) / "sql" / f"{_EQUIVALENT_QUERIES.get(name, name)}.sql"
    )
    if not path.is_file():
        return None
    sql = path.read_text(encoding="utf-8")
    return re.sub(r"\$(\w+)", lambda match: expected_sql(match[1]), sql)
