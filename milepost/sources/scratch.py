"""Scratch storage in the shared directory configured by `spark.checkpoint.dir`."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.folders import HadoopFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path accessible to all executors. It is deleted on application exit."""
    return f"{_create_run_folder(spark, _get_shared_root(spark))}/{_make_unique_name(purpose)}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[HadoopFolder]:
    """Yield a new directory accessible to all executors, and delete it when the block exits."""
    run_folder = HadoopFolder(spark, _create_run_folder(spark, _get_shared_root(spark)))
    name = _make_unique_name(purpose)
    folder = HadoopFolder(spark, run_folder.create_temporary(name))
    try:
        yield folder
    finally:
        run_folder.remove(name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that the current thread materialized inside the block."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_SCOPE.reset, _SCOPE.set(exit_stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a scratch table that lives until the scope or application exits.

    Unlike a cache, the table survives executor loss, truncates the lineage of iterative jobs and
    gives the planner accurate size statistics.
    """
    return ScratchTable().store(rows)


class ScratchTable:
    """Intermediate table for iterative jobs. Storing a new result deletes the previous one."""

    def __init__(self):
        self._stored = ExitStack()
        if scope := _SCOPE.get():
            scope.callback(self.free)

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        name = _make_unique_name("rows")
        run_folder = HadoopFolder(
            spark, _create_run_folder(spark, _get_shared_root(spark))
        )
        rows.write.parquet(run_folder.child(name))
        self.free()
        self._stored.callback(run_folder.remove, name)
        return spark.read.schema(rows.schema).parquet(run_folder.child(name))

    def free(self) -> None:
        self._stored.close()


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


@functools.cache
def _create_run_folder(spark: SparkSession, root: str) -> str:
    return HadoopFolder(spark, root).create_temporary(_make_unique_name("milepost"))


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"
