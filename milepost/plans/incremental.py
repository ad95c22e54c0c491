"""Incremental tables, each built by loading a stored table in batches."""

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.clock import DAY_S
from milepost.incremental.archive import ReportArchive
from milepost.incremental.average_speeds import StoredAverageSpeeds
from milepost.incremental.corrections import CorrectedReports
from milepost.incremental.loads import IncrementalTable
from milepost.incremental.registrations import RegistrationHistory
from milepost.sources.archive import split_into_batches
from milepost.sources.scratch import scratch_path
from milepost.sources.tables import read_reports, read_table

RETENTION_CUTOFF_S = 21 * DAY_S


def report_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reports by vehicle and second, keeping the latest arrival."""
    return _load(CorrectedReports, read_reports(spark, data_dir))


def incremental_average_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update average speeds incrementally as each batch extends, completes or merges visits."""
    return _load(StoredAverageSpeeds, read_reports(spark, data_dir))


def registration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each vehicle's registered keepers and their validity periods."""
    return _load(
        RegistrationHistory, read_table(spark, data_dir, "vehicle_registrations")
    )


def report_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive after purging reports before day 21 that are not needed as evidence."""
    archive = ReportArchive(spark, scratch_path(spark, "archive"))
    archive.apply(read_reports(spark, data_dir))
    archive.purge(RETENTION_CUTOFF_S)
    return archive.read()


def _load(table_class: type[IncrementalTable], rows: DataFrame) -> DataFrame:
    table = table_class(rows.sparkSession, scratch_path(rows.sparkSession, "table"))
    for batch_df in split_into_batches(rows, table.arrival):
        table.apply(batch_df)
    return table.read()
