"""Jobs that process the archive of raw report lines."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import quality
from milepost.analytics.parsing import parse_lines, rejected
from milepost.jobs.ingest import run_ingest_job
from milepost.jobs.strict_files import run_strict_file_job
from milepost.jobs.traffic import TrafficStream, run_traffic_job
from milepost.sources.archive import split_into_batches, split_into_file_batches
from milepost.sources.scratch import materialize, scratch_folder, scratch_path
from milepost.sources.tables import read_table, read_text_table
from milepost.sources.text_files import write_lines
from milepost.streaming.ingest import TextIngest
from milepost.streaming.replay import replay_files, replay_lines


def traffic_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archive to text files, run the three detectors and read their CSV outputs."""
    with scratch_folder(spark, "inbox") as input_dir:
        write_lines(
            read_table(spark, data_dir, "report_lines"), input_dir.child("archive")
        )
        return run_traffic_job(spark, input_dir.path, scratch_path(spark, "traffic"))


def traffic_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive as a stream of text files through the three streaming detectors."""
    job = TrafficStream(spark, scratch_path(spark, "traffic"))
    return replay_lines(
        job, split_into_batches(read_table(spark, data_dir, "report_lines"), "line_no")
    )


def traffic_strict_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived file's outcome in strict mode, where any invalid line fails the file."""
    return run_strict_file_job(
        _load_parsed_archive(spark, data_dir), scratch_path(spark, "strict")
    )


def report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines into a typed table and quarantine invalid ones."""
    return run_ingest_job(
        _load_parsed_archive(spark, data_dir), scratch_path(spark, "ingest")
    )


def inbox_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived files as a stream, recording each row's source file and line."""
    job = TextIngest(spark, scratch_path(spark, "ingest"))
    replay_files(
        job, split_into_file_batches(read_table(spark, data_dir, "report_lines"))
    )
    return job.trace()


def report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid line with its rejection reason and the field that failed validation."""
    return rejected(parse_lines(read_table(spark, data_dir, "report_lines")))


def report_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each archived file's invalid lines, duplicate lines and time range."""
    return quality.report_file_health(_load_parsed_archive(spark, data_dir))


def _load_parsed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and materialize the archive for jobs that read it more than once."""
    return materialize(parse_lines(read_text_table(spark, data_dir, "report_lines")))
