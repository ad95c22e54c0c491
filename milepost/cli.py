"""Road-traffic and text jobs on Spark."""

import argparse
import sys
from collections.abc import Callable, Collection, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from milepost.analytics.parsing import parse_lines
from milepost.incremental.archive import ReportArchive
from milepost.incremental.average_speeds import StoredAverageSpeeds
from milepost.incremental.corrections import CorrectedReports
from milepost.incremental.registrations import RegistrationHistory
from milepost.jobs.ingest import run_ingest_job
from milepost.jobs.strict_files import run_strict_file_job
from milepost.jobs.traffic import InvalidLineError, TrafficStream, run_traffic_job
from milepost.jobs.words import run_word_count_job
from milepost.plans import catalog
from milepost.session import job_session
from milepost.sources.inbox import Inbox
from milepost.sources.tables import SCHEMAS
from milepost.sources.text_files import (
    list_files,
    with_line_numbers,
    read_lines,
    read_socket_lines,
    stream_lines,
)
from milepost.streaming.accidents import Accidents, AccidentWarnings
from milepost.streaming.corridor import AverageSpeeds, LateReports
from milepost.streaming.ingest import ReportIngest, TextIngest
from milepost.streaming.job import StreamJob
from milepost.streaming.reports import (
    LastPositions,
    SegmentSpeeds,
    SilentVehicles,
    SpeedFines,
)
from milepost.streaming.tolls import CongestionTolls
from milepost.streaming.words import FrequentWords, RunningWordCounts, WordTotals

# Streaming jobs and incremental tables by CLI name, each with the table defining its input schema.
STREAMS = {
    "speed-fines": (SpeedFines, "position_reports"),
    "accidents": (Accidents, "position_reports"),
    "average-speeds": (AverageSpeeds, "position_reports"),
    "late-reports": (LateReports, "position_reports"),
    "accident-warnings": (AccidentWarnings, "position_reports"),
    "congestion-tolls": (CongestionTolls, "position_reports"),
    "silent-vehicles": (SilentVehicles, "position_reports"),
    "last-positions": (LastPositions, "position_reports"),
    "segment-speeds": (SegmentSpeeds, "position_reports"),
    "ingest": (ReportIngest, "report_lines"),
    "word-totals": (WordTotals, "text_lines"),
    "frequent-words": (FrequentWords, "text_lines"),
}
LOADED_TABLES = {
    "report-archive": (ReportArchive, "position_reports"),
    "corrected-reports": (CorrectedReports, "position_reports"),
    "average-speeds": (StoredAverageSpeeds, "position_reports"),
    "registration-history": (RegistrationHistory, "vehicle_registrations"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 for rejected input and 2 for invalid arguments."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except InvalidLineError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _traffic(args: argparse.Namespace) -> None:
    """Find speed fines, accidents and average speeds in report files."""
    run_traffic_job(job_session(), args.input, args.output, args.strict)


def _traffic_stream(args: argparse.Namespace) -> None:
    """Run the three detectors on report files as they arrive in a folder."""
    _run_on_input_folder(TrafficStream(job_session(), args.output), stream_lines, args)


def _traffic_per_file(args: argparse.Namespace) -> None:
    """Run the three detectors on each file separately; an invalid line fails its file."""
    spark = job_session()
    parsed = with_line_numbers(
        parse_lines(read_lines(spark, args.input)), per_file=True
    )
    outcomes = run_strict_file_job(parsed, args.output, list_files(spark, args.input))
    failed = outcomes.filter(col("status") == "failed")
    if first_failure := failed.orderBy("file_name").first():
        raise InvalidLineError(
            f"{failed.count()} file(s) failed, such as {first_failure.file_name}"
            f" at line {first_failure.first_bad_line_no}; see {args.output}/outcomes"
        )


def _ingest(args: argparse.Namespace) -> None:
    """Load report files into a typed table and quarantine the invalid lines."""
    run_ingest_job(
        with_line_numbers(parse_lines(read_lines(job_session(), args.input))),
        args.output,
    )


def _ingest_stream(args: argparse.Namespace) -> None:
    """Append new reports from incoming files to a typed table and quarantine invalid lines."""
    _run_on_input_folder(
        TextIngest(job_session(), args.output), stream_lines, args, natural=False
    )


def _word_count(args: argparse.Namespace) -> None:
    """Count the words in text files and show the most frequent."""
    counts = run_word_count_job(job_session(), args.input, args.output)
    counts.orderBy(desc("count"), "word").show()


def _running_word_count(args: argparse.Namespace) -> None:
    """Append running word counts as lines arrive in a folder or on socket://HOST:PORT."""
    job = RunningWordCounts(job_session(), args.output, "csv")
    address = urlsplit(args.input)
    if address.scheme == "socket":
        _run_streaming_job(
            job, read_socket_lines(job.spark, address.hostname, address.port), args
        )
    else:
        _run_on_input_folder(job, stream_lines, args)


def _stream(args: argparse.Namespace) -> None:
    """Run one streaming job on Parquet files as they arrive in a folder."""
    spark, (job_class, table) = job_session(), STREAMS[args.name]
    _run_on_input_folder(
        job_class(spark, args.output),
        lambda inbox: inbox.stream("parquet", SCHEMAS[table]),
        args,
    )


def _load(args: argparse.Namespace) -> None:
    """Load a Parquet file or folder into an incremental table."""
    spark, (table_class, table) = job_session(), LOADED_TABLES[args.name]
    table_class(spark, args.output).apply(
        spark.read.schema(SCHEMAS[table]).parquet(args.input)
    )


def _purge(args: argparse.Namespace) -> None:
    """Purge an archive of old reports that are not evidence; list the folders it no longer uses."""
    for unused_folder in ReportArchive(job_session(), args.archive).purge(args.cutoff):
        print(unused_folder)


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a folder of stored tables."""
    result = catalog()[args.name](job_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in catalog().items():
        print(f"{name:28}{query.__doc__}")


def _run_on_input_folder(
    job: StreamJob,
    read_stream: Callable[[Inbox], DataFrame],
    args: argparse.Namespace,
    natural: bool = True,
) -> None:
    inbox = Inbox(job.spark, args.input)
    if args.max_files:
        for chunk in inbox.backlog(args.max_files, natural):
            job.drain(read_stream(chunk))
    _run_streaming_job(job, read_stream(inbox), args)


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, args: argparse.Namespace
) -> None:
    if args.drain or args.finish:
        job.drain(stream)
    else:
        job.start(stream, processingTime=f"{args.every} seconds")
        job.spark.streams.awaitAnyTermination()
    if args.finish:
        job.finish()


def _validate_line_source(text: str) -> str:
    address = urlsplit(text)
    if address.scheme == "socket" and not (address.hostname and address.port):
        raise argparse.ArgumentTypeError("expected socket://HOST:PORT")
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="milepost", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Callable, choices: Collection[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        return subparser

    def add_path_args(
        subparser: argparse.ArgumentParser, input_type: Callable = str
    ) -> None:
        subparser.add_argument(
            "input", type=input_type, help="where the input comes from"
        )
        subparser.add_argument("output", help="folder for the outputs")

    def add_stream_args(
        subparser: argparse.ArgumentParser, input_type: Callable = str
    ) -> None:
        add_path_args(subparser, input_type)
        subparser.add_argument(
            "--max-files", type=int, help="work off the backlog in such steps"
        )
        subparser.add_argument(
            "--every", type=int, default=1, help="seconds between micro-batches"
        )
        subparser.add_argument(
            "--drain", action="store_true", help="stop when all input is processed"
        )
        subparser.add_argument(
            "--finish", action="store_true", help="drain, then emit open results"
        )

    traffic_parser = add_command("traffic", _traffic)
    traffic_parser.add_argument(
        "--strict", action="store_true", help="fail on the first invalid line"
    )
    add_path_args(traffic_parser)
    add_stream_args(add_command("traffic-stream", _traffic_stream))
    add_path_args(add_command("traffic-per-file", _traffic_per_file))
    add_path_args(add_command("ingest", _ingest))
    add_stream_args(add_command("ingest-stream", _ingest_stream))
    add_path_args(add_command("word-count", _word_count))
    add_stream_args(
        add_command("running-word-count", _running_word_count), _validate_line_source
    )
    add_stream_args(add_command("stream", _stream, STREAMS))
    add_path_args(add_command("load", _load, LOADED_TABLES))

    purge_parser = add_command("purge", _purge)
    purge_parser.add_argument("archive", help="folder filled by `load report-archive`")
    purge_parser.add_argument(
        "cutoff", type=int, help="the first second that is kept in full"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=catalog(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per table"
    )
    query_parser.add_argument(
        "output", nargs="?", help="new Parquet folder; without it, rows are shown"
    )
    add_command("list", _list)
    return parser
