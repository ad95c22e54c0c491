"""Replay archived data through a streaming job, to backfill it or to test a change."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from milepost.sources.inbox import Inbox
from milepost.sources.parallel import in_parallel
from milepost.sources.scratch import scratch_folder
from milepost.sources.text_files import (
    restore_files,
    stream_lines,
    stream_restored,
    write_lines,
)
from milepost.streaming.job import StreamJob


def replay_rows(job: StreamJob, batches: Sequence[DataFrame]) -> DataFrame:
    """Prune each batch to what the job uses, replay it as Parquet, and return the final result."""
    batches = [job.narrow(df) for df in batches]
    read_stream_fn = partial(
        Inbox.stream, file_format="parquet", schema=batches[0].schema
    )
    return _replay(
        job, batches, lambda df, path: df.write.parquet(path), read_stream_fn
    )


def replay_lines(job: StreamJob, batches: Sequence[DataFrame]) -> DataFrame:
    """Like `replay_rows`, but replay stored lines as their source text files."""
    return _replay(job, batches, write_lines, stream_lines)


def replay_files(job: StreamJob, batches: Sequence[DataFrame]) -> DataFrame:
    """Like `replay_lines`, but write one file per `file_name` and expose it under that name."""
    return _replay(job, batches, restore_files, stream_restored)


def _replay(
    job: StreamJob,
    batches: Sequence[DataFrame],
    write_fn: Callable[[DataFrame, str], None],
    read_stream_fn: Callable[[Inbox], DataFrame],
) -> DataFrame:
    """Stage all batches in hidden directories, then rename and process them one at a time.

    The job restarts from its checkpoint for each batch. This preserves batch order regardless of
    how many files each one contains.
    """
    with scratch_folder(job.spark, "inbox") as input_dir:
        write_actions = [
            partial(write_fn, df, input_dir.child(f"_{i}"))
            for i, df in enumerate(batches)
        ]
        in_parallel(job.spark, *write_actions)
        for i in range(len(batches)):
            input_dir.rename(f"_{i}", f"{i}")
            job.drain(read_stream_fn(Inbox(job.spark, input_dir.path)))
    job.finish()
    return job.result()
