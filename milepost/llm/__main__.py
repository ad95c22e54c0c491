"""Run a corpus query on a folder of stored tables."""

import argparse
from collections.abc import Sequence

from milepost.llm.queries import QUERIES
from milepost.session import job_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="milepost.llm", description=__doc__)
    parser.add_argument(
        "name", choices=queries, metavar="name", help=", ".join(queries)
    )
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    queries[args.name](job_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
