"""Streaming file source backed by a landing directory."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from milepost.sources.folders import HadoopFolder

# By default Spark ignores files over a week older than the newest, which could skip a backlog.
_UNLIMITED_FILE_AGE = "1000000d"


@dataclass(frozen=True)
class Inbox:
    """A source of all files under `path`, regardless of age, or just those listed in `only`.

    Spark ignores files and directories whose names start with `_` or `.`. To deliver a file
    atomically, write it under such a name and rename it once it is complete.
    """

    spark: SparkSession
    path: str
    only: tuple[str, ...] = ()

    def stream(
        self, file_format: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Stream the contents of files not yet recorded in the query's checkpoint."""
        # Escape twice: Hadoop unescapes glob alternatives containing a slash once before matching.
        glob_alternatives = ",".join(
            f"/{_escape_glob(_escape_glob(name))}" for name in self.only
        )
        return self.spark.readStream.load(
            (
                f"{self.path.rstrip('/')}{{{glob_alternatives}}}"
                if glob_alternatives
                else self.path
            ),
            file_format,
            schema,
            recursiveFileLookup=True,
            maxFileAge=_UNLIMITED_FILE_AGE,
        )

    def backlog(self, max_files: int, natural_sort: bool = True) -> Iterator["Inbox"]:
        """Yield existing files in batches of up to `max_files`, in natural or byte order of name.

        Spark's `maxFilesPerTrigger` would order them by modification time instead.
        """
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        names_df = files_df.select(file_name(self.spark, self.path).alias("name"))
        order_cols = (
            [natural_sort_key(col("name")), "name"] if natural_sort else ["name"]
        )
        sorted_rows = names_df.orderBy(*order_cols).toLocalIterator()
        while batch_files := tuple(row.name for row in islice(sorted_rows, max_files)):
            yield replace(self, only=batch_files)


def file_name(
    spark: SparkSession, root_path: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return the URL-decoded path of the file in `uri_col`, relative to `root_path`."""
    root_uri = HadoopFolder(spark, root_path).uri()
    file_uri = col(uri_col)
    encoded = (
        when(
            file_uri.startswith(f"{root_uri}/"),
            substr(file_uri, lit(len(root_uri) + 2)),
        )
        .when(file_uri == root_uri, substring_index(file_uri, "/", -1))
        .otherwise(file_uri)
    )
    decoded = url_decode(F.replace(encoded, lit("+"), lit("%2B")))
    return when(file_uri.contains("%"), decoded).otherwise(encoded)


def natural_sort_key(name: Column) -> Column:
    """Return a sort key with numbers zero-padded to 20 digits, so day9 sorts before day10."""
    padded = regexp_replace(name, r"(\d+)", "0" * 20 + "$1")
    return regexp_replace(padded, r"0*(\d{20,})", "$1")


def _escape_glob(name: str) -> str:
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name)
