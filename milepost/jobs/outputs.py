"""Output definitions for the three detectors: headerless CSV with fixed file names."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.analytics import detectors
from milepost.operators.combine import union_by_name


@dataclass(frozen=True)
class DetectorOutput:
    """A detector function with the name and schema of its output."""

    name: str
    schema: str
    detector: Callable[..., DataFrame]

    def path(self, output_dir: str) -> str:
        return f"{output_dir}/{self.name}.csv"


# Downstream consumers depend on these file names.
SPEED_FINES = DetectorOutput(
    "speedfines", detectors.SPEED_FINE_SCHEMA, detectors.speed_fines
)
ACCIDENTS = DetectorOutput("accidents", detectors.ACCIDENT_SCHEMA, detectors.accidents)
AVERAGE_SPEEDS = DetectorOutput(
    "avgspeedfines", detectors.AVERAGE_SPEED_SCHEMA, detectors.average_speeds
)
OUTPUTS = (SPEED_FINES, ACCIDENTS, AVERAGE_SPEEDS)

# Parquet directory for invalid lines, written alongside the outputs.
REJECTS = "rejects"


def read_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read and union the three outputs, filling missing columns with nulls."""
    output_dfs = [
        spark.read.csv(output.path(output_dir), output.schema, recursiveFileLookup=True)
        .withColumnRenamed("time_s", "time1")
        .withColumn("detector", lit(output.name))
        for output in OUTPUTS
    ]
    return union_by_name(*output_dfs).select(
        "detector",
        "time1",
        "time2",
        "vid",
        "xway",
        "seg",
        "dir",
        "pos",
        "spd",
        "avg_spd",
    )
