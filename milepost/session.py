"""SparkSession factories for the CLI and tests. The library itself accepts any session."""

import os

from pyspark.sql import SparkSession

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.sql.session.timeZone": "UTC",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Parallelize files and shuffles across cores even when they are only a few megabytes.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Reuse generated code across micro-batches and stream restarts.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    cores = cores or os.cpu_count()
    spark = (
        SparkSession.builder.appName("milepost")
        .master(f"local[{cores}]")
        .config("spark.sql.shuffle.partitions", cores)
        .config(map={**LOCAL_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def job_session() -> SparkSession:
    """Return the session configured by spark-submit, or a local one when run with plain Python."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return SparkSession.getActiveSession() or local_session()
