"""Approximate analytics based on sketches and sampling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    shiftrightunsigned,
    when,
    xxhash64,
)

from milepost.analytics.lateness import with_event_clock
from milepost.functions.clock import day_no
from milepost.functions.road import SEGMENT_KEYS

# 2^14 registers: a few kilobytes per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14


def store_vehicle_sketches(reports: DataFrame, path: str) -> DataFrame:
    """Write a HyperLogLog sketch of vehicle ids per road and day to a new table and return it."""
    sketches = reports.groupBy("xway", day_no().alias("day_no")).agg(
        count("*").alias("n_reports"),
        hll_sketch_agg("vid", _SKETCH_BITS).alias("vehicles"),
    )
    sketches.write.parquet(path)
    return reports.sparkSession.read.schema(sketches.schema).parquet(path)


def distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per road and day, per road and overall by merging sketches."""
    grain = when(grouping("xway") == 1, "all").when(grouping("day_no") == 1, "road")
    return (
        sketches.rollup("xway", "day_no")
        .agg(
            grain.otherwise("road_day").alias("grain"),
            F.sum("n_reports").alias("n_reports"),
            hll_sketch_estimate(hll_union_agg("vehicles")).alias("approx_vehicles"),
        )
        .select("grain", "xway", "day_no", "n_reports", "approx_vehicles")
    )


def speed_percentiles(reports: DataFrame) -> DataFrame:
    """Estimate the p15, p50 and p85 speed of moving vehicles per segment (0.1% rank error)."""
    quantiles = {"p15": 0.15, "p50": 0.5, "p85": 0.85}
    return (
        reports.filter(col("spd") > 0)
        .groupBy(*SEGMENT_KEYS)
        .agg(count("*").alias("n_reports"), *_percentiles(col("spd"), quantiles, 1_000))
    )


def feed_lag(reports: DataFrame) -> DataFrame:
    """Summarize each road's lag behind the latest event time seen on any road at arrival."""
    lag = col("behind_s")
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    return (
        with_event_clock(reports)
        .groupBy("xway")
        .agg(
            count("*").alias("n_reports"),
            count_if(lag > 0).alias("n_behind"),
            F.max(lag).alias("max_lag_s"),
            *_percentiles(when(lag > 0, lag), quantiles, 10_000),
        )
    )


def vehicle_sample(
    reports: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample about `fraction` of the vehicles and return all their reports.

    The sample is deterministic: it depends only on the vehicle id and the seed.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "vid"), 11) / 2**53
    return reports.filter(uniform_hash < fraction)


def _percentiles(
    value: Column, quantiles: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Return named percentile columns that share a single `percentile_approx` aggregate."""
    estimates = percentile_approx(value, list(quantiles.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
