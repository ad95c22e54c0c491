"""Cluster vehicles into driving styles by mean speed, speed variability and speeding rate."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from milepost.functions.road import is_speeding
from milepost.models.training import with_feature_vector
from milepost.rules import TOP_SPEED
from milepost.sources.scratch import materialize

_FEATURES = ["avg_spd", "sd_spd", "fine_share"]
_SCALED_FEATURES = [f"scaled_{name}" for name in _FEATURES]

# Clustering has converged once no centroid moves further than this, in standard deviations.
_TOLERANCE = 0.01

Centroid = Sequence[float]


def driving_style_clusters(
    reports: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return each moving vehicle's features and k-means cluster, numbered from slowest to fastest."""
    vehicles = materialize(_compute_features(reports))
    if vehicles.isEmpty():
        return vehicles.withColumn("style_no", lit(0))

    scaled_df = _standardise_features(vehicles)
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=_TOLERANCE, solver="row")
    centroids = _refine_centroids(
        kmeans.fit(with_feature_vector(scaled_df, _SCALED_FEATURES)).clusterCenters(),
        scaled_df,
        n_clusters,
    )
    return scaled_df.select(
        *vehicles.columns, _nearest_centroid(centroids).style_no.alias("style_no")
    )


def _compute_features(reports: DataFrame) -> DataFrame:
    """Compute per-vehicle features from exact sums, so identical driving gives identical values."""
    n, total, sum_squares = (
        F.sum(value).cast("decimal(18, 0)")
        for value in (lit(1), col("spd"), col("spd") * col("spd"))
    )
    variance = (n * sum_squares - total * total).cast("double") / (n * n).cast("double")
    return (
        reports.filter(col("spd").between(1, TOP_SPEED))
        .groupBy("vid")
        .agg(
            avg("spd").alias("avg_spd"),
            sqrt(variance).alias("sd_spd"),
            avg(is_speeding().cast("int")).alias("fine_share"),
        )
    )


def _standardise_features(vehicles: DataFrame) -> DataFrame:
    moments = vehicles.agg(
        *[array(avg(name), stddev_pop(name)) for name in _FEATURES]
    ).first()
    return vehicles.withColumns(
        {
            scaled_name: (col(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)
            for name, scaled_name, (mean, stddev) in zip(
                _FEATURES, _SCALED_FEATURES, moments
            )
        }
    )


def _refine_centroids(
    centroids: list[Centroid], scaled_df: DataFrame, n_clusters: int
) -> list[Centroid]:
    """Return the converged centroids, ordered by cluster mean speed and with no empty clusters.

    One iteration usually confirms the k-means result. If a cluster is empty, it is reseeded with
    the vehicle farthest from its centroid and iteration continues.
    """
    while True:
        nearest = _nearest_centroid(centroids)
        clusters = sorted(
            scaled_df.groupBy(nearest.style_no.alias("number"))
            .agg(
                array(*map(avg, _SCALED_FEATURES)).alias("mean"),
                F.max(array(nearest.misfit, *_SCALED_FEATURES)).alias("worst"),
            )
            .collect(),
            key=lambda cluster: cluster.mean,
        )
        assigned_centroids = [centroids[cluster.number] for cluster in clusters]
        centroids = [cluster.mean for cluster in clusters]
        max_squared_dist, *farthest_point = max(cluster.worst for cluster in clusters)
        if len(assigned_centroids) < n_clusters and max_squared_dist > 1e-18:
            centroids.append(farthest_point)
        elif max(map(math.dist, assigned_centroids, centroids)) < _TOLERANCE:
            return assigned_centroids


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the nearest centroid's squared distance (`misfit`) and index (`style_no`)."""

    def build_candidate(index: int, centroid: Centroid) -> Column:
        squared_dist = sum(
            (col(name) - float(coord)) ** 2
            for name, coord in zip(_SCALED_FEATURES, centroid)
        )
        return struct(squared_dist.alias("misfit"), lit(index).alias("style_no"))

    return array_min(
        array(
            *[
                build_candidate(index, centroid)
                for index, centroid in enumerate(centroids)
            ]
        )
    )
