"""Similarity search and clustering of plants by their normalized hourly dispatch profiles."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    broadcast,
    col,
    count,
    from_json,
    hour,
    isnotnull,
    lit,
    transform,
    when,
)

from gridposition.functions.hourly import (
    HOURS,
    distance,
    aggregate_hourly_arrays,
    array_fractions,
    sum_by_hour,
)
from gridposition.functions.quantities import finite_or_null
from gridposition.operators.neighbours import find_nearest_neighbours
from gridposition.operators.normalize import filter_with_plant_and_date
from gridposition.storage.scratch import checkpoint

_FINE_CLUSTERS_PER_CLUSTER = 8
_REFINEMENT_ITERATIONS = 2


def aggregate_dispatch_profiles(
    commitments_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute ``total_kwh`` and ``profile`` of positive commitments per key, plus ``agg_exprs``.

    A profile holds the fraction of the total in each of the 24 hours of the day. It is null for
    keys with no positive commitments.
    """
    kwh = col("kwh")
    return (
        filter_with_plant_and_date(commitments_df)
        .withColumns(
            {"hour": hour("ts"), "dispatched": when(kwh > 0, finite_or_null(kwh))}
        )
        .groupBy(*keys)
        .agg(
            finite_or_null(F.sum("dispatched")).alias("total_kwh"),
            sum_by_hour("hour", "dispatched").alias("profile"),
            *agg_exprs,
        )
        .withColumn(
            "profile",
            when(isnotnull("total_kwh"), array_fractions("profile", "total_kwh")),
        )
    )


def compute_plant_profiles(commitments_df: DataFrame) -> DataFrame:
    """Return ``total_kwh`` and ``profile`` for each plant that has ever been dispatched."""
    return aggregate_dispatch_profiles(commitments_df, ["plant"]).where(
        isnotnull("total_kwh")
    )


def similar_dispatch_plants(
    commitments_df: DataFrame, num_neighbours: int = 5
) -> DataFrame:
    """Find each plant's approximate nearest neighbours by profile, with exact distances."""
    profiles_df = (
        compute_plant_profiles(commitments_df)
        .select("plant", "profile")
        .toDF("id", "vector")
    )
    return find_nearest_neighbours(
        checkpoint(profiles_df), num_neighbours
    ).withColumnRenamed("id", "plant")


def _ward_merge(
    centroids: np.ndarray, sizes: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Merge weighted centroids by Ward's minimum variance method until ``num_clusters`` remain."""
    while len(centroids) > num_clusters:
        squared_distances = np.square(centroids[:, None] - centroids).sum(axis=2)
        costs = squared_distances / (1 / sizes[:, None] + 1 / sizes)
        np.fill_diagonal(costs, np.inf)
        pair = list(np.unravel_index(costs.argmin(), costs.shape))
        merged = np.average(centroids[pair], axis=0, weights=sizes[pair])
        centroids = np.vstack([np.delete(centroids, pair, axis=0), merged])
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
    return centroids


def _centroids_literal(centroids: np.ndarray) -> Column:
    """Encode the centroids as one JSON literal; ``lit`` alone would make a JVM call per element."""
    return from_json(lit(json.dumps(centroids.tolist())), "array<array<double>>")


def _assign_clusters(profiles_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster_id``, the index of the nearest centroid."""
    distances = transform(
        _centroids_literal(centroids), lambda centroid: distance("profile", centroid)
    )
    nearest_index = array_position("gaps", array_min("gaps")) - 1
    return profiles_df.withColumn("gaps", distances).withColumn(
        "cluster_id", nearest_index.cast("int")
    )


def _compute_cluster_means(assignments_df: DataFrame) -> DataFrame:
    mean = aggregate_hourly_arrays("avg", "profile").alias("mean")
    return assignments_df.groupBy("cluster_id").agg(mean, count("*").alias("size"))


def _collect_centroids_and_sizes(
    assignments_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray]:
    clusters = sorted(_compute_cluster_means(assignments_df).collect())
    return np.array([row.mean for row in clusters]), np.array(
        [row.size for row in clusters]
    )


def cluster_dispatch_profiles(
    commitments_df: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster plants by dispatch profile and return each plant's distance from its centroid.

    With a small k, k-means often converges to a local optimum that mixes two distinct profiles in
    one cluster. To avoid this, over-cluster with k-means, merge the centroids down to
    ``num_clusters`` with Ward's method, then refine them with Lloyd iterations.
    """
    profiles_df = checkpoint(compute_plant_profiles(commitments_df))
    centroids = np.zeros((1, len(HOURS)))
    if not profiles_df.isEmpty():
        features_df = profiles_df.withColumn("features", array_to_vector("profile"))
        # The block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(maxIter=5, solver="row", seed=seed, predictionCol="cluster_id")
        fine_clusters_df = (
            kmeans.setK(num_clusters * _FINE_CLUSTERS_PER_CLUSTER)
            .fit(features_df)
            .transform(features_df)
        )
        centroids = _ward_merge(
            *_collect_centroids_and_sizes(fine_clusters_df), num_clusters
        )
        for _ in range(_REFINEMENT_ITERATIONS):
            centroids, _sizes = _collect_centroids_and_sizes(
                _assign_clusters(profiles_df, centroids)
            )

    assignments_df = _assign_clusters(profiles_df, centroids)
    peak_hour = array_position("profile", array_max("profile")) - 1
    return assignments_df.join(
        broadcast(_compute_cluster_means(assignments_df)), "cluster_id"
    ).select(
        "plant",
        "total_kwh",
        peak_hour.cast("int").alias("peak_hour"),
        "cluster_id",
        distance("profile", "mean").alias("distance"),
    )
