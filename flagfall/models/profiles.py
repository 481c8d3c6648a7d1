"""K-means clustering of pickup zones by hourly demand profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    lit,
    sqrt,
    zip_with,
)

from flagfall.functions.clock import HOURS_OF_DAY
from flagfall.functions.metrics import trip_hour
from flagfall.functions.numbers import sum_or_zero
from flagfall.sources.scratch import materialize

_SEEDS = range(20)
_MAX_ITERATIONS = 1000


def hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Build a ``profile`` array of 24 hourly pickup shares for each zone with at least ``min_trips`` trips."""
    shares = [
        sum_or_zero("count", col("trip_hour") == hour) / F.sum("count")
        for hour in HOURS_OF_DAY
    ]
    return (
        trips.groupBy("pu_location_id", trip_hour())
        .count()
        .groupBy("pu_location_id")
        .agg(F.sum("count").alias("total_trips"), array(*shares).alias("profile"))
        .filter(col("total_trips") >= min_trips)
    )


def _with_cluster(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Assign clusters by running k-means to convergence, retrying with a new seed if any cluster is empty."""
    if profiles.select("profile").distinct().count() <= num_clusters:
        return profiles.withColumn("cluster", col("profile"))
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=0.0,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster",
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points)
    raise RuntimeError(f"k-means found no {num_clusters} non-empty clusters")


def zone_profile_clusters(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Return each zone's peak hour, cluster id (the lowest zone id in the cluster) and distance to the centroid."""
    clustered = _with_cluster(
        materialize(hourly_profiles(trips, min_trips), "profiles"), num_clusters
    )
    centroids = clustered.groupBy("cluster").agg(
        F.min("pu_location_id").alias("cluster_id"),
        array(*[avg(col("profile")[hour]) for hour in HOURS_OF_DAY]).alias("centre"),
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    return clustered.join(centroids, "cluster").select(
        "pu_location_id",
        "total_trips",
        (array_position("profile", array_max("profile")) - 1)
        .cast("int")
        .alias("peak_hour"),
        "cluster_id",
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "centre_distance"
        ),
    )
