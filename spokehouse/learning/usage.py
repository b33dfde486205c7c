"""Cluster stations by their weekday occupancy profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.analytics.demand import MORNING_RUSH
from spokehouse.functions import clock
from spokehouse.functions.stations import STATION_KEY, in_service
from spokehouse.session import materialize, run_concurrently

NUM_CLUSTERS = 4
_HOURS_PER_DAY = 24


def weekday_profiles(hourly: DataFrame) -> DataFrame:
    """Compute each station's mean-centred profile of average weekday occupancy by hour of day.

    Centring keeps only the shape of the curve. Stations missing any of the 24 hours are excluded.
    """
    hourly_occupancy = (
        hourly.where(in_service() & ~clock.is_weekend(clock.utc_date("date_hour_utc")))
        .groupBy(*STATION_KEY, clock.hour_of_day("date_hour_utc").alias("hour_of_day"))
        .agg(
            # Round off summation-order noise so that identical stations get identical profiles.
            F.round(F.avg(F.col("bikes_docked") / F.col("capacity")), 12).alias(
                "occupancy"
            ),
            F.count("*").alias("hours"),
        )
    )
    curves = hourly_occupancy.groupBy(*STATION_KEY).agg(
        F.sum("hours").alias("hours"),
        F.sort_array(F.collect_list(F.struct("hour_of_day", "occupancy"))).alias(
            "curve"
        ),
    )
    profile = F.transform("curve.occupancy", lambda value: value - F.col("level"))
    complete_curves = curves.where(F.size("curve") == _HOURS_PER_DAY)
    with_mean = complete_curves.withColumn(
        "level", _array_sum(F.col("curve.occupancy")) / _HOURS_PER_DAY
    )
    return with_mean.select(*STATION_KEY, "hours", profile.alias("profile"))


def assign_clusters(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS, num_runs: int = 3
) -> DataFrame:
    """Assign each profile a k-means ``cluster``, using the lowest-cost model of ``num_runs`` seeds.

    Clusters are numbered by occupancy change over the morning rush, from largest drop to largest gain.
    """
    profiles = materialize(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    estimators = [
        KMeans(k=num_clusters, seed=s, initSteps=3, maxIter=100, tol=1e-5)
        for s in range(num_runs)
    ]
    models = run_concurrently(
        profiles.sparkSession, *(lambda est=est: est.fit(vectors) for est in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    first_hour, last_hour = MORNING_RUSH
    centroids = sorted(
        best_model.clusterCenters(), key=lambda c: c[last_hour] - c[first_hour - 1]
    )
    distances = F.array(
        *(_euclidean_distance(centroid.tolist()) for centroid in centroids)
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return profiles.withColumn("cluster", nearest_cluster.cast("int"))


def mean_profiles(assignments: DataFrame) -> DataFrame:
    """Return the number of ``stations`` and the ``mean_profile`` for each cluster."""
    mean = F.array(*(F.avg(F.col("profile")[hour]) for hour in range(_HOURS_PER_DAY)))
    by_cluster = assignments.groupBy("cluster")
    return by_cluster.agg(F.count("*").alias("stations"), mean.alias("mean_profile"))


def with_distances(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each station's cluster and its Euclidean ``distance`` from the cluster's mean profile."""
    # There is one row per cluster, so the broadcast size does not grow with the data.
    joined = assignments.join(F.broadcast(centroids), "cluster")
    distance = _euclidean_distance(F.col("mean_profile")).alias("distance")
    return joined.select(*STATION_KEY, "hours", "cluster", distance)


def _euclidean_distance(centroid: Column | Sequence[float]) -> Column:
    return F.sqrt(
        _array_sum(F.zip_with("profile", F.lit(centroid), lambda a, b: (a - b) ** 2))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
