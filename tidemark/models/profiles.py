"""Clustering of sensors by the shape of their daily cycle."""

from collections.abc import Iterator

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import DAY_MS, HOUR_MS
from tidemark.functions.values import is_normal
from tidemark.scratch import materialize

_MIN_STABLE_FRACTION = 0.98


class ConvergenceError(RuntimeError):
    """Raised when clustering fails to converge."""


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Return mean-centred hourly averages for sensors with in-range data in all 24 UTC hours."""
    return (
        readings.filter(is_normal())
        .groupBy("sensor_id", F.expr(f"pmod(ts_ms, {DAY_MS}) div {HOUR_MS} AS hour"))
        .agg(F.expr("avg(value) AS mean"))
        .groupBy("sensor_id")
        .agg(F.expr("sort_array(collect_list(struct(hour, mean))).mean AS means"))
        .filter("size(means) = 24")
        .selectExpr(
            "*", "aggregate(means, 0D, (total, mean) -> total + mean) / 24 AS level"
        )
        .selectExpr("sensor_id", "transform(means, mean -> mean - level) AS profile")
    )


def cluster_profiles(
    readings: DataFrame,
    num_clusters: int = 4,
    attempts: int = 10,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return each sensor's daily range (``swing``), k-means ``cluster`` and centroid ``distance``.

    Each centroid is the mean of its cluster's profiles. An attempt is accepted only if no cluster
    is empty and at least 98% of the sensors are assigned to their nearest centroid. Raises
    :class:`ConvergenceError` if no attempt is accepted.
    """
    profiles = materialize(daily_profiles(readings))
    for candidates in _candidate_centroids(
        profiles, num_clusters, attempts, max_iterations
    ):
        nearest_sql = "int(array_position(distances, array_min(distances)) - 1)"
        assignments = _with_distances(profiles, candidates).withColumn(
            "cluster", F.expr(nearest_sql)
        )
        mean = F.array(*(F.avg(F.col("profile")[hour]) for hour in range(24)))
        centroids = [
            centroid
            for _, centroid in sorted(
                assignments.groupBy("cluster").agg(mean).collect()
            )
        ]
        if len(centroids) < len(candidates):
            continue
        distances = _with_distances(assignments, centroids)
        is_stable_sql = "distances[cluster] = array_min(distances)"
        (stable_fraction,) = distances.selectExpr(f"avg(int({is_stable_sql}))").first()
        if stable_fraction is None or stable_fraction >= _MIN_STABLE_FRACTION:
            range_sql = "array_max(profile) - array_min(profile) AS swing"
            return distances.selectExpr(
                "sensor_id", range_sql, "cluster", "distances[cluster] distance"
            )
    raise ConvergenceError(
        f"no stable clusters in {attempts} attempts of {max_iterations} iterations"
    )


def _with_distances(profiles: DataFrame, centroids: list[list[float]]) -> DataFrame:
    squared_diffs_sql = (
        "zip_with(profile, centre, (own, shared) -> pow(own - shared, 2))"
    )
    distance_sql = (
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square))"
    )
    centroids_sql = f"from_json('{centroids}', 'ARRAY<ARRAY<DOUBLE>>')"
    return profiles.withColumn(
        "distances", F.expr(f"transform({centroids_sql}, centre -> {distance_sql})")
    )


def _candidate_centroids(
    profiles: DataFrame, num_clusters: int, attempts: int, max_iterations: int
) -> Iterator[list[list[float]]]:
    """Yield the centroids from successive k-means runs with different seeds."""
    distinct_profiles = profiles.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_profiles) <= num_clusters:
        yield sorted(row.profile for row in distinct_profiles)
        return
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    for seed in range(attempts):
        kmeans = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=max_iterations,
            tol=1e-9,
            seed=seed,
        )
        if len(centroids := kmeans.fit(vectors).clusterCenters()) == num_clusters:
            yield sorted(centroid.tolist() for centroid in centroids)
