"""Cluster cities by their yearly demand profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogrid.sources.workspace import cached

CLUSTERS = 4
MONTHS = 12

# A clustering has converged if reassigning every city to its nearest centroid cuts the cost by at most this fraction.
MAX_GAIN = 0.01

_ATTEMPTS = 20
_STEPS = 100


def yearly_profiles(days: DataFrame) -> DataFrame:
    """Return `days` and `profile` for each city with data in all twelve months.

    The profile holds the monthly mean demands, normalized by their mean.
    """
    month = F.month("date")
    means = [
        F.avg(F.when(month == month_no, F.col("avg_demand_mwh")))
        for month_no in range(1, MONTHS + 1)
    ]
    cities = days.groupBy("city").agg(
        F.count("*").alias("days"),
        F.array(*means).alias("means"),
        (sum(means) / MONTHS).alias("level"),
    )
    # Round so that profiles differing only by floating-point summation order compare equal.
    profile = F.transform("means", lambda mean: F.round(mean / F.col("level"), 12))
    return cities.filter(F.col("level").isNotNull()).select(
        "city", "days", profile.alias("profile")
    )


def assign_clusters(profiles: DataFrame, n_clusters: int = CLUSTERS) -> DataFrame:
    """Add `cluster_no` using k-means.

    No cluster is empty, and there are fewer than `n_clusters` only if there are fewer distinct profiles.
    A fit that has not converged is never returned; it is retried with more iterations.
    """
    with cached(profiles.groupBy("profile").count()) as profile_counts:
        sample = sorted(row["profile"] for row in profile_counts.take(n_clusters + 1))
        if len(sample) <= n_clusters:
            profile_array = F.lit(sample).cast("array<array<double>>")
            return profiles.withColumn(
                "cluster_no",
                (F.array_position(profile_array, F.col("profile")) - 1).cast("int"),
            )

        # The block solver fails when initialization finds too few centroids; the row solver allows a retry.
        kmeans = KMeans(
            k=n_clusters,
            weightCol="count",
            predictionCol="cluster_no",
            tol=1e-12,
            solver="row",
        )
        for seed in range(_ATTEMPTS):
            max_iter = _STEPS * (seed + 1)
            params = {
                kmeans.seed: seed,
                kmeans.initSteps: 2 + seed,
                kmeans.maxIter: max_iter,
            }
            model = kmeans.fit(_with_features(profile_counts), params)
            if sum(size > 0 for size in model.summary.clusterSizes) < n_clusters:
                continue
            if model.summary.numIter < max_iter or _has_converged(
                model.transform(_with_features(profiles))
            ):
                return model.transform(_with_features(profiles)).drop("features")
    raise RuntimeError(
        f"k-means left a cluster empty or did not converge in each of {_ATTEMPTS} attempts."
    )


def _has_converged(assignments: DataFrame) -> bool:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col("profile")[month] - centroid[month]) ** 2 for month in range(MONTHS)
        )

    costs = F.array(
        *(
            squared_distance(row.centre)
            for row in sorted(centres(assignments).collect())
        )
    )
    current_cost, min_cost = assignments.agg(
        F.sum(costs[F.col("cluster_no")]), F.sum(F.array_min(costs))
    ).first()
    return current_cost - min_cost <= MAX_GAIN * current_cost


def centres(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid (the mean of its members' profiles)."""
    centroid = F.array(*[F.avg(F.col("profile")[month]) for month in range(MONTHS)])
    return assignments.groupBy("cluster_no").agg(
        F.count("*").alias("cities"), centroid.alias("centre")
    )


def memberships(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each city's cluster and Euclidean distance to its centroid. `centroids` has one row per cluster."""
    distance = F.sqrt(
        sum(
            (F.col("profile")[month] - F.col("centre")[month]) ** 2
            for month in range(MONTHS)
        )
    )
    members = assignments.join(F.broadcast(centroids), "cluster_no")
    return members.select("city", "days", "cluster_no", distance.alias("distance"))


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector("profile"))
