"""Cluster stations by the shape of their daily temperature cycle, using k-means.

MLlib's k-means depends on how its input is partitioned and can return fewer clusters than requested.
Here the centroids are initialised deterministically, so every run gives the same non-empty clusters.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_size,
    avg,
    col,
    collect_list,
    desc,
    element_at,
    expr,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from skyledger.analytics.temperature import temperatures
from skyledger.functions import clock
from skyledger.functions.numbers import array_literal
from skyledger.operators.rows import exact_median
from skyledger.scratch import materialize

HOURS = 24
CONVERGENCE_TOLERANCE = 0.02

Centre = list[float]


def daily_profiles(points: DataFrame) -> DataFrame:
    """Return each field's mean-centred median temperature by hour of day. Fields missing an hour are dropped."""
    medians = sort_array(collect_list(struct("hour", "median")))["median"]
    return (
        exact_median(
            temperatures(points).withColumn("hour", clock.hour_of_day("ts")),
            ["field", "hour"],
            "value",
        )
        .groupBy("field")
        .agg(medians.alias("medians"))
        .filter(array_size("medians") == HOURS)
        .withColumn(
            "mean",
            aggregate("medians", lit(0.0), lambda acc, median: acc + median / HOURS),
        )
        .select(
            "field",
            transform("medians", lambda median: median - col("mean")).alias("profile"),
        )
    )


def _with_distances(profiles: DataFrame, centroids: list[Centre]) -> DataFrame:
    """Add the `distances` to all centroids, passed as one literal so every iteration reuses the generated code."""
    squared_diffs = (
        [f"pow(profile[{hour}] - centres[{i}][{hour}], 2)" for hour in range(HOURS)]
        for i in range(len(centroids))
    )
    distances = array(*(sqrt(expr(" + ".join(terms))) for terms in squared_diffs)).cast(
        "array<double>"
    )
    centroids_literal = array_literal(centroids, "ARRAY<ARRAY<DOUBLE>>")
    return profiles.withColumn("centres", centroids_literal).withColumn(
        "distances", distances
    )


def _with_nearest(profiles: DataFrame, centroids: list[Centre]) -> DataFrame:
    distances = col("distances")
    return _with_distances(profiles, centroids).withColumns(
        {
            "gap": array_min(distances),
            "nearest": array_position(distances, array_min(distances)).cast("int"),
        }
    )


def _seed_centres(
    profiles: DataFrame, centroids: list[Centre], n_clusters: int
) -> list[Centre]:
    """Add centroids by farthest-first traversal until there are `n_clusters` or no distinct profile remains."""
    while len(centroids) < n_clusters:
        candidates = _with_nearest(profiles, centroids).filter(
            ~col("gap").eqNullSafe(0.0)
        )
        farthest = candidates.orderBy(desc("gap"), "field").first()
        if farthest is None:
            break
        centroids = [*centroids, farthest.profile]
    return centroids


def cluster_profiles(profiles: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Return each field's `amplitude`, `cluster_no`, and `distance` from the mean profile of its cluster.

    Clusters are numbered in the order of their smallest field. Only the centroids are collected to the driver.
    """
    profiles = materialize(profiles, "profiles")
    mean_profile = array(*(avg(get("profile", hour)) for hour in range(HOURS)))
    means: list[Centre] = []
    while True:
        centroids = _seed_centres(profiles, means, n_clusters)
        assigned = _with_nearest(profiles, centroids)
        summary = assigned.groupBy("nearest").agg(
            F.min("field").alias("field"), mean_profile.alias("mean")
        )
        clusters = sorted(summary.collect(), key=lambda cluster: cluster.field)
        means = [cluster.mean for cluster in clusters]
        centroid_shifts = [
            math.dist(cluster.mean, centroids[cluster.nearest - 1])
            for cluster in clusters
        ]
        if len(clusters) == len(centroids) and not any(
            shift > CONVERGENCE_TOLERANCE for shift in centroid_shifts
        ):
            break

    cluster_order = array_literal(
        [cluster.nearest for cluster in clusters], "ARRAY<INT>"
    )
    numbered = assigned.withColumn(
        "cluster_no", array_position(cluster_order, col("nearest")).cast("int")
    )
    return _with_distances(numbered, means).select(
        "field",
        (array_max("profile") - array_min("profile")).alias("amplitude"),
        "cluster_no",
        element_at("distances", col("cluster_no")).alias("distance"),
    )
