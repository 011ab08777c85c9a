"""Cluster regularly sold items by their seasonal demand profile."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions.numbers import total
from demandlens.operators.extracts import drop_null_catalog_numbers, aggregate_by_month
from demandlens.settings import LAST_TWO_YEARS
from demandlens.sources.workspace import materialize

MIN_SELLING_MONTHS = 18

_SERIES_KEY = ("dataset", "catalog_number")
_CALENDAR_MONTHS = range(1, 13)
_PROFILES_PER_TASK = 200_000
_MIN_TASKS = 4
_SEEDS = range(5)


def seasonal_profiles(extracts: DataFrame, run_date: date) -> DataFrame:
    """Compute each item's share of orders by calendar month over two years, and its peak month."""
    item_months = aggregate_by_month(
        drop_null_catalog_numbers(extracts),
        run_date,
        LAST_TWO_YEARS,
        _SERIES_KEY,
        ["actual"],
    )
    monthly_orders = (
        total(F.when(F.month("month") == month, F.col("actual")))
        for month in _CALENDAR_MONTHS
    )
    series = (
        item_months.filter(F.col("actual") > 0)
        .groupBy(*_SERIES_KEY)
        .agg(
            F.count("*").alias("selling_months"),
            F.sum("actual").alias("all_orders"),
            F.array(*monthly_orders).alias("orders"),
        )
    )
    # Round off floating-point noise so that items with the same seasonality get identical profiles.
    shares = F.transform(
        "orders", lambda quantity: F.round(quantity / F.col("all_orders"), 12)
    )
    return series.filter(F.col("selling_months") >= MIN_SELLING_MONTHS).select(
        *_SERIES_KEY,
        F.array_position("orders", F.array_max("orders"))
        .cast("int")
        .alias("peak_month"),
        shares.alias("profile"),
    )


def demand_shape_clusters(
    extracts: DataFrame, run_date: date, num_clusters: int = 4
) -> DataFrame:
    """Cluster the profiles with k-means and compute each one's Euclidean distance to its centroid."""
    profiles = materialize(seasonal_profiles(extracts, run_date), "profiles")
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    assignments, centroids = _fit_kmeans(profiles, num_clusters)
    centroid = F.lit(None).cast("array<double>")
    for cluster_id, values in centroids.items():
        centroid = F.when(F.col("cluster_id") == cluster_id, F.lit(values)).otherwise(
            centroid
        )
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.select(
        *_SERIES_KEY, "peak_month", "cluster_id", distance.alias("distance")
    )


def _fit_kmeans(
    profiles: DataFrame, num_clusters: int
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Fit k-means and return the profiles with ``cluster_id``, along with the cluster centroids."""
    distinct_profiles = profiles.groupBy("profile").agg(F.count("*").alias("weight"))
    num_distinct = distinct_profiles.count()
    num_clusters = min(num_clusters, num_distinct)
    if num_clusters < 2:
        assignments = profiles.withColumn("cluster_id", F.lit(0))
        return assignments, _compute_centroids(assignments)

    # Initialization samples per partition, so partition and sort by value for reproducible results.
    num_partitions = max(_MIN_TASKS, math.ceil(num_distinct / _PROFILES_PER_TASK))
    points = distinct_profiles.repartition(
        num_partitions, "profile"
    ).sortWithinPartitions("profile")
    points = points.withColumn("features", array_to_vector("profile")).persist()
    kmeans = KMeans(
        k=num_clusters,
        weightCol="weight",
        predictionCol="cluster_id",
        maxIter=100,
        initSteps=num_clusters,
    )
    try:
        for seed in _SEEDS:
            assignments = kmeans.setSeed(seed).fit(points).transform(profiles)
            if len(centroids := _compute_centroids(assignments)) == num_clusters:
                return assignments, centroids
    finally:
        points.unpersist()
    raise RuntimeError(
        f"k-means left a cluster empty from each of {len(_SEEDS)} starts"
    )


def _compute_centroids(assignments: DataFrame) -> dict[int, list[float]]:
    centroid = F.array(
        *(F.avg(F.element_at("profile", month)) for month in _CALENDAR_MONTHS)
    )
    return dict(assignments.groupBy("cluster_id").agg(centroid).collect())
