"""Cluster restaurants by weekly sales profile using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from tillwatch.functions.money import ratio
from tillwatch.session import map_concurrently

SHARE_COLUMNS = (
    "share_mon",
    "share_tue",
    "share_wed",
    "share_thu",
    "share_fri",
    "share_sat",
    "share_sun",
)
MIN_SALES_DAYS = 28
N_CLUSTERS = 4

# k-means can converge to a poor local optimum, so keep the best of several initializations.
_N_INIT = 4
_MAX_ITERATIONS = 100


def weekly_profiles(actuals: DataFrame) -> DataFrame:
    """Compute each weekday's share of a restaurant's sales, using only days with positive sales."""
    weekday_sales = [
        when(F.weekday("day") == weekday, col("actual")).otherwise(0)
        for weekday in range(len(SHARE_COLUMNS))
    ]
    shares = [
        ratio(F.sum(sales), F.sum("actual")).alias(name)
        for name, sales in zip(SHARE_COLUMNS, weekday_sales, strict=True)
    ]
    return (
        actuals.filter(col("actual") > 0)
        .groupBy("restaurant")
        .agg(count("*").alias("sales_days"), *shares)
        .filter(col("sales_days") >= MIN_SALES_DAYS)
        .drop("sales_days")
    )


def fit_centroids(profiles: DataFrame, k: int = N_CLUSTERS) -> DataFrame:
    """Fit k-means and return one centroid per ``cluster_id``, or fewer than ``k`` if there are too few profiles."""
    spark = profiles.sparkSession
    features = profiles.select(array_to_vector(array(*SHARE_COLUMNS)).alias("features"))

    def fit(seed: int) -> KMeansModel:
        """Fit with the row solver, which, unlike the default, handles fewer distinct points than clusters."""
        return KMeans(
            k=k, seed=seed, initSteps=k, maxIter=_MAX_ITERATIONS, tol=1e-6, solver="row"
        ).fit(features)

    centroids = []
    if not features.isEmpty():
        best_model = min(
            map_concurrently(spark, fit, range(_N_INIT)),
            key=lambda model: model.summary.trainingCost,
        )
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    indexed_centroids = posexplode(lit(centroids).cast("array<array<double>>")).alias(
        "cluster_id", "centre"
    )
    shares = [
        col("centre")[weekday].alias(name) for weekday, name in enumerate(SHARE_COLUMNS)
    ]
    return spark.range(1).select(indexed_centroids).select("cluster_id", *shares)


def assign(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each profile the ``cluster_id`` of its nearest centroid. Assumes ``centroids`` is small."""
    centroid_array = centroids.agg(
        collect_list(struct("cluster_id", *SHARE_COLUMNS))
    ).scalar()
    distances = transform(
        "centres",
        lambda centroid: struct(
            sum((col(name) - centroid[name]) ** 2 for name in SHARE_COLUMNS),
            centroid["cluster_id"].alias("cluster_id"),
        ),
    )
    nearest_cluster = array_min(distances)["cluster_id"].alias("cluster_id")
    return profiles.withColumn("centres", centroid_array).select(
        "restaurant", nearest_cluster, *SHARE_COLUMNS
    )
