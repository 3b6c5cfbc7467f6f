"""Cluster meters by their daily load profiles."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import hour_of_day
from millrace.operators.frames import filter_not_null
from millrace.sources.workspace import materialize

_BLOCK_HOURS = 4
_BLOCKS_PER_DAY = 24 // _BLOCK_HOURS


def compute_load_profiles(readings: DataFrame) -> DataFrame:
    """Compute each meter's mean usage per four-hour block, normalized by the average block mean.

    Meters with a missing block or a non-positive average are excluded.
    """
    binned_readings = filter_not_null(
        readings, "meter_key", "read_time", "usage_kwh"
    ).withColumn("block", F.floor(hour_of_day("read_time") / _BLOCK_HOURS))
    means = [
        F.expr(f"avg(usage_kwh) FILTER (WHERE block = {block})")
        for block in range(_BLOCKS_PER_DAY)
    ]
    return (
        binned_readings.groupBy("meter_key")
        .agg(
            F.array(*means).alias("means"),
            (sum(means) / _BLOCKS_PER_DAY).alias("average"),
        )
        .filter(F.col("average") > 0)
        .selectExpr("meter_key", "transform(means, mean -> mean / average) AS profile")
    )


def cluster_meters(
    readings: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster load profiles with k-means, keeping the best of several runs with different seeds."""
    profiles = materialize(compute_load_profiles(readings))
    if profiles.isEmpty():
        return profiles.selectExpr("*", "0 AS cluster_id", "profile AS centre")
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))

    @inheritable_thread_target(readings.sparkSession)
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=200, tol=1e-5, predictionCol="cluster_id"
        )
        return kmeans.fit(vectors)

    with ThreadPoolExecutor(num_runs) as pool:
        model = min(pool.map(fit, range(num_runs)), key=_model_sort_key)
    centroids = F.lit([centroid.tolist() for centroid in model.clusterCenters()])
    return model.transform(vectors).select(
        "meter_key",
        "profile",
        "cluster_id",
        F.get(centroids, "cluster_id").alias("centre"),
    )


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest training cost."""
    summary = model.summary
    return -sum(size > 0 for size in summary.clusterSizes), summary.trainingCost
