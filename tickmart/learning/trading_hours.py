"""Cluster symbols by the hours of the day at which they trade."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from tickmart.functions.clock import hour_of_day
from tickmart.session import run_concurrently
from tickmart.sources.scratch import cached, materialize
from tickmart.sources.table import Table

HOURS = range(24)
PROFILES_PER_TASK = 50_000


def build_hourly_profiles(ticks: DataFrame, min_trades: int = 50) -> DataFrame:
    """Compute ``profile``, the share of trades in each UTC hour, for symbols with at least ``min_trades`` trades."""
    hourly_counts = ticks.groupBy(
        "symbol", hour_of_day(col("timestamp")).alias("hour")
    ).count()
    shares = transform(
        lit(list(HOURS)),
        lambda hour: zeroifnull(col("counts")[hour]) / col("trade_count"),
    )
    return (
        hourly_counts.groupBy("symbol")
        .agg(
            F.sum("count").alias("trade_count"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("counts"),
        )
        .filter(col("trade_count") >= min_trades)
        .select("symbol", "trade_count", shares.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame,
    centroid_table: Table,
    num_clusters: int = 5,
    num_restarts: int = 4,
) -> DataFrame:
    """Return each symbol's k-means cluster and distance to its centroid, saving centroids to ``centroid_table``.

    Clusters are numbered in order of their smallest symbol, and the result is deterministic for a given input.
    """
    assignments = _assign_clusters(materialize(profiles), num_clusters, num_restarts)
    mean_profile = array(*[avg(col("profile")[hour]) for hour in HOURS])
    centroids = assignments.groupBy("group").agg(
        F.min("symbol").alias("first_symbol"), mean_profile.alias("mean_profile")
    )
    sorted_centroids = sort_array(
        collect_list(struct("first_symbol", "group", "mean_profile"))
    )
    centroid_table.replace(
        centroids.select(
            posexplode(sorted_centroids).alias("cluster_no", "cluster")
        ).select("cluster_no", "cluster.*")
    )

    squared_diffs = zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    members = assignments.join(centroid_table.read(), "group")
    return members.select(
        "symbol", "trade_count", "cluster_no", distance.alias("distance")
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_restarts: int
) -> DataFrame:
    """Add ``group`` from the best seeded k-means run, ranked by fewest empty clusters, then lowest training cost."""
    num_profiles = profiles.count()
    if num_profiles == 0:
        return profiles.withColumn("group", lit(0))
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    # K-means initialization samples per partition, so partitioning and row order must depend only on the data.
    training = points.repartition(
        math.ceil(num_profiles / PROFILES_PER_TASK), "symbol"
    ).sortWithinPartitions("symbol")

    def fit_kmeans(seed: int) -> tuple[int, float, int, KMeansModel]:
        # Only the row solver handles fewer distinct profiles than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters - 1,
            maxIter=300,
            tol=1e-9,
            solver="row",
        )
        model = kmeans.setPredictionCol("group").fit(training)
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return num_empty_clusters, model.summary.trainingCost, seed, model

    with cached(training):
        training.count()
        *_, best_model = min(
            run_concurrently(
                profiles.sparkSession,
                *[partial(fit_kmeans, seed) for seed in range(num_restarts)],
            )
        )
    return best_model.transform(points)
