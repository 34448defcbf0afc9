"""K-means clustering of securities into investment styles."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_finite
from marketlake.operators.ordering import with_lower_counts
from marketlake.session import checkpoint

STYLE_FEATURES = ("annualised_return", "annualised_volatility", "beta", "price_to_book")

_POINTS_PER_TASK = 250_000
_SEED = 1


def cluster_styles(snapshot: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster the securities that have all four features and compute their centroid distances.

    Features are rank-normalised to [0, 1], so neither their scale nor their outliers dominate.
    """
    complete = (
        snapshot.select("ticker", *STYLE_FEATURES)
        .dropna()
        .filter(F.least(*map(is_finite, STYLE_FEATURES)))
    )
    max_rank = F.greatest(F.col("group_size") - 1, F.lit(1))
    percent_ranks = [
        (F.col(f"{name}_lower") / max_rank).alias(name) for name in STYLE_FEATURES
    ]
    points = checkpoint(
        with_lower_counts(complete, [], STYLE_FEATURES, "ticker").select(
            "ticker", *percent_ranks
        )
    )

    labelled = _assign_clusters(points, num_clusters)
    centroids = labelled.groupBy("cluster").agg(
        F.count("*").alias("cluster_size"),
        *[F.avg(name).alias(f"mean_{name}") for name in STYLE_FEATURES],
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in STYLE_FEATURES)
    )
    # The broadcast side has one row per cluster.
    return labelled.join(F.broadcast(centroids), "cluster").select(
        "ticker", "cluster", "cluster_size", distance.alias("distance")
    )


def _assign_clusters(points: DataFrame, num_clusters: int) -> DataFrame:
    num_partitions = math.ceil(points.count() / _POINTS_PER_TASK)
    if num_partitions == 0 or num_clusters == 1:
        return points.withColumn("cluster", F.lit(0))
    vectors = points.withColumn("features", array_to_vector(F.array(*STYLE_FEATURES)))
    # A seeded fit is only reproducible with the same partitioning and order, so base both on ticker.
    training = vectors.repartition(num_partitions, "ticker").sortWithinPartitions(
        "ticker"
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=_SEED,
        solver="row",
        maxIter=99,
        tol=1e-3,
        predictionCol="cluster",
    )
    return kmeans.fit(training).transform(vectors).drop("features")
