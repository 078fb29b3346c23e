"""Cluster keys by their rates of duplicate and late events."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.feeds import Feed
from tidemark.operators.dedup import with_disorder_flags
from tidemark.sources.files import Location
from tidemark.sources.workspace import cached

FEATURE_COLUMNS = ("repeat_share", "late_share")

Centroid = tuple[float, float]


def disorder_shares(df: DataFrame, feed: Feed, min_rows: int = 20) -> DataFrame:
    """Compute each key's fractions of duplicate rows and of late, non-duplicate rows.

    Keys with fewer than ``min_rows`` rows are excluded.
    """
    row_count = F.count("*")
    is_duplicate = F.col("is_repeat")
    return (
        with_disorder_flags(df.select(feed.timing), feed)
        .groupBy(*feed.keys)
        .agg(
            row_count.alias("rows"),
            (F.count_if(is_duplicate) / row_count).alias("repeat_share"),
            (F.count_if(~is_duplicate & F.isnotnull("overtaken_at")) / row_count).alias(
                "late_share"
            ),
        )
        .filter(F.col("rows") >= min_rows)
        .drop("rows")
    )


def fit_centroids(
    features_df: DataFrame, num_clusters: int = 4, seed: int = 0
) -> list[Centroid]:
    """Fit k-means and return the centroids sorted by ``repeat_share``.

    If there are at most ``num_clusters`` distinct points, they are returned as the centroids.
    """
    weighted_df = features_df.groupBy(*FEATURE_COLUMNS).count()
    with cached(
        weighted_df.withColumn("features", array_to_vector(F.array(*FEATURE_COLUMNS)))
    ) as points_df:
        first_points = points_df.select(*FEATURE_COLUMNS).take(num_clusters + 1)
        if len(first_points) <= num_clusters:
            return sorted(map(tuple, first_points))
        model = KMeans(k=num_clusters, weightCol="count", seed=seed, maxIter=100).fit(
            points_df
        )
        centroids = _compute_cluster_means(
            points_df,
            [tuple(map(float, centroid)) for centroid in model.clusterCenters()],
        )
        # K-means can leave clusters empty. Reseed with the point farthest from its nearest centroid.
        while len(centroids) < num_clusters:
            farthest_point = F.max_by(
                F.struct(*FEATURE_COLUMNS),
                _find_nearest_centroid(centroids)["distance"],
            )
            centroids = _compute_cluster_means(
                points_df, [*centroids, tuple(points_df.agg(farthest_point).first()[0])]
            )
        return centroids


def save_centroids(spark: SparkSession, centroids: list[Centroid], path: str) -> None:
    """Write the centroids as JSON Lines, which is human-readable and loads with ``spark.read.json``."""
    records = (
        {"cluster_id": index, **dict(zip(FEATURE_COLUMNS, centroid))}
        for index, centroid in enumerate(centroids)
    )
    Location(spark, path).write_text(
        "".join(f"{json.dumps(record)}\n" for record in records)
    )


def with_cluster(features_df: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add ``cluster_id``, the index of the nearest centroid."""
    cluster_id = (
        _find_nearest_centroid(centroids)["place"]
        if centroids
        else F.lit(None).cast("int")
    )
    return features_df.withColumn("cluster_id", cluster_id)


def _find_nearest_centroid(centroids: list[Centroid]) -> Column:
    duplicate_rate, late_rate = map(F.col, FEATURE_COLUMNS)
    candidates = (
        F.struct(
            F.hypot(duplicate_rate - x, late_rate - y).alias("distance"),
            F.lit(index).alias("place"),
        )
        for index, (x, y) in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _compute_cluster_means(
    points_df: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Return the weighted means of the non-empty clusters, in sorted order."""
    means = (
        F.sum(F.col(name) * F.col("count")) / F.sum("count") for name in FEATURE_COLUMNS
    )
    mean_rows = (
        with_cluster(points_df, centroids).groupBy("cluster_id").agg(*means).collect()
    )
    return sorted(tuple(row[1:]) for row in mean_rows)
