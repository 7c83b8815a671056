"""Profile and compare the clusters produced by assigning points to given centroids.

Each operation scans the points once or twice and shuffles only per-cluster rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro.functions.geometry import (
    bounding_box_aggregates,
    distance,
    distance_sort_keys,
    squared_distance,
)
from kentro.operators.assign import Centroids, assign_nearest, create_centroid_dataframe
from kentro.operators.skew import skew_safe_join, top_n_per_group
from kentro.storage import materialize

RADIUS_QUANTILES = {"r50": 0.5, "r90": 0.9, "r99": 0.99}


def profile_clusters(points: DataFrame, centroids: Centroids, source: str) -> DataFrame:
    """Compute the size, bounding box and error of every cluster, including empty clusters.

    The ``sources`` output column is the distinct count of the ``source`` column in each cluster.
    """
    stats = assign_nearest(points, centroids).groupBy("cluster_id")
    stats = materialize(
        stats.agg(
            F.count("*").alias("n"),
            F.count_distinct(source).alias("sources"),
            *bounding_box_aggregates(),
            F.avg(distance()).alias("mean_distance"),
            F.max(distance()).alias("max_distance"),
            F.sum(squared_distance()).alias("sse"),
        )
    )
    total_points = stats.agg(F.sum("n")).first()[0] or 1
    centroid_df = create_centroid_dataframe(
        points.sparkSession, centroids
    ).withColumnRenamed("ord", "cluster_id")
    profile = centroid_df.join(stats, "cluster_id", "left").fillna(
        0, ["n", "sources", "sse"]
    )
    metric_columns = stats.drop("cluster_id", "n").columns
    return profile.select(
        *centroid_df.columns,
        "n",
        (F.col("n") / total_points).alias("share"),
        *metric_columns,
    )


def find_cluster_outliers(
    assigned: DataFrame, count: int, id_column: str = "point_id"
) -> DataFrame:
    """Return each cluster's ``count`` points farthest from its centroid, breaking ties by lowest id."""
    order_by = [*(key.desc() for key in distance_sort_keys()), id_column]
    return top_n_per_group(assigned, ["cluster_id"], order_by, count).withColumn(
        "distance", distance()
    )


def compute_radius_quantiles(
    assigned: DataFrame,
    quantiles: Mapping[str, float] = RADIUS_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute ``n`` and approximate distance quantiles per cluster, using mergeable sketches."""
    radii = F.percentile_approx(
        distance(), list(quantiles.values()), int(1 / rank_error)
    )
    return assigned.groupBy("cluster_id").agg(
        F.count("*").alias("n"),
        *(radii[index].alias(name) for index, name in enumerate(quantiles)),
    )


def compare_models(
    points: DataFrame, centroids_a: Centroids, centroids_b: Centroids
) -> DataFrame:
    """Compare two models' assignments, returning ``cluster_a, cluster_b, n, jaccard, adjusted_rand``."""
    assigned_a = assign_nearest(points, centroids_a).select(
        "x", "y", F.col("cluster_id").alias("cluster_a")
    )
    assigned_both = assign_nearest(assigned_a, centroids_b).withColumnRenamed(
        "cluster_id", "cluster_b"
    )
    return compare_labels(assigned_both, "cluster_a", "cluster_b")


def compare_labels(df: DataFrame, label_a: str, label_b: str) -> DataFrame:
    """Compute the overlap of two label columns and their adjusted Rand index, using exact arithmetic."""
    contingency = materialize(df.groupBy(label_a, label_b).agg(F.count("*").alias("n")))
    with_sizes = contingency
    for label, size_column in ((label_a, "first_size"), (label_b, "second_size")):
        with_sizes = skew_safe_join(
            with_sizes,
            contingency.groupBy(label).agg(F.sum("n").alias(size_column)),
            [label],
        )

    def count_pairs(size_column: str) -> Column:
        return F.sum(
            F.col("n").cast("decimal(18,0)")
            * (F.col(size_column) - 1).cast("decimal(18,0)")
        )

    totals = with_sizes.agg(
        F.sum("n"),
        count_pairs("n"),
        count_pairs("first_size"),
        count_pairs("second_size"),
    ).first()
    n, pairs_both, pairs_a, pairs_b = (int(total or 0) for total in totals)
    expected = 2 * pairs_a * pairs_b
    total_pairs = n * (n - 1)
    denominator = total_pairs * (pairs_a + pairs_b) - expected
    adjusted_rand = (
        (2 * total_pairs * pairs_both - expected) / denominator if denominator else 1.0
    )

    jaccard = F.col("n") / (F.col("first_size") + F.col("second_size") - F.col("n"))
    return with_sizes.select(
        label_a,
        label_b,
        "n",
        jaccard.alias("jaccard"),
        F.lit(adjusted_rand).alias("adjusted_rand"),
    )
