"""Queries that assign points to given centroids and compute statistics on the assignments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.functions.geometry import distance
from kentro.operators import assign, balance, profile, update
from kentro.operators.seeding import seed_from_first_points
from kentro.plans.labelling import label_table
from kentro.sources.tables import read_table, start_list
from kentro.storage import new_output_path


def order_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster orders by price and date, returning the centroids and sizes after one iteration.

    The first five orders are the initial centroids. Both features are scaled to about the same
    range so that they carry equal weight.
    """
    days = F.datediff(F.to_date("o_orderdate"), F.lit(date(1995, 1, 1))).cast("bigint")
    orders = read_table(spark, data_dir, "orders")
    points = assign.as_points(orders, x=F.col("o_totalprice") / 50, y=4 * days)
    assigned = assign.assign_nearest(
        points, seed_from_first_points(points, 5, "o_orderkey")
    )
    return update.update_centroids(assigned).select("ord", "cx", "cy", "n")


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from every point to each of five centroids."""
    points = read_table(spark, data_dir, "points")
    centroids = start_list(spark, data_dir, "k5")
    return assign.centroid_distances(points, centroids).select(
        "point_id", "ord", "distance"
    )


def assign_nearest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the nearest centroid to each point's columns, quarantining rows with no location."""
    points = read_table(spark, data_dir, "points")
    centroids = start_list(spark, data_dir, "rough")
    labels = label_table(
        points, centroids, output or new_output_path(spark, "quarantine")
    )
    return labels.select(
        "point_id", "dataset_id", "x", "y", "extra", "cluster_id", "cx", "cy"
    )


def assign_many_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its exact nearest neighbour among thousands of centroids."""
    assigned = _load_assigned_points(spark, data_dir, "k4096")
    return assigned.select("point_id", "cluster_id", distance().alias("distance"))


def equal_size_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all points to ten centroids, capping each cluster at an equal share of the points."""
    points = read_table(spark, data_dir, "points")
    centroids = start_list(spark, data_dir, "k10")
    assigned = balance.assign_balanced_clusters(
        points.select("point_id", "x", "y"), centroids
    )
    return assigned.select("point_id", "cluster_id", "distance", "nearest_cluster")


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration from the ``rough`` centroids, mapping old centroids to new ones."""
    return update.update_centroids(_load_assigned_points(spark, data_dir, "rough"))


def partial_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate sums by dataset, day and cluster, so any slice's centroids need no rescan."""
    day = F.coalesce(F.col("day").cast("string"), F.lit("unknown"))
    group_keys = ["dataset_id", F.to_date("observed_at").alias("day")]
    return update.partial_stats(
        _load_assigned_points(spark, data_dir, "k5"), group_keys
    ).withColumn("day", day)


def merge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's next centroids by merging the partial sums from its shards."""
    reports = update.filter_valid_reports(read_table(spark, data_dir, "shard_sums"))
    return update.merge_stats(reports, ["model_id"])


def order_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the points by cluster and add each point's position in the global order."""
    assigned = _load_assigned_points(spark, data_dir, "k10").select(
        "point_id", "cx", "cy"
    )
    ordered = assign.order_by_cluster(assigned, ["point_id"])
    return ordered.select("point_id", "cx", "cy", "cluster_rank", "position")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, extent and error of each ``rough`` cluster, including empty clusters."""
    points = read_table(spark, data_dir, "points")
    centroids = start_list(spark, data_dir, "rough")
    profiles = profile.profile_clusters(points, centroids, source="dataset_id")
    return profiles.withColumnRenamed("sources", "datasets")


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 points farthest from their centroid in each cluster."""
    outliers = profile.find_cluster_outliers(
        _load_assigned_points(spark, data_dir, "k10"), 20
    )
    return outliers.select("cluster_id", "place", "point_id", "x", "y", "distance")


def radius_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the radii containing 50%, 90% and 99% of each cluster, as outlier thresholds."""
    return profile.compute_radius_quantiles(
        _load_assigned_points(spark, data_dir, "k10")
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise cluster overlap and overall agreement between two models."""
    model_a = start_list(spark, data_dir, "k10")
    model_b = start_list(spark, data_dir, "try1")
    return profile.compare_models(
        read_table(spark, data_dir, "points"), model_a, model_b
    )


def _load_assigned_points(
    spark: SparkSession, data_dir: str, list_name: str
) -> DataFrame:
    points = read_table(spark, data_dir, "points")
    return assign.assign_nearest(points, start_list(spark, data_dir, list_name))
