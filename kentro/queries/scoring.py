"""Silhouette scores and other clustering quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.operators import fast_silhouette, gaps, medoids, validity
from kentro.operators import silhouette as exact
from kentro.operators.members import CLUSTERING_KEYS, filter_labelled
from kentro.operators.skew import with_group_aggregates
from kentro.plans import scoring
from kentro.sources.results import read_scores
from kentro.sources.tables import read_table, start_list
from kentro.storage import new_output_path


def silhouette(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the exact silhouette of each member in the cluster files and write it as text."""
    lines = read_table(spark, data_dir, "cluster_lines")
    return scoring.score_cluster_files(
        lines, output or new_output_path(spark, "silhouette")
    )


def write_silhouette(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the silhouette scores of the labelled points as text and read them back."""
    output = output or new_output_path(spark, "scores")
    scoring.score_table(read_table(spark, data_dir, "labelled_points"), output)
    return read_scores(spark, output)


def fit_label_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recluster each labelled dataset, seeded with its first five points, and score each point."""
    points = read_table(spark, data_dir, "labelled_points")
    output = output or new_output_path(spark, "fit-label-score")
    scores = scoring.fit_label_score(points, CLUSTERING_KEYS, "member_id", 5, output)
    return scores.select("member_id", "clustering_id", "cx", "cy", "silhouette")


def mean_cluster_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's mean distance to every cluster in its clustering, including its own."""
    mean_distances = exact.mean_cluster_distances(_load_members(spark, data_dir))
    return mean_distances.select(
        *CLUSTERING_KEYS, "member_id", "cluster_id", "other_cluster", "mean_distance"
    )


def cohesion_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohesion and separation terms of each member's silhouette."""
    return exact.with_cohesion_separation(_load_members(spark, data_dir)).drop("x", "y")


def silhouette_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exact silhouette scores per cluster and clustering to identify weak clusters."""
    return exact.silhouette_summary(_load_members(spark, data_dir))


def silhouette_textbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's standard silhouette and suggest a cluster for misassigned members."""
    return exact.textbook_silhouette(_load_members(spark, data_dir)).drop("x", "y")


def misplaced_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members that are closer to another cluster's mean than to their own."""
    return validity.misplaced_members(_load_members(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of pairwise member distances for each clustering."""
    return validity.distance_histogram(_load_members(spark, data_dir))


def validity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clustering's squared error and Calinski-Harabasz and Davies-Bouldin indices."""
    return validity.validity_indices(_load_members(spark, data_dir))


def cluster_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's diameter, nearest-cluster distance and its clustering's Dunn index."""
    return gaps.cluster_gaps(_load_members(spark, data_dir))


def cluster_medoids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medoid (most central member) of each cluster."""
    return medoids.cluster_medoids(_load_members(spark, data_dir))


def silhouette_by_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each point by its two nearest centroids to identify points near cluster boundaries."""
    scores = fast_silhouette.silhouette_by_centroids(
        *_load_points_and_model(spark, data_dir)
    )
    return scores.select(
        "point_id", "cluster_id", "a", "second_cluster", "b", "silhouette"
    )


def silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette using squared distances, per cluster and overall."""
    scores = fast_silhouette.squared_silhouette(
        *_load_points_and_model(spark, data_dir)
    )
    cluster_scores = scores.groupBy("cluster_id").agg(
        F.count("*").alias("n"), F.avg("silhouette").alias("mean_score")
    )
    return with_group_aggregates(
        cluster_scores, [], exact.overall_score().alias("overall_score")
    )


def silhouette_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each point's silhouette, for datasets too large to score exactly."""
    scores = fast_silhouette.with_estimated_silhouette(
        *_load_points_and_model(spark, data_dir)
    )
    return scores.select("point_id", "cluster_id", "silhouette")


def _load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(read_table(spark, data_dir, "labelled_points"))


def _load_points_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "points"), start_list(spark, data_dir, "k10")
