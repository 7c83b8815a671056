"""K-means queries on the point table: per-group fits, large k, seeding and model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.arrow import create_small_dataframe
from kentro.functions.geometry import distance, squared_distance
from kentro.model import Fit, StopRule, numbered
from kentro.operators import seeding, selection, summary
from kentro.operators.approximate import approximate_kmeans
from kentro.operators.assign import assign_nearest, filter_valid_points
from kentro.operators.bisecting import bisect
from kentro.operators.grouped_kmeans import fit_groups
from kentro.operators.kmeans import (
    MODEL_COLUMNS,
    compute_error_trace,
    fit_centroids,
    build_model_table,
)
from kentro.operators.nearest_join import nearest_join
from kentro.plans.model_store import ModelStore
from kentro.sinks.files import safe_overwrite_writer
from kentro.sinks.text import write_model
from kentro.sources.tables import read_table, start_list
from kentro.storage import materialize, new_output_path

_K_VALUES = range(2, 11)


def kmeans_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per dataset, each from the same five initial centroids."""
    points = read_table(spark, data_dir, "points")
    return fit_groups(points, ["dataset_id"], start_list(spark, data_dir, "k5"))


def label_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each point using the model fitted to its own dataset."""
    points = filter_valid_points(read_table(spark, data_dir, "points"))
    models = materialize(kmeans_per_dataset(spark, data_dir))
    labels = nearest_join(
        points.select("point_id", "dataset_id", "x", "y"), models, ["dataset_id"]
    )
    return labels.withColumn("distance", distance()).drop("x", "y")


def kmeans_best_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare four initialisations and save the model with the lowest sum of squared errors."""
    candidates = {
        name: start_list(spark, data_dir, name)
        for name in ("try1", "try2", "try3", "try4")
    }
    report, best_model = selection.select_best_start(
        read_table(spark, data_dir, "points"), candidates
    )
    write_model(spark, best_model, output or new_output_path(spark, "best-model"))
    return report


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum of squared errors for k = 2 to 10, to choose k by the elbow method."""
    points = read_table(spark, data_dir, "points")
    return selection.compute_elbow_curve(
        points, start_list(spark, data_dir, "k10"), _K_VALUES
    )


def choose_k_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette after ten iterations for k = 2 to 10 and select the best k."""
    points = read_table(spark, data_dir, "points")
    initial_centroids = start_list(spark, data_dir, "k10")
    return selection.choose_k(
        points, initial_centroids, _K_VALUES, StopRule.exactly(10)
    )


def kmeans_error_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track squared error, cluster count and reassignments per iteration from rough seeds."""
    return compute_error_trace(
        read_table(spark, data_dir, "points"), start_list(spark, data_dir, "rough")
    )


def kmeans_many_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten exact iterations with hundreds of centroids to build a fine-grained summary."""
    points = read_table(spark, data_dir, "points")
    initial_centroids = start_list(spark, data_dir, "k256")
    return fit_centroids(points, initial_centroids, StopRule.exactly(10)).select(
        "ord", "cx", "cy", "n"
    )


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model, warm-start a refit with the feed's points added, and return both."""
    store = ModelStore(spark, output or new_output_path(spark, "models"))
    points = read_table(spark, data_dir, "points").select("x", "y")
    feed_points = (
        read_table(spark, data_dir, "point_feed")
        .select("event_id", "x", "y")
        .distinct()
    )

    def build_phase_table(phase: int, fit: Fit) -> DataFrame:
        phase_col = F.lit(phase).cast("bigint").alias("phase")
        return build_model_table(spark, fit).select(phase_col, *MODEL_COLUMNS)

    initial_fit = store.fit(points, start_list(spark, data_dir, "k5"))
    if not initial_fit.centroids:
        return build_phase_table(1, initial_fit)
    warm_fit = store.refit(points.unionByName(feed_points.drop("event_id")))
    return build_phase_table(1, initial_fit).unionByName(build_phase_table(2, warm_fit))


def farthest_first_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten seeds by farthest-first traversal, with the covering radius at each step."""
    seeds = seeding.seed_farthest_first(read_table(spark, data_dir, "points"), 10)
    radii = seeding.compute_covering_radii(seeds)
    rows = [(i, *seed, radii[i]) for i, seed in enumerate(seeds)]
    return create_small_dataframe(
        spark, rows, f"{seeding.SEED_SCHEMA}, distance double"
    )


def start_from_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select and save ten k-means++ seeds, and return each one's cluster size and squared error."""
    points = read_table(spark, data_dir, "points")
    seeds = seeding.seed_kmeans_plus_plus(points, 10)
    centroids = tuple((seed.cx, seed.cy) for seed in seeds)
    write_model(spark, centroids, output or new_output_path(spark, "start-list"))
    seeds_df = create_small_dataframe(
        spark, [(i, *seed) for i, seed in enumerate(seeds)], seeding.SEED_SCHEMA
    )
    clusters = assign_nearest(points, numbered(centroids)).groupBy(
        F.col("cluster_id").alias("ord")
    )
    cluster_stats = clusters.agg(
        F.count("*").alias("n"), F.sum(squared_distance()).alias("sse")
    )
    return seeds_df.join(cluster_stats, "ord")


def point_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a coreset of up to 5,000 weighted points that approximates a model's total error."""
    return summary.build_coreset(read_table(spark, data_dir, "points"))


def kmeans_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten real-valued centroids in a few scans and evaluate them exactly on all points."""
    points = read_table(spark, data_dir, "points")
    return approximate_kmeans(points, start_list(spark, data_dir, "k10"))


def bisecting_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a bisecting k-means tree of eight clusters, and return each point's path.

    A path prefix identifies a coarser cluster.
    """
    points = filter_valid_points(read_table(spark, data_dir, "points"))
    tree = bisect(points, 8)
    output = output or new_output_path(spark, "tree")
    safe_overwrite_writer(tree.table(spark).coalesce(1), output).parquet(output)
    return points.select("point_id", tree.path().alias("path"))
