"""Incremental updates to stored labels and cluster sums as points and models change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.operators.update import with_mean
from kentro.plans.maintenance import LabelStore, ClusterSumStore
from kentro.sources.tables import read_table, start_list
from kentro.storage import new_output_path


def upsert_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge updates, inserts and deletes into the stored label table and return the result."""
    store = _init_label_store(spark, data_dir, output)
    store.merge(read_table(spark, data_dir, "point_fixes"))
    return store.labels()


def relabel_new_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll out the cluster means as the new centroids and return the reassigned points."""
    store = _init_label_store(spark, data_dir, output)
    return store.roll_out(store.cluster_means())


def refresh_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored cluster sums from the changed points only, and recompute the centroids."""
    points = read_table(spark, data_dir, "points")
    store = ClusterSumStore(spark, output or new_output_path(spark, "sum-store"))
    store.create(points, start_list(spark, data_dir, "k10"))
    store.apply(points, read_table(spark, data_dir, "point_fixes"))
    initial_counts = store.sums(version=0).select("ord", F.col("n").alias("n_before"))
    updated_stats = with_mean(store.sums().drop("cx", "cy"))
    return initial_counts.join(updated_stats, "ord").withColumnRenamed(
        "ord", "cluster_id"
    )


def _init_label_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> LabelStore:
    store = LabelStore(spark, output or new_output_path(spark, "label-store"))
    store.create(
        read_table(spark, data_dir, "points"), start_list(spark, data_dir, "k10")
    )
    return store
