"""Queries that read, validate, load and write the text file formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.model import StopRule
from kentro.operators import members
from kentro.operators.assign import assign_nearest
from kentro.operators.kmeans import build_history_table, init_in_memory_fit
from kentro.operators.skew import skew_safe_join
from kentro.operators.steps import create_stepper
from kentro.plans.labelling import label_files, quarantine_rejected
from kentro.plans.point_store import PointStore
from kentro.sinks import text
from kentro.sources import layouts
from kentro.sources.lines import with_global_line_index, read_lines
from kentro.sources.results import (
    read_assignments,
    read_cluster_parts,
    read_history,
    read_part_members,
)
from kentro.sources.tables import read_file_lines, read_table, start_list
from kentro.storage import new_output_path


def read_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the valid lines of the point files into typed rows, indexed across all files."""
    parsed = layouts.read_points(
        with_global_line_index(read_table(spark, data_dir, "point_lines"))
    )
    return _get_valid_rows(parsed, output).select(
        "point_id", "file_id", "line_no", "x", "y", "raw"
    )


def read_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each well-formed centroid file into an ordered list of centroids."""
    return _get_valid_rows(
        layouts.read_centroids(read_table(spark, data_dir, "centroid_lines")), output
    )


def read_cluster_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each line of the well-formed cluster files into a typed array of members."""
    lines = read_table(spark, data_dir, "cluster_lines")
    return _get_valid_rows(layouts.read_cluster_lists(lines), output)


def read_vector_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse real-valued centroids of any dimension from each well-formed vector centroid file."""
    lines = read_table(spark, data_dir, "vector_centroid_lines")
    return _get_valid_rows(layouts.read_vector_centroids(lines), output)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every line of the point and cluster files, with a reason for each invalid line."""

    def validate_table(table: str, layout: str) -> DataFrame:
        validated_df = layouts.validate_records(
            read_table(spark, data_dir, table), layout
        )
        layout_col = F.lit(layout).alias("layout")
        return validated_df.select(
            layout_col, "file_id", "line_no", "is_valid", "reason"
        )

    return validate_table("point_lines", "points").unionByName(
        validate_table("cluster_lines", "clusters")
    )


def load_point_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the point files and return each file's validation result and stored row count.

    The load runs twice to exercise idempotency: the retry adds no rows.
    """
    lines = read_table(spark, data_dir, "point_lines")
    store = PointStore(
        spark, output or new_output_path(spark, "point-store"), "file_id bigint"
    )
    store.load(lines)
    load_results = store.load(lines)
    stored_counts = store.points().groupBy("file_id").agg(F.count("*").alias("stored"))
    return load_results.join(stored_counts, "file_id", "left").fillna(0, ["stored"])


def explode_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the well-formed cluster files into one labelled point per row."""
    cluster_lists = layouts.read_cluster_lists(
        read_table(spark, data_dir, "cluster_lines")
    ).rows
    return members.explode_members(cluster_lists.drop("n"))


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the labelled points into one line per cluster, in the scoring job's input format."""
    labelled_df = members.filter_labelled(
        read_table(spark, data_dir, "labelled_points")
    )
    return members.group_members(labelled_df)


def export_cluster_parts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export clusters in parts of up to 1,000 members and read them back with cluster sizes."""
    output = output or new_output_path(spark, "cluster-parts")
    points = read_table(spark, data_dir, "points")
    centroids = start_list(spark, data_dir, "k10")
    text.write_cluster_parts(
        assign_nearest(points, centroids), output, part_members=1000
    )
    cluster_sizes = read_part_members(spark, output).groupBy("cluster_id").count()
    parts = skew_safe_join(
        read_cluster_parts(spark, output), cluster_sizes, ["cluster_id"]
    )
    return parts.select(
        "cluster_id", "part", "n", F.col("count").alias("cluster_n"), "line"
    )


def write_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the initial centroids as text, overwrite them with a second export, and read back."""
    output = output or new_output_path(spark, "start-lists")
    initial_centroids = read_table(spark, data_dir, "start_centroids")
    text.write_centroids(initial_centroids, output, ["list_name"])
    text.write_centroids(initial_centroids, output, ["list_name"])
    lines = read_lines(spark, output, "list_name string").fillna("", ["list_name"])
    return lines.select("list_name", "line_no", "line")


def write_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the centroid history of two runs to the same directory and read it back.

    The first run has five iterations; the shorter rerun overwrites only the first three.
    """
    output = output or new_output_path(spark, "history")
    fits = [
        init_in_memory_fit(start_list(spark, data_dir, "k10"), StopRule.exactly(5)),
        init_in_memory_fit(start_list(spark, data_dir, "k5"), StopRule.exactly(3)),
    ]
    with create_stepper(read_table(spark, data_dir, "points"), fits) as stepper:
        stepper.finish(fits)
    for fit in fits:
        text.write_history(build_history_table(spark, fit), output)
    return read_history(spark, output)


def write_assignments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label the point files using a centroid file, write them by cluster, and read them back."""
    output = output or new_output_path(spark, "assignments")
    centroid_lines = read_file_lines(spark, data_dir, "centroid_lines", "k5.csv")
    label_files(read_table(spark, data_dir, "point_lines"), centroid_lines, output)
    return read_assignments(spark, f"{output}/labels")


def _get_valid_rows(
    parsed: layouts.ParseResult, quarantine_dir: str | None
) -> DataFrame:
    return quarantine_rejected(
        parsed,
        quarantine_dir or new_output_path(parsed.rows.sparkSession, "quarantine"),
    )
