"""Queries that run the k-means programs end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.arrow import create_small_dataframe
from kentro.operators.kmeans import (
    MODEL_COLUMNS,
    build_history_table,
    build_model_table,
)
from kentro.plans.programs import (
    PROGRAMS,
    RunOutcome,
    RunConfig,
    run_on_lines,
    run_programs,
)
from kentro.sources.tables import read_file_lines, read_table, start_list
from kentro.storage import new_output_path


def kmeans_step(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run one iteration on the point files from five centroids and report convergence."""
    fit = _run_program_on_files(spark, data_dir, "step", "k5.csv", output).fit
    return build_model_table(spark, fit).select("ord", "cx", "cy", "n", "converged")


def kmeans_fixed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run exactly 30 iterations and return the centroid history and final convergence flag."""
    fit = _run_program_on_files(spark, data_dir, "fixed", "k10.csv", output).fit
    return build_history_table(spark, fit).withColumn("converged", F.lit(fit.converged))


def kmeans_converge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit centroids to the point files until convergence, for at most 50 iterations."""
    fit = _run_program_on_files(spark, data_dir, "converge", "k10.csv", output).fit
    return build_model_table(spark, fit).select(*MODEL_COLUMNS)


def kmeans_combined(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run up to 100 iterations and return each final centroid with its mergeable aggregates."""
    return build_model_table(
        spark, _run_program_on_files(spark, data_dir, "combined", "k10.csv", output).fit
    )


def kmeans_label(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run up to 30 iterations and label each valid input line with its nearest centroid."""
    labels = _run_program_on_files(spark, data_dir, "label", "k10.csv", output).labels()
    return labels.select("file_id", "line_no", "raw", "cx", "cy")


def kmeans_run_programs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all five programs on the point table with default settings and summarise the outcomes."""
    output = output or new_output_path(spark, "programs")
    k5_centroids, k10_centroids = (
        start_list(spark, data_dir, name) for name in ("k5", "k10")
    )
    runs = [
        (
            RunConfig(name, f"{output}/{name}"),
            k5_centroids if name == "step" else k10_centroids,
        )
        for name in PROGRAMS
    ]
    rows = [
        (outcome.program, outcome.fit.iterations, outcome.k, outcome.fit.converged)
        for outcome in run_programs(read_table(spark, data_dir, "points"), runs)
        if outcome.k
    ]
    schema = "program string, iterations bigint, k bigint, converged boolean"
    return create_small_dataframe(spark, rows, schema)


def _run_program_on_files(
    spark: SparkSession,
    data_dir: str,
    program: str,
    centroid_file: str,
    output: str | None,
) -> RunOutcome:
    return run_on_lines(
        RunConfig(program, output or new_output_path(spark, program)),
        read_table(spark, data_dir, "point_lines"),
        read_file_lines(spark, data_dir, "centroid_lines", centroid_file),
    )
