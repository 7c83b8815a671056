"""Convergence reports on the centroid history saved by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.operators import convergence
from kentro.sources.tables import read_table


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved centroid's distance to the nearest centroid of the previous iteration."""
    return convergence.compute_centroid_shifts(
        read_table(spark, data_dir, "centroid_history")
    )


def has_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check convergence from iteration 2 onwards, at the default and a looser threshold."""
    shifts = convergence.compute_iteration_shifts(
        read_table(spark, data_dir, "centroid_history")
    )
    return shifts.filter(F.col("iteration") >= 2).select(
        "run_id",
        "iteration",
        "max_shift",
        convergence.settled_within(0.5).alias("converged"),
        convergence.settled_within(5).alias("converged_loose"),
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each saved run's final state and the first iteration at which it converged."""
    return convergence.summarise_runs(read_table(spark, data_dir, "centroid_history"))


def centroid_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centroid's origin (a stable ID across iterations) and cumulative distance."""
    return convergence.centroid_lineage(read_table(spark, data_dir, "centroid_history"))


def run_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped clusters, missing iterations and cycles for each saved run."""
    return convergence.run_diagnostics(read_table(spark, data_dir, "centroid_history"))
