"""Update centroids to the mean of their points, either directly or from mergeable partial sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro.functions.geometry import (
    ColumnOrName,
    as_long,
    exact_coordinate_sum,
    format_pair,
    truncated_divide,
)
from kentro.operators.skew import with_group_row_index
from kentro.storage import materialize


def point_sum_aggregates() -> list[Column]:
    """Return the additive aggregates ``sum_x``, ``sum_y`` and ``n``."""
    return [
        F.sum("x").alias("sum_x"),
        F.sum("y").alias("sum_y"),
        F.count("*").alias("n"),
    ]


def decimal_sum_aggregates() -> list[Column]:
    """Like ``point_sum_aggregates``, but with decimal sums to prevent overflow."""
    return [
        *(exact_coordinate_sum(axis).alias(f"sum_{axis}") for axis in "xy"),
        F.count("*").alias("n"),
    ]


def with_mean(sums: DataFrame) -> DataFrame:
    """Set ``cx`` and ``cy`` to the sums divided by ``n``, truncated toward zero; null if ``n`` is 0."""
    n = F.nullif(F.col("n"), F.lit(0))
    return sums.withColumns(
        {"cx": truncated_divide("sum_x", n), "cy": truncated_divide("sum_y", n)}
    )


def update_centroids(assigned: DataFrame) -> DataFrame:
    """Compute new centroids from assigned points, as ``ord, cx, cy, n, old_ord, old_cx, old_cy``.

    Empty clusters are dropped. The rest are numbered in byte order of their old coordinate strings.
    """
    return compute_updated_clusters(assigned).select(
        "ord", "cx", "cy", "n", "old_ord", "old_cx", "old_cy"
    )


def compute_updated_clusters(assigned: DataFrame) -> DataFrame:
    """Like ``update_centroids``, but also return the exact ``sum_x`` and ``sum_y``."""
    clusters = assigned.groupBy(F.col("cluster_id").alias("old_ord"), "cx", "cy")
    return _centroids_from_sums(clusters.agg(*decimal_sum_aggregates()), by=())


def partial_stats(assigned: DataFrame, by: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Compute mergeable ``sum_x``, ``sum_y`` and ``n`` per cluster and group, such as a day or source."""
    return assigned.groupBy(*by, "cluster_id", "cx", "cy").agg(*point_sum_aggregates())


def filter_valid_reports(reports: DataFrame, id_column: str = "report_id") -> DataFrame:
    """Drop partial-sum reports from failed or idle remote shards and deduplicate resent reports."""
    valid_reports = reports.dropna(subset=["sum_x", "sum_y"]).filter(F.col("n") >= 1)
    return valid_reports.dropDuplicates([id_column])


def merge_stats(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial sums into each model's new centroids, as ``by, ord, old_cx, old_cy, n, cx, cy``.

    The sums are added exactly and divided once, so the result does not depend on their partitioning.
    """
    sums = partials.groupBy(*by, "cx", "cy").agg(
        *(
            F.sum(F.col(name).cast("decimal(28,0)")).alias(name)
            for name in ("sum_x", "sum_y")
        ),
        F.sum("n").alias("n"),
    )
    return _centroids_from_sums(sums, by).select(
        *by, "ord", "old_cx", "old_cy", "n", "cx", "cy"
    )


def _centroids_from_sums(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    old_centroid_columns = {
        "old_cx": as_long("cx"),
        "old_cy": as_long("cy"),
        "old_text": format_pair(),
    }
    updated = materialize(with_mean(sums.withColumns(old_centroid_columns)))
    return with_group_row_index(updated, by, ["old_text"], "ord")
