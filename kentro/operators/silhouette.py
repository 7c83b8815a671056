"""Exact silhouette scores (Rousseeuw, 1987) for one or more clusterings of points or vectors.

A member's score compares ``a``, its mean distance to its own cluster, with ``b``, its minimum mean
distance to another cluster. The default variant includes the member itself in ``a``, skips clusters
whose mean equals ``a``, and scores 1 if no cluster remains. ``textbook_silhouette`` implements the
standard definition used by other tools.

Members must have a ``cluster_id`` and all ``coordinates``. The ``by`` columns identify the clustering.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro.operators.mean_distances import (
    from_mean_distances,
    is_close,
    own_cluster_mean,
)
from kentro.operators.members import CLUSTERING_KEYS, XY_COLUMNS
from kentro.operators.skew import with_group_aggregates


def score() -> Column:
    """Compute the default silhouette score from the columns ``a`` and ``b``."""
    return F.coalesce((F.col("b") - F.col("a")) / F.greatest("a", "b"), F.lit(1.0))


def mean_cluster_distances(
    members: DataFrame,
    by: Sequence[str] = CLUSTERING_KEYS,
    coordinates: Sequence[str] = XY_COLUMNS,
) -> DataFrame:
    """Return the ``mean_distance`` from each member to each ``other_cluster``, including its own."""

    def explode_means(df: DataFrame) -> DataFrame:
        return df.select("*", F.inline("means")).drop("own", "size")

    return from_mean_distances(
        members, by, coordinates, explode_means, every_cluster=True
    )


def with_cohesion_separation(
    members: DataFrame,
    by: Sequence[str] = CLUSTERING_KEYS,
    coordinates: Sequence[str] = XY_COLUMNS,
    weight: str | None = None,
) -> DataFrame:
    """Add cohesion ``a`` and separation ``b`` to each member. ``b`` is null if no other cluster qualifies.

    If ``weight`` is given, that column is used as each row's frequency weight.
    """

    def add_distances(df: DataFrame) -> DataFrame:
        b = _min_over_means(
            "mean_distance", lambda mean: ~is_close(mean["mean_distance"], F.col("a"))
        )
        return df.withColumn("a", own_cluster_mean()["mean_distance"]).withColumn(
            "b", b
        )

    return from_mean_distances(members, by, coordinates, add_distances, weight=weight)


def silhouette(
    members: DataFrame,
    by: Sequence[str] = CLUSTERING_KEYS,
    coordinates: Sequence[str] = XY_COLUMNS,
    weight: str | None = None,
) -> DataFrame:
    """Add each member's ``silhouette`` in [-1, 1]. Singletons and single-cluster clusterings score 1."""
    with_distances = with_cohesion_separation(members, by, coordinates, weight)
    return with_distances.withColumn("silhouette", score()).drop("a", "b")


def textbook_silhouette(
    members: DataFrame,
    by: Sequence[str] = CLUSTERING_KEYS,
    coordinates: Sequence[str] = XY_COLUMNS,
) -> DataFrame:
    """Add the standard ``silhouette`` and the ``neighbour_cluster`` that determines ``b``.

    A member is excluded from its own ``a``, no cluster is skipped, and a singleton scores 0.
    Both columns are null if the clustering has only one cluster.
    """
    a = F.col("a")
    b = F.col("b")
    own = own_cluster_mean()
    distance_columns = {
        "a": F.try_divide(own["mean_distance"] * own["size"], own["size"] - 1),
        "b": _min_over_means("mean_distance", lambda mean: ~mean["own"]),
    }
    is_singleton_or_tie = a.isNull() | is_close(a, b)
    neighbour = _min_over_means(
        "other_cluster", lambda m: ~m["own"] & is_close(m["mean_distance"], b)
    )
    output_columns = {
        "neighbour_cluster": neighbour,
        "silhouette": F.when(
            b.isNotNull(), F.when(is_singleton_or_tie, 0.0).otherwise(score())
        ),
    }

    def add_scores(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(distance_columns)
            .withColumns(output_columns)
            .drop(*distance_columns)
        )

    return from_mean_distances(members, by, coordinates, add_scores)


def silhouette_summary(
    members: DataFrame,
    by: Sequence[str] = CLUSTERING_KEYS,
    coordinates: Sequence[str] = XY_COLUMNS,
) -> DataFrame:
    """Compute ``n``, ``mean_score``, ``min_score``, ``n_negative`` and ``clustering_mean`` per cluster."""
    scores = silhouette(
        members.select(*by, "cluster_id", *coordinates), by, coordinates
    )
    cluster_stats = scores.groupBy(*by, "cluster_id").agg(
        F.count("*").alias("n"),
        F.avg("silhouette").alias("mean_score"),
        F.min("silhouette").alias("min_score"),
        F.count_if(F.col("silhouette") < 0).alias("n_negative"),
    )
    return with_group_aggregates(
        cluster_stats, by, overall_score().alias("clustering_mean")
    )


def overall_score() -> Column:
    """Aggregate per-cluster ``mean_score`` values into an overall mean, weighted by ``n``."""
    return F.sum(F.col("n") * F.col("mean_score")) / F.sum("n")


def _min_over_means(field: str, predicate: Callable[[Column], Column]) -> Column:
    return F.array_min(
        F.transform("means", lambda mean: F.when(predicate(mean), mean[field]))
    )
