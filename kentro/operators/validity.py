"""Non-silhouette cluster quality metrics: misplaced members, distance histograms and indices."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro.arrow import Records
from kentro.functions.geometry import (
    bit_length,
    exact_coordinate_sum,
    distance,
    distance_sort_keys,
    truncated_divide,
)
from kentro.functions.kernels import iter_chunk_slices
from kentro.operators.members import CLUSTERING_KEYS, XY_COLUMNS, per_clustering
from kentro.operators.nearest_join import nearest_join
from kentro.operators.skew import null_safe_join, skew_safe_join
from kentro.operators.tiles import reduce_tiles
from kentro.operators.update import decimal_sum_aggregates, with_mean
from kentro.storage import materialize


@per_clustering
def misplaced_members(
    members: DataFrame, by: Sequence[str] = CLUSTERING_KEYS
) -> DataFrame:
    """Return members that are strictly nearer to another cluster's mean than to their own.

    These are the members that a k-means iteration would reassign. Adds ``own_distance``,
    ``nearest_cluster`` and ``nearest_distance``. Means are truncated as they are during fitting.
    Unlike the silhouette, this check is linear in the size of a clustering.
    """
    misplaced = _assign_nearest_mean(members, by).filter("_is_misplaced")
    return misplaced.select(
        *(f"own.{name}" if name == "cluster_id" else name for name in members.columns),
        distance(cx="own.cx", cy="own.cy").alias("own_distance"),
        F.col("cluster_id").alias("nearest_cluster"),
        distance().alias("nearest_distance"),
    )


@per_clustering
def distance_histogram(
    members: DataFrame, by: Sequence[str] = CLUSTERING_KEYS
) -> DataFrame:
    """Build a histogram per clustering of member distances to their own cluster's truncated mean.

    Returns one row per power-of-two bucket ``[at_least, below)``, with counts of its ``members``
    and of those that are ``misplaced``. This shows the distance at which clusters start to
    overlap, and runs in time linear in the number of members.
    """
    floored_distance = F.floor(distance(cx="own.cx", cy="own.cy"))
    bucket = F.when(floored_distance > 0, bit_length(floored_distance)).otherwise(0)
    upper_bound = F.call_function("shiftleft", F.lit(1).cast("bigint"), bucket)
    return (
        _assign_nearest_mean(members.select(*by, "cluster_id", *XY_COLUMNS), by)
        .groupBy(
            *by,
            F.shiftright(upper_bound, 1).alias("at_least"),
            upper_bound.alias("below"),
        )
        .agg(
            F.count("*").alias("members"),
            F.count_if("_is_misplaced").alias("misplaced"),
        )
    )


def _assign_nearest_mean(members: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign each member to the nearest cluster mean, keeping its original cluster in ``own``."""
    cluster_keys = [*by, "cluster_id"]
    means = materialize(
        with_mean(members.groupBy(*cluster_keys).agg(*decimal_sum_aggregates()))
    )
    own_means = means.select(
        *cluster_keys, F.struct("cluster_id", "cx", "cy").alias("own")
    )
    with_own_mean = skew_safe_join(members, own_means, cluster_keys).drop("cluster_id")
    assigned = nearest_join(
        with_own_mean, means.withColumnRenamed("cluster_id", "ord"), by
    )
    is_nearer = F.array(*distance_sort_keys()) < F.array(
        *distance_sort_keys(cx="own.cx", cy="own.cy")
    )
    return assigned.withColumn("_is_misplaced", is_nearer)


@per_clustering
def validity_indices(
    members: DataFrame, by: Sequence[str] = CLUSTERING_KEYS
) -> DataFrame:
    """Compute ``n``, ``k``, ``wss``, ``calinski_harabasz`` and ``davies_bouldin`` per clustering.

    An index is null where its definition would divide by zero.
    """
    cluster_keys = [*by, "cluster_id"]
    centres = members.groupBy(*cluster_keys).agg(_precise_mean().alias("centre"))
    squared_error = _squared_distance(_precise_point(), F.col("centre"))
    clusters = skew_safe_join(members, centres, cluster_keys).groupBy(
        *cluster_keys, "centre"
    )
    clusters = materialize(
        clusters.agg(
            F.count("*").alias("n"),
            F.sum(squared_error).alias("wss"),
            F.avg(F.sqrt(squared_error)).alias("scatter"),
        )
    )

    overall_means = members.groupBy(*by).agg(_precise_mean().alias("middle"))
    n, k, wss = F.sum("n"), F.count("*"), F.sum("wss")
    bss = F.sum(F.col("n") * _squared_distance(F.col("centre"), F.col("middle")))
    totals = skew_safe_join(clusters, overall_means, by).groupBy(*by)
    totals = totals.agg(
        n.alias("n"),
        k.alias("k"),
        wss.alias("wss"),
        F.try_divide(bss * (n - k), wss * (k - 1)).alias("calinski_harabasz"),
    )
    return null_safe_join(totals, _compute_davies_bouldin(clusters, by), by)


def _compute_davies_bouldin(clusters: DataFrame, by: Sequence[str]) -> DataFrame:
    ratios = reduce_tiles(
        clusters,
        by,
        order=["cluster_id"],
        fields=["cluster_id", "scatter", "centre.*"],
        kernel=_max_ratio_kernel,
        schema="cluster_id bigint, ratio double",
    )
    max_ratios = ratios.groupBy(*by, "cluster_id").agg(F.max("ratio").alias("ratio"))
    is_defined = (F.count("*") > 1) & (F.max("ratio") < np.inf)
    return max_ratios.groupBy(*by).agg(
        F.when(is_defined, F.avg("ratio")).alias("davies_bouldin")
    )


def _max_ratio_kernel(clusters: Records, others: Records) -> Iterator[Sequence]:
    """Yield each cluster's maximum ratio of combined scatter to distance between centres.

    The ratio is infinite if two centres coincide.
    """
    for chunk in iter_chunk_slices(len(clusters["scatter"]), len(others["scatter"])):
        diff = {name: clusters[name][chunk, None] - others[name] for name in others}
        dist = np.hypot(diff["x"] + diff["x_fraction"], diff["y"] + diff["y_fraction"])
        scatter = clusters["scatter"][chunk, None] + others["scatter"]
        ratios = np.divide(
            scatter, dist, out=np.full_like(dist, np.inf), where=dist > 0
        )
        yield clusters["cluster_id"][chunk], np.where(
            diff["cluster_id"] == 0, 0, ratios
        ).max(axis=1)


def _precise_mean() -> Column:
    """Aggregate the mean as integer and fractional parts, so large coordinates keep precision."""
    fields, n = [], F.count("*")
    for axis in XY_COLUMNS:
        total = exact_coordinate_sum(axis)
        remainder = F.pmod(total, n)
        fraction = remainder.cast("double") / n
        fields += [
            truncated_divide(total - remainder, n).alias(axis),
            fraction.alias(f"{axis}_fraction"),
        ]
    return F.struct(*fields)


def _precise_point() -> Column:
    return F.struct(
        *XY_COLUMNS, *(F.lit(0.0).alias(f"{axis}_fraction") for axis in XY_COLUMNS)
    )


def _squared_distance(left: Column, right: Column) -> Column:
    dx, dy = (
        (left[axis] - right[axis])
        + (left[f"{axis}_fraction"] - right[f"{axis}_fraction"])
        for axis in XY_COLUMNS
    )
    return dx * dx + dy * dy
