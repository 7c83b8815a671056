"""Exact cluster medoids, with pruning to avoid evaluating every member of a large cluster.

The mean distance to a cluster is a convex function of location, so its tangent plane at any site
(distinct location) is a global lower bound. Each pass evaluates a few probe sites against the whole
cluster, then prunes the sites whose lower bound exceeds the smallest mean found so far.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro import limits
from kentro.arrow import Records, map_blocks, stack_fields
from kentro.functions.kernels import iter_chunk_slices
from kentro.operators.assign import filter_valid_points
from kentro.operators.mean_distances import (
    TIE_TOLERANCE,
    from_mean_distances,
    is_close,
    own_cluster_mean,
)
from kentro.operators.members import CLUSTERING_KEYS, XY_COLUMNS
from kentro.operators.skew import (
    split_by_group_size,
    collect_rows_by_key,
    skew_safe_join,
    split_groups_into_blocks,
    top_n_per_group,
    with_group_aggregates,
)
from kentro.storage import materialize, measure

# Relaxes each lower bound so that ties and rounding errors cannot cause a medoid to be pruned.
_PLANE_SLACK = 10 * TIE_TOLERANCE
_TANGENT = ("mean_distance", "slope_x", "slope_y")
_BLOCK_SUMS = (
    "x bigint, y bigint, n bigint, mean_distance double, slope_x double, slope_y double"
)


def cluster_medoids(
    members: DataFrame,
    by: Sequence[str] = CLUSTERING_KEYS,
    id_column: str = "member_id",
) -> DataFrame:
    """Return each cluster's medoid, with its ``mean_distance`` and the cluster size ``n``.

    Ties in mean distance are broken by the lowest id.
    """
    cluster = [*by, "cluster_id"]
    members = filter_valid_points(members).select(*cluster, id_column, *XY_COLUMNS)
    small_clusters, large_clusters = split_by_group_size(
        members, cluster, limits.TILE_ROWS
    )
    means = _compute_exact_centrality(small_clusters, cluster)
    if large_clusters is not None:
        means = means.unionByName(_contenders(large_clusters, cluster, id_column))
    candidates = with_group_aggregates(
        means, cluster, F.min("mean_distance").alias("least")
    )
    candidates = candidates.filter(is_close(F.col("mean_distance"), F.col("least")))
    medoid = F.min(F.struct(id_column, *XY_COLUMNS, "mean_distance", "n")).alias(
        "medoid"
    )
    return candidates.groupBy(*cluster).agg(medoid).select(*cluster, "medoid.*")


def _compute_exact_centrality(members: DataFrame, cluster: Sequence[str]) -> DataFrame:
    own_mean = own_cluster_mean()
    centrality_columns = {
        "mean_distance": own_mean["mean_distance"],
        "n": own_mean["size"],
    }
    return from_mean_distances(
        members, cluster, XY_COLUMNS, lambda df: df.withColumns(centrality_columns)
    )


def _contenders(
    members: DataFrame, cluster: Sequence[str], id_column: str
) -> DataFrame:
    """Return candidate members with their mean distances, including each cluster's medoid.

    Pruning is ineffective on shapes such as a thin ring. A cluster that is still unresolved after
    the last pass falls back to evaluating every member.
    """
    site_keys = [*cluster, *XY_COLUMNS]
    sites = members.groupBy(*site_keys)
    sites = materialize(
        sites.agg(F.min(id_column).alias(id_column), F.count("*").alias("weight"))
    )
    blocks = split_groups_into_blocks(sites, cluster, XY_COLUMNS, limits.TILE_ROWS)
    blocks = materialize(
        collect_rows_by_key(blocks, [*cluster, "block"], *XY_COLUMNS, "weight")
    )

    candidates = sites.select(*site_keys)
    tangents = None
    hash_order = [F.xxhash64(*XY_COLUMNS), *XY_COLUMNS]
    for _ in range(limits.MEDOID_PASSES):
        probes = top_n_per_group(candidates, cluster, hash_order, limits.MEDOID_PROBES)
        new_tangents = _compute_tangents(blocks, probes, cluster)
        tangents = materialize(
            new_tangents if tangents is None else tangents.unionByName(new_tangents)
        )
        candidates, candidate_count = measure(
            _prune_candidates(candidates, tangents, cluster), F.lit(1)
        )
        if not candidate_count:
            break

    probed_sites = skew_safe_join(sites, tangents, site_keys).select(
        *members.columns, "mean_distance", "n"
    )
    if not candidate_count:
        return probed_sites
    unresolved_clusters = candidates.select(*cluster).distinct()
    fallback_means = _compute_exact_centrality(
        skew_safe_join(members, unresolved_clusters, cluster, "semi"), cluster
    )
    return skew_safe_join(
        probed_sites, unresolved_clusters, cluster, "anti"
    ).unionByName(fallback_means)


def _compute_tangents(
    blocks: DataFrame, probes: DataFrame, cluster: Sequence[str]
) -> DataFrame:
    """Compute each probe's mean distance to its whole cluster, and the gradient of that mean."""
    probe_lists = probes.groupBy(*cluster).agg(
        F.collect_list(F.struct(*XY_COLUMNS)).alias("probes")
    )
    joined = skew_safe_join(blocks, probe_lists, cluster, row_weight=limits.TILE_ROWS)
    block_sums = map_blocks(
        joined, cluster, ["rows", "probes"], _probe_sums_kernel, _BLOCK_SUMS
    )
    means = ((F.sum(name) / F.sum("n")).alias(name) for name in _TANGENT)
    return block_sums.groupBy(*cluster, *XY_COLUMNS).agg(F.sum("n").alias("n"), *means)


def _probe_sums_kernel(sites: Records, probes: Records) -> Iterator[Sequence]:
    (x, y), weights = stack_fields(sites, XY_COLUMNS, float), sites["weight"].astype(
        float
    )
    for chunk in iter_chunk_slices(len(probes["x"]), len(weights)):
        dx, dy = probes["x"][chunk, None] - x, probes["y"][chunk, None] - y
        distances = np.sqrt(dx * dx + dy * dy)
        # Distinct integer sites are at least 1 apart, so clamping only affects the probe's own
        # site, which contributes nothing to the gradient.
        gradient_weights = weights / np.maximum(distances, 1)
        sums = (
            terms.sum(axis=1)
            for terms in (
                distances * weights,
                dx * gradient_weights,
                dy * gradient_weights,
            )
        )
        yield probes["x"][chunk], probes["y"][chunk], np.full(
            len(dx), sites["weight"].sum()
        ), *sums


def _prune_candidates(
    candidates: DataFrame, tangents: DataFrame, cluster: Sequence[str]
) -> DataFrame:
    """Drop candidates that were already evaluated or whose lower bound exceeds the best mean."""

    def is_resolved_by(plane: Column) -> Column:
        dx, dy = (F.col(axis) - plane[axis] for axis in XY_COLUMNS)
        manhattan_distance = F.abs(dx) + F.abs(dy)
        lower_bound = (
            plane["mean_distance"] + dx * plane["slope_x"] + dy * plane["slope_y"]
        )
        slack = _PLANE_SLACK * (plane["mean_distance"] + manhattan_distance)
        return (manhattan_distance == 0) | (
            lower_bound - slack > F.col("planes")[0]["mean_distance"]
        )

    # Sort the best site first: it has the smallest mean, and its plane prunes the most candidates.
    planes = F.sort_array(F.collect_list(F.struct(*_TANGENT, *XY_COLUMNS))).alias(
        "planes"
    )
    joined = skew_safe_join(candidates, tangents.groupBy(*cluster).agg(planes), cluster)
    return joined.filter(~F.exists("planes", is_resolved_by)).drop("planes")
