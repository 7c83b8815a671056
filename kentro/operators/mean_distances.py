"""Compute the exact mean distances from each member to the clusters of its clustering.

A small clustering is shuffled once, as a single block, and processed by one task. In a large one,
the members of a cluster that share coordinates are aggregated into a weighted site. Distances
between sites are computed in tiles distributed across the executors, and the results are joined
back to the members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro import limits
from kentro.arrow import Records, explode_blocks_with_columns, stack_fields
from kentro.functions.kernels import (
    iter_chunk_slices,
    iter_distance_chunks,
    find_run_starts,
)
from kentro.operators.members import per_clustering
from kentro.operators.skew import (
    split_by_group_size,
    collect_rows_by_key,
    skew_safe_join,
)
from kentro.operators.tiles import reduce_tiles
from kentro.storage import materialize

# Means within this relative tolerance differ only because of floating-point summation order.
TIE_TOLERANCE = 1e-12

_MEAN_DISTANCE_FIELDS = ("other_cluster", "own", "mean_distance", "size")
_MEAN_DISTANCES_SCHEMA = "means array<struct<other_cluster:bigint,own:boolean,mean_distance:double,size:bigint>>"


def is_close(left: Column, right: Column) -> Column:
    return F.abs(left - right) <= TIE_TOLERANCE * F.greatest(left, right)


def own_cluster_mean() -> Column:
    """Return the ``means`` entry for the member's own cluster, which includes the member itself."""
    return F.filter("means", lambda entry: entry["own"])[0]


@per_clustering
def from_mean_distances(
    members: DataFrame,
    by: Sequence[str],
    coordinates: Sequence[str],
    derive: Callable[[DataFrame], DataFrame],
    every_cluster: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Add the columns that ``derive`` computes from the ``means`` array to each member.

    Each entry holds a cluster ID (``other_cluster``), whether that is the member's ``own`` cluster,
    the ``mean_distance`` to it and its ``size``. By default, the array contains the member's own
    cluster and the candidates for the nearest other cluster. With ``every_cluster``, all clusters
    are included, but their entries may be split across several arrays.
    ``coordinates`` names either numeric columns or a single array column.
    """
    weighted_df = members.withColumn("_weight", F.col(weight) if weight else F.lit(1))
    small_df, large_df = split_by_group_size(weighted_df, by, limits.TILE_ROWS)
    sums = partial(
        _iter_distance_sums, coordinates=coordinates, every_cluster=every_cluster
    )
    fields = ["cluster_id", "_weight", *coordinates]

    blocks_df = collect_rows_by_key(small_df, by, "*")
    means_df = explode_blocks_with_columns(
        blocks_df,
        ["rows"],
        fields,
        partial(_mean_distances_kernel, sums),
        _MEAN_DISTANCES_SCHEMA,
    )
    result_df = derive(means_df).drop("means")

    if large_df is not None:
        site_keys = list(dict.fromkeys([*by, "cluster_id", *coordinates]))
        sites_df = large_df.groupBy(*site_keys).agg(F.sum("_weight").alias("_weight"))
        sites_df = materialize(
            sites_df.withColumn("site", F.monotonically_increasing_id())
        )
        site_results_df = derive(
            _compute_tiled_means(sites_df, by, fields, sums, every_cluster)
        ).drop("means")
        keyed_results_df = sites_df.join(site_results_df, "site").drop(
            "site", "_weight"
        )
        result_df = result_df.unionByName(
            skew_safe_join(large_df, keyed_results_df, site_keys)
        )
    return result_df.drop("_weight")


def _mean_distances_kernel(sums: Callable, members: Records) -> Iterator[Sequence]:
    for row_indices, cluster_ids, is_own, totals, sizes in sums(
        members, members, partial_clusters=False
    ):
        run_starts = find_run_starts(row_indices)
        entries = pa.StructArray.from_arrays(
            [cluster_ids, is_own, totals / sizes, sizes], _MEAN_DISTANCE_FIELDS
        )
        yield row_indices[run_starts], pa.ListArray.from_arrays(
            np.append(run_starts, len(row_indices)), entries
        )


def _compute_tiled_means(
    sites_df: DataFrame,
    by: Sequence[str],
    fields: Sequence[str],
    sums: Callable,
    every_cluster: bool,
) -> DataFrame:
    def compute_tile_sums(query_sites: Records, others: Records) -> Iterator[Sequence]:
        for row_indices, *value_arrays in sums(
            query_sites, others, partial_clusters=True
        ):
            yield query_sites["site"][row_indices], *value_arrays

    schema = "site bigint, other_cluster bigint, own boolean, total double, size bigint"
    means_df = (
        reduce_tiles(
            sites_df, by, ["cluster_id"], ["site", *fields], compute_tile_sums, schema
        )
        .groupBy("site", "other_cluster", "own")
        .agg(
            (F.sum("total") / F.sum("size")).alias("mean_distance"),
            F.sum("size").alias("size"),
        )
    )
    entry = F.struct(*_MEAN_DISTANCE_FIELDS)
    if every_cluster:
        return means_df.select("site", F.array(entry).alias("means"))
    return means_df.groupBy("site").agg(F.collect_list(entry).alias("means"))


def _iter_distance_sums(
    members: Records,
    others: Records,
    coordinates: Sequence[str],
    every_cluster: bool,
    partial_clusters: bool,
) -> Iterator[Sequence[np.ndarray]]:
    """Yield batches of ``(member index, cluster ID, is own cluster, distance sum, size)`` in member order."""
    member_coords = stack_fields(members, coordinates, float)
    other_coords = stack_fields(others, coordinates, float)
    sort_order = np.lexsort((*other_coords, others["cluster_id"]))
    labels, weights = (
        others[name][sort_order].astype(np.int64) for name in ("cluster_id", "_weight")
    )
    cluster_starts = find_run_starts(labels)
    cluster_ids = labels[cluster_starts]
    sizes = np.add.reduceat(weights, cluster_starts)
    other_coords = other_coords.take(sort_order, axis=1)
    weights = weights.astype(float)

    # Blocks are ordered by cluster, so only the first and last clusters can span multiple blocks.
    is_required = np.full(len(cluster_ids), every_cluster)
    is_required[[0, -1]] |= partial_clusters
    for batch in iter_chunk_slices(member_coords.shape[1], len(cluster_ids)):
        is_own = members["cluster_id"][batch, None] == cluster_ids
        totals = np.empty(is_own.shape)
        for chunk, distances in iter_distance_chunks(
            member_coords[:, batch], other_coords
        ):
            distances *= weights
            totals[chunk] = np.add.reduceat(distances, cluster_starts, axis=1)
        output_mask = is_own | is_required
        output_mask |= _contenders(np.where(output_mask, np.inf, totals / sizes))
        row_indices, col_indices = np.nonzero(output_mask)
        yield batch.start + row_indices, cluster_ids[col_indices], is_own[
            output_mask
        ], totals[output_mask], sizes[col_indices]


def _contenders(means: np.ndarray) -> np.ndarray:
    """Return a mask selecting each row's minimum mean, its near ties, and the next smallest mean.

    The next smallest is needed because the silhouette calculation skips means that equal the
    member's own-cluster mean.
    """
    row_indices = np.arange(len(means))
    row_min = means.min(axis=1, keepdims=True)
    is_near_min = means <= row_min * (1 + 4 * TIE_TOLERANCE)
    candidate_mask = is_near_min & (means > row_min)
    candidate_mask[row_indices, means.argmin(axis=1)] = True
    candidate_mask[row_indices, np.where(is_near_min, np.inf, means).argmin(axis=1)] = (
        True
    )
    return candidate_mask
