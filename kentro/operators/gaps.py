"""Cluster diameters, inter-cluster distances and the Dunn index."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro import limits
from kentro.arrow import Records, map_blocks, stack_fields
from kentro.functions.geometry import bit_length, distance, distance_sort_keys
from kentro.functions.kernels import (
    BOUND_SLACK,
    iter_distance_chunks,
    find_nearest_indices_unsorted,
)
from kentro.model import Location
from kentro.operators.members import CLUSTERING_KEYS, XY_COLUMNS, per_clustering
from kentro.operators.nearest_join import nearest_join
from kentro.operators.skew import (
    split_by_group_size,
    collect_rows_by_key,
    null_safe_join,
    skew_safe_join,
    with_group_row_index,
    split_groups_into_blocks,
    with_group_aggregates,
)
from kentro.operators.tiles import reduce_tiles
from kentro.storage import materialize

_HULL_DIRECTIONS = 16
_SITE_COLUMNS = ("cluster_id", *XY_COLUMNS)
# A site (distinct location) in cluster ``own``, paired with a nearby site in another cluster.
_NEIGHBOUR_SCHEMA = (
    "own bigint, x bigint, y bigint, cluster_id bigint, cx bigint, cy bigint"
)


@per_clustering
def cluster_gaps(members: DataFrame, by: Sequence[str] = CLUSTERING_KEYS) -> DataFrame:
    """Compute each cluster's ``diameter``, ``gap`` to its ``nearest_cluster`` and ``dunn`` index.

    Ties are broken by the lowest id. The Dunn index is the clustering's minimum gap divided by its
    maximum diameter. If a clustering has a single cluster, all metrics but the diameter are null.
    """
    cluster_keys = [*by, "cluster_id"]
    sites = materialize(members.select(*cluster_keys, *XY_COLUMNS).distinct())
    closest = F.min(
        F.struct(*distance_sort_keys(), "cluster_id", distance().alias("gap"))
    )
    gaps = (
        _find_neighbour_pairs(sites, by)
        .groupBy(*by, "own")
        .agg(
            closest["gap"].alias("gap"), closest["cluster_id"].alias("nearest_cluster")
        )
        .withColumnRenamed("own", "cluster_id")
    )
    cluster_metrics = null_safe_join(
        _compute_diameters(sites, cluster_keys), gaps, cluster_keys, "left"
    )
    dunn = F.try_divide(F.min("gap"), F.max("diameter"))
    return with_group_aggregates(cluster_metrics, by, dunn.alias("dunn"))


def _compute_diameters(sites: DataFrame, cluster_keys: Sequence[str]) -> DataFrame:
    """Compute the diameter of each cluster.

    A diameter's endpoints are convex hull vertices, so large clusters are first reduced to those.
    """
    candidates, large_clusters = split_by_group_size(
        sites, cluster_keys, limits.TILE_ROWS
    )
    if large_clusters is not None:
        blocks = split_groups_into_blocks(
            large_clusters, cluster_keys, XY_COLUMNS, limits.TILE_ROWS
        )
        blocks = collect_rows_by_key(blocks, [*cluster_keys, "block"], *XY_COLUMNS)
        hull_vertices = map_blocks(
            blocks, cluster_keys, ["rows"], _convex_hull_kernel, "x bigint, y bigint"
        )
        candidates = candidates.unionByName(materialize(hull_vertices))
    tile_diameters = reduce_tiles(
        candidates,
        cluster_keys,
        XY_COLUMNS,
        XY_COLUMNS,
        _max_distance_kernel,
        "diameter double",
    )
    return tile_diameters.groupBy(*cluster_keys).agg(
        F.max("diameter").alias("diameter")
    )


def _convex_hull_kernel(sites: Records) -> Iterator[Sequence]:
    """Yield the convex hull vertices, using Andrew's monotone chain in exact integer arithmetic."""
    is_candidate = ~_is_interior(stack_fields(sites, XY_COLUMNS, float))
    points = sorted(
        zip(sites["x"][is_candidate].tolist(), sites["y"][is_candidate].tolist())
    )
    vertices = set()
    for ordered_points in (points, reversed(points)):
        chain = []
        for point in ordered_points:
            while len(chain) > 1 and not _turns_left(chain[-2], chain[-1], point):
                chain.pop()
            chain.append(point)
        vertices.update(chain)
    yield list(zip(*vertices))


def _is_interior(points: np.ndarray) -> np.ndarray:
    """Return a mask of points safely inside the polygon of extreme points (Akl and Toussaint, 1978)."""
    angles = np.linspace(0, 2 * np.pi, _HULL_DIRECTIONS, endpoint=False)
    extreme_points = points.T[
        (np.c_[np.cos(angles), np.sin(angles)] @ points).argmax(axis=1)
    ]
    is_inside = np.full(points.shape[1], (extreme_points != extreme_points[0]).any())
    for (x, y), (dx, dy) in zip(
        extreme_points, np.roll(extreme_points, -1, axis=0) - extreme_points
    ):
        if dx or dy:
            left = dx * (points[1] - y)
            right = dy * (points[0] - x)
            is_inside &= left - right > (BOUND_SLACK - 1) * (
                np.abs(left) + np.abs(right)
            )
    return is_inside


def _turns_left(a: Location, b: Location, c: Location) -> bool:
    return (b[0] - a[0]) * (c[1] - a[1]) > (b[1] - a[1]) * (c[0] - a[0])


def _max_distance_kernel(sites: Records, others: Records) -> Iterator[Sequence]:
    chunks = iter_distance_chunks(
        stack_fields(sites, XY_COLUMNS, float), stack_fields(others, XY_COLUMNS, float)
    )
    yield ([max(distances.max() for _, distances in chunks)],)


def _find_neighbour_pairs(sites: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return candidate site pairs that include each cluster's closest pair with another cluster."""
    small_groups, large_groups = split_by_group_size(sites, by, limits.TILED_GAP_ROWS)
    pairs = reduce_tiles(
        small_groups,
        by,
        _SITE_COLUMNS,
        _SITE_COLUMNS,
        _closest_pairs_kernel,
        _NEIGHBOUR_SCHEMA,
    )
    return (
        pairs
        if large_groups is None
        else pairs.unionByName(_find_nearest_in_other_clusters(large_groups, by))
    )


def _closest_pairs_kernel(sites: Records, others: Records) -> Iterator[Sequence]:
    sites = stack_fields(sites, _SITE_COLUMNS, np.int64)
    others = stack_fields(others, _SITE_COLUMNS, np.int64)
    others, pairs = others[:, others[0].argsort()], []
    for cluster_id in np.unique(sites[0]):
        cluster_sites = sites[:, sites[0] == cluster_id]
        other_sites = others[:, others[0] != cluster_id]
        if other_sites.size:
            nearest = other_sites[
                :, find_nearest_indices_unsorted(cluster_sites[1:], other_sites[1:])
            ]
            distances = np.hypot(*(cluster_sites[1:] - nearest[1:]))
            pairs.append(
                np.vstack([cluster_sites, nearest])[
                    :, distances <= distances.min() * BOUND_SLACK
                ]
            )
    if pairs:
        yield np.hstack(pairs)


def _find_nearest_in_other_clusters(sites: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find each site's nearest neighbours in other clusters, in subquadratic time.

    The ranks of any two clusters differ in at least one bit. For each bit, the sites are split in
    two by its value, and each side runs a nearest-neighbour join against the other.
    """
    cluster_keys = [*by, "cluster_id"]
    clusters = sites.select(*cluster_keys).distinct()
    ranks = materialize(with_group_row_index(clusters, by, ["cluster_id"], "rank"))
    bit_widths = ranks.groupBy(*by).agg(bit_length(F.max("rank")).alias("bits"))
    ranked_sites = skew_safe_join(
        sites, skew_safe_join(ranks, bit_widths, by), cluster_keys
    )
    sites_by_bit = ranked_sites.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.col("bits") - 1))
    )

    is_bit_set = F.getbit("rank", "bit") == 1
    join_keys = [*by, "bit", "side"]
    queries = sites_by_bit.select(
        *by, "bit", is_bit_set, "cluster_id", *XY_COLUMNS
    ).toDF(*join_keys, "own", *XY_COLUMNS)
    targets = sites_by_bit.select(
        *by, "bit", ~is_bit_set, "cluster_id", *XY_COLUMNS
    ).toDF(*join_keys, "ord", "cx", "cy")
    return (
        nearest_join(queries, targets, join_keys)
        .dropna(subset="cluster_id")
        .drop("bit", "side")
    )
