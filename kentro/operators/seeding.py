"""Deterministic selection of initial centroids from the input points."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.functions.geometry import as_long, distance_sort_keys
from kentro.functions.kernels import (
    BOUND_SLACK,
    find_nearest_centres,
    find_nearest_indices,
    find_run_starts,
)
from kentro.functions.seeds import fit_best_centres
from kentro.operators.assign import filter_valid_points
from kentro.operators.skew import top_n_per_group
from kentro.operators.steps import CachedPointSet
from kentro.operators.summary import collect_summary

SEED_SCHEMA = "ord bigint, point_id bigint, cx bigint, cy bigint"


class SeedPoint(NamedTuple):
    """A point selected as an initial centroid."""

    point_id: int
    cx: int
    cy: int


def seed_from_first_points(
    points: DataFrame, k: int, id_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` points with the lowest ids in each group, as ``by, ord, cx, cy``."""
    first_points = top_n_per_group(
        filter_valid_points(points).select(*by, id_column, "x", "y"), by, [id_column], k
    )
    centroid_columns = {
        "ord": F.col("place") - 1,
        "cx": as_long("x"),
        "cy": as_long("y"),
    }
    return first_points.withColumns(centroid_columns).select(*by, *centroid_columns)


def seed_farthest_first(
    points: DataFrame, k: int, id_column: str = "point_id"
) -> list[SeedPoint]:
    """Select seeds by farthest-first traversal, starting from the point with the lowest id.

    Ties are broken by lowest id. The covering radius is at most twice the optimum for ``k``
    centroids (Gonzalez, 1985). Returns fewer than ``k`` seeds if there are fewer distinct locations.
    """
    first_rows = (
        filter_valid_points(points)
        .orderBy(id_column)
        .select(id_column, "x", "y")
        .take(min(k, 1))
    )
    with CachedPointSet(points, id_column) as point_set:
        return _add_farthest_seeds(
            point_set, [SeedPoint(*row) for row in first_rows], k
        )


def compute_covering_radii(seeds: Sequence[SeedPoint]) -> list[float | None]:
    """Return each seed's distance to the nearest earlier seed, or None for the first seed."""
    return [
        min(
            (math.dist(seed[1:], earlier[1:]) for earlier in seeds[:index]),
            default=None,
        )
        for index, seed in enumerate(seeds)
    ]


def seed_kmeans_plus_plus(
    points: DataFrame, k: int, id_column: str = "point_id", summary_size: int = 2000
) -> list[SeedPoint]:
    """Select ``k`` seeds at distinct locations that give a low initial squared error.

    Runs k-means++ on a summary of ``summary_size`` locations, then replaces each centre with
    the nearest input point in its cluster.
    """
    locations, weights = collect_summary(points, max(summary_size, 20 * k))
    if not len(weights):
        return []
    centres = fit_best_centres(locations, weights, k)

    def find_nearest_in_block(block: np.ndarray) -> Sequence[np.ndarray]:
        labels, errors = find_nearest_centres(block[:2].astype(float), centres)
        order = np.lexsort((block[3], errors, labels))
        best = order[find_run_starts(labels[order])]
        return (
            labels[best],
            errors[best],
            block[3, best],
            block[0, best],
            block[1, best],
        )

    with CachedPointSet(points, id_column) as point_set:
        schema = "centre bigint, error double, id bigint, x bigint, y bigint"
        nearest = point_set.map(find_nearest_in_block, schema).groupBy("centre")
        nearest = nearest.agg(F.min(F.struct("error", "id", "x", "y")))
        seeds = [SeedPoint(*point[1:]) for _, point in sorted(nearest.collect())]
        return _add_farthest_seeds(point_set, seeds, k)


def _add_farthest_seeds(
    point_set: CachedPointSet, seeds: list[SeedPoint], k: int
) -> list[SeedPoint]:
    while 0 < len(seeds) < k and (farthest := _find_farthest_point(point_set, seeds)):
        seeds = [*seeds, farthest]
    return seeds


def _find_farthest_point(
    point_set: CachedPointSet, seeds: Sequence[SeedPoint]
) -> SeedPoint | None:
    """Find each block's farthest candidates in floating point, then rank them exactly in Spark."""
    centres = np.array(seeds, dtype=np.int64).T[1:]

    def find_farthest_in_block(block: np.ndarray) -> Sequence[np.ndarray]:
        nearest = centres[:, find_nearest_indices(block[:2], centres)]
        distances = np.hypot(*(block[:2] - nearest))
        best = np.flatnonzero(distances * BOUND_SLACK > distances.max())
        return block[3, best], *block[:2, best], *nearest[:, best]

    schema = "id bigint, x bigint, y bigint, cx bigint, cy bigint"
    candidates = point_set.map(find_farthest_in_block, schema)
    farthest = candidates.orderBy(
        *(key.desc() for key in distance_sort_keys()), "id"
    ).first()
    return SeedPoint(*farthest[:3]) if farthest else None
