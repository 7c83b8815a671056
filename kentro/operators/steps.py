"""K-means steps over a point table, run as Spark jobs that return three sums per centroid.

For one or two steps, the table is scanned on each step. For longer runs it is scanned once: points
are aggregated into one weighted row per location, and the steps run on the cached result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro import limits
from kentro.functions.geometry import exact_coordinate_sum
from kentro.functions.kernels import (
    make_cluster_aggregator,
    find_nearest_indices,
    apply_weights,
    z_order_argsort,
)
from kentro.model import CentroidList, Fit, KMeansStep, numbered
from kentro.operators.assign import assign_nearest, filter_valid_points
from kentro.operators.blocks import Blocks


def to_centroid_matrix(centroids: CentroidList) -> np.ndarray:
    return np.array(centroids, dtype=np.int64).T


def create_stepper(
    points: DataFrame, fits: Sequence[Fit]
) -> AbstractContextManager[Stepper]:
    """Return a context manager for the cheaper stepper (scanning or cached) for the given fits."""
    if sum(fit.rule.max_steps for fit in fits) <= limits.UNCACHED_STEPS:
        return nullcontext(ScanStepper(points))
    return CachedPointSet(points)


class Stepper(ABC):
    """Base class for running k-means steps on a fixed set of points."""

    def __init__(self) -> None:
        self._known_steps: dict[CentroidList, KMeansStep] = {}

    @abstractmethod
    def totals(self, centroid_lists: Sequence[CentroidList]) -> Sequence[Iterable]:
        """For each list, return the ``(n, sum_x, sum_y)`` of the points nearest to each centroid."""

    def steps_from(self, centroid_lists: Sequence[CentroidList]) -> list[KMeansStep]:
        """Run one step from each centroid list.

        A step depends only on its ordered input centroids, so results are memoized. This avoids
        extra passes for fixed points, cycles and fits that reach the same centroids.
        """
        if uncached := [
            centroids
            for centroids in dict.fromkeys(centroid_lists)
            if centroids not in self._known_steps
        ]:
            self._known_steps.update(
                zip(
                    uncached,
                    map(KMeansStep.from_totals, uncached, self.totals(uncached)),
                )
            )
        return [self._known_steps[centroids] for centroids in centroid_lists]

    def finish(
        self, fits: Sequence[Fit], on_step: Callable[[Fit], None] | None = None
    ) -> None:
        """Advance the fits together until all have finished, calling ``on_step`` after each step."""
        while running := [fit for fit in fits if not fit.finished]:
            for fit, step in zip(
                running, self.steps_from([fit.centroids for fit in running])
            ):
                fit.steps.append(step)
                if on_step:
                    on_step(fit)


class ScanStepper(Stepper):
    """A stepper that rescans the point table on each step. Only partial sums are shuffled."""

    def __init__(self, points: DataFrame) -> None:
        super().__init__()
        self._points = points

    def totals(self, centroid_lists: Sequence[CentroidList]) -> Sequence[Iterable]:
        def compute_totals(centroids: CentroidList) -> Iterable:
            clusters = assign_nearest(self._points, numbered(centroids)).groupBy(
                "cluster_id"
            )
            rows = clusters.agg(
                F.count("*"), exact_coordinate_sum("x"), exact_coordinate_sum("y")
            ).collect()
            sums_by_cluster = {cluster_id: sums for cluster_id, *sums in rows}
            return [
                sums_by_cluster.get(cluster_id, (0, 0, 0))
                for cluster_id in range(len(centroids))
            ]

        return [compute_totals(centroids) for centroids in centroid_lists]


class CachedPointSet(Blocks, Stepper):
    """The distinct locations of a point table, cached for repeated passes.

    Each block is a matrix with rows x, y and weight, sorted in Z-order. If ``id_column`` is given,
    a fourth row holds the lowest id at each location. Points with a null coordinate are dropped.
    """

    def __init__(self, points: DataFrame, id_column: str | None = None) -> None:
        def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
            matrix = np.array(
                [column.to_numpy() for column in batch.columns], dtype=np.int64
            )
            return matrix.take(z_order_argsort(matrix[:2]), axis=1)

        aggregates = [F.count("*"), *([F.min(id_column)] if id_column else [])]
        coordinates = (F.col(axis).cast("int").alias(axis) for axis in ("x", "y"))
        locations = filter_valid_points(points).groupBy(*coordinates).agg(*aggregates)
        Blocks.__init__(self, locations, to_matrix, height=2 + len(aggregates))
        Stepper.__init__(self)

    @cached_property
    def moments(self) -> tuple[int, ...]:
        """The point count and the exact sums of x, y, x squared and y squared."""

        def kernel(block: np.ndarray) -> np.ndarray:
            points, weights = block[:2], block[2]
            powers = np.vstack([np.ones_like(weights), points, points * points])
            return apply_weights(powers, weights).sum(axis=1).astype(object)

        return tuple(self.total(kernel, (5,), exact=True))

    def totals(self, centroid_lists: Sequence[CentroidList]) -> Sequence[Iterable]:
        matrices = [to_centroid_matrix(centroids) for centroids in centroid_lists]
        end_offsets = list(accumulate(map(len, centroid_lists)))

        def kernel(block: np.ndarray) -> np.ndarray:
            return np.vstack(list(map(make_cluster_aggregator(block), matrices)))

        return np.split(
            self.total(kernel, (end_offsets[-1], 3), exact=True), end_offsets[:-1]
        )

    def squared_errors(self, centroid_lists: Sequence[CentroidList]) -> list[int]:
        """For each list, return the exact sum of squared distances to the nearest centroid."""

        def compute_sse(step: KMeansStep) -> int:
            sse = sum(self.moments[3:])
            for source_index, n, sum_x, sum_y in step.clusters:
                cx, cy = step.start[source_index]
                sse += n * (cx * cx + cy * cy) - 2 * (cx * sum_x + cy * sum_y)
            return sse

        return [compute_sse(step) for step in self.steps_from(centroid_lists)]

    def switches(self, steps: Sequence[KMeansStep]) -> list[int]:
        """For each step after the first, count the points reassigned to a different cluster."""
        matrices = [to_centroid_matrix(step.start) for step in steps]
        source_maps = [
            np.array([cluster.source for cluster in step.clusters]) for step in steps
        ]

        def kernel(block: np.ndarray) -> np.ndarray:
            counts = []
            previous_labels = find_nearest_indices(block[:2], matrices[0])
            for source_map, centroids in zip(source_maps, matrices[1:]):
                labels = find_nearest_indices(block[:2], centroids)
                counts.append(
                    int(block[2][source_map[labels] != previous_labels].sum())
                )
                previous_labels = labels
            return np.array(counts, dtype=object)

        return list(self.total(kernel, (len(steps) - 1,), exact=True))
