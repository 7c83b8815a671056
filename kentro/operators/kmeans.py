"""Exact k-means on integer points, using Lloyd's algorithm with means truncated toward zero."""

from __future__ import annotations

from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.arrow import create_small_dataframe
from kentro.errors import ModelTooLargeError
from kentro.functions.geometry import as_long
from kentro.model import CentroidList, Fit, StopRule, get_centroid_locations
from kentro.operators.assign import (
    Centroids,
    assign_nearest,
    collect_centroids,
    filter_valid_points,
)
from kentro.operators.convergence import has_converged
from kentro.operators.steps import CachedPointSet, create_stepper
from kentro.operators.update import compute_updated_clusters
from kentro.storage import materialize

MODEL_COLUMNS = ("ord", "cx", "cy", "n", "iterations", "converged")


@dataclass
class DistributedFit:
    """State of a k-means fit with too many centroids for driver memory.

    Each step is a DataFrame produced by ``compute_updated_clusters``.
    """

    start: DataFrame
    rule: StopRule
    steps: list[DataFrame] = field(default_factory=list)
    converged: bool = False
    finished: bool = False

    @property
    def iterations(self) -> int:
        return len(self.steps)

    @property
    def centroids(self) -> DataFrame:
        return self.steps[-1] if self.steps else self.start

    def next_step(self, points: DataFrame) -> DataFrame:
        return materialize(
            compute_updated_clusters(assign_nearest(points, self.centroids))
        )

    def add(self, step: DataFrame) -> None:
        """Append a step, checking convergence only if it could be the final iteration."""
        previous_centroids = self.centroids
        is_empty = step.isEmpty()
        self.steps.append(step)
        if is_empty or self.rule.stops(self.iterations, converged=True):
            self.converged = has_converged(
                previous_centroids, step, self.rule.threshold
            ).first()["converged"]
            self.finished = is_empty or self.rule.stops(self.iterations, self.converged)


def init_fit(initial_centroids: Centroids, rule: StopRule) -> Fit | DistributedFit:
    """Initialize an in-memory fit, or a distributed one if there are too many centroids."""
    try:
        return init_in_memory_fit(initial_centroids, rule)
    except ModelTooLargeError:
        return DistributedFit(materialize(initial_centroids), rule)


def init_in_memory_fit(
    initial_centroids: Centroids, rule: StopRule = StopRule()
) -> Fit:
    """Initialize an in-memory fit. Raises an error if ``initial_centroids`` is empty."""
    return Fit(get_centroid_locations(collect_centroids(initial_centroids)), rule)


def fit_kmeans(
    points: DataFrame, initial_centroids: Centroids, rule: StopRule = StopRule()
) -> Fit:
    """Run k-means from initial centroids that fit in memory, recording every iteration."""
    fit = init_in_memory_fit(initial_centroids, rule)
    with create_stepper(points, [fit]) as stepper:
        stepper.finish([fit])
    return fit


def fit_centroids(
    points: DataFrame, initial_centroids: DataFrame, rule: StopRule = StopRule()
) -> DataFrame:
    """Run k-means for any k and return the final ``ord, cx, cy, n, iterations, converged``."""
    try:
        fit = fit_kmeans(points, initial_centroids, rule)
    except ModelTooLargeError:
        fit, points = DistributedFit(initial_centroids, rule), materialize(
            filter_valid_points(points).select("x", "y")
        )
        while not fit.finished:
            fit.add(fit.next_step(points))
    return build_model_table(points.sparkSession, fit).select(*MODEL_COLUMNS)


def build_model_table(spark: SparkSession, fit: Fit | DistributedFit) -> DataFrame:
    """Return the final centroids with their exact totals, iteration count and convergence flag."""
    if isinstance(fit, DistributedFit):
        cluster_fields = (
            as_long(name).alias(name)
            for name in ("ord", "cx", "cy", "sum_x", "sum_y", "n")
        )
        status_columns = {
            "iterations": as_long(F.lit(fit.iterations)),
            "converged": F.lit(fit.converged),
        }
        return fit.centroids.select(*cluster_fields).withColumns(status_columns)
    status = (fit.iterations, fit.converged)
    rows = [
        (position, *cluster.mean, cluster.sum_x, cluster.sum_y, cluster.n, *status)
        for position, cluster in enumerate(fit.steps[-1].clusters)
    ]
    cluster_fields = (
        "ord bigint, cx bigint, cy bigint, sum_x bigint, sum_y bigint, n bigint"
    )
    return create_small_dataframe(
        spark, rows, f"{cluster_fields}, iterations bigint, converged boolean"
    )


def build_history_table(spark: SparkSession, fit: Fit | DistributedFit) -> DataFrame:
    """Return the centroids of every step: ``iteration`` (1-based), ``ord``, ``cx``, ``cy``, ``n``."""
    if isinstance(fit, DistributedFit):
        step_dfs = (
            step.select(
                as_long(F.lit(iteration)).alias("iteration"), "ord", "cx", "cy", "n"
            )
            for iteration, step in enumerate(fit.steps, 1)
        )
        return reduce(DataFrame.unionByName, step_dfs)
    rows = [
        (iteration, position, *cluster.mean, cluster.n)
        for iteration, step in enumerate(fit.steps, 1)
        for position, cluster in enumerate(step.clusters)
    ]
    return create_small_dataframe(
        spark, rows, "iteration bigint, ord bigint, cx bigint, cy bigint, n bigint"
    )


def compute_error_trace(
    points: DataFrame, initial_centroids: Centroids, rule: StopRule = StopRule()
) -> DataFrame:
    """Run k-means and return the metrics of each ``iteration``: ``k``, ``sse`` and ``switched``.

    ``k`` counts the non-empty clusters and ``switched`` the reassigned points. The SSE is computed
    before the centroid update, and can increase between iterations because means are truncated.
    """
    fit = init_in_memory_fit(initial_centroids, rule)
    rows = []
    with CachedPointSet(points) as point_set:
        if not point_set.is_empty:
            point_set.finish([fit])
            cluster_counts = [len(step.clusters) for step in fit.steps]
            sse_values = map(
                float, point_set.squared_errors([step.start for step in fit.steps])
            )
            rows = zip(
                count(1),
                cluster_counts,
                sse_values,
                [None, *point_set.switches(fit.steps)],
            )
    schema = "iteration bigint, k bigint, sse double, switched bigint"
    return create_small_dataframe(points.sparkSession, rows, schema)


def fit_models(
    points: DataFrame,
    initializations: Mapping[Hashable, CentroidList],
    rule: StopRule = StopRule(),
) -> dict[Hashable, tuple[Fit, int]]:
    """Fit one model per initialization, sharing passes over the data.

    Returns each fit with its final SSE, or an empty dict if there are no points.
    """
    fits = [
        Fit(initial_centroids, rule) for initial_centroids in initializations.values()
    ]
    with CachedPointSet(points) as point_set:
        if point_set.is_empty:
            return {}
        point_set.finish(fits)
        sse_values = point_set.squared_errors([fit.centroids for fit in fits])
    return dict(zip(initializations, zip(fits, sse_values)))
