"""Linear-time silhouette scores for a single clustering of a very large table."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro import limits
from kentro.functions.geometry import (
    exact_coordinate_sum,
    distance,
    least,
    nested_literal,
    exact_sum_of_squares,
)
from kentro.functions.kernels import iter_chunk_slices, squared_distances
from kentro.functions.nearest import two_nearest_centroids
from kentro.operators.assign import (
    Centroids,
    assign_nearest,
    collect_centroids,
    filter_valid_points,
)
from kentro.operators.mean_distances import TIE_TOLERANCE, is_close
from kentro.operators.silhouette import score
from kentro.operators.skew import skew_safe_join
from kentro.operators.summary import summarise_points
from kentro.storage import materialize, measure

# Relative and absolute margin that widens mean-distance bounds by more than their rounding error.
_BOUND_MARGIN = 1e-5


def silhouette_by_centroids(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Score each point by its distances ``a`` and ``b`` to its two nearest centroids.

    Adds ``cluster_id``, ``a``, ``second_cluster``, ``b`` and a ``silhouette`` ranging from 0 on a
    cluster boundary to 1 at a centroid. With a single centroid the last three are null.
    """
    nearest, second_nearest = two_nearest_centroids(collect_centroids(centroids))
    ranked_df = filter_valid_points(points).withColumns(
        {"_first": nearest, "_second": second_nearest}
    )
    distances_df = ranked_df.withColumns(
        {
            "cluster_id": F.col("_first.ord"),
            "a": distance(cx="_first.cx", cy="_first.cy"),
            "second_cluster": F.col("_second.ord"),
            "b": distance(cx="_second.cx", cy="_second.cy"),
        }
    )
    scores = F.when(F.col("b") == 0, 0.0).when(F.col("b") > 0, score())
    return distances_df.withColumn("silhouette", scores).drop("_first", "_second")


class _Moments(NamedTuple):
    """A cluster's size, its mean as integer and fractional parts, and its variance.

    Splitting the mean preserves precision far from the origin. The fields may be scalars, NumPy
    arrays or Spark columns.
    """

    n: float
    x: float
    y: float
    x_fraction: float
    y_fraction: float
    variance: float

    @classmethod
    def from_sums(cls, n: int, sum_x: int, sum_y: int, sum_squares: int) -> "_Moments":
        variance = (n * sum_squares - sum_x**2 - sum_y**2) / n**2
        return cls(n, sum_x // n, sum_y // n, sum_x % n / n, sum_y % n / n, variance)

    def mean_square(self, x, y):
        """Return the mean squared distance from a point to the cluster's points."""
        dx = (x - self.x) - self.x_fraction
        dy = (y - self.y) - self.y_fraction
        return dx * dx + dy * dy + self.variance


def squared_silhouette(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign points to clusters and add the exact standard ``silhouette`` on squared distances.

    The mean squared distance to a cluster is the squared distance to its mean plus its variance,
    so one pass of exact sums replaces the pairwise comparison. Scores are null if there is only
    one cluster.
    """
    assigned_df = assign_nearest(points, collect_centroids(centroids))
    sums_df = assigned_df.groupBy("cluster_id").agg(
        F.count("*"),
        exact_coordinate_sum("x"),
        exact_coordinate_sum("y"),
        exact_sum_of_squares("x") + exact_sum_of_squares("y"),
    )
    clusters = {
        cluster_id: _Moments.from_sums(*map(int, sums))
        for cluster_id, *sums in sorted(sums_df.collect())
    }
    if len(clusters) < 2:
        return assigned_df.withColumn("silhouette", F.lit(None).cast("double"))
    if len(clusters) <= limits.INLINE_CENTROIDS:
        return _with_inline_scores(assigned_df, clusters)
    return assigned_df.withColumn("silhouette", _batched_score_column(clusters))


def _with_inline_scores(
    assigned_df: DataFrame, clusters: dict[int, _Moments]
) -> DataFrame:
    """Add ``silhouette`` using native Spark expressions.

    Common subexpressions get temporary columns, because repeating them generates more code than
    the JVM compiles in one method.
    """
    x = F.col("_x")
    y = F.col("_y")
    own_id = F.col("cluster_id")
    cluster_ids = nested_literal([*clusters], "array<bigint>")
    moments = [*clusters.values()]
    shared_columns = {
        "_x": F.col("x").cast("double"),
        "_y": F.col("y").cast("double"),
        "_own": F.map_from_arrays(
            cluster_ids, nested_literal(moments, "array<array<double>>")
        )[own_id],
    }
    own_moments = _Moments(
        *(F.get("_own", index) for index in range(len(_Moments._fields)))
    )
    other_distances = [
        F.when(own_id != other_id, other.mean_square(x, y))
        for other_id, other in clusters.items()
    ]
    mean_columns = {
        "_a": own_moments.mean_square(x, y)
        * own_moments.n
        / F.greatest(own_moments.n - 1, F.lit(1)),
        "_b": least(other_distances),
    }
    a, b = map(F.col, mean_columns)
    scores = F.when(own_moments.n > 1, (b - a) / F.greatest(a, b)).otherwise(0.0)
    scored_df = (
        assigned_df.withColumns(shared_columns)
        .withColumns(mean_columns)
        .withColumn("silhouette", scores)
    )
    return scored_df.drop(*shared_columns, *mean_columns)


def _batched_score_column(clusters: dict[int, _Moments]) -> Column:
    cluster_ids = np.array([*clusters])
    moments = _Moments(*np.array([*clusters.values()], dtype=float).T[:, :, None])

    def compute_scores(
        x: np.ndarray, y: np.ndarray, assignments: np.ndarray
    ) -> np.ndarray:
        means = moments.mean_square(x, y)
        point_indices = np.arange(len(assignments))
        sizes = moments.n[assignments, 0]
        a = means[assignments, point_indices] * sizes / np.maximum(sizes - 1, 1)
        means[assignments, point_indices] = np.inf
        b = means.min(axis=0)
        return np.where(sizes > 1, (b - a) / np.maximum(a, b), 0)

    @F.arrow_udf("double")
    def score_squared(cluster_id: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
        assignments, x, y = (
            np.searchsorted(cluster_ids, cluster_id.to_numpy()),
            x.to_numpy(),
            y.to_numpy(),
        )
        chunks = iter_chunk_slices(len(x), len(cluster_ids))
        return pa.array(
            np.concatenate(
                [
                    compute_scores(x[chunk], y[chunk], assignments[chunk])
                    for chunk in chunks
                ]
            )
        )

    return score_squared("cluster_id", "x", "y")


def with_estimated_silhouette(
    points: DataFrame, centroids: Centroids, summary_size: int = 160
) -> DataFrame:
    """Assign points to clusters and estimate the default ``silhouette`` over the whole table.

    Each cluster is summarised by at most ``summary_size`` weighted locations, and every point is
    scored against these. If the summaries together exceed the model size limit, they are joined
    instead of collected to the driver.
    """
    assigned_df = assign_nearest(points, collect_centroids(centroids))
    cells_df, num_cells = measure(
        summarise_points(assigned_df, summary_size, ["cluster_id"]), F.lit(1)
    )
    if num_cells > limits.MODEL_CENTROIDS:
        return _estimate_with_joins(assigned_df, cells_df)
    silhouette_udf = _make_silhouette_udf(sorted(cells_df.collect()))
    return assigned_df.withColumn("silhouette", silhouette_udf("cluster_id", "x", "y"))


def _estimate_with_joins(assigned_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Estimate ``silhouette`` by joining each distinct location to the cluster summaries.

    A location is joined to its own cluster first, then to each candidate for the next nearest.
    """
    cell_struct = F.struct(F.col("x").alias("cx"), F.col("y").alias("cy"), "weight")
    summaries_df = materialize(
        cells_df.groupBy("cluster_id").agg(
            F.sort_array(F.collect_list(cell_struct)).alias("cells"),
            F.sum("weight").alias("n"),
        )
    )

    def weighted_mean(value_fn) -> Column:
        total = F.aggregate(
            "cells", F.lit(0.0), lambda acc, cell: acc + value_fn(cell) * cell["weight"]
        )
        return total / F.col("n")

    mean_distance = weighted_mean(
        lambda cell: F.hypot(F.col("x") - cell["cx"], F.col("y") - cell["cy"])
    )
    centres_df = summaries_df.withColumns(
        {
            "x": weighted_mean(lambda cell: cell["cx"]),
            "y": weighted_mean(lambda cell: cell["cy"]),
        }
    )
    pair_with_candidates = _make_candidate_cluster_udf(
        centres_df.select("cluster_id", "x", "y", mean_distance).toArrow()
    )

    locations_df = assigned_df.select("cluster_id", "x", "y").distinct()
    intra_cluster_df = skew_safe_join(
        locations_df, summaries_df, ["cluster_id"]
    ).select("x", "y", mean_distance.alias("a"))
    candidates_df = intra_cluster_df.mapInArrow(
        pair_with_candidates, "x bigint, y bigint, a double, cluster_id bigint"
    )
    mean_distances_df = skew_safe_join(
        candidates_df, summaries_df, ["cluster_id"]
    ).withColumn("b", mean_distance)
    b = F.min(F.when(~is_close(F.col("a"), F.col("b")), F.col("b"))).alias("b")
    scores_df = (
        mean_distances_df.groupBy("x", "y", "a")
        .agg(b)
        .select("x", "y", score().alias("silhouette"))
    )
    return skew_safe_join(
        assigned_df.drop("silhouette"), scores_df, ["x", "y"], "left"
    ).fillna(1.0, ["silhouette"])


def _make_candidate_cluster_udf(clusters: pa.Table):
    """Build a ``mapInArrow`` function that pairs locations with every candidate cluster for ``b``.

    Clusters are pruned by bounds: the mean distance to a cluster is at least the distance to its
    centre, and at most that distance plus its radius.
    """
    cluster_ids, *centres, radii = (column.to_numpy() for column in clusters.columns)

    def pair_with_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(len(batch), max(len(cluster_ids) // 16, 1)):
                *points, a = (column.to_numpy() for column in batch[chunk].columns)
                distances = np.sqrt(squared_distances(points, centres))
                lower_bounds = distances * (1 - _BOUND_MARGIN) - _BOUND_MARGIN
                upper_bounds = (distances + radii) * (1 + _BOUND_MARGIN) + _BOUND_MARGIN
                # A mean distance that could tie with `a` may be skipped, so it cannot prune others.
                upper_bounds[
                    (lower_bounds <= a[:, None]) & (a[:, None] <= upper_bounds)
                ] = np.inf
                rows, candidates = np.nonzero(
                    lower_bounds <= upper_bounds.min(axis=1, keepdims=True)
                )
                yield batch[chunk].take(rows).append_column(
                    "cluster_id", pa.array(cluster_ids[candidates])
                )

    return pair_with_candidates


def _make_silhouette_udf(cells: Sequence[tuple]):
    cluster_ids, start_indices = np.unique(
        [cell[0] for cell in cells], return_index=True
    )
    cell_matrix = (
        np.array([cell[1:] for cell in cells], dtype=float).reshape(-1, 3).T.copy()
    )
    summaries = [
        (cluster_cells[:2], cluster_cells[2] / cluster_cells[2].sum())
        for cluster_cells in np.hsplit(cell_matrix, start_indices[1:])
    ]
    centres = np.array([locations @ weights for locations, weights in summaries]).T

    def compute_mean_distances(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        means = np.empty(len(clusters))
        for cluster in np.unique(clusters):
            (locations, weights), rows = summaries[cluster], np.flatnonzero(
                clusters == cluster
            )
            for chunk in iter_chunk_slices(len(rows), len(weights)):
                distances = np.sqrt(
                    squared_distances(points[:, rows[chunk]], locations)
                )
                means[rows[chunk]] = (distances * weights).sum(axis=1)
        return means

    def compute_scores(points: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        # The distance to a cluster's mean is a lower bound on the mean distance to its points.
        # Evaluate the other clusters in order of this bound until none can lower `b`.
        lower_bounds = np.sqrt(squared_distances(points, centres))
        a = compute_mean_distances(points, assignments)
        b = np.full(len(assignments), np.inf)
        active_rows = np.arange(len(assignments))
        candidates = assignments
        while len(active_rows):
            lower_bounds[active_rows, candidates] = np.inf
            active_rows = active_rows[
                lower_bounds[active_rows].min(axis=1) < b[active_rows]
            ]
            candidates = lower_bounds[active_rows].argmin(axis=1)
            means = compute_mean_distances(points[:, active_rows], candidates)
            means[np.isclose(means, a[active_rows], rtol=TIE_TOLERANCE, atol=0)] = (
                np.inf
            )
            b[active_rows] = np.minimum(b[active_rows], means)
        return np.sign(b - a) * (1 - np.minimum(a, b) / np.maximum(a, b))

    @F.arrow_udf("double")
    def estimate_silhouette(cluster_id: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
        points = np.array([x.to_numpy(), y.to_numpy()], dtype=float)
        assignments = np.searchsorted(cluster_ids, cluster_id.to_numpy())
        chunks = iter_chunk_slices(len(assignments), max(len(cluster_ids) // 16, 1))
        return pa.array(
            np.concatenate(
                [
                    compute_scores(points[:, chunk], assignments[chunk])
                    for chunk in chunks
                ]
            )
        )

    return estimate_silhouette
