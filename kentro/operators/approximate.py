"""Approximate k-means for tables that are too large to cache or to scan on every iteration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.arrow import create_small_dataframe
from kentro.errors import EmptyModelError
from kentro.functions.kernels import centre_totals
from kentro.functions.seeds import run_lloyd
from kentro.operators.assign import Centroids, collect_centroids, filter_valid_points
from kentro.operators.blocks import sum_partition_arrays
from kentro.operators.summary import collect_summary
from kentro.operators.vectors import Centres, VectorTotals


def approximate_kmeans(
    points: DataFrame,
    initial_centroids: Centroids,
    tolerance: float = 0.005,
    summary_size: int = 3000,
) -> DataFrame:
    """Fit real-valued centroids with exact counts and errors: ``cluster_id, cx, cy, n, sse``.

    Lloyd's algorithm runs on a summary of ``summary_size`` locations. The result is then validated
    on all points: it is no worse than the initial centroids, and one more iteration would reduce
    its squared error by at most the fraction ``tolerance``. Further iterations run on the full
    data only if that check fails.
    """
    centroid_list = collect_centroids(initial_centroids)
    if not centroid_list:
        raise EmptyModelError("the start list has no centroids")
    initial = Centres(
        [c.ord for c in centroid_list],
        np.array([c[1:] for c in centroid_list], dtype=float),
    )
    fitted = Centres(
        initial.ids,
        run_lloyd(*collect_summary(points, summary_size), initial.values.T).T,
    )

    best = min(
        _compute_model_totals(points, fitted, initial),
        key=lambda totals: totals.errors.sum(),
    )
    while best.errors.any():
        (candidate,) = _compute_model_totals(points, best.means)
        if candidate.errors.sum() >= (1 - tolerance) * best.errors.sum():
            break
        best = candidate

    columns = (best.centres.ids, *best.centres.values.T, best.n, best.errors)
    schema = "cluster_id bigint, cx double, cy double, n bigint, sse double"
    return create_small_dataframe(points.sparkSession, zip(*columns), schema).filter(
        F.col("n") > 0
    )


def _compute_model_totals(points: DataFrame, *models: Centres) -> list[VectorTotals]:
    """Compute per-cluster totals for one or more models of equal size in a single scan."""

    def compute_batch_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            coordinates = np.array(
                [column.to_numpy() for column in batch.columns], dtype=float
            )
            yield np.array(
                [centre_totals(coordinates, model.values.T) for model in models]
            )

    model_totals = sum_partition_arrays(
        filter_valid_points(points).select("x", "y"),
        compute_batch_totals,
        (len(models), len(models[0].ids), 4),
    )
    return list(map(VectorTotals, models, model_totals))
