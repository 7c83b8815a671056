"""Model selection over initial centroids and cluster counts. The fits share passes over the data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.arrow import create_small_dataframe
from kentro.functions.geometry import nested_literal
from kentro.model import CentroidList, StopRule, get_centroid_locations
from kentro.operators.assign import Centroids, collect_centroids
from kentro.operators.kmeans import fit_models
from kentro.operators.silhouette import silhouette
from kentro.operators.summary import summarise_points
from kentro.storage import materialize

_OUTCOME_SCHEMA = "iterations bigint, converged boolean, sse double"


def select_best_start(
    points: DataFrame, starts: Mapping[str, Centroids], rule: StopRule = StopRule()
) -> tuple[DataFrame, CentroidList]:
    """Fit from each named initialization and return a report and the centroids with the lowest SSE.

    The report has ``list_name, k, iterations, converged, sse, is_best``. Ties are broken by name.
    """
    initial_centroids = {
        name: get_centroid_locations(collect_centroids(start))
        for name, start in starts.items()
    }
    results = fit_models(points, initial_centroids, rule)
    best_name = min(results, key=lambda name: (results[name][1], name), default=None)
    rows = [
        (
            name,
            len(fit.centroids),
            fit.iterations,
            fit.converged,
            float(sse),
            name == best_name,
        )
        for name, (fit, sse) in results.items()
    ]
    schema = f"list_name string, k bigint, {_OUTCOME_SCHEMA}, is_best boolean"
    report = create_small_dataframe(points.sparkSession, rows, schema)
    return report, results[best_name][0].centroids if results else ()


def compute_elbow_curve(
    points: DataFrame,
    start: Centroids,
    k_values: Iterable[int],
    rule: StopRule = StopRule(),
) -> DataFrame:
    """Fit from the first ``k`` initial centroids for each ``k``, returning ``k, clusters, ..., sse``."""
    rows = [
        (k, len(fit.centroids), fit.iterations, fit.converged, float(sse))
        for k, (fit, sse) in fit_models(
            points, _take_start_prefixes(start, k_values), rule
        ).items()
    ]
    return create_small_dataframe(
        points.sparkSession, rows, f"k bigint, clusters bigint, {_OUTCOME_SCHEMA}"
    )


def choose_k(
    points: DataFrame,
    start: Centroids,
    k_values: Iterable[int],
    rule: StopRule = StopRule(),
    summary_size: int = 2000,
) -> DataFrame:
    """Estimate the mean silhouette for each ``k``, returning ``k, clusters, mean_silhouette, is_best``.

    The fits are exact, but are scored on a shared summary of ``summary_size`` weighted locations.
    """
    fits = fit_models(points, _take_start_prefixes(start, k_values), rule)
    models = [{"k": k, "centroids": fit.centroids} for k, (fit, _) in fits.items()]
    models = nested_literal(
        models, "array<struct<k:bigint,centroids:array<array<double>>>>"
    )
    distances = F.transform(
        "centroids", lambda c: F.hypot(F.col("x") - c[0], F.col("y") - c[1])
    )
    summary = summarise_points(points, summary_size).select("*", F.inline(models))
    summary = summary.withColumns(
        {
            "clusters": F.size("centroids").cast("bigint"),
            "cluster_id": F.array_position(distances, F.array_min(distances)),
        }
    )
    summary = materialize(summary.drop("centroids"))
    scores_by_k = silhouette(summary, ["k"], weight="weight").groupBy("k", "clusters")
    weighted_mean = F.sum(F.col("weight") * F.col("silhouette")) / F.sum("weight")
    # Round to nine decimals to remove summation-order noise, so identical models get identical scores.
    score_rows = sorted(
        scores_by_k.agg(F.bround(weighted_mean, 9).alias("mean")).collect()
    )
    best_row = max(score_rows, key=lambda row: row["mean"], default=None)
    schema = "k bigint, clusters bigint, mean_silhouette double, is_best boolean"
    return create_small_dataframe(
        points.sparkSession, [(*row, row is best_row) for row in score_rows], schema
    )


def _take_start_prefixes(
    start: Centroids, k_values: Iterable[int]
) -> dict[int, CentroidList]:
    locations = get_centroid_locations(collect_centroids(start))
    return {k: locations[:k] for k in k_values}
