"""K-means on a size-bounded weighted summary, used to initialize centres for the full-data fit."""

from __future__ import annotations

import numpy as np

from kentro.functions.kernels import find_nearest_centres, squared_distances
from kentro.model import bounded_iterations

_CANDIDATES_PER_CENTRE = 4


def run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm until assignments stop changing. Empty clusters keep their centres."""
    centres, k, previous_labels = centres.astype(float), centres.shape[1], None
    for _ in bounded_iterations("the fit of a summary"):
        labels, _ = find_nearest_centres(points, centres)
        if np.array_equal(labels, previous_labels):
            break
        previous_labels = labels
        cluster_sizes = np.bincount(labels, weights, k)
        sums = np.array([np.bincount(labels, weights * axis, k) for axis in points])
        np.divide(sums, cluster_sizes, out=centres, where=cluster_sizes > 0)
    return centres


def fit_best_centres(
    points: np.ndarray, weights: np.ndarray, k: int, n_init: int = 12
) -> np.ndarray:
    """Return the lowest-cost centres of ``n_init`` k-means++ fits (Arthur and Vassilvitskii, 2007).

    The random seed is fixed. Fewer than ``k`` centres are returned only if there are fewer than
    ``k`` distinct points.
    """
    rng = np.random.default_rng(0)
    fits = [
        run_lloyd(points, weights, _init_kmeans_plus_plus(points, weights, k, rng))
        for _ in range(n_init)
    ]
    return min(
        fits,
        key=lambda centres: (find_nearest_centres(points, centres)[1] * weights).sum(),
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centre_indices = []
    min_sq_dists = np.full(len(weights), np.inf)
    sampling_weights = weights.astype(float)
    while len(centre_indices) < k and sampling_weights.any():
        candidates = rng.choice(
            len(weights),
            _CANDIDATES_PER_CENTRE,
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_dists = np.minimum(
            min_sq_dists, squared_distances(points[:, candidates], points)
        )
        best = (candidate_sq_dists * weights).sum(axis=1).argmin()
        centre_indices.append(candidates[best])
        min_sq_dists = candidate_sq_dists[best]
        sampling_weights = min_sq_dists * weights
    return points[:, centre_indices]
