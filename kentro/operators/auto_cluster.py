"""K-means on vectors with automatic initialisation based on k-means|| (Bahmani et al., 2012).

Random sampling uses a hash of each vector's values, so the result does not depend on input
partitioning or task retries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from kentro.functions.kernels import find_nearest_centres
from kentro.functions.seeds import fit_best_centres
from kentro.model import bounded_iterations
from kentro.operators.vectors import Centres, CachedVectorSet, filter_valid_vectors

_SAMPLING_PASSES = 3
_CANDIDATES_PER_CLUSTER = 12


def fit_centres(
    df: DataFrame, column: str, width: int, k: int, tolerance: float = 1e-6
) -> Centres:
    """Fit ``k`` non-empty clusters, or fewer if there are fewer than ``k`` distinct vectors.

    A few passes sample candidates, favouring those far from earlier ones. Each candidate is
    weighted by its cluster size, and k-means++ on the candidates gives the initial centres.
    Lloyd iterations over all vectors then run until the relative decrease in squared error is
    below ``tolerance``.
    """
    samples_per_pass = _CANDIDATES_PER_CLUSTER * k
    with CachedVectorSet(
        filter_valid_vectors(df, column, width), column, width
    ) as vectors:
        candidates = np.empty((0, width))
        if vectors.is_empty:
            return Centres([], candidates)
        for _ in range(_SAMPLING_PASSES):
            candidates = np.vstack(
                [candidates, _sample_candidates(vectors, candidates, samples_per_pass)]
            )
        summary = vectors.totals(Centres.numbered(candidates))
        centres = fit_best_centres(summary.means.values.T, np.array(summary.sizes), k).T

        previous_sse = np.inf
        for _ in bounded_iterations("the centres"):
            totals = vectors.totals(Centres.numbered(centres))
            num_empty = len(centres) - len(totals.sizes)
            if not num_empty and totals.errors.sum() >= (1 - tolerance) * previous_sse:
                break
            centres, previous_sse = totals.means.values, totals.errors.sum()
            if num_empty:
                centres = np.vstack(
                    [centres, _sample_candidates(vectors, centres, num_empty)]
                )
        return Centres.numbered(centres)


def _sample_candidates(
    vectors: CachedVectorSet, centres: np.ndarray, count: int
) -> np.ndarray:
    """Sample up to ``count`` distinct vectors, weighted by squared distance to the nearest centre.

    Uses weighted reservoir sampling (Efraimidis and Spirakis, 2006), keeping the smallest keys
    first per block and then globally.
    """
    transposed_centres = np.ascontiguousarray(centres.T)

    def sample_block(block: np.ndarray) -> tuple:
        weights = (
            find_nearest_centres(block, transposed_centres)[1]
            if len(centres)
            else np.ones(block.shape[1])
        )
        block = block[:, weights > 0]
        weights = weights[weights > 0]
        keys, first_indices = np.unique(
            -np.log(_hash_to_uniform(block, len(centres))) / weights, return_index=True
        )
        return keys[:count], block[:, first_indices[:count]].T.tolist()

    candidates_df = vectors.map(
        sample_block, "key double, vector array<double>"
    ).distinct()
    sampled = [
        row["vector"] for row in candidates_df.orderBy("key", "vector").take(count)
    ]
    return np.array(sampled).reshape(-1, centres.shape[1])


def _hash_to_uniform(block: np.ndarray, seed: int) -> np.ndarray:
    """Hash each vector's bits to a uniform value between 0 and 1 with the SplitMix64 mixer."""
    state = np.full(block.shape[1], seed + 1, dtype=np.uint64)
    for axis in block:
        state ^= (axis + 0.0).view(np.uint64)
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            state = (state ^ state >> np.uint64(shift)) * np.uint64(multiplier)
    return ((state >> np.uint64(12)) + 0.5) / 2**52
