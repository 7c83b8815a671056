"""NumPy kernels that process one size-bounded block of rows inside a Spark task.

Point sets are matrices of shape ``(n_dims, n_points)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# Large enough to amortize NumPy's call overhead, small enough to fit in the CPU cache.
DISTANCES_PER_CHUNK = 1 << 15
# Doubles represent every integer below this value exactly.
MAX_EXACT_DOUBLE_INT = 2.0**53
# Safety factor that widens a bound by far more than its floating-point rounding error.
BOUND_SLACK = 1 + 1e-12

# At this many dimensions or more, matrix multiplication is faster than per-axis accumulation.
_HIGH_DIM_THRESHOLD = 6
# Below this fraction of the squared norm, a matmul result may lose precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-2
# Maximum sub-runs per split during a search, and the number of points per pre-aggregated run.
_MAX_RUNS = 24
_RUN_LENGTH = 64
# Shifts and masks that spread 32 bits over the even bits of a 64-bit word.
_BIT_SPREAD = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def squared_distances(row_points: np.ndarray, col_points: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between two point sets, accumulated axis by axis."""
    total = None
    for row_axis, col_axis in zip(row_points, col_points, strict=True):
        delta = row_axis[:, None] - col_axis
        delta *= delta
        total = delta if total is None else np.add(total, delta, out=total)
    return total


def iter_distance_chunks(
    row_points: np.ndarray, col_points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the pairwise distance matrix of two point sets as ``(row_slice, distances)`` chunks.

    High-dimensional vectors use matrix multiplication. Close pairs are then recomputed directly
    to avoid catastrophic cancellation.
    """
    chunks = iter_chunk_slices(row_points.shape[1], col_points.shape[1])
    if len(row_points) < _HIGH_DIM_THRESHOLD:
        for chunk in chunks:
            sq_dists = squared_distances(row_points[:, chunk], col_points)
            yield chunk, np.sqrt(sq_dists, out=sq_dists)
        return
    median = np.median(col_points, axis=1, keepdims=True)
    left = row_points - median
    right = col_points - median
    left_sq_norms = (left * left).sum(axis=0)
    right_sq_norms = (right * right).sum(axis=0)
    left = np.vstack([-2 * left, left_sq_norms, np.ones_like(left_sq_norms)]).T
    right = np.vstack([right, np.ones_like(right_sq_norms), right_sq_norms])
    for chunk in chunks:
        sq_dists = left[chunk] @ right
        close_pairs = np.flatnonzero(
            ~(sq_dists > _CANCELLATION_THRESHOLD * left_sq_norms[chunk, None])
        )
        rows, cols = np.divmod(close_pairs, sq_dists.shape[1])
        sq_dists.flat[close_pairs] = (
            (row_points[:, chunk][:, rows] - col_points[:, cols]) ** 2
        ).sum(axis=0)
        yield chunk, np.sqrt(sq_dists, out=sq_dists)


def iter_chunk_slices(n_points: int, n_targets: int) -> Iterator[slice]:
    """Split ``n_points`` into slices small enough to compare against ``n_targets`` points at once."""
    chunk_size = max(DISTANCES_PER_CHUNK // n_targets, 1)
    return (
        slice(start, start + chunk_size) for start in range(0, n_points, chunk_size)
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def z_order_argsort(points: np.ndarray) -> np.ndarray:
    """Return the indices that sort integer points in Z-order, making runs spatially compact."""
    bits = (points - points.min(axis=1, keepdims=True)).astype(np.uint64)
    for shift, mask in _BIT_SPREAD:
        bits = (bits | bits << np.uint64(shift)) & np.uint64(mask)
    return np.argsort(bits[0] | bits[1] << np.uint64(1))


def find_nearest_indices(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each integer point's exact nearest centroid; ties go to the lowest index.

    Runs of consecutive points are split recursively. A centroid is pruned for a run if its minimum
    distance to the run's bounding box exceeds another centroid's maximum distance to that box
    (Kanungo et al., 2002). The result is independent of point order, but Z-order makes it fast.
    """
    float_points = points.astype(float, copy=False)
    float_centroids = centroids.astype(float)
    nearest_indices = np.empty(points.shape[1], dtype=np.int64)
    stack = [(0, points.shape[1], np.arange(centroids.shape[1]))]
    while stack:
        start, stop, candidates = stack.pop()
        run_points = float_points[:, start:stop]
        candidate_coords = float_centroids.take(candidates, axis=1)
        if len(candidates) == 1:
            nearest_indices[start:stop] = candidates[0]
        elif (stop - start - 1) * len(candidates) <= DISTANCES_PER_CHUNK:
            nearest_indices[start:stop] = candidates[
                _find_nearest_brute_force(run_points, candidate_coords)
            ]
        else:
            n_runs = min(
                stop - start,
                max(DISTANCES_PER_CHUNK // 4 // len(candidates), 4),
                _MAX_RUNS,
            )
            boundaries = start + np.arange(n_runs + 1) * (stop - start) // n_runs
            candidate_masks = _candidate_centroid_mask(
                run_points, boundaries[:-1] - start, candidate_coords
            )
            stack += zip(
                boundaries,
                boundaries[1:],
                (candidates[mask] for mask in candidate_masks),
            )
    return nearest_indices


def find_nearest_indices_unsorted(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Like ``find_nearest_indices``, but for unsorted points. Large inputs are Z-ordered first."""
    if points.shape[1] * centroids.shape[1] <= 4 * DISTANCES_PER_CHUNK:
        return _find_nearest_brute_force(points.astype(float), centroids.astype(float))
    order = z_order_argsort(points)
    candidates = np.flatnonzero(
        _candidate_centroid_mask(points.astype(float), [0], centroids.astype(float))
    )
    nearest_indices = np.empty_like(order)
    nearest_indices[order] = candidates[
        find_nearest_indices(points.take(order, 1), centroids.take(candidates, 1))
    ]
    return nearest_indices


def _find_nearest_brute_force(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_dists = squared_distances(centroids, points)
    nearest_indices = sq_dists.argmin(axis=0)
    is_inexact = sq_dists.min(axis=0) >= MAX_EXACT_DOUBLE_INT
    if is_inexact.any():
        exact_sq_dists = squared_distances(
            to_python_ints(centroids), to_python_ints(points[:, is_inexact])
        )
        nearest_indices[is_inexact] = exact_sq_dists.argmin(axis=0)
    return nearest_indices


def _candidate_centroid_mask(
    points: np.ndarray, run_starts: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    lower_gap = (
        np.minimum.reduceat(points, run_starts, axis=1)[:, :, None]
        - centroids[:, None, :]
    )
    upper_gap = (
        centroids[:, None, :]
        - np.maximum.reduceat(points, run_starts, axis=1)[:, :, None]
    )
    min_sq_dists = (np.maximum(np.maximum(lower_gap, upper_gap), 0) ** 2).sum(axis=0)
    max_sq_dists = (np.minimum(lower_gap, upper_gap) ** 2).sum(axis=0)
    return min_sq_dists <= max_sq_dists.min(axis=1, keepdims=True) * BOUND_SLACK


def to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert integer values to Python ints, which are slow but never overflow."""
    return values.astype(np.int64).astype(object)


def apply_weights(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply integers by their weights, using a dtype that can be summed without overflow."""
    if int(np.abs(values).max()) * int(weights.sum()) >= 2**63:
        values = to_python_ints(values)
    return values * weights


def make_cluster_aggregator(block: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that computes exact cluster totals for a block of integer x, y and weights.

    The function takes centroids and returns one ``(n, sum_x, sum_y)`` row per centroid. Voronoi
    cells are convex, so a run of points can use pre-aggregated totals if all four corners of its
    bounding box fall in the same cell. With Z-ordered input, only points near a cell boundary need
    to be assigned individually.
    """
    points, weights = block[:2], block[2]
    measures = np.vstack([weights, apply_weights(points, weights)])
    if len(weights) < _RUN_LENGTH**2:
        return lambda centroids: _sum_by_cluster(
            find_nearest_indices(points, centroids), measures, centroids
        )

    run_starts = np.arange(0, len(weights), _RUN_LENGTH)
    min_x, min_y = np.minimum.reduceat(points, run_starts, axis=1)
    max_x, max_y = np.maximum.reduceat(points, run_starts, axis=1)
    corners = np.array([[min_x, min_x, max_x, max_x], [min_y, max_y, min_y, max_y]])
    corners = corners.transpose(0, 2, 1).reshape(2, -1)
    run_measures = np.add.reduceat(measures, run_starts, axis=1)

    def compute_totals(centroids: np.ndarray) -> np.ndarray:
        corner_labels = find_nearest_indices(corners, centroids).reshape(-1, 4)
        is_interior = (corner_labels == corner_labels[:, :1]).all(axis=1)
        boundary_indices = np.flatnonzero(
            np.repeat(~is_interior, _RUN_LENGTH)[: len(weights)]
        )
        boundary_labels = find_nearest_indices(
            points.take(boundary_indices, axis=1), centroids
        )
        interior_totals = _sum_by_cluster(
            corner_labels[is_interior, 0], run_measures[:, is_interior], centroids
        )
        return interior_totals + _sum_by_cluster(
            boundary_labels, measures.take(boundary_indices, axis=1), centroids
        )

    return compute_totals


def _sum_by_cluster(
    labels: np.ndarray, measures: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    sums = np.zeros((len(measures), centroids.shape[1]), dtype=measures.dtype)
    for total, measure in zip(sums, measures):
        np.add.at(total, labels, measure)
    return sums.T.astype(object)


def find_nearest_centres(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each real-valued vector's nearest centre and the squared distance to it."""
    nearest_indices = np.empty(vectors.shape[1], dtype=np.int64)
    min_sq_dists = np.empty(vectors.shape[1])
    for chunk in iter_chunk_slices(vectors.shape[1], centres.shape[1]):
        if len(vectors) < _HIGH_DIM_THRESHOLD:
            sq_dists = squared_distances(centres, vectors[:, chunk])
            nearest_indices[chunk], min_sq_dists[chunk] = sq_dists.argmin(
                axis=0
            ), sq_dists.min(axis=0)
        else:
            nearest_indices[chunk] = _find_nearest_by_matmul(vectors[:, chunk], centres)
            residuals = vectors[:, chunk] - centres.take(nearest_indices[chunk], axis=1)
            min_sq_dists[chunk] = np.einsum("ij,ij->j", residuals, residuals)
    return nearest_indices, min_sq_dists


def centre_totals(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one row per centre with the count, squared error and sum of its assigned vectors."""
    labels, sq_dists = find_nearest_centres(vectors, centres)
    measures = (None, sq_dists, *vectors)
    return np.array(
        [np.bincount(labels, measure, centres.shape[1]) for measure in measures]
    ).T


def _find_nearest_by_matmul(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Find the nearest centres by matrix multiplication, resolving near-ties with direct distances."""
    sq_norms = (centres * centres).sum(axis=0)
    scores = sq_norms[:, None] - 2 * centres.T @ vectors
    tolerance = 1e-10 * (sq_norms.max() + np.einsum("ij,ij->j", vectors, vectors))
    nearest_indices = scores.argmin(axis=0)
    is_ambiguous = (scores <= scores.min(axis=0) + tolerance).sum(axis=0) != 1
    if is_ambiguous.any():
        nearest_indices[is_ambiguous] = squared_distances(
            centres, vectors[:, is_ambiguous]
        ).argmin(axis=0)
    return nearest_indices
