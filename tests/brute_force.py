"""Brute-force reference implementations used to verify the library in tests."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import numpy as np


def nearest_centroid_index(point: tuple, centroids: list[tuple]) -> int:
    squared_dists = [
        (point[0] - cx) ** 2 + (point[1] - cy) ** 2 for cx, cy in centroids
    ]
    return squared_dists.index(min(squared_dists))


def step(points: list[tuple], centroids: list[tuple]) -> tuple[tuple, ...]:
    clusters = defaultdict(list)
    for point in points:
        clusters[
            "{},{}".format(
                *centroids[nearest_centroid_index(point, centroids)]
            ).encode()
        ].append(point)
    return tuple(
        tuple(int(Fraction(sum(coords), len(coords))) for coords in zip(*clusters[key]))
        for key in sorted(clusters)
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with one row per point and one column per centre."""
    points = np.asarray(points, dtype=float)
    centres = np.asarray(centres, dtype=float)
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def error(
    points: np.ndarray, centres: np.ndarray, weights: np.ndarray | int = 1
) -> float:
    return (squared_distances(points, centres).min(axis=1) * weights).sum()


def means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    _, labels = np.unique(labels, return_inverse=True)
    scores = []
    for point, label in zip(points, labels):
        distances = np.sqrt(squared_distances([point], points)[0])
        mean_dists = np.bincount(labels, distances) / np.bincount(labels)
        other_dists = mean_dists[
            ~np.isclose(mean_dists, mean_dists[label], rtol=1e-12, atol=0)
        ]
        scores.append(
            (min(other_dists) - mean_dists[label])
            / max(min(other_dists), mean_dists[label])
            if len(other_dists)
            else 1
        )
    return np.array(scores)
