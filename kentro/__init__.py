"""Kentro: k-means clustering and cluster scoring for large tables on Apache Spark."""

import sys

from pyspark import cloudpickle

from kentro.model import Centroid, Fit, StopRule, numbered
from kentro.operators.assign import as_points, assign_nearest
from kentro.operators.convergence import centroid_shift, has_converged
from kentro.operators.grouped_kmeans import fit_groups
from kentro.operators.kmeans import fit_centroids, fit_kmeans
from kentro.operators.silhouette import silhouette, textbook_silhouette
from kentro.operators.update import merge_stats, partial_stats, update_centroids
from kentro.operators.vectors import Centres, assign_vectors, fit_vectors
from kentro.session import build_session

__all__ = [
    "Centres",
    "Centroid",
    "Fit",
    "StopRule",
    "as_points",
    "assign_nearest",
    "assign_vectors",
    "build_session",
    "centroid_shift",
    "fit_centroids",
    "fit_groups",
    "fit_kmeans",
    "fit_vectors",
    "has_converged",
    "merge_stats",
    "numbered",
    "partial_stats",
    "silhouette",
    "textbook_silhouette",
    "update_centroids",
]

# Pickle task functions by value so that this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
