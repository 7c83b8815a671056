"""Versioned model storage, with warm-start refits from the previous version as the data grows."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from kentro import storage
from kentro.model import Centroid, Fit, StopRule
from kentro.operators.assign import Centroids
from kentro.operators.kmeans import fit_kmeans
from kentro.sinks.text import write_model
from kentro.sources.results import read_model


class ModelStore:
    """Stores each fit as ``cx,cy`` lines in a ``version=N`` folder, numbered from 1.

    Earlier versions are retained. A version is committed once its ``_outcome.json`` has been
    written alongside the centroids.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return next(
            v
            for v in count()
            if not storage.read_json(self.spark, self._outcome(v + 1))
        )

    def read(self, version: int) -> list[Centroid]:
        return read_model(self.spark, self._version_folder(version))

    def fit(
        self, points: DataFrame, seeds: Centroids, rule: StopRule = StopRule()
    ) -> Fit:
        """Fit from the given initial centroids and save the result as the next version."""
        fit = fit_kmeans(points, seeds, rule)
        version = self.latest_version() + 1
        write_model(self.spark, fit.centroids, self._version_folder(version))
        outcome = {"iterations": fit.iterations, "converged": fit.converged}
        storage.write_json(self.spark, self._outcome(version), outcome)
        return fit

    def refit(self, points: DataFrame, rule: StopRule = StopRule()) -> Fit:
        """Warm-start a fit from the latest saved version, which usually takes few iterations."""
        return self.fit(points, self.read(self.latest_version()), rule)

    def _version_folder(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def _outcome(self, version: int) -> str:
        return f"{self._version_folder(version)}/_outcome.json"
