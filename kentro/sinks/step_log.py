"""Per-iteration checkpoints that allow an interrupted k-means fit to resume."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro import storage
from kentro.functions.geometry import format_pair
from kentro.model import CentroidList, Cluster, Fit, KMeansStep, format_location
from kentro.operators.kmeans import DistributedFit
from kentro.sinks.files import read_small_text
from kentro.sinks.text import write_centroids, write_model
from kentro.sources.lines import read_lines

COMMIT_MARKER = "_step.json"
_TOTALS_PATH = "_step/totals"


class StepLog:
    """Checkpoints each step to an ``iteration=N`` folder as ``cx,cy`` lines and a commit marker.

    The marker is written last. It stores a fingerprint of the step's starting centroids and of the
    input data, identified by the exact totals of the run's first step. A fit therefore never
    resumes from a partially written step or from a run on different data.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def step_folder(self, iteration: int) -> str:
        return f"{self.folder}/iteration={iteration}"

    def receipt(self, iteration: int) -> dict | None:
        """Return a step's commit marker, or None if it is missing or truncated."""
        return storage.read_json(
            self.spark, f"{self.step_folder(iteration)}/{COMMIT_MARKER}"
        )

    def restore(self, fit: Fit, first_step: KMeansStep) -> int:
        """Restore committed steps into ``fit``. Return the last one's attempt number, or 0."""
        attempt = 0
        while not fit.finished:
            marker = self.receipt(fit.iterations + 1)
            if marker is None or marker["origin"] != _hash_run_origin(
                first_step, fit.centroids
            ):
                break
            step = KMeansStep(
                fit.centroids, tuple(Cluster(*totals) for totals in marker["clusters"])
            )
            saved_lines = read_small_text(
                self.spark, self.step_folder(fit.iterations + 1)
            )
            if saved_lines != [
                format_location(centroid) for centroid in step.centroids
            ]:
                break
            fit.steps.append(step)
            attempt = marker["attempt"]
        return attempt

    @contextmanager
    def saving(self, attempt: int) -> Iterator[Callable[[Fit], None]]:
        """Yield a callback that checkpoints a fit's latest step, overwriting that step's folder.

        Each step is written in the background while the next is computed, so a failed write raises
        on the next call or when the context exits.
        """
        pending_writes: list[Future] = []

        def wait_for_writes() -> None:
            while pending_writes:
                pending_writes.pop().result()

        def save(fit: Fit) -> None:
            wait_for_writes()
            pending_writes.append(
                executor.submit(self._write, tuple(fit.steps), attempt)
            )

        with ThreadPoolExecutor(max_workers=1) as executor:
            yield save
            wait_for_writes()

    def _write(self, steps: tuple[KMeansStep, ...], attempt: int) -> None:
        step = steps[-1]
        folder = self.step_folder(len(steps))
        write_model(self.spark, step.centroids, folder)
        origin = _hash_run_origin(steps[0], step.start)
        marker = {"origin": origin, "attempt": attempt, "clusters": step.clusters}
        storage.write_json(self.spark, f"{folder}/{COMMIT_MARKER}", marker)


class DistributedStepLog(StepLog):
    """A ``StepLog`` for fits that keep centroids in DataFrames. Totals are stored as Parquet."""

    def finish(self, fit: DistributedFit, points: DataFrame, resume: bool) -> None:
        """Run and checkpoint a fit's remaining steps. With ``resume``, reuse committed steps."""
        first_step, attempt = fit.next_step(points), 1
        input_fingerprint = _fingerprint_table(
            first_step, "old_ord", "n", "sum_x", "sum_y"
        )
        while not fit.finished:
            iteration = fit.iterations + 1
            origin = input_fingerprint + _fingerprint_centroids(fit.centroids)
            step = self._saved(iteration, origin) if resume else None
            if step is None:
                step = fit.next_step(points) if fit.steps else first_step
                resume = False
                self._save(step, iteration, {"origin": origin, "attempt": attempt})
            else:
                attempt = self.receipt(iteration)["attempt"] + 1
            fit.add(step)

    def _saved(self, iteration: int, origin: list) -> DataFrame | None:
        folder = self.step_folder(iteration)
        if (self.receipt(iteration) or {}).get("origin") != origin:
            return None
        step = storage.materialize(self.spark.read.parquet(f"{folder}/{_TOTALS_PATH}"))
        lines_fingerprint = _fingerprint_table(
            read_lines(self.spark, folder), "line_no", "line"
        )
        return step if lines_fingerprint == _fingerprint_centroids(step) else None

    def _save(self, step: DataFrame, iteration: int, marker: dict) -> None:
        folder = self.step_folder(iteration)
        write_centroids(step, folder)
        step.write.parquet(f"{folder}/{_TOTALS_PATH}")
        storage.write_json(self.spark, f"{folder}/{COMMIT_MARKER}", marker)


def _fingerprint_centroids(centroids: DataFrame) -> list:
    return _fingerprint_table(centroids, "ord", format_pair())


def _fingerprint_table(df: DataFrame, *columns) -> list:
    checksums = (F.bit_xor(F.xxhash64(F.lit(salt), *columns)) for salt in range(2))
    return list(df.agg(*checksums).first())


def _hash_run_origin(first_step: KMeansStep, start_centroids: CentroidList) -> str:
    return hashlib.sha256(
        json.dumps([first_step.clusters, start_centroids]).encode()
    ).hexdigest()
