"""The five k-means programs: fit from initial centroids, checkpoint each iteration and report.

A run writes the following to its output folder:

* ``steps/iteration=N``: the centroids after each iteration;
* ``centroids``: the final centroids;
* ``labels``: every point with its final centroid, for the ``label`` program;
* ``quarantine``: invalid lines, for text input;
* ``report.json``: the convergence status, iteration count and elapsed time.

Any number of initial centroids is supported. If they do not fit in memory, they are kept in a
DataFrame and joined to the points.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from kentro import storage
from kentro.model import Fit, StopRule, numbered
from kentro.operators.assign import Centroids, assign_nearest, filter_valid_points
from kentro.operators.kmeans import DistributedFit, init_fit
from kentro.operators.steps import Stepper, create_stepper
from kentro.plans.labelling import screening
from kentro.sinks.files import safe_overwrite_writer
from kentro.sinks.step_log import StepLog, DistributedStepLog
from kentro.sinks.text import write_assignments, write_centroids, write_model
from kentro.sources.layouts import read_points, read_start_list
from kentro.sources.lines import get_file_column

log = logging.getLogger(__name__)

# Each program's default iteration limit and convergence threshold.
PROGRAMS = {
    "step": StopRule(max_steps=1, threshold=0.5, stop_early=False),
    "fixed": StopRule(max_steps=30, threshold=0.5, stop_early=False),
    "converge": StopRule(max_steps=50, threshold=0.5),
    "combined": StopRule(max_steps=100, threshold=0.7),
    "label": StopRule(max_steps=30, threshold=0.5),
}


@dataclass(frozen=True)
class RunConfig:
    """A program and its settings, validated on construction so that bad settings fail fast.

    With ``resume``, the run continues from the last completed iteration found in ``output``.
    """

    program: str
    output: str
    max_steps: int | None = None
    threshold: float | None = None
    resume: bool = False

    def __post_init__(self) -> None:
        if self.program not in PROGRAMS:
            raise ValueError(
                f"unknown program {self.program!r}; choose from {', '.join(PROGRAMS)}"
            )
        if not self.output:
            raise ValueError("an output folder is required")
        self.rule()

    def rule(self) -> StopRule:
        overrides = {"max_steps": self.max_steps, "threshold": self.threshold}
        return replace(
            PROGRAMS[self.program],
            **{k: v for k, v in overrides.items() if v is not None},
        )

    @property
    def steps_folder(self) -> str:
        return f"{self.output}/steps"


@dataclass(frozen=True)
class RunOutcome:
    """The result of a program run."""

    program: str
    points: DataFrame
    fit: Fit | DistributedFit
    seconds: float

    @property
    def k(self) -> int:
        """The number of final centroids."""
        return (
            len(self.fit.centroids)
            if isinstance(self.fit, Fit)
            else self.fit.centroids.count()
        )

    def labels(self) -> DataFrame:
        """Reassign the points to the final centroids, whether or not the fit converged."""
        centroids = self.fit.centroids
        return assign_nearest(
            self.points, numbered(centroids) if isinstance(self.fit, Fit) else centroids
        )

    def report(self) -> dict:
        return {
            "program": self.program,
            "converged": self.fit.converged,
            "iterations": self.fit.iterations,
            "k": self.k,
            "seconds": float(f"{self.seconds:.3f}"),
        }


def run_on_lines(
    config: RunConfig,
    point_lines: DataFrame,
    centroid_lines: DataFrame,
    strict: bool = False,
) -> RunOutcome:
    """Run a program on point files and a centroid file, given as DataFrames of text lines.

    Invalid lines are quarantined concurrently with the first iteration, and before any checkpoint
    is written. With ``strict``, the first invalid line fails the job instead. The ``label`` program
    reads the lines several times, so it parses them once into a typed table.
    """
    started_at = time.monotonic()
    quarantine_dir = f"{config.output}/quarantine"
    with ExitStack() as stack:
        with screening(
            read_start_list(centroid_lines), f"{quarantine_dir}/centroids", strict
        ) as seeds:
            fit = init_fit(seeds, config.rule())
            parsed = read_points(point_lines, reused=config.program == "label")
            with screening(parsed, f"{quarantine_dir}/points", strict) as points:
                stepper = stack.enter_context(
                    create_stepper(points, _filter_in_memory_fits([fit]))
                )
                stepper.steps_from([fit.start for fit in _filter_in_memory_fits([fit])])
        return _execute_run(config, fit, points, stepper, started_at)


def run_programs(
    points: DataFrame, runs: Sequence[tuple[RunConfig, Centroids]]
) -> list[RunOutcome]:
    """Run each program from its own initial centroids, sharing one scan of the point table."""
    started_at, outcomes = time.monotonic(), []
    fits = [init_fit(seeds, config.rule()) for config, seeds in runs]
    with create_stepper(points, _filter_in_memory_fits(fits)) as stepper:
        for (config, _), fit in zip(runs, fits):
            outcomes.append(_execute_run(config, fit, points, stepper, started_at))
            started_at = time.monotonic()
    return outcomes


def run_program(config: RunConfig, points: DataFrame, seeds: Centroids) -> RunOutcome:
    """Run one program on a point table."""
    return run_programs(points, [(config, seeds)])[0]


def _filter_in_memory_fits(fits: Sequence[Fit | DistributedFit]) -> list[Fit]:
    return [fit for fit in fits if isinstance(fit, Fit)]


def _execute_run(
    config: RunConfig,
    fit: Fit | DistributedFit,
    points: DataFrame,
    stepper: Stepper,
    started_at: float,
) -> RunOutcome:
    spark = points.sparkSession
    report_path = f"{config.output}/report.json"

    def build_outcome() -> RunOutcome:
        return RunOutcome(config.program, points, fit, time.monotonic() - started_at)

    if isinstance(fit, DistributedFit):
        storage.write_json(spark, report_path, {"program": config.program})
        locations = storage.materialize(filter_valid_points(points).select("x", "y"))
        DistributedStepLog(spark, config.steps_folder).finish(
            fit, locations, config.resume
        )
        write_centroids(fit.centroids, f"{config.output}/centroids")
    else:
        step_log = StepLog(spark, config.steps_folder)
        last_attempt = (
            step_log.restore(fit, *stepper.steps_from([fit.start]))
            if config.resume
            else 0
        )
        if fit.finished and _has_completed_report(spark, report_path, build_outcome()):
            return build_outcome()
        storage.write_json(spark, report_path, {"program": config.program})
        with step_log.saving(last_attempt + 1) as save_step:
            stepper.finish([fit], on_step=save_step)
        write_model(spark, fit.centroids, f"{config.output}/centroids")

    if config.program == "label":
        _write_labels(build_outcome().labels(), f"{config.output}/labels")
    outcome = build_outcome()
    storage.write_json(spark, report_path, outcome.report())
    log.info("%s", outcome.report())
    return outcome


def _has_completed_report(
    spark: SparkSession, report_path: str, outcome: RunOutcome
) -> bool:
    """Check whether a previous attempt wrote a matching final report, the last output of a run."""
    saved_report = storage.read_json(spark, report_path) or {}
    return {**saved_report, "seconds": 0} == {**outcome.report(), "seconds": 0}


def _write_labels(labels: DataFrame, folder: str) -> None:
    """Write labels as text if the points were read from text, and as Parquet otherwise."""
    if {"raw", "line_no"} <= set(labels.columns):
        write_assignments(labels, folder, [get_file_column(labels), "line_no"])
    else:
        safe_overwrite_writer(labels, folder).parquet(folder)
