"""Streaming jobs that update their model at the boundaries between ingestion days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.arrow import create_small_dataframe
from kentro.errors import EmptyModelError
from kentro.functions.geometry import distance, squared_distance
from kentro.model import Centroid, StopRule, truncated_divide_int
from kentro.operators.assign import (
    Centroids,
    assign_nearest,
    collect_centroids,
    filter_valid_points,
)
from kentro.operators.kmeans import fit_kmeans
from kentro.operators.update import decimal_sum_aggregates
from kentro.sinks.tables import KeyedTable, VersionedTable
from kentro.streaming.events import DailyEventLog
from kentro.streaming.job import ResultReader, StreamJob


class RunningCentroid(NamedTuple):
    """A centroid with the running totals of all events assigned to it."""

    ord: int
    cx: int
    cy: int
    sum_x: int = 0
    sum_y: int = 0
    n: int = 0

    def plus(self, sum_x: int, sum_y: int, n: int) -> RunningCentroid:
        sum_x = self.sum_x + sum_x
        sum_y = self.sum_y + sum_y
        n = self.n + n
        mean = truncated_divide_int(sum_x, n), truncated_divide_int(sum_y, n)
        return RunningCentroid(self.ord, *mean, sum_x, sum_y, n)


def online_kmeans(job: StreamJob, feed: DataFrame, start: Centroids) -> ResultReader:
    """Train centroids incrementally on a stream, and upsert each day's model into ``models``.

    Each event is permanently assigned to the centroid that is nearest at the start of the day it
    was logged. At the end of the day, each centroid moves to the mean of all events ever assigned
    to it. An in-order batch processes only its own events, whereas a batch with late data for an
    earlier day also replays all subsequent days.
    """
    event_log = DailyEventLog(job, filter_valid_points(feed))
    initial_model = [
        RunningCentroid(*centroid) for centroid in _collect_initial_centroids(start)
    ]
    schema = ", ".join(
        ["day date", *(f"{name} bigint" for name in RunningCentroid._fields)]
    )
    models = KeyedTable(job.spark, job.folder("models"), schema, ["day", "ord"])

    def load_model(days: Sequence[date], as_of: int) -> list[RunningCentroid]:
        """Load the end-of-day model for the last of ``days``, or an empty list if none exists."""
        rows = (
            models.read(as_of)
            .filter(F.col("day").isin(days[-1:]))
            .drop("day")
            .collect()
        )
        return sorted(RunningCentroid(*row) for row in rows)

    def update_models(_: DataFrame, batch_id: int, batch_days: Sequence[date]) -> None:
        days = event_log.days()
        start_index = days.index(batch_days[0])
        day_start_model = load_model(days[:start_index], batch_id - 1) or initial_model
        model = load_model(batch_days[:1], batch_id - 1) or day_start_model
        rows = []
        for day in days[start_index:]:
            pending_events = event_log.read(
                day, batch_id if day == batch_days[0] else None
            )
            assigned = assign_nearest(
                pending_events, [centroid[:3] for centroid in day_start_model]
            )
            sum_rows = (
                assigned.groupBy("cluster_id").agg(*decimal_sum_aggregates()).collect()
            )
            sums = {cluster_id: map(int, totals) for cluster_id, *totals in sum_rows}
            day_start_model = model = [
                c.plus(*sums[c.ord]) if c.ord in sums else c for c in model
            ]
            rows += [(day, *centroid) for centroid in model]
        models.upsert(
            create_small_dataframe(job.spark, rows, schema).coalesce(1), batch_id
        )

    event_log.start(update_models)
    return lambda: models.read().select("day", "ord", "cx", "cy", "n")


class ModelVersion(NamedTuple):
    """A model for events logged on or after ``valid_from``, with the drift that triggered it."""

    model_version: int
    valid_from: date
    drift: float | None
    centroids: list[Centroid]


MODEL_VERSION_SCHEMA = (
    "model_version bigint, valid_from date, drift double, "
    "centroids array<struct<ord:bigint,cx:bigint,cy:bigint>>"
)


def refit_on_drift(
    job: StreamJob,
    feed: DataFrame,
    start: Centroids,
    max_drift: float = 0.01,
    rule: StopRule = StopRule(max_steps=10, threshold=10),
) -> ResultReader:
    """Write labelled events to ``labels``, refitting the model whenever the data drifts.

    A day is checked for drift once an event from a later day arrives, and again whenever a batch
    adds events to it. Drift is the fraction of the day's squared error caused by the offset between
    centroids and their cluster means, under the model in effect for the next day. If it exceeds
    ``max_drift``, that model is refitted on the day's events and saved to ``models`` as a new
    version, effective from the next day. Cluster IDs are stable across versions. Labels are never
    rewritten, so an event that arrives before the earlier data that triggers a refit keeps its
    label from the older version.
    """
    event_log = DailyEventLog(job, filter_valid_points(feed))
    initial_version = ModelVersion(0, date.min, None, _collect_initial_centroids(start))
    models = KeyedTable(
        job.spark, job.folder("models"), MODEL_VERSION_SCHEMA, ["model_version"]
    )
    label_schema = _labels(
        feed.withColumn("day", F.to_date("logged_at")), initial_version
    ).schema
    labels = VersionedTable(job.spark, job.folder("labels"), label_schema)

    def process_batch(
        events: DataFrame, batch_id: int, batch_days: Sequence[date]
    ) -> None:
        *closed_days, latest_day = event_log.days()
        unchanged_days = [day for day in closed_days if day not in batch_days]
        newly_closed = (
            unchanged_days[-1:]
            if event_log.newest_since(latest_day) == batch_id
            else []
        )
        days_to_check = sorted({*batch_days, *newly_closed} - {latest_day})

        versions = [
            initial_version,
            *_load_versions_from_day(
                models.read(batch_id - 1), min([*days_to_check, latest_day])
            ),
        ]
        num_existing = len(versions)
        for day in days_to_check:
            current_version = _get_effective_version(versions, day + timedelta(1))
            if (
                drift := _compute_drift(event_log.read(day), current_version)
            ) > max_drift:
                centroids = _refit_centroids(event_log.read(day), current_version, rule)
                max_version = max(version.model_version for version in versions)
                versions.append(
                    ModelVersion(max_version + 1, day + timedelta(1), drift, centroids)
                )
        if new_versions := versions[num_existing:]:
            models.upsert(
                create_small_dataframe(
                    job.spark, new_versions, MODEL_VERSION_SCHEMA
                ).coalesce(1),
                batch_id,
            )

        labelled_dfs = [
            _labels(events.filter(F.col("day").isin(list(days))), version)
            for version, days in groupby(
                batch_days, partial(_get_effective_version, versions)
            )
        ]
        labels.write(reduce(DataFrame.unionByName, labelled_dfs), batch_id)

    event_log.start(process_batch)
    return labels.read


def _load_versions_from_day(versions_df: DataFrame, day: date) -> list[ModelVersion]:
    """Load only the versions in effect on or after ``day``, plus the latest version."""
    candidate = F.when(
        F.col("valid_from") <= day, F.struct("valid_from", "model_version")
    )
    required_ids = versions_df.agg(
        F.max(candidate)["model_version"], F.max("model_version")
    ).first()
    required_df = versions_df.filter(
        (F.col("valid_from") > day) | F.col("model_version").isin(*required_ids)
    )
    return [ModelVersion(*row) for row in required_df.collect()]


def _get_effective_version(versions: Sequence[ModelVersion], day: date) -> ModelVersion:
    candidates = (version for version in versions if version.valid_from <= day)
    return max(
        candidates, key=lambda version: (version.valid_from, version.model_version)
    )


def _collect_initial_centroids(start: Centroids) -> list[Centroid]:
    centroids = collect_centroids(start)
    if not centroids:
        raise EmptyModelError("the start list has no centroids")
    return centroids


def _labels(events: DataFrame, version: ModelVersion) -> DataFrame:
    return assign_nearest(events, version.centroids).select(
        "event_id",
        "day",
        "x",
        "y",
        F.lit(version.model_version).cast("bigint").alias("model_version"),
        "cluster_id",
        "cx",
        "cy",
        distance().alias("distance"),
    )


def _compute_drift(events: DataFrame, version: ModelVersion) -> float:
    """Return the fraction of squared error removed by moving each centroid to its cluster mean.

    With k clusters and n events, sampling noise contributes about k / n on this day and the same on
    the day the model was fitted, so 2k / n is subtracted.
    """
    n = F.count("*")
    dx = F.avg(F.col("x") - F.col("cx"))
    dy = F.avg(F.col("y") - F.col("cy"))
    clusters = assign_nearest(events, version.centroids).groupBy("cluster_id")
    rows = clusters.agg(n, n * (dx * dx + dy * dy), F.sum(squared_distance())).collect()
    _, count, reducible_error, total_error = map(sum, zip(*sorted(rows)))
    return reducible_error / total_error - 2 * len(rows) / count if total_error else 0.0


def _refit_centroids(
    events: DataFrame, version: ModelVersion, rule: StopRule
) -> list[Centroid]:
    """Refit a version's centroids, preserving IDs. Centroids of empty clusters do not move."""
    centroids = collect_centroids(version.centroids)
    fit, original_indices = fit_kmeans(events, centroids, rule), range(len(centroids))
    for step in fit.steps:
        original_indices = [
            original_indices[cluster.source] for cluster in step.clusters
        ]
    for index, (cx, cy) in zip(original_indices, fit.centroids):
        centroids[index] = centroids[index]._replace(cx=cx, cy=cy)
    return centroids
