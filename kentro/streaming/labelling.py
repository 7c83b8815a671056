"""Streaming jobs that label point events, point files and point changes with a fixed model."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.functions.geometry import distance, has_location
from kentro.functions.records import parse_point_coordinates
from kentro.operators.assign import (
    Centroids,
    assign_nearest,
    snapshot_centroids,
    with_cluster_id,
)
from kentro.operators.fixes import get_latest_fixes
from kentro.overlap import meanwhile
from kentro.sinks.tables import KeyedTable, VersionedTable
from kentro.sources.layouts import validate_records
from kentro.sources.lines import get_file_column
from kentro.streaming.events import deduplicate_events
from kentro.streaming.job import (
    PLACEHOLDER_MODEL,
    ResultReader,
    StreamJob,
    with_cached_batch,
)

INVALID_CLUSTER = -1

_OutputBuilder = Callable[[DataFrame, Centroids], dict[str, DataFrame]]


def label_events(job: StreamJob, feed: DataFrame, centroids: Centroids) -> ResultReader:
    """Append deduplicated events to ``labels``, with their ``cluster_id`` and ``distance``.

    Events with a null coordinate are written to ``quarantine``.
    """

    def build_outputs(events: DataFrame, model: Centroids) -> dict[str, DataFrame]:
        labels = (
            assign_nearest(events, model)
            .withColumn("distance", distance())
            .drop("cx", "cy")
        )
        return {"quarantine": events.filter(~has_location()), "labels": labels}

    sink = _AppendSink(job, feed, build_outputs, centroids)
    job.start(deduplicate_events(feed), with_cached_batch(sink.append))
    return sink["labels"].read


def ingest_lines(
    job: StreamJob, lines: DataFrame, centroids: Centroids
) -> ResultReader:
    """Validate and label incoming point lines. Return a reader of counts per file and cluster.

    Valid lines are written to ``labels``. Invalid lines are written to ``quarantine`` and counted
    as cluster -1. Each batch writes its own partial counts, so the query stays stateless regardless
    of how many files it processes.
    """
    file_col = get_file_column(lines)
    validated = validate_records(lines, "points")
    x, y = (
        F.when(F.col("is_valid"), coord)
        for coord in parse_point_coordinates(F.col("line"))
    )
    parsed = validated.withColumns({"x": x, "y": y}).drop("line")

    def build_outputs(batch_df: DataFrame, model: Centroids) -> dict[str, DataFrame]:
        labelled = with_cluster_id(batch_df, model).fillna(
            INVALID_CLUSTER, ["cluster_id"]
        )
        valid_df = labelled.filter("is_valid")
        invalid_df = batch_df.filter("not is_valid")
        return {
            "labels": valid_df.select(
                file_col, "line_no", "raw", "x", "y", "cluster_id"
            ),
            "quarantine": invalid_df.select(file_col, "line_no", "reason", "raw"),
            "counts": labelled.groupBy(file_col, "cluster_id").agg(
                F.count("*").alias("n")
            ),
        }

    sink = _AppendSink(job, parsed, build_outputs, centroids)
    job.start(parsed, with_cached_batch(sink.append))
    return (
        lambda: sink["counts"]
        .read()
        .groupBy(file_col, "cluster_id")
        .agg(F.sum("n").alias("n"))
    )


def latest_labels(
    job: StreamJob, fixes: DataFrame, centroids: Centroids
) -> ResultReader:
    """Upsert the latest state and ``cluster_id`` of each changed point into ``labels``.

    Deletes are kept as tombstones with no cluster, so an older change cannot undo them.
    """
    latest_fixes = get_latest_fixes(fixes)
    model = snapshot_centroids(centroids)
    schema = with_cluster_id(latest_fixes, PLACEHOLDER_MODEL).schema
    table = KeyedTable(job.spark, job.folder("labels"), schema, ["point_id"])

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        table.upsert(with_cluster_id(changes, model), batch_id)

    job.start(latest_fixes, upsert_batch, output_mode="update")
    return table.read


class _AppendSink(dict[str, VersionedTable]):
    """A job's append-only tables by name, populated by applying ``build_outputs`` to each batch."""

    def __init__(
        self,
        job: StreamJob,
        stream: DataFrame,
        build_outputs: _OutputBuilder,
        centroids: Centroids,
    ) -> None:
        self._outputs = partial(build_outputs, model=snapshot_centroids(centroids))
        for name, df in build_outputs(stream, PLACEHOLDER_MODEL).items():
            self[name] = VersionedTable(job.spark, job.folder(name), df.schema)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        outputs = self._outputs(batch_df).items()
        write_first, *background_writes = (
            partial(self[name].write, df, batch_id) for name, df in outputs
        )
        with meanwhile(batch_df.sparkSession, *background_writes):
            write_first()
