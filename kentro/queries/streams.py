"""Streaming jobs that process all available input files and return the persisted result.

When rerun with the same ``output``, a job processes only new files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kentro.sources.layouts import read_start_list
from kentro.sources.tables import read_file_lines, start_list, stream_table
from kentro.storage import new_output_path
from kentro.streaming import labelling, learning, statistics
from kentro.streaming.job import ResultReader, StreamJob


def stream_label_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate feed events and label each with its cluster and distance to the centroid."""
    labels = _run_on_feed(labelling.label_events, spark, data_dir, "k10", output)
    return labels.select("event_id", "dataset_id", "x", "y", "cluster_id", "distance")


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming point lines per file and cluster. Invalid lines go to cluster -1."""
    model = read_start_list(
        read_file_lines(spark, data_dir, "centroid_lines", "k5.csv")
    ).rows
    return _run_stream(
        labelling.ingest_lines,
        stream_table(spark, data_dir, "point_lines"),
        model,
        output,
    )


def stream_latest_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current cluster of each changed point. Changes may arrive out of order."""
    changes = stream_table(spark, data_dir, "point_fixes")
    model = start_list(spark, data_dir, "k10")
    labels = _run_stream(labelling.latest_labels, changes, model, output)
    return labels.select("point_id", "fix_id", "deleted", "cluster_id")


def stream_running_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute running sums and means of the feed per dataset and cluster."""
    stats_by_dataset = partial(statistics.running_stats, by=["dataset_id"])
    stats = _run_on_feed(stats_by_dataset, spark, data_dir, "k5", output)
    return stats.select("dataset_id", "cluster_id", "n", "sum_x", "sum_y", "cx", "cy")


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count events per cluster and event-time hour, dropping those more than a day late."""
    return _run_on_feed(statistics.hourly_counts, spark, data_dir, "k10", output)


def stream_drift_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each cluster's daily mean and flag drift large enough to require a refit."""
    return _run_on_feed(statistics.drift_alerts, spark, data_dir, "k10", output)


def stream_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run online k-means on the feed and return the centroids at the end of each day."""
    return _run_on_feed(learning.online_kmeans, spark, data_dir, "k10", output)


def stream_refit_on_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label each event and record the model version used, refitting when drift is detected."""
    return _run_on_feed(learning.refit_on_drift, spark, data_dir, "k10", output)


def _run_on_feed(
    start: Callable[..., ResultReader],
    spark: SparkSession,
    data_dir: str,
    model: str,
    output: str | None,
) -> DataFrame:
    feed = stream_table(spark, data_dir, "point_feed")
    return _run_stream(start, feed, start_list(spark, data_dir, model), output)


def _run_stream(
    start: Callable[..., ResultReader],
    stream: DataFrame,
    model: DataFrame,
    output: str | None,
) -> DataFrame:
    spark = stream.sparkSession
    job = StreamJob(spark, output or new_output_path(spark, "stream"))
    read_result = start(job, stream, model)
    job.wait()
    return read_result()
