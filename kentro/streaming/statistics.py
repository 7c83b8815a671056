"""Running statistics over a labelled stream of points.

Each micro-batch is aggregated into partial sums, which are merged into a stored table. A late event
therefore updates the row it belongs to, and windows never need to close.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kentro.functions.geometry import as_long, distance
from kentro.operators.assign import (
    Centroids,
    assign_nearest,
    snapshot_centroids,
    filter_valid_points,
)
from kentro.operators.update import point_sum_aggregates, with_mean
from kentro.overlap import meanwhile
from kentro.sinks.tables import KeyedTable, VersionedTable
from kentro.streaming.events import deduplicate_events
from kentro.streaming.job import (
    PLACEHOLDER_MODEL,
    ResultReader,
    StreamJob,
    with_cached_batch,
)


def running_stats(
    job: StreamJob, feed: DataFrame, centroids: Centroids, by: Sequence[str] = ()
) -> ResultReader:
    """Maintain ``n`` and exact coordinate sums per cluster and ``by`` group in ``sums``.

    The returned reader adds the means.
    """
    keys = [*by, "cluster_id"]
    model = snapshot_centroids(centroids)

    def compute_sums(events: DataFrame, model: Centroids) -> DataFrame:
        return assign_nearest(events, model).groupBy(*keys).agg(*point_sum_aggregates())

    table = KeyedTable(
        job.spark,
        job.folder("sums"),
        compute_sums(feed, PLACEHOLDER_MODEL).schema,
        keys,
    )

    def write_batch(events: DataFrame, batch_id: int) -> None:
        table.accumulate(compute_sums(events, model), batch_id)

    job.start(
        deduplicate_events(filter_valid_points(feed), *by, "x", "y"),
        with_cached_batch(write_batch),
    )
    return lambda: with_mean(table.read())


def hourly_counts(
    job: StreamJob,
    feed: DataFrame,
    centroids: Centroids,
    max_delay: timedelta = timedelta(hours=24),
) -> ResultReader:
    """Maintain ``n`` and ``mean_distance`` per cluster and event-time hour in ``hours``.

    Events with no event time, or logged more than ``max_delay`` after it, are written to
    ``set_aside``. Lateness is computed from the event's own timestamps, so it does not depend on
    batch boundaries or arrival order.
    """
    keys = ["day", "hour", "cluster_id"]
    model = snapshot_centroids(centroids)
    event_time = F.col("observed_at")
    is_late = F.col("logged_at") > event_time + F.lit(max_delay)
    reason = F.when(event_time.isNull(), "no_event_time").when(is_late, "too_late")
    feed = filter_valid_points(feed).withColumn("reason", reason)

    def compute_sums(events: DataFrame, model: Centroids) -> DataFrame:
        on_time_df = assign_nearest(events.filter(F.col("reason").isNull()), model)
        hourly_df = on_time_df.withColumns(
            {"day": F.to_date(event_time), "hour": as_long(F.hour(event_time))}
        )
        aggregates = F.count("*").alias("n"), F.sum(distance()).alias("distances")
        return hourly_df.groupBy(*keys).agg(*aggregates)

    hourly_table = KeyedTable(
        job.spark,
        job.folder("hours"),
        compute_sums(feed, PLACEHOLDER_MODEL).schema,
        keys,
    )
    rejected_table = VersionedTable(job.spark, job.folder("set_aside"), feed.schema)

    def write_batch(events: DataFrame, batch_id: int) -> None:
        rejected_df = events.filter(F.col("reason").isNotNull())
        with meanwhile(job.spark, lambda: rejected_table.write(rejected_df, batch_id)):
            hourly_table.accumulate(compute_sums(events, model), batch_id)

    job.start(deduplicate_events(feed), with_cached_batch(write_batch))
    mean_distance = (F.col("distances") / F.col("n")).alias("mean_distance")
    return lambda: hourly_table.read().select(*keys, "n", mean_distance)


def drift_alerts(
    job: StreamJob, feed: DataFrame, centroids: Centroids, max_shift: float = 250
) -> ResultReader:
    """Maintain sums per cluster and event date, and flag the days on which a cluster ``drifted``.

    ``shift`` is the distance from the cluster's mean on its earliest day. A late event can change
    that baseline and therefore every later flag, so the flags are computed at read time.
    """
    dated_feed = feed.withColumn("observed_on", F.to_date("observed_at")).dropna(
        subset="observed_on"
    )
    read_daily_stats = running_stats(job, dated_feed, centroids, by=["observed_on"])
    cluster_window = Window.partitionBy("cluster_id").orderBy("day")
    shift = distance(
        F.first("cx").over(cluster_window), F.first("cy").over(cluster_window)
    )
    return lambda: (
        read_daily_stats()
        .select(F.col("observed_on").alias("day"), "cluster_id", "n", "cx", "cy")
        .withColumn("shift", shift)
        .withColumn("drifted", F.col("shift") > max_shift)
    )
