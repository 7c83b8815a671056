"""Deduplication of an at-least-once event feed into micro-batches of new events."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro import storage
from kentro.sinks.files import safe_overwrite_writer
from kentro.streaming.job import StreamJob, with_cached_batch

# Receives a batch's new events (with a ``day`` column), the batch ID and its sorted distinct days.
DayHandler = Callable[[DataFrame, int, Sequence[date]], None]


def deduplicate_events(feed: DataFrame, *columns: str) -> DataFrame:
    """Keep the first delivery of each ``event_id``, however late it or its duplicates arrive.

    The state store holds only the IDs, sorted and compacted on disk. Each batch looks up only its
    own IDs, so its cost does not grow with the history. If ``columns`` are given, all other columns
    except ``event_id`` are dropped before the shuffle.
    """
    projected = feed.select(*dict.fromkeys(["event_id", *columns])) if columns else feed
    return projected.dropDuplicates(["event_id"])


class DailyEventLog:
    """A log of the coordinates of deduplicated events, for jobs that need to replay a day.

    The log is stored in ``events``, partitioned by the date of ``logged_at`` and by batch ID.
    """

    def __init__(self, job: StreamJob, feed: DataFrame) -> None:
        self._job = job
        self._feed = feed
        self._folder = job.folder("events")

    def start(self, handler: DayHandler) -> None:
        """Start the job, calling ``handler`` after each non-empty batch has been written."""

        def process_batch(events: DataFrame, batch_id: int) -> None:
            days = sorted(day for (day,) in events.select("day").distinct().collect())
            if not days:
                return
            log_df = events.select("x", "y", "day", F.lit(batch_id).alias("batch"))
            writer = safe_overwrite_writer(
                log_df.hint("rebalance", "day"), self._folder, ["day", "batch"]
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(self._folder)
            if self.newest_since(days[-1]) is None:
                storage.write_json(
                    self._job.spark, self._mark(days[-1]), {"batch": batch_id}
                )
            handler(events, batch_id, days)

        dated_feed = self._feed.withColumn("day", F.to_date("logged_at"))
        self._job.start(
            deduplicate_events(dated_feed, "day", "x", "y"),
            with_cached_batch(process_batch),
        )

    def days(self) -> list[date]:
        """Return the days that have events, in ascending order."""
        partition_paths = storage.glob(self._job.spark, f"{self._folder}/day=*")
        return [date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths]

    def newest_since(self, day: date) -> int | None:
        """Return the ID of the first batch whose latest day was ``day``, or None."""
        return (storage.read_json(self._job.spark, self._mark(day)) or {}).get("batch")

    def read(self, day: date, batch_id: int | None = None) -> DataFrame:
        """Read ``x`` and ``y`` of a day's events, from all batches unless ``batch_id`` is given."""
        path = f"{self._folder}/day={day}/batch={'*' if batch_id is None else batch_id}"
        return self._job.spark.read.schema("x bigint, y bigint").parquet(path)

    def _mark(self, day: date) -> str:
        return f"{self._folder}/day={day}/_newest.json"
