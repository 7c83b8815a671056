"""A wrapper for a streaming query and its output folder."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kentro.storage import is_local_master, preferring

# Reads the results a job has written so far.
ResultReader = Callable[[], DataFrame]
# Receives a micro-batch and its ID. After a failure, the same batch is retried with the same ID.
BatchHandler = Callable[[DataFrame, int], None]

# Dummy model used only to derive a job's output schemas from its input stream.
PLACEHOLDER_MODEL = ((0, 0, 0),)

# Keep state on disk, upload only each batch's changelog, and skip lookups for row count metrics.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on start, so another query must not unset it concurrently.
_QUERY_START_LOCK = Lock()


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache its batch, so that multiple actions do not recompute it."""

    def cached_handler(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return cached_handler


class StreamJob:
    """Manages the output paths, checkpoint location and trigger of a streaming query.

    Without ``every``, the job processes all available data and stops. With a trigger interval such
    as ``"1 minute"``, it keeps running.
    """

    def __init__(
        self, spark: SparkSession, output: str, every: str | None = None
    ) -> None:
        self.spark, self.output = spark, output
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self.query: StreamingQuery | None = None

    def folder(self, name: str) -> str:
        return f"{self.output}/{name}"

    def start(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Start the query, keeping state off-heap in RocksDB unless the session overrides this.

        Each partition has its own RocksDB instance, so local mode defaults to one shuffle partition
        per core.
        """
        sc = self.spark.sparkContext
        settings = dict(_STATE_SETTINGS)
        if is_local_master(sc.master):
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
        writer = writer.option("checkpointLocation", self.folder("_checkpoint"))
        with _QUERY_START_LOCK, preferring(self.spark, settings):
            self.query = writer.trigger(**self._trigger).start()

    def wait(self) -> None:
        """Block until the query terminates, and raise its exception if it failed."""
        self.query.awaitTermination()
