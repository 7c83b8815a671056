"""SparkSession builder with recommended defaults. The library also works with any other session."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

from kentro.storage import is_local_master

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and consecutive jobs reuse the same generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column slows down loops that build many plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix domain sockets speed up every task that calls Python. Temp directories on a cluster can
# exceed the socket path length limit, so they are enabled by default only in local mode on Linux.
LOCAL_MODE_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("kentro")
    if master:
        builder = builder.master(master)
        if is_local_master(master) and sys.platform == "linux":
            builder = builder.config(map=LOCAL_MODE_SETTINGS)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
