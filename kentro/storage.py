"""Shared storage, reliable checkpoints and small-file I/O on any Hadoop file system."""

from __future__ import annotations

import atexit
import json
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kentro.errors import KentroError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_master(master: str) -> bool:
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    It must be configured explicitly on a cluster. Only local mode falls back to a temporary
    directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_master(sc.master):
            raise KentroError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="kentro-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, for jobs without an explicit output path."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark config defaults, without overriding values set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def measure(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and sum a numeric or boolean ``metric`` in the same pass."""
    observation = Observation()
    total = F.coalesce(F.sum(metric.cast("bigint")), F.lit(0)).alias("total")
    return materialize(df.observe(observation, total)), observation.get["total"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    Unlike a checkpoint, this provides columnar compression, pruned reads and size statistics.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def is_smaller_than(spark: SparkSession, pattern: str, limit: int) -> bool:
    """Return whether the files at or below a glob pattern total fewer than ``limit`` bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for status in fs.globStatus(hadoop_path) or ():
        limit -= fs.getContentSummary(status.getPath()).getLength()
        if limit <= 0:
            return False
    return True


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a model, on the driver."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file from the driver, avoiding the latency of a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON document. Return None if it is missing or only partially written."""
    try:
        return json.loads(read_small_file(spark, path)) if exists(spark, path) else None
    except json.JSONDecodeError:
        return None


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    write_small_file(spark, path, json.dumps(document) + "\n")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
