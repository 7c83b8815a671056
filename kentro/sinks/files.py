"""Shared writer utilities: safe overwrites, small ordered text files and quarantine tables."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from kentro import storage
from kentro.arrow import create_small_dataframe
from kentro.errors import OutputExistsError

log = logging.getLogger(__name__)


def safe_overwrite_writer(
    df: DataFrame, folder: str, by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer in overwrite mode, partitioned by ``by``.

    Raises ``OutputExistsError`` if the folder contains anything other than Spark output with this
    partitioning, so that a mistyped path cannot delete unrelated files.
    """
    allowed_prefixes = ("part-", "_", ".", *(f"{column}=" for column in by))
    for path in storage.glob(df.sparkSession, f"{folder}/*"):
        if not posixpath.basename(path).startswith(allowed_prefixes):
            raise OutputExistsError(
                f"{folder} is not earlier output of this job: it holds {path}"
            )
    return df.write.mode("overwrite").partitionBy(*by)


def require_path_absent(spark: SparkSession, folder: str) -> None:
    """Fail fast with ``OutputExistsError`` if the output folder already exists."""
    if storage.exists(spark, folder):
        raise OutputExistsError(f"{folder} already exists")


def write_small_text(spark: SparkSession, lines: Sequence[str], folder: str) -> None:
    """Write a small list of lines to a folder in order, overwriting any existing output."""
    if storage.exists(spark, folder):
        text_df = create_small_dataframe(
            spark, [["\n".join(lines)]] if lines else [], "text string"
        )
        safe_overwrite_writer(text_df, folder).text(folder)
    else:
        text = "".join(f"{line}\n" for line in lines)
        storage.write_small_file(spark, f"{folder}/part-00000", text)


def read_small_text(spark: SparkSession, folder: str) -> list[str]:
    """Read the lines that ``write_small_text`` wrote to a folder."""
    part_files = storage.glob(spark, f"{folder}/part-*")
    return "".join(
        storage.read_small_file(spark, path) for path in part_files
    ).splitlines()


def quarantine(rejected_df: DataFrame, folder: str) -> int:
    """Set rejected rows aside as a Parquet table, and report how many there are."""
    observation = Observation()
    safe_overwrite_writer(
        rejected_df.observe(observation, F.count("*").alias("rows")), folder
    ).parquet(folder)
    row_count = observation.get["rows"]
    if row_count:
        log.warning("set aside %d rejected rows in %s", row_count, folder)
    return row_count
