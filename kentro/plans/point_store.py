"""Ingest point files into a typed table, accepting or rejecting each file atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.operators.skew import skew_safe_join
from kentro.overlap import meanwhile
from kentro.sinks.tables import VersionedTable
from kentro.sources.layouts import read_points, validate_records
from kentro.sources.lines import get_file_column
from kentro.storage import materialize


class PointStore:
    """Stores typed points, quarantined files and a ledger of processed files.

    A load is committed by its ledger entry, which is written last. ``file`` is the DDL definition
    of the column that identifies a file.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file: str = "file_name string"
    ) -> None:
        def make_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(spark, f"{folder}/{name}", f"{file}, {schema}")

        self._points = make_table("points", "line_no bigint, x bigint, y bigint")
        self._refused = make_table(
            "quarantine", "line_no bigint, line string, reason string"
        )
        self._ledger = make_table("ledger", "checksum bigint, accepted boolean")

    def load(self, lines: DataFrame) -> DataFrame:
        """Store files whose lines are all valid, and quarantine every line of the other files.

        Files that are already stored are skipped. A rejected file is reprocessed only if its
        content changed. Returns ``n_lines, bad_lines, first_bad_line, accepted`` for each file.
        """
        file_column = get_file_column(lines)
        validated = validate_records(lines, "points")
        invalid_line_no = F.when(~F.col("is_valid"), F.col("line_no"))
        file_stats = materialize(
            validated.groupBy(file_column).agg(
                F.count("*").alias("n_lines"),
                F.count(invalid_line_no).alias("bad_lines"),
                F.min(invalid_line_no).alias("first_bad_line"),
                F.every("is_valid").alias("accepted"),
                F.bit_xor(F.xxhash64("line_no", "line")).alias("checksum"),
            )
        )
        committed_versions = self._ledger.versions()
        processed_files = self._ledger.read(committed_versions)
        new_files = file_stats.join(
            processed_files.filter("accepted"), file_column, "anti"
        )
        new_files = materialize(
            new_files.join(processed_files, [file_column, "checksum"], "anti")
        )
        if not new_files.isEmpty():
            version = max(committed_versions, default=-1) + 1
            new_lines = skew_safe_join(
                lines, new_files.select(file_column, "accepted"), [file_column]
            )
            rejected = validate_records(new_lines.filter("not accepted"), "points")
            with meanwhile(
                lines.sparkSession, lambda: self._refused.write(rejected, version)
            ):
                self._points.write(
                    read_points(new_lines.filter("accepted")).rows, version
                )
            self._ledger.write(new_files, version)
        return file_stats.drop("checksum")

    def points(self) -> DataFrame:
        """Return the stored points with their source file and line number."""
        return self._points.read(self._ledger.versions())

    def refused(self) -> DataFrame:
        """Return every line of the rejected files. Invalid lines have a ``reason``."""
        return self._refused.read(self._ledger.versions())
