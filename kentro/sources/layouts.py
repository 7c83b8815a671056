"""Parse DataFrames of text lines into typed rows, reporting rejected lines in a ``ParseResult``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.errors import MalformedInputError
from kentro.functions import records
from kentro.functions.geometry import as_long
from kentro.operators.skew import skew_safe_join, with_group_row_index
from kentro.operators.vectors import Centres, collect_centres
from kentro.sources.lines import get_file_column
from kentro.storage import materialize, stored

LAYOUT_VALIDATORS = {
    "points": records.point_defect,
    "clusters": records.cluster_defect,
    "centres": records.centre_defect,
}
MIXED_WIDTH = "mixed_width"


class ParseResult(NamedTuple):
    """Parsed rows, and rejected lines with their file, ``line_no``, ``reason`` and ``raw`` text."""

    rows: DataFrame
    rejected: DataFrame

    def strictly(self) -> DataFrame:
        """Return the parsed rows, or raise ``MalformedInputError`` for the first rejected line."""
        first_rejected = self.rejected.orderBy(
            get_file_column(self.rejected), "line_no"
        ).first()
        if first_rejected:
            file, line_no, reason, raw = first_rejected
            raise MalformedInputError(
                f"file {file}, line {line_no}: {reason}: {raw!r:.200}"
            )
        return self.rows


def validate_records(lines: DataFrame, layout: str) -> DataFrame:
    """Add ``raw`` (the line without a trailing CR), ``reason`` (null if valid) and ``is_valid``."""
    return (
        lines.withColumn("raw", records.strip_carriage_return(F.col("line")))
        .withColumn("reason", LAYOUT_VALIDATORS[layout](F.col("line")))
        .withColumn("is_valid", F.col("reason").isNull())
    )


def read_points(lines: DataFrame, reused: bool = False) -> ParseResult:
    """Parse point files, adding ``x``, ``y`` and ``raw`` to valid lines and rejecting the rest.

    With ``reused``, the lines are parsed once into a stored table that backs both outputs.
    """
    x, y = records.parse_point_coordinates(F.col("line"))
    validated_df = (
        validate_records(lines, "points").withColumns({"x": x, "y": y}).drop("line")
    )
    if reused:
        validated_df = stored(validated_df, "parsed-points")
    return ParseResult(
        validated_df.filter("is_valid").drop("reason", "is_valid"),
        _get_invalid_lines(validated_df),
    )


def read_start_list(lines: DataFrame) -> ParseResult:
    """Parse the valid lines of one centroid file into ``ord`` (line number), ``cx`` and ``cy``."""
    points, rejected = read_points(lines)
    return ParseResult(
        points.select("line_no", "x", "y").toDF("ord", "cx", "cy"), rejected
    )


def read_centroids(lines: DataFrame) -> ParseResult:
    """Parse each file into an ordered centroid list of ``ord``, ``cx`` and ``cy``.

    A file with any invalid line is rejected entirely.
    """
    file_column = get_file_column(lines)
    points, invalid_lines = read_points(lines)
    centroids = points.select(
        file_column, "line_no", F.col("x").alias("cx"), F.col("y").alias("cy")
    )
    valid_df, rejected_df = _reject_invalid_files(centroids, invalid_lines)
    numbered_df = with_group_row_index(valid_df, [file_column], ["line_no"], "ord")
    return ParseResult(numbered_df.select(file_column, "ord", "cx", "cy"), rejected_df)


def read_cluster_lists(lines: DataFrame) -> ParseResult:
    """Parse each line into its file, ``cluster_id`` (the line number), ``n`` and ``members``.

    A file with any invalid member is rejected entirely, since all other scores would depend on it.
    """
    validated_df = validate_records(lines, "clusters")
    valid_df, rejected_df = _reject_invalid_files(
        validated_df, _get_invalid_lines(validated_df)
    )
    members = records.parse_cluster_members(F.col("raw"))
    clusters = valid_df.select(
        get_file_column(lines),
        F.col("line_no").alias("cluster_id"),
        as_long(F.size(members)).alias("n"),
        members.alias("members"),
    )
    return ParseResult(clusters, rejected_df)


def read_vector_centroids(lines: DataFrame) -> ParseResult:
    """Parse each line into its file, ``line_no``, ``cluster_id``, ``width`` and ``center``.

    A file is rejected entirely if any line is invalid or differs in width from its first line.
    """
    file_column = get_file_column(lines)
    centres = _parse_centre_lines(lines)
    expected_widths = centres.groupBy(file_column).agg(
        F.min_by("width", "line_no").alias("first_width")
    )
    reason = F.coalesce(
        "reason", F.when(F.col("width") != F.col("first_width"), MIXED_WIDTH)
    )
    validated_df = skew_safe_join(centres, expected_widths, [file_column]).withColumn(
        "reason", reason
    )
    valid_df, rejected_df = _reject_invalid_files(
        centres, _get_invalid_lines(validated_df)
    )
    return ParseResult(
        valid_df.select(file_column, "line_no", "cluster_id", "width", "center"),
        rejected_df,
    )


def read_centres(lines: DataFrame, width: int) -> Centres:
    """Load one centre file as a model, skipping invalid lines and those of a different width.

    Duplicate ids are resolved by keeping the first occurrence.
    """
    valid_df = _parse_centre_lines(lines).filter(
        F.col("is_valid") & (F.col("width") == width)
    )
    deduplicated_df = valid_df.groupBy("cluster_id").agg(
        F.min_by("center", "line_no").alias("center")
    )
    return collect_centres(deduplicated_df, "cluster_id", "center", width)


def _parse_centre_lines(lines: DataFrame) -> DataFrame:
    values = records.parse_centre_values(F.col("raw"))
    return validate_records(lines, "centres").withColumns(
        {
            "cluster_id": records.parse_centre_id(F.col("raw")),
            "width": as_long(F.size(values)),
            "center": values,
        }
    )


def _get_invalid_lines(validated_df: DataFrame) -> DataFrame:
    invalid_df = validated_df.filter(F.col("reason").isNotNull())
    return invalid_df.select(get_file_column(validated_df), "line_no", "reason", "raw")


def _reject_invalid_files(df: DataFrame, invalid_lines: DataFrame) -> ParseResult:
    """Return the rows of fully valid files, and the first invalid line of each rejected file."""
    file_column = get_file_column(df)
    first_errors = invalid_lines.groupBy(file_column).agg(
        F.min(F.struct("line_no", "reason", "raw")).alias("first")
    )
    rejected_df = materialize(first_errors.select(file_column, "first.*"))
    return ParseResult(
        skew_safe_join(df, rejected_df.select(file_column), [file_column], "anti"),
        rejected_df,
    )
