"""Label a table or point files with a given model, quarantining invalid records."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from kentro.functions.geometry import has_location
from kentro.operators.assign import Centroids, assign_nearest
from kentro.overlap import meanwhile
from kentro.sinks.files import quarantine
from kentro.sinks.text import write_assignments
from kentro.sources.layouts import ParseResult, read_points, read_start_list
from kentro.sources.lines import get_file_column


def quarantine_rejected(
    parsed: ParseResult, folder: str, strict: bool = False
) -> DataFrame:
    """Quarantine rejected rows and return the valid ones. With ``strict``, any rejection fails."""
    if strict:
        return parsed.strictly()
    quarantine(parsed.rejected, folder)
    return parsed.rows


@contextmanager
def screening(
    parsed: ParseResult, folder: str, strict: bool = False
) -> Iterator[DataFrame]:
    """Like ``quarantine_rejected``, but write the quarantine while the ``with`` body runs."""
    if strict:
        yield parsed.strictly()
    else:
        with meanwhile(
            parsed.rows.sparkSession, lambda: quarantine(parsed.rejected, folder)
        ):
            yield parsed.rows


def label_table(
    df: DataFrame, centroids: Centroids, quarantine_folder: str
) -> DataFrame:
    """Label the rows that have a location, and count and quarantine the rest."""
    quarantine(df.filter(~has_location()), quarantine_folder)
    return assign_nearest(df, centroids)


def label_files(
    point_lines: DataFrame, centroid_lines: DataFrame, output: str, strict: bool = False
) -> None:
    """Write valid lines with their centroids to ``labels``, and invalid ones to ``quarantine``."""
    quarantine_dir = f"{output}/quarantine"
    sort_columns = [get_file_column(point_lines), "line_no"]
    with (
        screening(
            read_start_list(centroid_lines), f"{quarantine_dir}/centroids", strict
        ) as centroids,
        screening(
            read_points(point_lines, reused=True), f"{quarantine_dir}/points", strict
        ) as points,
    ):
        write_assignments(
            assign_nearest(points, centroids), f"{output}/labels", sort_columns
        )
