"""Writers for the headerless text formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.functions.geometry import format_pair
from kentro.model import CentroidList, format_location
from kentro.operators.members import split_cluster_members
from kentro.operators.skew import get_task_count
from kentro.operators.vectors import Centres
from kentro.overlap import meanwhile
from kentro.sinks.files import (
    safe_overwrite_writer,
    require_path_absent,
    write_small_text,
)
from kentro.storage import materialize

# Spark pads part file numbers to five digits. Beyond that, name order differs from partition order.
_MAX_ORDERED_FILES = 100_000
# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def write_model(spark: SparkSession, centroids: CentroidList, folder: str) -> None:
    """Write centroids as ``cx,cy`` lines that can seed another run, overwriting existing output."""
    write_small_text(
        spark, [format_location(centroid) for centroid in centroids], folder
    )


def write_centres(spark: SparkSession, centres: Centres, folder: str) -> None:
    """Write real-valued centres as ``id,f1,...,fd`` lines that round-trip to the same doubles."""
    rows = zip(centres.ids, centres.values.tolist())
    write_small_text(
        spark,
        [",".join(map(str, [centre_id, *values])) for centre_id, values in rows],
        folder,
    )


def write_centroids(centroids: DataFrame, folder: str, by: Sequence[str] = ()) -> None:
    """Write each centroid list as one file of ``cx,cy`` lines sorted by ``ord``.

    The ``by`` columns identify the lists and partition the output. Existing output is overwritten.
    """
    safe_overwrite_writer(_format_centroid_lines(centroids, by), folder, by).text(
        folder
    )


def write_history(history: DataFrame, folder: str) -> None:
    """Overwrite each iteration's ``iteration=N`` partition with its centroids, keeping the rest."""
    writer = safe_overwrite_writer(
        _format_centroid_lines(history, ["iteration"]), folder, ["iteration"]
    )
    writer.option("partitionOverwriteMode", "dynamic").text(folder)


def _format_centroid_lines(centroids: DataFrame, by: Sequence[str]) -> DataFrame:
    partitioned_df = centroids.repartition(*by) if by else centroids.repartition(1)
    return partitioned_df.sortWithinPartitions(*by, "ord").select(
        *by, format_pair().alias("line")
    )


def write_assignments(
    assignments: DataFrame, folder: str, sort_columns: Sequence[str]
) -> None:
    """Write ``cx,cy<TAB>raw`` lines, overwriting existing output.

    When the files are read in name order, the lines are sorted bytewise by centroid text.
    ``sort_columns`` order the rows within each cluster and let a large cluster span multiple files.
    """
    lines = assignments.select(format_pair().alias("centroid"), *sort_columns, "raw")
    partition_cap = (
        [_MAX_ORDERED_FILES]
        if get_task_count(lines.sparkSession) > _MAX_ORDERED_FILES
        else []
    )
    sorted_df = lines.repartitionByRange(*partition_cap, "centroid", *sort_columns)
    sorted_df = sorted_df.sortWithinPartitions("centroid", *sort_columns)
    safe_overwrite_writer(
        sorted_df.select(F.concat_ws("\t", "centroid", "raw")), folder
    ).text(folder)


def write_cluster_parts(members: DataFrame, folder: str, part_members: int) -> None:
    """Write clusters of any size as ``cluster_id,part|x,y|x,y`` lines, overwriting the folder."""
    parts = split_cluster_members(members, (), part_members)
    lines = parts.select(F.concat_ws("|", format_pair("cluster_id", "part"), "members"))
    safe_overwrite_writer(lines, folder).text(folder)


def write_silhouette(scores: DataFrame, folder: str) -> None:
    """Write ``x,y<TAB>cluster,score`` lines to a folder that must not exist yet."""
    require_path_absent(scores.sparkSession, folder)
    scores.select(_format_score_line()).write.text(folder)


def write_indexed_silhouette(
    scores: DataFrame, folder: str, source_column: str, index_path: str
) -> DataFrame:
    """Write score lines as ``write_silhouette`` does, plus an index mapping them to their source.

    For each value of ``source_column``, the Parquet table at ``index_path`` records the ``part``
    number of each file containing its scores, with the ``first_line`` and the number of ``lines``.
    Writing one file per source would also work, but would create millions of small files.

    Returns the materialized scores, which can be reused without recomputation.
    """
    require_path_absent(scores.sparkSession, folder)
    position_columns = {
        "_part": F.spark_partition_id(),
        "_line": F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    }
    numbered_df = materialize(
        scores.sortWithinPartitions(source_column, "cluster_id").withColumns(
            position_columns
        )
    )
    line_ranges = numbered_df.groupBy(source_column, F.col("_part").alias("part"))
    line_ranges = line_ranges.agg(
        F.min("_line").alias("first_line"), F.count("*").alias("lines")
    )
    with meanwhile(scores.sparkSession, lambda: line_ranges.write.parquet(index_path)):
        numbered_df.select(_format_score_line()).write.option(
            "maxRecordsPerFile", 0
        ).text(folder)
    return numbered_df.drop(*position_columns)


def _format_score_line() -> Column:
    return F.concat_ws(
        "\t", format_pair("x", "y"), format_pair("cluster_id", "silhouette")
    )
