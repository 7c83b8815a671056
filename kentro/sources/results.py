"""Readers for the text output written by the sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.errors import EmptyModelError
from kentro.functions.geometry import as_long
from kentro.functions.records import parse_cluster_members
from kentro.model import Centroid
from kentro.operators.assign import collect_centroids
from kentro.operators.members import explode_members
from kentro.operators.vectors import Centres
from kentro.sources.layouts import (
    read_centres,
    read_points,
    read_start_list,
    read_vector_centroids,
)
from kentro.sources.lines import read_lines, read_text


def read_model(spark: SparkSession, path: str) -> list[Centroid]:
    """Read centroids saved as ``cx,cy`` lines. Raise an error on any invalid line."""
    return collect_centroids(read_start_list(read_lines(spark, path)).strictly())


def read_vector_model(spark: SparkSession, path: str) -> Centres:
    """Read ``id,f1,...,fd`` centroids of equal dimension. Raise an error on any invalid line."""
    lines = read_lines(spark, path)
    first_row = read_vector_centroids(lines).strictly().first()
    if first_row is None:
        raise EmptyModelError(f"{path} has no centres")
    return read_centres(lines, first_row["width"])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read centroids from all ``iteration=N`` partitions: ``iteration``, ``ord``, ``cx``, ``cy``."""
    history = read_points(read_lines(spark, path, "iteration bigint")).strictly()
    return history.select("iteration", "line_no", "x", "y").toDF(
        "iteration", "ord", "cx", "cy"
    )


def read_assignments(spark: SparkSession, path: str) -> DataFrame:
    """Read assignments as ``centroid`` text and the ``raw`` input line, which may contain tabs."""
    fields = F.split("line", "\t", 2)
    return read_text(spark, path).select(
        fields[0].alias("centroid"), fields[1].alias("raw")
    )


def read_cluster_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read cluster parts as ``cluster_id``, ``part``, member count ``n`` and the raw ``line``."""
    header = F.split(F.substring_index("line", "|", 1), ",")
    fields = {
        "cluster_id": header[0],
        "part": header[1],
        "n": F.regexp_count("line", F.lit(r"\|")),
    }
    columns = (as_long(expr).alias(name) for name, expr in fields.items())
    return read_text(spark, path).select(*columns, "line")


def read_part_members(spark: SparkSession, path: str) -> DataFrame:
    """Read cluster parts as labelled points for scoring, with sort keys ``part`` and ``pos``."""
    members = parse_cluster_members(F.col("line")).alias("members")
    return explode_members(
        read_cluster_parts(spark, path).select("cluster_id", "part", members)
    )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read score lines as ``x``, ``y``, ``cluster_id`` and ``silhouette``."""
    fields = F.split("line", "[,\t]")
    dtypes = {
        "x": "bigint",
        "y": "bigint",
        "cluster_id": "bigint",
        "silhouette": "double",
    }
    return read_text(spark, path).select(
        *(
            fields[index].cast(dtype).alias(name)
            for index, (name, dtype) in enumerate(dtypes.items())
        )
    )
