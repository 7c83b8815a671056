"""Assign points to their nearest centroids.

A point table has the 32-bit integer columns ``x`` and ``y``; its other columns pass through.
A centroid table has ``ord``, ``cx`` and ``cy``. Distance ties are broken by the lowest ``ord``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro import limits
from kentro.arrow import create_small_dataframe
from kentro.errors import EmptyModelError, ModelTooLargeError
from kentro.functions.geometry import (
    ColumnOrName,
    as_long,
    distance,
    has_location,
    format_pair,
)
from kentro.functions.nearest import centroid_array, nearest_centroid
from kentro.model import Centroid
from kentro.operators.nearest_join import nearest_join
from kentro.operators.skew import skew_safe_join, with_row_index
from kentro.storage import materialize

CENTROID_SCHEMA = "ord bigint, cx bigint, cy bigint"

Centroids = DataFrame | Sequence[Centroid]


def filter_valid_points(df: DataFrame) -> DataFrame:
    """Drop rows with a null coordinate and cast the coordinates to bigint."""
    return df.filter(has_location()).withColumns({"x": as_long("x"), "y": as_long("y")})


def as_points(df: DataFrame, x: ColumnOrName, y: ColumnOrName) -> DataFrame:
    """Convert any DataFrame to points, using the floors of two numeric expressions as coordinates.

    Rows are dropped if either value is null, non-finite or outside the 32-bit integer range.
    """

    def to_coordinate(value: ColumnOrName) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.when((value >= -(2**31)) & (value < 2**31), F.floor(value))

    return filter_valid_points(
        df.withColumns({"x": to_coordinate(x), "y": to_coordinate(y)})
    )


def collect_centroids(centroids: Centroids) -> list[Centroid]:
    """Collect centroids in ``ord`` order. Raise ``ModelTooLargeError`` for an oversized table."""
    if not isinstance(centroids, DataFrame):
        return sorted(Centroid(*centroid) for centroid in centroids)
    rows = (
        centroids.select("ord", "cx", "cy")
        .orderBy("ord")
        .take(limits.MODEL_CENTROIDS + 1)
    )
    if len(rows) > limits.MODEL_CENTROIDS:
        raise ModelTooLargeError(
            f"more than {limits.MODEL_CENTROIDS} centroids; "
            "assign_nearest, update_centroids and fit_centroids take lists of any length"
        )
    return [Centroid(*row) for row in rows]


def snapshot_centroids(centroids: Centroids) -> Centroids:
    """Snapshot centroids for reuse as a list, or a materialized DataFrame if too large."""
    try:
        return collect_centroids(centroids)
    except ModelTooLargeError:
        return materialize(create_centroid_dataframe(centroids.sparkSession, centroids))


def create_centroid_dataframe(spark: SparkSession, centroids: Centroids) -> DataFrame:
    if isinstance(centroids, DataFrame):
        return centroids.select(
            *(as_long(name).alias(name) for name in Centroid._fields)
        )
    return create_small_dataframe(spark, centroids, CENTROID_SCHEMA)


def assign_nearest(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add ``cluster_id`` (the ``ord``), ``cx`` and ``cy`` of each point's nearest centroid.

    Rows with a null coordinate are dropped. If the centroids fit in memory this is a projection,
    which also works on streaming DataFrames. Larger models fall back to a spatial join.
    """
    points = filter_valid_points(points)
    try:
        centroid_list = collect_centroids(centroids)
    except ModelTooLargeError:
        return nearest_join(points, centroids)
    if not centroid_list and (points.isStreaming or not points.isEmpty()):
        raise EmptyModelError("there are points but no centroids")
    column_to_field = {"cluster_id": "ord", "cx": "cx", "cy": "cy"}
    label_columns = {
        name: F.col("_nearest")[field] for name, field in column_to_field.items()
    }
    with_nearest = points.withColumn("_nearest", nearest_centroid(centroid_list))
    return with_nearest.withColumns(label_columns).drop("_nearest")


def with_cluster_id(df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add ``cluster_id`` to every row. It is null if either coordinate is null."""
    try:
        nearest = nearest_centroid(collect_centroids(centroids))
    except ModelTooLargeError:
        assigned = nearest_join(df.filter(has_location()), centroids).drop("cx", "cy")
        unassigned = df.filter(~has_location()).drop("cluster_id")
        return assigned.unionByName(unassigned, allowMissingColumns=True)
    return df.withColumn("cluster_id", F.when(has_location(), nearest["ord"]))


def centroid_distances(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return one row per point-centroid pair, with the centroid's ``ord`` and the ``distance``."""
    pairs = filter_valid_points(points).select(
        "*", F.inline(centroid_array(collect_centroids(centroids)))
    )
    return pairs.withColumn("distance", distance()).drop("cx", "cy")


def order_by_cluster(assigned: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Order assigned points by cluster, sorting lexicographically by the formatted centroid.

    Adds zero-based ``cluster_rank`` and ``position``. ``sort_columns`` order the rows within each
    cluster and let a large cluster span many partitions.
    """
    keyed = assigned.withColumn("_centroid", format_pair())
    ordered = with_row_index(keyed, ["_centroid", *sort_columns], "position")
    ranks = with_row_index(
        ordered.select("_centroid").distinct(), ["_centroid"], "cluster_rank"
    )
    return skew_safe_join(ordered, ranks, ["_centroid"]).drop("_centroid")
