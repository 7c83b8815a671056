"""Convert labelled points between one row per member and one list per cluster.

A member is a row with a non-null integer ``cluster_id`` and non-null coordinates. The ``by``
columns identify its clustering, and each clustering is processed independently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro import limits
from kentro.functions.geometry import as_long, format_pair
from kentro.operators.assign import filter_valid_points
from kentro.operators.skew import split_groups_into_blocks

CLUSTERING_KEYS = ("clustering_id",)
XY_COLUMNS = ("x", "y")


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows that have a ``cluster_id`` and both coordinates."""
    return filter_valid_points(df).filter(F.col("cluster_id").isNotNull())


def per_clustering(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a ``(members, by, ...)`` operator to treat an empty ``by`` as a single clustering."""

    @wraps(operator)
    def wrapper(
        members: DataFrame, by: Sequence[str] = CLUSTERING_KEYS, *args, **kwargs
    ) -> DataFrame:
        if by:
            return operator(members, by, *args, **kwargs)
        keyed_members = members.withColumn("_clustering", F.lit(0))
        return operator(keyed_members, ["_clustering"], *args, **kwargs).drop(
            "_clustering"
        )

    return wrapper


def explode_members(cluster_lists: DataFrame) -> DataFrame:
    """Explode ``members`` into one row per element, with its 0-based ``pos``, ``x`` and ``y``."""
    exploded = cluster_lists.select("*", F.posexplode("members").alias("pos", "member"))
    exploded = exploded.withColumn("pos", as_long("pos"))
    return exploded.select("*", "member.*").drop("members", "member")


def split_cluster_members(
    members: DataFrame, by: Sequence[str], max_part_size: int
) -> DataFrame:
    """Sort each cluster numerically and split it into parts of at most ``max_part_size`` members.

    Each row has the cluster keys, a 0-based ``part`` index, the member count ``n`` and the
    ``members`` formatted as ``x,y|x,y``. The sort is distributed, so clusters can be of any size.
    """
    cluster_keys = [*by, "cluster_id"]
    parts = split_groups_into_blocks(
        members.select(*cluster_keys, *XY_COLUMNS),
        cluster_keys,
        XY_COLUMNS,
        max_part_size,
    )
    sorted_members = F.sort_array(F.collect_list(F.struct(*XY_COLUMNS)))
    formatted_members = F.transform(
        sorted_members, lambda member: format_pair(member["x"], member["y"])
    )
    return parts.groupBy(*cluster_keys, F.col("block").alias("part")).agg(
        F.count("*").alias("n"), F.array_join(formatted_members, "|").alias("members")
    )


def group_members(members: DataFrame, by: Sequence[str] = CLUSTERING_KEYS) -> DataFrame:
    """Return one ``line`` per cluster, ``id|x,y|x,y`` in numeric order, with its member count ``n``.

    Only preformatted strings are collected into a single task, but Spark fails if a line is too
    large for one row. Use ``split_cluster_members`` for arbitrarily large clusters.
    """
    parts = split_cluster_members(members, by, limits.LINE_MEMBERS).groupBy(
        *by, "cluster_id"
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "members")))["members"]
    return parts.agg(
        F.sum("n").alias("n"),
        F.concat_ws("|", "cluster_id", sorted_parts).alias("line"),
    )
