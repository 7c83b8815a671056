"""An exact nearest-centroid join for centroid tables that are too large to broadcast."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro import limits
from kentro.arrow import Records, explode_blocks_with_columns, stack_fields
from kentro.functions.geometry import (
    PLANE_LEVEL,
    as_long,
    bit_length,
    bounding_box_aggregates,
    quadtree_cell,
    z_value,
)
from kentro.functions.kernels import BOUND_SLACK, find_nearest_indices_unsorted
from kentro.model import Centroid
from kentro.operators.skew import (
    split_by_group_size,
    skew_safe_join,
    split_groups_into_blocks,
    get_task_count,
)
from kentro.storage import materialize, measure

_LEVELS_PER_SPLIT = 3
_JOIN_SIDES = ("point", "centroid")


def nearest_join(
    points: DataFrame, centroids: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``cluster_id``, ``cx`` and ``cy`` of the nearest centroid with the same ``by`` values.

    Points must have both coordinates. The added columns are null for groups with no centroids.
    Bounded blocks of points are joined to bounded lists of centroids, which avoids producing a row
    per point-centroid pair.
    """
    cell_keys = [*by, "_square"]
    num_partitions = get_task_count(points.sparkSession)
    points = points.drop("cluster_id", "cx", "cy")
    cell_points, cell_centroids = (
        reduce(DataFrame.unionByName, dfs)
        for dfs in zip(*_partition_by_quadtree(points, centroids, by))
    )
    cell_points = cell_points.select(
        *cell_keys, z_value().alias("z"), F.struct(*points.columns).alias("point")
    )
    cell_centroids = cell_centroids.select(
        *cell_keys, F.struct(*Centroid._fields).alias("centroid")
    )
    small_cells, large_cells = split_by_group_size(
        cell_points, cell_keys, limits.TILE_ROWS
    )
    collect_exprs = [F.collect_list(side).alias(side) for side in _JOIN_SIDES]

    combined = small_cells.drop("z").unionByName(
        cell_centroids, allowMissingColumns=True
    )
    tiles = (
        combined.repartition(num_partitions, *cell_keys)
        .groupBy(*cell_keys)
        .agg(*collect_exprs)
    )
    if large_cells is not None:
        blocks = split_groups_into_blocks(
            large_cells, cell_keys, ["z"], limits.TILE_ROWS
        )
        blocks = (
            blocks.repartition(num_partitions, *cell_keys, "block")
            .groupBy(*cell_keys, "block")
            .agg(collect_exprs[0])
        )
        centroid_lists = cell_centroids.groupBy(*cell_keys).agg(collect_exprs[1])
        blocks = skew_safe_join(
            blocks, centroid_lists, cell_keys, "left", row_weight=limits.TILE_ROWS
        )
        tiles = tiles.unionByName(blocks.drop("block"))
    return explode_blocks_with_columns(
        tiles,
        _JOIN_SIDES,
        ["x", "y"],
        _assign_nearest_kernel,
        "cluster_id bigint, cx bigint, cy bigint",
    )


def _assign_nearest_kernel(points: Records, centroids: Records) -> Iterator[Sequence]:
    if points and centroids:
        centroid_matrix = stack_fields(centroids, Centroid._fields, np.int64).take(
            centroids["ord"].argsort(), 1
        )
        nearest_indices = find_nearest_indices_unsorted(
            stack_fields(points, ["x", "y"], np.int64), centroid_matrix[1:]
        )
        yield np.arange(len(nearest_indices)), *centroid_matrix.take(
            nearest_indices, axis=1
        )
    elif points:
        yield np.arange(len(points["x"])), *[[None] * len(points["x"])] * 3


def _partition_by_quadtree(
    points: DataFrame, centroids: DataFrame, by: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield points and centroids keyed by quadtree cell (``_square``), limiting centroids per cell.

    A group with few enough centroids uses one cell for the whole plane. Otherwise cells are
    recursively subdivided, and each keeps the centroids that could be nearest to one of its points.
    No other centroids are pruned, so the join remains exact.
    """
    cell_keys = [*by, "_square"]
    root_cell = quadtree_cell(F.lit(PLANE_LEVEL), F.lit(0), F.lit(0))
    centroid_columns = (as_long(name).alias(name) for name in Centroid._fields)
    points = points.withColumn("_square", root_cell)
    centroids = centroids.select(*by, *centroid_columns, root_cell.alias("_square"))
    needs_split = (F.col("count") > limits.JOIN_CENTROIDS) & (
        F.col("_square.level") > 0
    )
    while True:
        oversized_cells, oversized_count = measure(
            centroids.groupBy(*cell_keys).count().filter(needs_split), F.lit(1)
        )
        if not oversized_count:
            yield points, centroids
            return
        yield tuple(
            skew_safe_join(df, oversized_cells, cell_keys, "anti")
            for df in (points, centroids)
        )

        pending_points = skew_safe_join(points, oversized_cells, cell_keys, "semi")
        extent = F.greatest(
            *(F.max(as_long(axis)) - F.min(as_long(axis)) for axis in "xy")
        )
        child_level = F.greatest(
            bit_length(extent) - _LEVELS_PER_SPLIT, F.lit(0)
        ).alias("_level")
        pending_points = skew_safe_join(
            pending_points,
            pending_points.groupBy(*cell_keys).agg(child_level),
            cell_keys,
        )
        child_cell = quadtree_cell(F.col("_level"))
        pending_points = materialize(
            pending_points.withColumn("_part", child_cell).drop("_level")
        )
        centroids = materialize(_push_down_centroids(centroids, pending_points, by))
        points = pending_points.drop("_square").withColumnRenamed("_part", "_square")


def _push_down_centroids(
    centroids: DataFrame, points: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Replicate each cell's centroids to its non-empty children, pruning any that cannot be nearest."""
    cell_keys = [*by, "_square"]
    bounding_boxes = points.groupBy(*cell_keys, "_part").agg(*bounding_box_aggregates())
    child_cell = F.struct(
        F.col("_part").alias("_square"), "min_x", "max_x", "min_y", "max_y"
    )
    child_cells = bounding_boxes.groupBy(*cell_keys).agg(
        F.collect_list(child_cell).alias("parts")
    )
    distinct_centroids = centroids.groupBy(*cell_keys, "cx", "cy").agg(
        F.min("ord").alias("ord")
    )
    replicated = skew_safe_join(distinct_centroids, child_cells, cell_keys).select(
        *by, "ord", "cx", "cy", F.inline("parts")
    )

    min_sq_distance = max_sq_distance = F.lit(0.0)
    for axis in "xy":
        centroid_coord = F.col(f"c{axis}")
        edge_offsets = (
            F.col(f"min_{axis}") - centroid_coord,
            centroid_coord - F.col(f"max_{axis}"),
        )
        min_sq_distance += F.greatest(*edge_offsets, F.lit(0)) ** 2
        max_sq_distance += F.least(*edge_offsets) ** 2
    upper_bounds = replicated.groupBy(*cell_keys).agg(
        (F.min(max_sq_distance) * BOUND_SLACK).alias("reach")
    )
    candidates = skew_safe_join(replicated, upper_bounds, cell_keys).filter(
        min_sq_distance <= F.col("reach")
    )
    return candidates.select(*centroids.columns)
