"""Build a small weighted summary of a point table of any size, using an adaptive quadtree.

The plane is divided into square cells, and the cells with the largest spread (point count times
squared extent) are split until the size budget is reached. Each leaf cell represents its points by
their count and mean. Dense regions get small cells and a distant outlier gets its own. The summary
is deterministic and uses no sampling, so every point contributes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro.functions.geometry import (
    PLANE_LEVEL,
    bounding_box_aggregates,
    exact_coordinate_sum,
    quadtree_cell,
    squared_distance,
)
from kentro.operators.assign import filter_valid_points
from kentro.operators.skew import null_safe_join, skew_safe_join, top_n_per_group
from kentro.storage import materialize

# Number of quadtree levels built per scan of the points.
_LEVELS_PER_PASS = 10
_BOUNDING_BOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")


def summarise_points(points: DataFrame, size: int, by: Sequence[str] = ()) -> DataFrame:
    """Return at most ``size`` rows per group, each with a real-valued mean ``x``, ``y`` and a ``weight``."""
    points = filter_valid_points(points).select(*by, "x", "y")
    span = (
        points.agg(F.greatest(*(F.max(axis) - F.min(axis) for axis in "xy"))).first()[0]
        or 0
    )
    max_splits = (size - 1) // 3
    max_level = PLANE_LEVEL
    min_level = span.bit_length()
    cells = None
    while True:
        min_level = max(min_level - _LEVELS_PER_PASS, 0)
        new_cells = _build_quadtree_levels(points, by, min_level, max_level)
        cells = materialize(
            new_cells if cells is None else cells.unionByName(new_cells)
        )
        split_cells = materialize(
            _select_cells_to_split(cells, by, min_level, max_splits)
        )
        if not _needs_another_pass(split_cells, by, min_level, max_splits):
            return _get_leaf_cells(
                cells, split_cells.filter(F.col("square.level") > min_level), by
            )
        pending_cells = split_cells.filter(F.col("square.level") == min_level).select(
            *by, "square"
        )
        with_cells = points.withColumn("square", quadtree_cell(F.lit(min_level)))
        points = skew_safe_join(with_cells, pending_cells, [*by, "square"], "semi")
        max_level = min_level - 1


def collect_summary(points: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Collect a summary of at most ``size`` rows as a location matrix and a weight vector."""
    rows = sorted(summarise_points(points, size).collect())
    matrix = np.array(rows, dtype=float).reshape(-1, 3).T.copy()
    return matrix[:2], matrix[2]


def build_coreset(points: DataFrame, size: int = 5000) -> DataFrame:
    """Round the summary to distinct integer locations, for trying models in place of the full data."""
    rounded_coordinates = (F.floor(F.col(axis) + 0.5).alias(axis) for axis in "xy")
    grouped = summarise_points(points, size).groupBy(*rounded_coordinates)
    return grouped.agg(F.sum("weight").cast("double").alias("weight"))


def _build_quadtree_levels(
    points: DataFrame, by: Sequence[str], min_level: int, max_level: int
) -> DataFrame:
    """Return the non-empty cells from ``min_level`` to ``max_level``, rolled up from the finest level."""
    finest_cells = points.groupBy(
        *by, *(F.shiftright(axis, min_level) for axis in "xy")
    ).agg(
        *bounding_box_aggregates(),
        exact_coordinate_sum("x").alias("sum_x"),
        exact_coordinate_sum("y").alias("sum_y"),
        F.count("*").alias("weight"),
    )
    agg_funcs = dict(
        zip(_BOUNDING_BOX_COLUMNS, (F.min, F.min, F.max, F.max)),
        sum_x=F.sum,
        sum_y=F.sum,
        weight=F.sum,
    )
    return (
        finest_cells.withColumn(
            "level", F.explode(F.sequence(F.lit(min_level), F.lit(max_level)))
        )
        .groupBy(*by, quadtree_cell(F.col("level"), "min_x", "min_y").alias("square"))
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumn(
            "spread", F.col("weight") * squared_distance(*_BOUNDING_BOX_COLUMNS)
        )
    )


def _select_cells_to_split(
    cells: DataFrame, by: Sequence[str], min_level: int, max_splits: int
) -> DataFrame:
    """Select the cells to split. Splitting a cell whose points share one quadrant would waste budget.

    A cell has a larger spread than any of its descendants, so it is always split before them.
    """
    level = F.col("square.level")
    spans_quadrants = quadtree_cell(
        level - 1, *_BOUNDING_BOX_COLUMNS[:2]
    ) != quadtree_cell(level - 1, *_BOUNDING_BOX_COLUMNS[2:])
    candidates = cells.filter(
        (F.col("spread") > 0) & (spans_quadrants | (level == min_level))
    )
    return top_n_per_group(
        candidates, by, [F.desc("spread"), *_BOUNDING_BOX_COLUMNS], max_splits
    )


def _needs_another_pass(
    split_cells: DataFrame, by: Sequence[str], min_level: int, max_splits: int
) -> bool:
    """Check whether the cells awaiting a finer scan exceed the estimated total spread of the others."""
    pending_spread = F.sum(F.when(F.col("square.level") == min_level, F.col("spread")))
    other_spread = F.when(
        F.count("*") == max_splits, F.min("spread") * max_splits / 2
    ).otherwise(0)
    return (
        not split_cells.groupBy(*by)
        .agg((pending_spread > other_spread).alias("worth"))
        .filter("worth")
        .isEmpty()
    )


def _get_leaf_cells(
    cells: DataFrame, split_cells: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the root and the children of split cells, excluding any whose points were split further."""
    level = F.col("square.level")
    unsplit_cells = null_safe_join(
        cells,
        split_cells.select(*by, *_BOUNDING_BOX_COLUMNS),
        [*by, *_BOUNDING_BOX_COLUMNS],
        "anti",
    )
    unsplit_cells = unsplit_cells.withColumn(
        "parent", quadtree_cell(level + 1, "min_x", "min_y")
    )
    parents = split_cells.select(
        *by, F.col("square").alias("parent"), F.lit(True).alias("is_quarter")
    )
    leaves = null_safe_join(unsplit_cells, parents, [*by, "parent"], "left")

    def mean(axis: str) -> Column:
        return (F.col(f"sum_{axis}").cast("double") / F.col("weight")).alias(axis)

    leaves = leaves.filter(F.col("is_quarter") | (level == PLANE_LEVEL))
    return leaves.select(*by, mean("x"), mean("y"), "weight")
