"""Hierarchical clustering with bisecting k-means (Steinbach et al., 2000).

A node is identified by its path: ``r`` for the root, then ``0`` or ``1`` for each branch taken.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.arrow import create_small_dataframe
from kentro.functions.kernels import apply_weights
from kentro.model import bounded_iterations
from kentro.operators.steps import CachedPointSet

ROOT_PATH = "r"


class SplitLine(NamedTuple):
    """A line through ``x``, ``y`` with normal ``dx``, ``dy``. Its positive side is child 1."""

    x: float
    y: float
    dx: float
    dy: float

    def beyond(self, x, y):
        """Return whether a point is on the positive side of the line.

        Accepts NumPy arrays or Spark columns and uses the same arithmetic for both.
        """
        return (x - self.x) * self.dx + (y - self.y) * self.dy > 0


class ClusterNode(NamedTuple):
    """The exact moments of a cluster's points."""

    n: int
    sum_x: int
    sum_y: int
    sum_xx: int
    sum_xy: int
    sum_yy: int

    @property
    def centre(self) -> tuple[float, float]:
        return self.sum_x / self.n, self.sum_y / self.n

    @property
    def sse(self) -> float:
        return (
            self.n * (self.sum_xx + self.sum_yy) - self.sum_x**2 - self.sum_y**2
        ) / self.n

    def principal_cut(self) -> SplitLine:
        """Return the line through the centre, perpendicular to the first principal component."""
        covariance = self.n * self.sum_xy - self.sum_x * self.sum_y
        variance_diff = (
            self.n * (self.sum_xx - self.sum_yy) - self.sum_x**2 + self.sum_y**2
        )
        angle = math.atan2(2 * covariance, variance_diff) / 2
        return SplitLine(*self.centre, math.cos(angle), math.sin(angle))


class ClusterTree(NamedTuple):
    """All nodes and the split lines of the internal nodes, both keyed by path."""

    nodes: dict[str, ClusterNode]
    cuts: dict[str, SplitLine]

    def path(self, start: str = ROOT_PATH) -> Column:
        """Return a column with the path of the leaf that contains the point ``x``, ``y``."""
        if start not in self.cuts:
            return F.lit(start)
        is_positive = self.cuts[start].beyond(F.col("x"), F.col("y"))
        return F.when(is_positive, self.path(start + "1")).otherwise(
            self.path(start + "0")
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with everything needed to label new points."""
        rows = [
            (path, *node.centre, node.n, node.sse, self.cuts.get(path))
            for path, node in self.nodes.items()
        ]
        split_schema = "cut struct<x:double,y:double,dx:double,dy:double>"
        node_schema = "path string, cx double, cy double, n bigint, sse double"
        return create_small_dataframe(spark, rows, f"{node_schema}, {split_schema}")


def bisect(
    points: DataFrame, num_clusters: int, tolerance: float = 0.005
) -> ClusterTree:
    """Split the leaf with the highest SSE until there are ``num_clusters`` or all have zero SSE.

    Each split runs 2-means iterations until the fraction of its points that are closer to the
    other child's mean is at most ``tolerance``.
    """
    tree = ClusterTree({}, {})
    with CachedPointSet(points) as point_set:
        if not point_set.is_empty:
            no_split = SplitLine(0, 0, 0, 0)
            tree.nodes[ROOT_PATH] = _evaluate_split(
                point_set, tree, ROOT_PATH, no_split, no_split
            )[0][0]
        while (
            len(leaves := sorted(tree.nodes.keys() - tree.cuts.keys())) < num_clusters
        ):
            path = max(leaves, key=lambda leaf: tree.nodes[leaf].sse, default=None)
            if path is None or tree.nodes[path].sse == 0:
                break
            tree.cuts[path], children = _split(point_set, tree, path, tolerance)
            tree.nodes[path + "0"], tree.nodes[path + "1"] = children
    return tree


def _split(
    point_set: CachedPointSet, tree: ClusterTree, path: str, tolerance: float
) -> tuple[SplitLine, list[ClusterNode]]:
    line = tree.nodes[path].principal_cut()
    children, _ = _evaluate_split(point_set, tree, path, line, line)
    if not children[1].n:
        # With many duplicates of one point and only a few neighbours, the centre can round to that
        # point in double precision and leave child 1 empty. Flip the normal in that case.
        line = SplitLine(line.x, line.y, -line.dx, -line.dy)
        children, _ = _evaluate_split(point_set, tree, path, line, line)
    for _ in bounded_iterations(f"the split of cluster {path}"):
        (x0, y0), (x1, y1) = (child.centre for child in children)
        bisector = SplitLine((x0 + x1) / 2, (y0 + y1) / 2, x1 - x0, y1 - y0)
        next_children, num_reassigned = _evaluate_split(
            point_set, tree, path, bisector, line
        )
        if num_reassigned <= tolerance * tree.nodes[path].n:
            break
        line, children = bisector, next_children
    return line, children


def _evaluate_split(
    point_set: CachedPointSet,
    tree: ClusterTree,
    path: str,
    line: SplitLine,
    previous_line: SplitLine,
) -> tuple[list[ClusterNode], int]:
    """Return a leaf's children under ``line`` and the points reassigned since ``previous_line``.

    The reassigned points are returned as a count.
    """
    ancestor_splits = [
        (tree.cuts[path[:depth]], path[depth] == "1") for depth in range(1, len(path))
    ]

    def sum_moments(block: np.ndarray) -> np.ndarray:
        for ancestor_line, side in ancestor_splits:
            block = block[:, ancestor_line.beyond(block[0], block[1]) == side]
        totals = np.zeros((2, 7), dtype=object)
        is_positive = line.beyond(block[0], block[1])
        for side in np.unique(is_positive):
            x, y, weights = block[:, is_positive == side]
            is_reassigned = previous_line.beyond(x, y) != side
            terms = np.array(
                [np.ones_like(x), x, y, x * x, x * y, y * y, is_reassigned]
            )
            totals[int(side)] = apply_weights(terms, weights).sum(axis=1).tolist()
        return totals

    totals = point_set.total(sum_moments, (2, 7), exact=True)
    return [ClusterNode(*child_totals[:-1]) for child_totals in totals], totals[
        :, -1
    ].sum()
