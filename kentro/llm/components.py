"""Distributed connected components over a DataFrame of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.storage import measure, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``root``, the smallest node in its component.

    Every edge must satisfy ``high`` > ``low``. Large-star and small-star steps alternate until the
    graph is a forest of stars (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014). No step increases the edge count, and even a path graph converges in a roughly
    logarithmic number of iterations. Adjacency lists are never collected.
    """
    while True:
        edges = stored(edges.distinct().hint("rebalance"), "links")
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("root"), F.count("*").alias("degree")
        )
        nodes, num_unconverged = measure(
            nodes, (F.col("root") < F.col("node")) & (F.col("degree") > 1)
        )
        if not num_unconverged:
            return nodes.drop("degree")
        edges = _small_star(_large_star(edges, nodes))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_roots = edges.join(nodes, F.col("low") == F.col("node"))
    return edges_with_roots.select("high", F.col("root").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges.join(min_neighbours, "high").select(
        new_high.alias("high"), F.col("smallest").alias("low")
    )


def union_find_roots(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``/``right`` pair in memory and return every element's smallest root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
