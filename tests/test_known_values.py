"""Check results on the orders table against independently computed reference values."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro import StopRule, as_points, assign_nearest, fit_kmeans, silhouette
from kentro.operators.seeding import seed_from_first_points
from kentro.queries.assignment import order_segments
from kentro.sources.tables import read_table


def _read_orders_as_points(spark, data_dir: str) -> DataFrame:
    days = F.datediff("o_orderdate", F.lit("1995-01-01"))
    return as_points(
        read_table(spark, data_dir, "orders"), F.col("o_totalprice") / 50, 4 * days
    )


def test_single_iteration_seeded_from_first_five_orders(spark, small_dir):
    assert sorted(order_segments(spark, small_dir).collect()) == [
        (0, 1309, 5362, 369),
        (1, 3233, 1597, 194),
        (2, 5724, 4676, 396),
        (3, 7044, 8056, 322),
        (4, 8412, 1879, 219),
    ]


def test_full_fit_seeded_from_first_ten_orders(spark, small_dir):
    points_df = _read_orders_as_points(spark, small_dir)
    fit = fit_kmeans(
        points_df,
        seed_from_first_points(points_df, 10, "o_orderkey"),
        StopRule(max_steps=50),
    )
    first_cluster = fit.steps[-1].clusters[0]
    assert (fit.iterations, fit.converged, first_cluster.mean, first_cluster.n) == (
        23,
        True,
        (1215, 7280),
        149,
    )


def test_silhouette_scores_of_first_orders(spark, medium_dir):
    points_df = _read_orders_as_points(spark, medium_dir).filter("o_orderkey < 2000")
    labelled_df = assign_nearest(
        points_df, seed_from_first_points(points_df, 5, "o_orderkey")
    )
    scores = [
        row.silhouette for row in sorted(silhouette(labelled_df, by=[]).collect())
    ]
    assert scores[:3] == pytest.approx([0.095321, 0.342440, 0.429495], abs=1e-6)
    assert sum(scores) / len(scores) == pytest.approx(0.227858, abs=1e-6)
