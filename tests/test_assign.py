"""Tests for the three nearest-centroid assignment strategies."""

from random import Random

import pytest

from kentro.errors import EmptyModelError
from kentro.model import numbered
from kentro.operators.assign import CENTROID_SCHEMA, assign_nearest, with_cluster_id
from kentro.operators.nearest_join import nearest_join
from kentro.queries import scoring, scoring_sql
from tests import brute_force
from tests.compare import assert_matches_sql
from tests.odd_tables import HIGHEST, LOWEST

EXTREME_POINTS = [
    (LOWEST, LOWEST),
    (HIGHEST, HIGHEST),
    (LOWEST, HIGHEST),
    (HIGHEST, HIGHEST - 1),
]
STRATEGY_OVERRIDES = {
    "expression": {},
    "search": {"INLINE_CENTROIDS": 0},
    "join": {"MODEL_CENTROIDS": 2},
    "join by squares": {"MODEL_CENTROIDS": 2, "JOIN_CENTROIDS": 4, "TILE_ROWS": 8},
}


def _random_grid_points(count: int, spacing: int) -> list[tuple[int, int]]:
    rng = Random(count)
    return [tuple(spacing * rng.randint(-6, 6) for _ in "xy") for _ in range(count)]


@pytest.mark.parametrize(
    "far", [[(2**23 - 1, 1 - 2**23)], EXTREME_POINTS[:2]], ids=["near", "far"]
)
@pytest.mark.parametrize("bounds", STRATEGY_OVERRIDES.values(), ids=STRATEGY_OVERRIDES)
def test_all_strategies_match_brute_force(table, lower_limits, bounds, far):
    lower_limits(**bounds)
    points = _random_grid_points(150, 1) + EXTREME_POINTS
    centroids = _random_grid_points(10, 2) + [(0, 0), (0, 0)] + far
    points_df = table([*points, (None, 1), (1, None)], "x int, y int")
    actual = assign_nearest(
        points_df, table(numbered(centroids), CENTROID_SCHEMA)
    ).collect()
    nearest_indices = [
        brute_force.nearest_centroid_index(point, centroids) for point in points
    ]
    assert sorted(actual) == sorted(
        (*p, i, *centroids[i]) for p, i in zip(points, nearest_indices)
    )


def test_nearest_join_matches_within_groups_and_preserves_columns(table):
    rows = [("a", 1, 1, ["kept"]), (None, 1, 1, None), ("no model", 1, 1, [])]
    points_df = table(rows, "name string, x int, y int, tags array<string>")
    centroid_rows = [
        ("a", 0, 9, 9),
        ("a", 4, 2, 2),
        (None, 7, 50, 50),
        ("unused", 0, 1, 1),
    ]
    joined_df = nearest_join(
        points_df, table(centroid_rows, f"name string, {CENTROID_SCHEMA}"), ["name"]
    )
    expected_labels = [(4, 2, 2), (7, 50, 50), (None, None, None)]
    assert {row[0]: row for row in joined_df.collect()} == {
        r[0]: r + c for r, c in zip(rows, expected_labels)
    }


@pytest.mark.parametrize("form", ["expression", "join"])
def test_overwrites_existing_labels(table, lower_limits, form):
    lower_limits(**STRATEGY_OVERRIDES[form])
    labelled_df = assign_nearest(table([(8, 8)], "x int, y int"), [(0, 0, 0)])
    centroids_df = table(numbered(((0, 0), (9, 9), (20, 20))), CENTROID_SCHEMA)
    assert assign_nearest(labelled_df, centroids_df).collect() == [(8, 8, 1, 9, 9)]


def test_with_cluster_id_keeps_rows_with_null_coordinates(table, lower_limits):
    lower_limits(INLINE_CENTROIDS=0)
    labelled_df = with_cluster_id(
        table([(None, 1), (8, 8)], "x int, y int"), [(3, 0, 0), (5, 9, 9)]
    )
    assert [row.cluster_id for row in labelled_df.collect()] == [None, 5]


def test_empty_model_raises_only_when_valid_points_exist(table):
    with pytest.raises(EmptyModelError):
        assign_nearest(table([(1, 2)], "x int, y int"), [])
    assert assign_nearest(table([(None, 2)], "x int, y int"), []).isEmpty()


def test_finds_two_nearest_centroids_above_inline_limit(spark, odd_dir, lower_limits):
    lower_limits(INLINE_CENTROIDS=0)
    result_df = scoring.silhouette_by_centroids(spark, odd_dir)
    assert_matches_sql(result_df, scoring_sql.SILHOUETTE_BY_CENTROIDS, odd_dir)
