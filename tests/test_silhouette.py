"""Test exact cluster scores on hand-computed cases and on clusterings that span many tiles."""

import pytest

from kentro.operators.gaps import cluster_gaps
from kentro.operators.silhouette import (
    silhouette,
    silhouette_summary,
    textbook_silhouette,
)
from kentro.operators.validity import misplaced_members, validity_indices
from kentro.queries import scoring, scoring_sql
from tests.compare import assert_matches_sql, assert_same_rows

MEMBERS_SCHEMA = (
    "member_id bigint, clustering_id string, cluster_id bigint, x int, y int"
)

# Clusters as lists of x coordinates (y = 0), expected default scores, expected textbook scores.
CASES = {
    "two pairs": (
        [[0, 2], [10, 12]],
        [10 / 11, 8 / 9, 8 / 9, 10 / 11],
        [9 / 11, 7 / 9, 7 / 9, 9 / 11],
    ),
    "copies": ([[0, 0, 3], [10]], [0.9, 0.9, 5 / 7, 1], [0.85, 0.85, 4 / 7, 0]),
    "equal means": ([[0, 4], [2], [10]], [0.8, 2 / 3, 1, 1], [-0.5, -0.5, 0, 0]),
    "five equal": (
        [[0, 4], *[[2]] * 5, [10]],
        [0.8, 2 / 3, *[1] * 6],
        [-0.5, -0.5, *[0] * 6],
    ),
    "one cluster": ([[0, 2]], [1, 1], [None, None]),
    "singleton": ([[0], [10, 12]], [1, 0.9, 11 / 12], [0, 0.8, 5 / 6]),
    "misplaced": ([[0, 10], [9]], [4 / 9, -0.8, 1], [-0.1, -0.9, 0]),
}


@pytest.mark.parametrize("tile_rows", [3, 100])
@pytest.mark.parametrize(
    ("score", "variant"), [(silhouette, 1), (textbook_silhouette, 2)]
)
def test_silhouette_matches_hand_computed_scores(
    table, lower_limits, score, variant, tile_rows
):
    lower_limits(TILE_ROWS=tile_rows)
    rows = [
        (name, 70 - 31 * cluster_index, x, 0)
        for name, case in CASES.items()
        for cluster_index, cluster in enumerate(case[0])
        for x in cluster
    ]
    scored_rows = score(
        table([(member_id, *row) for member_id, row in enumerate(rows)], MEMBERS_SCHEMA)
    ).collect()
    expected = [value for case in CASES.values() for value in case[variant]]
    assert [row.silhouette for row in sorted(scored_rows)] == pytest.approx(expected)


@pytest.mark.parametrize(
    "name",
    [
        "silhouette",
        "silhouette_textbook",
        "mean_cluster_distances",
        "cluster_medoids",
        "cluster_gaps",
        "distance_histogram",
        "validity_indices",
    ],
)
def test_results_are_independent_of_tile_size(spark, odd_dir, lower_limits, name):
    lower_limits(TILE_ROWS=3 if name == "validity_indices" else 11)
    result_df = getattr(scoring, name)(spark, odd_dir)
    assert_matches_sql(result_df, getattr(scoring_sql, name.upper()), odd_dir)


def test_join_based_gaps_for_large_clusterings_match_sql(spark, odd_dir, lower_limits):
    lower_limits(TILED_GAP_ROWS=3)
    assert_matches_sql(
        scoring.cluster_gaps(spark, odd_dir), scoring_sql.CLUSTER_GAPS, odd_dir
    )


@pytest.mark.parametrize(
    "measure", [silhouette_summary, cluster_gaps, misplaced_members, validity_indices]
)
def test_grouping_key_is_optional_for_single_clustering(table, measure):
    members_df = table(
        [(1, "a", 0, 0, 0), (2, "a", 0, 10, 0), (3, "a", 1, 9, 0)], MEMBERS_SCHEMA
    )
    expected = measure(members_df).drop("clustering_id").collect()
    assert_same_rows(
        measure(members_df.drop("clustering_id"), by=[]).collect(), expected
    )


def test_duplicate_points_do_not_cause_pairwise_explosion(spark):
    members_df = spark.range(300_000).selectExpr(
        "id % 2 AS cluster_id", "id % 2 * 10 + id % 4 div 2 * 2 AS x", "0 AS y"
    )
    scores = (
        silhouette(members_df, by=[]).select("x", "silhouette").distinct().collect()
    )
    assert dict(scores) == pytest.approx({0: 10 / 11, 2: 8 / 9, 10: 8 / 9, 12: 10 / 11})
