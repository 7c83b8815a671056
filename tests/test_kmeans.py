"""Test integer k-means semantics and their consistency across execution strategies."""

from random import Random

import pytest
from pyspark.sql import functions as F

from kentro.errors import EmptyModelError, ModelTooLargeError
from kentro.model import Fit, StopRule, numbered
from kentro.operators.assign import CENTROID_SCHEMA, assign_nearest
from kentro.operators.grouped_kmeans import fit_groups
from kentro.operators.kmeans import fit_centroids, fit_kmeans
from kentro.operators.steps import CachedPointSet
from kentro.operators.update import merge_stats, partial_stats, update_centroids
from kentro.queries import fitting, fitting_sql, scoring, scoring_sql
from tests import brute_force
from tests.compare import assert_matches_sql

XY_SCHEMA = "x int, y int"
LARGE_COORDINATE = 2_000_000_000

# Points, initial centroids, centroids after one iteration, final centroids, iteration count.
CASES = {
    "two groups": (
        [(0, 0), (2, 0), (10, 10), (13, 11)],
        [(0, 0), (10, 10)],
        [(1, 0), (11, 10)],
        [(1, 0), (11, 10)],
        2,
    ),
    "the earlier centroid wins a tie": (
        [(5, 0), (0, 0), (10, 0)],
        [(10, 0), (0, 0)],
        [(0, 0), (7, 0)],
        [(0, 0), (7, 0)],
        2,
    ),
    "text order decides the next tie": (
        [(0, 0), (6, 0), (9, 0)],
        [(3, 0), (10, 0)],
        [(9, 0), (3, 0)],
        [(0, 0), (7, 0)],
        3,
    ),
    "two means collide": (
        [(0, 1), (1, 0), (0, 0)],
        [(1, 1), (0, 0)],
        [(0, 0)] * 2,
        [(0, 0)],
        2,
    ),
    "a repeated centroid": ([(1, 1), (3, 3)], [(0, 0), (0, 0)], [(2, 2)], [(2, 2)], 2),
    "an idle centroid": ([(1, 1), (3, 3)], [(0, 0), (100, 100)], [(2, 2)], [(2, 2)], 2),
    "means truncate toward zero": (
        [(-3, -3), (-4, 0)],
        [(0, 0)],
        [(-3, -1)],
        [(-3, -1)],
        2,
    ),
    "the error may rise": ([(0, 0), (1, 0), (1, 0)], [(1, 0)], [(0, 0)], [(0, 0)], 2),
    "a fixed start still takes two steps": (
        [(0, 0), (2, 0)],
        [(1, 0)],
        [(1, 0)],
        [(1, 0)],
        2,
    ),
    "sums pass 32 bits": (
        [(LARGE_COORDINATE, 0), (LARGE_COORDINATE, 0)],
        [(-LARGE_COORDINATE, 0)],
        [(LARGE_COORDINATE, 0)],
        [(LARGE_COORDINATE, 0)],
        2,
    ),
}


def _random_points(count: int) -> list[tuple[int, int]]:
    rng = Random(3)
    return [(rng.randint(-15, 15), rng.randint(-15, 15)) for _ in range(count)]


def _listed(model) -> list[tuple[int, int]]:
    return [(row.cx, row.cy) for row in sorted(model, key=lambda row: row.ord)]


@pytest.mark.parametrize(
    ("points", "start", "first", "final", "steps"), CASES.values(), ids=CASES
)
def test_fit_produces_expected_centroids(table, points, start, first, final, steps):
    fit = fit_kmeans(table(points, XY_SCHEMA), numbered(start))
    assert list(fit.steps[0].centroids) == first
    assert (list(fit.centroids), fit.iterations, fit.converged) == (final, steps, True)
    updated_df = update_centroids(
        assign_nearest(table(points, XY_SCHEMA), numbered(start))
    )
    assert _listed(updated_df.collect()) == first


@pytest.mark.parametrize(
    "bounds",
    [
        {},
        {"GROUP_FIT_POINTS": 1},
        {"GROUP_FIT_POINTS": 1, "MODEL_CENTROIDS": 1},
        {"JOIN_CENTROIDS": 1},
    ],
)
def test_grouped_fits_produce_expected_centroids(table, lower_limits, bounds):
    lower_limits(**bounds)
    cases = {**CASES, None: CASES["two groups"]}
    points = [(name, *point) for name, case in cases.items() for point in case[0]]
    initial_centroids = [
        (name, *centroid)
        for name, case in cases.items()
        for centroid in numbered(case[1])
    ]
    initial_centroids = table(initial_centroids, f"name string, {CENTROID_SCHEMA}")
    models = fit_groups(
        table(points, f"name string, {XY_SCHEMA}"), ["name"], initial_centroids
    ).collect()
    for name, (*_, final, steps) in cases.items():
        model = [row for row in models if row.name == name]
        assert _listed(model) == final
        assert {(row.iterations, row.converged) for row in model} == {(steps, True)}


def test_grouped_fits_handle_mixed_group_sizes(spark, odd_dir, lower_limits):
    lower_limits(GROUP_FIT_POINTS=40)
    result_df = fitting.kmeans_per_dataset(spark, odd_dir)
    assert_matches_sql(result_df, fitting_sql.KMEANS_PER_DATASET, odd_dir)
    result_df = scoring.fit_label_score(spark, odd_dir)
    assert_matches_sql(result_df, scoring_sql.FIT_LABEL_SCORE, odd_dir)


@pytest.mark.parametrize("uncached_steps", [0, 5])
def test_iterations_are_independent_of_block_size_and_partitioning(
    table, lower_limits, uncached_steps
):
    lower_limits(BLOCK_VALUES=30, FETCHED_VALUES=0, UNCACHED_STEPS=uncached_steps)
    points = _random_points(500)
    fit = fit_kmeans(
        table(points, XY_SCHEMA).repartition(5),
        numbered(points[:7]),
        StopRule.exactly(5),
    )
    assert fit.iterations == 5
    for step in fit.steps:
        assert step.centroids == brute_force.step(points, step.start)
        assert sum(cluster.n for cluster in step.clusters) == len(points)


def test_fit_tolerates_cache_eviction(spark, table):
    points = _random_points(200)
    fit = Fit(points[:4], StopRule.exactly(3))
    with CachedPointSet(table(points, XY_SCHEMA)) as point_set:
        point_set.finish([fit], on_step=lambda _: spark.catalog.clearCache())
    assert [step.centroids for step in fit.steps] == [
        brute_force.step(points, step.start) for step in fit.steps
    ]


def test_model_exceeding_memory_limit_is_fitted_as_dataframe(table, lower_limits):
    points, start, _, final, steps = CASES["text order decides the next tie"]
    points = table(points, XY_SCHEMA)
    start = table(numbered(start), CENTROID_SCHEMA)
    lower_limits(MODEL_CENTROIDS=1)
    with pytest.raises(ModelTooLargeError):
        fit_kmeans(points, start)
    model = fit_centroids(points, start).collect()
    assert _listed(model) == final
    assert {(row.iterations, row.converged) for row in model} == {(steps, True)}


def test_merged_partial_aggregates_match_direct_update(table):
    points = _random_points(300)
    assigned_df = assign_nearest(table(points, XY_SCHEMA), numbered(points[:6]))
    partials_df = partial_stats(assigned_df, [F.pmod(F.hash("x", "y"), F.lit(7))])
    assert tuple(_listed(merge_stats(partials_df).collect())) == brute_force.step(
        points, points[:6]
    )


def test_merged_sums_avoid_int64_overflow(table):
    schema = "cx int, cy int, sum_x bigint, sum_y bigint, n bigint"
    merged = merge_stats(
        table([(0, 0, 2**63 - 1, -(2**63) + 1, 2**33)] * 3, schema)
    ).first()
    assert (merged.cx, merged.cy) == (2**30 - 1, -(2**30) + 1)


def test_reaching_max_steps_returns_unconverged_fit(table):
    points, start, first, *_ = CASES["text order decides the next tie"]
    fit = fit_kmeans(table(points, XY_SCHEMA), numbered(start), StopRule(max_steps=1))
    assert (list(fit.centroids), fit.iterations, fit.converged) == (first, 1, False)


def test_empty_initial_centroids_raise_error(table):
    with pytest.raises(EmptyModelError):
        fit_kmeans(table([(1, 2)], XY_SCHEMA), [])


@pytest.mark.parametrize("settings", [(0, 0.5), (1.5, 0.5), (3, -1), (3, float("nan"))])
def test_invalid_stop_rules_are_rejected(settings):
    with pytest.raises(ValueError):
        StopRule(*settings)
