"""Tests for the convergence check, both on DataFrames and within a k-means fit."""

import pytest

from kentro.model import Cluster, KMeansStep, numbered
from kentro.operators.assign import CENTROID_SCHEMA
from kentro.operators.convergence import has_converged
from kentro.queries import history, history_sql
from tests.compare import assert_matches_sql

# Each case is (previous centroids, current centroids, threshold, expected result).
CASES = {
    "order is ignored": ([(0, 0), (9, 9)], [(9, 9), (0, 0)], 0.5, True),
    "a lost cluster goes unnoticed": ([(0, 0), (9, 9)], [(0, 0)], 0.5, True),
    "the test is directed": ([(0, 0)], [(0, 0), (9, 9)], 0.5, False),
    "the smallest move counts": ([(0, 0)], [(1, 0)], 0.7, False),
    "the bound is inclusive": ([(0, 0)], [(3, 4)], 5.0, True),
    "nothing to test": ([(0, 0)], [], 0.5, True),
    "nothing to be near": ([], [(0, 0)], 0.5, False),
}


@pytest.mark.parametrize(
    ("previous", "current", "threshold", "verdict"), CASES.values(), ids=CASES
)
def test_convergence_check(table, previous, current, threshold, verdict):
    centroid_dfs = (
        table(numbered(centroids), CENTROID_SCHEMA) for centroids in (previous, current)
    )
    assert has_converged(*centroid_dfs, threshold).first().converged is verdict
    step = KMeansStep(
        tuple(previous), tuple(Cluster(0, 1, *centroid) for centroid in current)
    )
    assert step.converged(threshold) is verdict


@pytest.mark.parametrize(
    "name", ["centroid_shift", "centroid_lineage", "run_diagnostics"]
)
def test_history_reports_match_sql_for_large_models(spark, odd_dir, lower_limits, name):
    lower_limits(COMPARED_CENTROIDS=4, JOIN_CENTROIDS=6, TASK_ROWS=5)
    result_df = getattr(history, name)(spark, odd_dir)
    assert_matches_sql(result_df, getattr(history_sql, name.upper()), odd_dir)
