"""Test the medoid search for large clusters against brute-force results."""

from random import Random

import numpy as np
import pytest

from kentro.operators import medoids
from tests import brute_force
from tests.compare import assert_same_rows


def _generate_clusters() -> dict[str | None, list[tuple[int, int]]]:
    rng, int_max = Random(3), 2**31 - 1

    def make_blob(centre_x: int, size: int) -> list[tuple[int, int]]:
        return [
            (round(rng.gauss(centre_x, 300)), round(rng.gauss(0, 100)))
            for _ in range(size)
        ]

    grid = [(x, y) for x in range(-25, 26) for y in range(-25, 26)]
    clusters = {
        None: make_blob(0, 400),
        "two blobs": make_blob(-5000, 100) + make_blob(5000, 120),
        "far points": make_blob(0, 100)
        + [(int_max, int_max), (-int_max - 1, int_max), (-int_max - 1, -int_max - 1)],
        "pile at the rim": make_blob(0, 60) + [(900, 900)] * 70,
        "only copies": [(7, 7)] * 50,
        "two tie on a line": [(x, x) for x in range(60)],
        "four tie in a grid": [(x, y) for x in range(8) for y in range(8)],
        "ring": [(x, y) for x, y in grid if x * x + y * y == 625] * 2,
    }
    return {name: rng.sample(points, len(points)) for name, points in clusters.items()}


CLUSTERS = _generate_clusters()


def _expected_medoid_row(name: str | None, points: list[tuple[int, int]]) -> tuple:
    mean_distances = np.sqrt(brute_force.squared_distances(points, points)).mean(axis=1)
    medoid_index = int(np.argmax(mean_distances <= mean_distances.min() * (1 + 1e-12)))
    return (
        name,
        -4,
        medoid_index,
        *points[medoid_index],
        float(mean_distances[medoid_index]),
        len(points),
    )


@pytest.fixture
def check(table):
    rows = [
        (i, name, -4, *point)
        for name in CLUSTERS
        for i, point in enumerate(CLUSTERS[name])
    ]
    members_df = table(
        rows, "member_id bigint, clustering_id string, cluster_id bigint, x int, y int"
    )
    expected = [_expected_medoid_row(*cluster) for cluster in CLUSTERS.items()]
    return lambda: assert_same_rows(
        medoids.cluster_medoids(members_df).collect(), expected
    )


def test_search_prunes_candidates_and_finds_all_medoids(
    check, lower_limits, monkeypatch
):
    lower_limits(TILE_ROWS=32, MEDOID_PROBES=12)
    find_candidates = medoids._contenders
    candidate_dfs = []

    def record_candidates(*args):
        candidate_dfs.append(find_candidates(*args))
        return candidate_dfs[0]

    monkeypatch.setattr(medoids, "_contenders", record_candidates)
    check()
    assert (
        candidate_dfs[0].filter("clustering_id IS NULL").count()
        < len(CLUSTERS[None]) / 5
    )


def test_unresolved_clusters_fall_back_to_exhaustive_search(check, lower_limits):
    lower_limits(
        TILE_ROWS=32, MEDOID_PROBES=2, MEDOID_PASSES=1, BROADCAST_BYTES=0, TASK_ROWS=64
    )
    check()
