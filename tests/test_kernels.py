"""Test the NumPy kernels against naive reference implementations."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kentro.functions import kernels
from kentro.operators.blocks import decode, encode
from tests import brute_force
from tests.odd_tables import HIGHEST, LOWEST

ends = st.integers(LOWEST, LOWEST + 2) | st.integers(HIGHEST - 2, HIGHEST)
coordinate_strategy = st.integers(-3, 3) | ends
locations_strategy = st.lists(
    st.tuples(coordinate_strategy, coordinate_strategy), min_size=1, max_size=12
)


@given(locations_strategy, locations_strategy)
def test_nearest_indices_are_exact_across_int32_range(points, centroids):
    actual = kernels.find_nearest_indices(np.array(points).T, np.array(centroids).T)
    assert actual.tolist() == [
        brute_force.nearest_centroid_index(point, centroids) for point in points
    ]


@pytest.mark.parametrize("ordered", [True, False])
def test_centroid_pruning_preserves_assignments(ordered):
    rng = np.random.default_rng(1)
    points = rng.integers(-60, 60, (2, 9000))
    centroids = rng.integers(-20, 20, (2, 300)) * 2
    points[:, 0] = 50_000
    if ordered:
        points = points[:, kernels.z_order_argsort(points)]
    expected = brute_force.squared_distances(points.T, centroids.T).argmin(axis=1)
    assert (kernels.find_nearest_indices(points, centroids) == expected).all()


@pytest.mark.parametrize("k", [1, 7, 300])
def test_aggregating_contiguous_runs_preserves_cluster_totals(k):
    rng = np.random.default_rng(k)
    block = np.vstack([rng.integers(-80, 80, (2, 20_001)), rng.integers(1, 9, 20_001)])
    block, centroids = (
        block[:, kernels.z_order_argsort(block[:2])],
        rng.integers(-20, 20, (2, k)) * 4,
    )
    labels = brute_force.squared_distances(block[:2].T, centroids.T).argmin(axis=1)
    expected = [
        np.bincount(labels, block[2] * factor, k) for factor in (1, block[0], block[1])
    ]
    assert (
        kernels.make_cluster_aggregator(block)(centroids).T == np.array(expected)
    ).all()


@pytest.mark.parametrize("copies", [1, 10**4])
def test_cluster_totals_avoid_int64_overflow(copies):
    block = np.repeat(
        [[HIGHEST, HIGHEST], [LOWEST, 0], [10**12 // copies] * 2], copies, axis=1
    )
    totals = kernels.make_cluster_aggregator(block)(np.zeros((2, 1), dtype=np.int64))
    assert totals.tolist() == [[2 * 10**12, 2 * 10**12 * HIGHEST, 10**12 * LOWEST]]


@pytest.mark.parametrize("offset", [0, 1e9])
@pytest.mark.parametrize("width", [2, 14])
def test_float_distances_retain_precision_far_from_origin(width, offset):
    rng = np.random.default_rng(2)
    vectors = rng.integers(0, 3, (width, 400)) / 2 + offset * rng.integers(0, 2, 400)
    expected = brute_force.squared_distances(vectors.T, vectors.T)

    distances = np.vstack(
        [chunk for _, chunk in kernels.iter_distance_chunks(vectors, vectors)]
    )
    np.testing.assert_allclose(distances, np.sqrt(expected), rtol=1e-13)

    indices, sq_distances = kernels.find_nearest_centres(vectors, vectors[:, :9])
    assert (indices == expected[:, :9].argmin(axis=1)).all()
    np.testing.assert_allclose(sq_distances, expected[:, :9].min(axis=1))


@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300)), min_size=1
    )
)
def test_block_encoding_round_trips(columns):
    block = np.array(columns, dtype=np.int64).T
    assert (decode(encode(block)) == block).all()
