"""Clusters of equal size against a greedy matching."""

from collections import Counter
from random import Random

import pytest

from kentro.errors import EmptyModelError
from kentro.operators.balance import assign_balanced_clusters
from kentro.operators.blocks import Blocks
from kentro.queries import assignment
from tests.odd_tables import HIGHEST, LOWEST

POINTS_SCHEMA = "point_id bigint, x int, y int"
COLLINEAR_CENTROIDS = [(position, 100 * position, 0) for position in range(6)]


def _assign_closest_pairs_first(points, centroids):
    room = -(-len(points) // len(centroids))
    found = {}
    taken = Counter()
    pairs = [
        ((x - cx) ** 2 + (y - cy) ** 2, i, c)
        for i, x, y in points
        for c, cx, cy in centroids
    ]
    for _, point, centroid in sorted(pairs):
        if point not in found and taken[centroid] < room:
            found[point] = centroid
            taken[centroid] += 1
    return found


def _points_near_first_centroid(n):
    """Points that overflow from each centroid of the row into the next. A fifth lie in one pile."""
    draw = Random(5)
    places = [
        (draw.randint(-40, 40), draw.randint(-40, 40)) if i % 5 else (9, 9)
        for i in range(n)
    ]
    return [(point, *place) for point, place in enumerate(places)]


def _labels(placed):
    return dict(placed.select("point_id", "cluster_id").collect())


@pytest.fixture
def passes(monkeypatch):
    """Records the passes that are made over cached blocks."""
    made = []

    def recorded(method):
        def run(*args, **options):
            made.append(method.__name__)
            return method(*args, **options)

        return run

    for method in (Blocks.map, Blocks.total):
        monkeypatch.setattr(Blocks, method.__name__, recorded(method))
    return made


@pytest.mark.parametrize("bounds", [{}, {"SELECTION_KEYS": 12, "BLOCK_VALUES": 90}])
def test_piles_ties_and_far_points_are_matched_exactly(table, lower_limits, bounds):
    lower_limits(**bounds)
    draw = Random(3)
    places = [(0, 0)] * 100 + [
        (draw.randint(-4, 4), draw.randint(-4, 4)) for _ in range(180)
    ]
    places += [
        (LOWEST + draw.randrange(3), HIGHEST - draw.randrange(3)) for _ in range(21)
    ]
    ids = [
        -(2**63),
        2**63 - 1,
        *draw.sample(range(-256_000, 256_000, 256), len(places) - 2),
    ]
    points = [(point, *place) for point, place in zip(ids, places)]
    centroids = [(2, 1, 0), (5, 1, 0), (6, -1, 0), (9, HIGHEST, LOWEST)]
    placed = assign_balanced_clusters(
        table([*points, (1, None, 0)], POINTS_SCHEMA).repartition(3), centroids
    )
    found = dict(placed.select("point_id", "cluster_id").collect())
    assert found == _assign_closest_pairs_first(points, centroids)


def test_points_that_cannot_be_told_apart_are_refused(table):
    with pytest.raises(ValueError, match="share an id"):
        assign_balanced_clusters(
            table([(1, 0, 0)] * 4, POINTS_SCHEMA), [(0, 0, 0), (1, 9, 9)]
        )


@pytest.mark.parametrize("bounds, most", [({}, 2), ({"SELECTION_KEYS": 256}, 10)])
def test_an_adjustment_takes_one_pass_at_most(
    table, lower_limits, passes, bounds, most
):
    lower_limits(**bounds)
    points = _points_near_first_centroid(6000)
    placed = assign_balanced_clusters(table(points, POINTS_SCHEMA), COLLINEAR_CENTROIDS)
    assert _labels(placed) == _assign_closest_pairs_first(points, COLLINEAR_CENTROIDS)
    assert len(passes) <= most


def test_a_sample_too_coarse_is_followed_by_finer_ones(table, lower_limits, passes):
    lower_limits(SELECTION_KEYS=8)
    points = _points_near_first_centroid(3001)
    placed = assign_balanced_clusters(
        table(points, POINTS_SCHEMA), COLLINEAR_CENTROIDS[:3]
    )
    assert _labels(placed) == _assign_closest_pairs_first(
        points, COLLINEAR_CENTROIDS[:3]
    )
    assert passes.count("map") > 3


@pytest.mark.parametrize("bounds", [{}, {"SELECTION_KEYS": 12}])
def test_a_pile_of_one_id_is_refused_among_other_points(table, lower_limits, bounds):
    lower_limits(**bounds)
    points = [*_points_near_first_centroid(40), *[(99, 0, 0)] * 60]
    with pytest.raises(ValueError, match="share an id"):
        assign_balanced_clusters(table(points, POINTS_SCHEMA), COLLINEAR_CENTROIDS[:2])


def test_repeated_ids_stay_where_no_centroid_has_to_choose(table):
    points = [
        (1, 100, 0),
        (1, 100, 0),
        (2, 0, 0),
        (3, 1, 0),
        (3, 2, 0),
        (4, 3, 0),
        (5, 0, None),
    ]
    placed = assign_balanced_clusters(
        table(points, POINTS_SCHEMA), COLLINEAR_CENTROIDS[:2]
    )
    found = sorted(placed.select("point_id", "cluster_id").collect())
    assert found == [(1, 1), (1, 1), (2, 0), (3, 0), (3, 0), (4, 1)]


@pytest.mark.parametrize("centroids", [COLLINEAR_CENTROIDS, []])
@pytest.mark.parametrize("rows", [[], [(1, None, 0), (None, 0, None)]])
def test_no_points_give_no_rows(table, rows, centroids):
    assert (
        assign_balanced_clusters(table(rows, POINTS_SCHEMA), centroids).collect() == []
    )


def test_points_need_an_id_and_a_centroid(table):
    with pytest.raises(Exception, match="1 nulls"):
        assign_balanced_clusters(
            table([(None, 0, 0)], POINTS_SCHEMA), COLLINEAR_CENTROIDS
        )
    with pytest.raises(EmptyModelError):
        assign_balanced_clusters(table([(1, 0, 0)], POINTS_SCHEMA), [])


def test_the_labels_need_no_second_scan_and_no_shuffle(spark, small_dir, capsys):
    assignment.equal_size_clusters(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "Scan ExistingRDD" in plan
    assert "FileScan" not in plan and "Exchange" not in plan


def test_the_result_is_partitioned_as_the_input_was(table):
    points = table(_points_near_first_centroid(50), POINTS_SCHEMA).repartition(5)
    assert (
        assign_balanced_clusters(points, COLLINEAR_CENTROIDS).rdd.getNumPartitions()
        == 5
    )


@pytest.mark.parametrize(
    "id_type, others", [("bigint", []), ("int", []), ("bigint", ["note"])]
)
def test_the_columns_of_the_points_pass_through(table, id_type, others):
    rows = [(4, 7, 3, "near"), (0, 8, 20, None), (None, 9, 0, "nowhere")]
    points = table(rows, f"y int, key {id_type}, x int, note string")
    placed = assign_balanced_clusters(
        points.select("y", "key", "x", *others), COLLINEAR_CENTROIDS[:2], "key"
    )
    assert placed.columns == [
        "y",
        "key",
        "x",
        *others,
        "nearest_cluster",
        "cluster_id",
        "distance",
    ]
    assert placed.dtypes[:3] == [("y", "bigint"), ("key", id_type), ("x", "bigint")]
    near, far = (row[: 3 + len(others)] for row in rows[:2])
    assert placed.orderBy("key").collect() == [(*near, 0, 0, 5.0), (*far, 0, 1, 80.0)]
