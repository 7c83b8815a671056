"""Validate approximate jobs against brute-force results within their stated tolerances."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from kentro.operators.auto_cluster import fit_centres
from kentro.operators.bisecting import bisect
from kentro.operators.summary import summarise_points
from kentro.queries import assignment, fitting, scoring
from tests import brute_force
from tests.odd_tables import HIGHEST, write_data_dir


def _generate_edge_case_points() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(7)
    tight_clusters = rng.integers(-(10**9), 10**9, (9, 2)).repeat(350, axis=0)
    outliers = rng.integers(-HIGHEST, HIGHEST, (6, 2))
    tight_clusters += rng.normal(0, 40, tight_clusters.shape).astype(int)
    gaussian_points = rng.normal(3000, 900, (2000, 2)).astype(int)
    return {
        "tight groups far apart": tight_clusters,
        "a cloud with far strays": np.vstack([outliers, gaussian_points]),
        "three locations": np.array([(0, 0)] * 50 + [(HIGHEST, 5), (HIGHEST - 1, 5)]),
    }


class PointDataset:
    """In-memory copy of a data directory's non-null points and ten initial centroids."""

    def __init__(self, data_dir: str) -> None:
        rows = (
            pq.read_table(f"{data_dir}/points.parquet")
            .select(["point_id", "x", "y"])
            .drop_null()
        )
        values = rows.sort_by("point_id").to_pandas().to_numpy()
        centroids_pdf = (
            pq.read_table(f"{data_dir}/start_centroids.parquet")
            .sort_by("ord")
            .to_pandas()
        )
        initial_pdf = centroids_pdf[centroids_pdf.list_name == "k10"]
        self.folder = data_dir
        self.ids = values[:, 0]
        self.points = values[:, 1:]
        self.start = initial_pdf[["cx", "cy"]].to_numpy().tolist()
        self.ords = initial_pdf.ord.to_numpy()

    def labels(self, centroids: list) -> np.ndarray:
        return np.array(
            [
                brute_force.nearest_centroid_index(point, centroids)
                for point in self.points.tolist()
            ]
        )


@pytest.fixture(
    scope="module", params=["small_dir", "odd_dir", *_generate_edge_case_points()]
)
def data(request, spark, tmp_path_factory) -> PointDataset:
    if request.param.endswith("_dir"):
        return PointDataset(request.getfixturevalue(request.param))
    points = _generate_edge_case_points()[request.param].tolist()
    tables = {
        "points": [(point_id, 1, *point) for point_id, point in enumerate(points)],
        "start_centroids": [
            ("k10", i, *points[-1 - i * len(points) // 14]) for i in range(10)
        ],
    }
    return PointDataset(write_data_dir(tmp_path_factory.mktemp("hard"), tables))


def test_coreset_approximates_full_dataset_sse(spark, data):
    coreset = np.array(fitting.point_coreset(spark, data.folder).collect())
    cells, weights = coreset[:, :2], coreset[:, 2]
    assert len(np.unique(cells, axis=0)) == len(cells) <= 5000
    assert weights.min() > 0 and weights.sum() == len(data.points)
    assert (cells >= data.points.min(axis=0)).all() and (
        cells <= data.points.max(axis=0)
    ).all()

    sampled_centres = data.points[:: len(data.points) // 12 + 1]
    fitted_centres = brute_force.means(
        data.points, data.labels(sampled_centres.tolist())
    )
    for centres in (data.start, sampled_centres, sampled_centres[:1], fitted_centres):
        expected = brute_force.error(data.points, centres)
        assert brute_force.error(cells, centres, weights) == pytest.approx(
            expected, rel=0.02
        )


def test_point_summary_is_independent_of_partitioning(spark, medium_dir):
    points_df = spark.read.parquet(f"{medium_dir}/points.parquet")
    first, second = (
        sorted(summarise_points(points_df.repartition(n), 300).collect())
        for n in (1, 5)
    )
    assert first == second and 200 < len(first) <= 300


def test_approximate_kmeans_nearly_converges_and_reports_exact_metrics(spark, data):
    result = np.array(sorted(fitting.kmeans_approx(spark, data.folder).collect()))
    sq_distances = brute_force.squared_distances(data.points, result[:, 1:3])
    labels = sq_distances.argmin(axis=1)
    sse = sq_distances.min(axis=1).sum()
    assert set(result[:, 0]) <= set(data.ords)
    assert result[:, 3].tolist() == np.bincount(labels).tolist()
    assert result[:, 4] == pytest.approx(np.bincount(labels, sq_distances.min(axis=1)))
    assert sse <= brute_force.error(data.points, data.start)
    assert (
        brute_force.error(data.points, brute_force.means(data.points, labels))
        >= 0.99 * sse
    )


def test_seeding_from_data_selects_and_saves_low_sse_centroids(spark, data, tmp_path):
    rows = sorted(
        fitting.start_from_data(spark, data.folder, f"{tmp_path}/start").collect()
    )
    seeds = [(row.cx, row.cy) for row in rows]
    assert [row.ord for row in rows] == list(
        range(min(10, len(np.unique(data.points, axis=0))))
    )
    assert len(set(seeds)) == len(seeds)
    assert [tuple(data.points[data.ids == row.point_id][0]) for row in rows] == seeds
    assert [row.n for row in rows] == np.bincount(data.labels(seeds)).tolist()
    assert sum(row.sse for row in rows) == pytest.approx(
        brute_force.error(data.points, seeds)
    )
    assert (
        sum(row.sse for row in rows)
        <= brute_force.error(data.points, [data.points.mean(0)]) / 5
    )
    assert (tmp_path / "start/part-00000").read_text() == "".join(
        f"{x},{y}\n" for x, y in seeds
    )


def test_bisecting_splits_highest_sse_cluster_into_stable_children(
    spark, data, tmp_path
):
    rows = sorted(fitting.bisecting_kmeans(spark, data.folder, str(tmp_path)).collect())
    assert [row.point_id for row in rows] == data.ids.tolist()
    paths = np.array([row.path for row in rows])
    leaves = {"r"}

    def get_node_points(path: str) -> np.ndarray:
        return data.points[np.char.startswith(paths, path)]

    def compute_sse(path: str) -> float:
        return brute_force.error(
            get_node_points(path), [get_node_points(path).mean(axis=0)]
        )

    while (
        len(leaves) < 8
        and compute_sse(worst_leaf := max(sorted(leaves), key=compute_sse)) > 0
    ):
        children = [get_node_points(worst_leaf + suffix) for suffix in "01"]
        sq_distances = [
            brute_force.squared_distances(child, [c.mean(axis=0) for c in children])
            for child in children
        ]
        stable_count = sum(
            (dists[:, i] <= dists[:, 1 - i]).sum()
            for i, dists in enumerate(sq_distances)
        )
        assert stable_count >= 0.98 * len(get_node_points(worst_leaf))
        leaves = leaves - {worst_leaf} | {worst_leaf + "0", worst_leaf + "1"}
    assert set(paths) == leaves
    for node in spark.read.parquet(str(tmp_path)).collect():
        assert node.n == len(get_node_points(node.path))
        assert [node.cx, node.cy] == pytest.approx(
            get_node_points(node.path).mean(axis=0)
        )


@pytest.mark.parametrize("side", [-1, 1])
def test_bisecting_separates_single_point_from_many_adjacent_duplicates(spark, side):
    points_df = spark.range(20_000_000).selectExpr(
        f"{HIGHEST - 1} + if(id = 0, {side}, 0) x", "0 y"
    )
    tree = bisect(points_df, 8)
    assert sorted(node.n for node in tree.nodes.values()) == [1, 19_999_999, 20_000_000]


def test_approximate_silhouette_is_within_tolerance(spark, data):
    result = np.array(sorted(scoring.silhouette_approx(spark, data.folder).collect()))
    labels = data.labels(data.start)
    errors = result[:, 2] - brute_force.silhouette_scores(data.points, labels)
    assert (result[:, 0] == data.ids).all() and (
        result[:, 1] == data.ords[labels]
    ).all()
    assert np.quantile(abs(errors), 0.99) <= 0.02 and abs(errors.mean()) <= 0.005


def test_choose_k_silhouette_scores_are_within_tolerance(spark, data):
    rows = sorted(fitting.choose_k_silhouette(spark, data.folder).collect())
    assert [row.k for row in rows] == list(range(2, 11))
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.mean_silhouette)
    ]
    for row in rows[::4]:
        centroids = data.start[: row.k]
        for _ in range(10):
            centroids = brute_force.step(data.points.tolist(), centroids)
        exact_score = brute_force.silhouette_scores(
            data.points, data.labels(centroids)
        ).mean()
        assert row.clusters == len(centroids)
        assert row.mean_silhouette == pytest.approx(exact_score, abs=0.01)


def test_radius_quantiles_are_within_rank_tolerance(spark, data):
    labels = data.ords[data.labels(data.start)]
    distances = np.sqrt(
        brute_force.squared_distances(data.points, data.start).min(axis=1)
    )
    rows = assignment.radius_quantiles(spark, data.folder).collect()
    assert {row.cluster_id for row in rows} == set(labels)
    for cluster_id, n, *radii in rows:
        cluster_distances = distances[labels == cluster_id]
        assert n == len(cluster_distances)
        for quantile, radius in zip((0.5, 0.9, 0.99), radii):
            assert radius in cluster_distances
            assert (cluster_distances <= radius).mean() >= quantile - 0.002
            assert (cluster_distances < radius).mean() <= quantile + 0.002


@pytest.mark.parametrize("distinct", [3, 8])
def test_rare_vectors_get_own_centres_despite_many_duplicates(table, distinct):
    vectors = [[0.0, 0.0]] * 5000 + [[float(i), 1e-9] for i in range(distinct - 1)]
    centres = fit_centres(table(zip(vectors), "v array<double>"), "v", width=2, k=8)
    assert sorted(centres.values.tolist()) == vectors[-distinct:]
