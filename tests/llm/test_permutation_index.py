import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kentro.llm import queries, queries_sql
from kentro.llm.permutation_index import (
    build_index,
    choose_probes,
    footrule_distances,
    measure_recall,
    search,
)
from tests.compare import connect

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def _exact_knn_pairs(vectors, k):
    pairs = set()
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        pairs |= {
            (query_id, vec_id)
            for vec_id in np.argsort(-scores, kind="stable")[:k].tolist()
        }
    return pairs


def test_inverted_index_footrule_distances_match_brute_force():
    rng = np.random.default_rng(0)
    query, *prefixes = (rng.permutation(12)[:4] for _ in range(30))
    postings = sorted(
        (pivot, *position) for position, pivot in np.ndenumerate(prefixes)
    )
    pivots, rows, ranks = np.array(postings).T

    def get_rank(prefix, pivot):
        return prefix.tolist().index(pivot) if pivot in prefix else 8

    expected = [
        sum(abs(get_rank(query, p) - get_rank(prefix, p)) for p in range(12))
        for prefix in prefixes
    ]
    starts = np.searchsorted(pivots, np.arange(13))
    assert (
        footrule_distances(query, starts, rows, ranks, len(prefixes)).tolist()
        == expected
    )


@pytest.mark.parametrize("spread", [0.0, 0.15])
def test_recall_with_many_duplicates_and_varying_norms(table, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= rng.lognormal(0, spread, (6000, 1))
    vectors[::3] = vectors[0]
    df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(df, 512, 32, shard_rows=2000)
    query_df = df.filter("vec_id % 20 = 0")
    results = search(index, query_df, k=5, depth=40).collect()
    recall = len(
        {(r.query_id, r.vec_id) for r in results} & _exact_knn_pairs(vectors, 5)
    ) / (300 * 5)
    assert recall >= 0.95
    assert measure_recall(index, query_df, k=5, depth=40) == pytest.approx(recall)
    assert all(
        r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
        for r in results
    )


@pytest.mark.parametrize(
    ("shard_rows", "asked_copies"), [(8192, 100), (3000, 100), (8192, 1)]
)
def test_recall_within_near_duplicate_cluster_with_varying_norms(
    table, shard_rows, asked_copies
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:2000] = rng.normal(vectors[0], 0.01, (2000, 16))
    df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    query_df = df.filter(
        f"vec_id % 20 = 0 AND (vec_id < {20 * asked_copies} OR vec_id >= 2000)"
    )
    results = search(build_index(df, 512, 32, shard_rows), query_df, k=20).collect()
    expected = {
        pair for pair in _exact_knn_pairs(vectors, 20) if pair[0] < 20 * asked_copies
    }
    assert len({(r.query_id, r.vec_id) for r in results} & expected) >= 0.95 * len(
        expected
    )


def test_recall_with_high_dimensional_vectors(table):
    vectors = np.random.default_rng(4).normal(size=(6000, 256))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    results = search(
        build_index(df, 512, 32), df.filter("vec_id % 20 = 0"), k=20
    ).collect()
    expected = _exact_knn_pairs(vectors, 20)
    assert len({(r.query_id, r.vec_id) for r in results} & expected) >= 0.95 * len(
        expected
    )


def test_clustered_vectors_need_few_probes(table):
    rng = np.random.default_rng(2)
    vectors = rng.normal(np.repeat(rng.normal(size=(50, 16)), 40, axis=0), 0.2)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(df, 200, 8, shard_rows=10)
    query_df = df.filter("vec_id % 20 = 0")
    probes = choose_probes(index, query_df, k=5, sample_rows=30)
    pairs = {
        (row.query_id, row.vec_id)
        for row in search(index, query_df, 5, probes=probes).collect()
    }
    assert probes <= len(set(index.regions)) / 10
    assert len(pairs & _exact_knn_pairs(vectors, 5)) >= 0.95 * 100 * 5


def test_edge_case_rows(table):
    valid_rows = [
        *enumerate([[1, 0], [1, 5], [1, 5], [1e200, 0], [-1e-200, 0]]),
        (2, [1, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    df = table(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])], VECTORS_SCHEMA
    )
    df = df.withColumns(
        {name: F.lit(name) for name in ("band", "shard", "score", "rank")}
    )
    result_df = search(build_index(df), df.filter("vec_id = 0 OR vec_id >= 10"), k=20)
    assert result_df.dtypes[1] == ("rank", "int")
    expected = [(0, 1, 3, 1e200), (0, 2, 1, 1), (0, 3, 2, 1), (0, 4, 4, -1e-200)]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_neighbours(table, rows):
    index = build_index(table(rows, VECTORS_SCHEMA))
    assert not search(index, table([(0, [1.0])], VECTORS_SCHEMA), k=3).collect()


def test_job_has_high_recall_against_reference_sql(spark, large_dir):
    with connect(large_dir) as connection:
        rows = connection.sql(queries_sql.EXACT_NEIGHBOURS_SQL).fetchall()
    exact, approximate = (
        {(query_id, vec_id): score for query_id, _, vec_id, score in result}
        for result in (rows, queries.nearest_embeddings(spark, large_dir).collect())
    )
    common = approximate.keys() & exact.keys()
    assert len(approximate) == len(exact) and len(common) >= 0.95 * len(exact)
    assert all(
        approximate[pair] == pytest.approx(exact[pair], rel=1e-12) for pair in common
    )
