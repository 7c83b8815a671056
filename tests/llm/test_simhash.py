import random
from itertools import combinations

import numpy as np
import pytest

from kentro.llm import golay, queries
from kentro.llm.components import connected_components
from kentro.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, read_texts

GOLAY_ERROR_TABLE = golay.build_error_table()


def _to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def _compute_bucket_keys(values, max_distance):
    keys = [set() for _ in values]
    for rows, batch_keys in golay.fuzzy_keys(
        _to_signed_int64(values), max_distance, GOLAY_ERROR_TABLE
    ):
        for row, key in zip(rows.tolist(), batch_keys.tolist()):
            keys[row].add(key)
    return keys


def test_golay_code_is_perfect():
    weights = np.where(GOLAY_ERROR_TABLE < 0, 99, np.bitwise_count(GOLAY_ERROR_TABLE))
    assert ((weights <= 3).sum(axis=1) == 1).all()
    assert set((GOLAY_ERROR_TABLE >= 0).sum(axis=1).tolist()) == {1, 6}


def test_fingerprints_within_hamming_distance_two_share_a_bucket_key():
    rng = random.Random(0)
    for value in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))):
        flipped = [
            value ^ 1 << a ^ (1 << b) % 2**64 for a, b in combinations(range(65), 2)
        ]
        original_keys, *flipped_keys = _compute_bucket_keys([value, *flipped], 2)
        assert all(original_keys & keys for keys in flipped_keys)


def test_five_bit_flips_share_a_bucket_key_and_unrelated_fingerprints_do_not():
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(2000)]
    flipped = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), 5)) for value in values
    ]
    assert all(
        a & b
        for a, b in zip(
            _compute_bucket_keys(values, 5), _compute_bucket_keys(flipped, 5)
        )
    )
    assert not any(
        a & b
        for a, b in zip(
            _compute_bucket_keys(values, 2), _compute_bucket_keys(values[1:], 2)
        )
    )


@pytest.mark.parametrize("max_distance, bucket_rows", [(2, 256), (2, 3), (3, 20)])
def test_edges_yield_same_components_as_all_pairs_comparison(
    table, max_distance, bucket_rows
):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(12)]
    for _ in range(300):
        flips = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flips))
    fingerprints = dict(enumerate(set(values)))
    rows = zip(_to_signed_int64([*fingerprints.values()]).tolist(), fingerprints)
    nodes = table(rows, "fingerprint bigint, node bigint")
    edges = build_fingerprint_edges(nodes, max_distance, bucket_rows)
    roots = dict(zip(fingerprints, fingerprints)) | dict(
        connected_components(edges).collect()
    )
    assert roots == brute_force.components(fingerprints, max_distance)


def test_long_chain_forms_one_component(table):
    edges = table(
        [(i + 1, i) for i in range(100)] + [(300, 200)], "high bigint, low bigint"
    )
    expected = dict.fromkeys(range(101), 0) | {200: 200, 300: 200}
    assert dict(connected_components(edges).collect()) == expected


def test_edge_case_rows(odd_docs):
    actual = [
        (i, fingerprint % 2**64, root)
        for i, fingerprint, root in find_near_duplicates(odd_docs).collect()
    ]
    expected_roots = {2: 1, 3: 1, 6: 5}
    expected = [
        (i, brute_force.simhash(text), expected_roots.get(i, i))
        for i, text in EDGE_CASE_TEXTS.items()
    ]
    assert sorted(actual) == expected


def test_keeps_one_document_per_near_duplicate_group(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        -3,
        1,
        4,
        5,
        7,
        8,
        2**40,
    ]


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()


def test_job_matches_brute_force(spark, medium_dir):
    fingerprints = {
        i: brute_force.simhash(text) for i, text in read_texts(medium_dir).items()
    }
    expected = [
        (i, f"{fingerprints[i]:016x}", c)
        for i, c in brute_force.components(fingerprints, 2).items()
    ]
    actual = queries.near_duplicate_groups(spark, medium_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
