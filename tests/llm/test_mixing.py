from collections import Counter, defaultdict

import numpy as np
import pytest

from kentro.llm import queries, queries_sql
from kentro.llm.mixing import (
    ShardingConfig,
    compute_capped_targets,
    assign_blocks_to_shards,
    compute_document_sizes,
    sample_mix,
    select_mixed_documents,
    compute_shard_quotas,
    collect_source_sizes,
)
from tests.compare import assert_matches_sql
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    available = {"a": 10, "b": 100, "c": 60, None: 0}
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    assert compute_capped_targets(available, weights, 1.5, 2) == {
        "a": 20,
        "b": 115,
        "c": 120,
        None: 0,
    }
    assert compute_capped_targets(available, {"a": 1}, 1.5, 2) == {
        "a": 20,
        "b": 0,
        "c": 0,
        None: 0,
    }


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_shard_quotas_are_exact_and_balanced(shards):
    quotas = np.array([400_000_000, 0, 3, 1234])
    shard_quotas = [
        compute_shard_quotas(quotas, shards, shard, seed=5) for shard in range(shards)
    ]
    offsets, counts = np.array(shard_quotas).swapaxes(0, 1)
    assert (counts.sum(axis=0) == quotas).all() and np.ptp(counts.sum(axis=1)) <= 1
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()


def test_shard_counts_match_hypergeometric_mean_and_variance():
    counts = [
        compute_shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(200 * 0.3, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_assigns_every_block_exactly_once(spark):
    quotas = np.array([60, 0, 1, 49])
    assignments = assign_blocks_to_shards(spark, quotas, 6, seed=1).collect()
    expected = [
        (source_index, block)
        for source_index, quota in enumerate(quotas)
        for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == expected
    assert set(Counter(row.shard for row in assignments).values()) == {18, 19}


def test_mix_meets_targets_repeats_evenly_and_is_independent_of_partitioning(
    spark, table, request
):
    rows = [(i, ["hot", "hot", "cold", None][i % 4], i % 23) for i in range(600)]
    sizes = table(rows, "doc_id bigint, source string, size bigint")
    available = collect_source_sizes(sizes)
    targets = {"hot": 1000, "cold": 2 * available["cold"], None: 2500.4}
    sharding = ShardingConfig(min_shards=5, block_words=16)
    samples = sample_mix(sizes, available, targets, sharding).collect()

    sampled_words = Counter()
    repeat_counts = defaultdict(set)
    for sample in samples:
        sampled_words[rows[sample.doc_id][1]] += sample.words
    samples_per_doc = Counter(sample.doc_id for sample in samples)
    for doc_id, source, size in rows:
        repeat_counts[source if size else "empty"].add(samples_per_doc[doc_id])
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }
    assert repeat_counts == {"hot": {0, 1}, "cold": {2}, None: {1, 2}, "empty": {0}}
    assert sum(sample.words < sample.size for sample in samples) <= 2

    conf_key = "spark.sql.shuffle.partitions"
    request.addfinalizer(
        lambda original=spark.conf.get(conf_key): spark.conf.set(conf_key, original)
    )
    spark.conf.set(conf_key, 33)
    repartitioned_samples = sample_mix(
        sizes.repartition(3), available, targets, sharding
    ).collect()
    assert sorted(repartitioned_samples) == sorted(samples)


def test_edge_case_rows(odd_docs):
    sizes = compute_document_sizes(odd_docs)
    expected_sizes = {
        doc_id: len(brute_force.words(text)) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert sorted(sizes.select("doc_id", "size").collect()) == sorted(
        expected_sizes.items()
    )
    available = collect_source_sizes(sizes)
    assert list(available) == ["books", "web", "Äpfel", None]

    samples = sample_mix(
        sizes, available, {source: 2 * words for source, words in available.items()}
    )
    expected_counts = {
        row: 2 for row in odd_docs.collect() if expected_sizes.get(row.doc_id)
    }
    assert (
        Counter(select_mixed_documents(odd_docs, samples).collect()) == expected_counts
    )


def test_empty_input(no_docs):
    sizes = compute_document_sizes(no_docs)
    assert collect_source_sizes(sizes) == compute_capped_targets({}, {}, 1.5, 2) == {}
    assert not sample_mix(sizes, {}, {}).collect()


def test_job_meets_reference_sql_targets(spark, medium_dir):
    mix = queries.source_mix(spark, medium_dir)
    assert_matches_sql(
        mix.select(mix.columns[:4]), queries_sql.SOURCE_TARGETS_SQL, medium_dir
    )
    rows, sampled_words = mix.collect(), Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[r.source] - r.target) <= 0.5 and 0 <= r.taken <= 2 * r.size
        for r in rows
    )
