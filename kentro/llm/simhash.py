"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.llm import golay
from kentro.llm.components import connected_components, union_find_roots
from kentro.llm.corpus import (
    flat_map_rows,
    materialize_with_small_batches,
    deduplicate_by_key,
    select_text_bytes,
)
from kentro.storage import materialize, measure

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15
_KEYED_SCHEMA = "key bigint, fingerprint bigint, node bigint"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_rows: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a bigint) and ``component_id`` per document.

    Fingerprints match if they differ in at most ``max_distance`` bits, and each connected component
    is identified by its smallest document id. No match is missed. Fingerprints are deduplicated
    before the search, so exact duplicates add no search cost. Their rows are only shuffled together
    in the final join, where adaptive query execution splits skewed partitions.

    A text with no words, including null, has fingerprint zero and is matched like any other. Long
    texts are not truncated. Rows with a null id are dropped and the rest are deduplicated by id.
    Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize_with_small_batches(
        compute_fingerprints(deduplicate_by_key(docs), shingle_words)
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(
        build_fingerprint_edges(nodes, max_distance, max_bucket_rows)
    )
    component_id = F.coalesce("root", "node").alias("component_id")
    components = materialize(
        nodes.join(roots, "node", "left").select("fingerprint", component_id)
    )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    docs = deduplicate_by_key(docs)
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(duplicate_ids, "doc_id", "anti").select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint`` for each row."""
    return flat_map_rows(
        select_text_bytes(docs),
        lambda doc_id, text: [(doc_id, fingerprint(text, shingle_words))],
        "doc_id bigint, fingerprint bigint",
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a bitwise majority vote over the shingles' XXH64 hashes.

    Ties give a zero bit. Only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Build edges (``high`` > ``low``) with the same connectivity as all matching fingerprint pairs.

    ``nodes`` holds distinct ``fingerprint`` values, each with a ``node`` id. They are bucketed by
    Golay key and verified within each bucket. Members of buckets larger than ``max_bucket_rows``
    are rebucketed on finer-grained keys instead.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    keyed_nodes = _add_golay_keys(nodes, max_distance)
    bucket_sizes = keyed_nodes.groupBy("key").count()
    hot_keys, has_hot_keys = measure(
        bucket_sizes.filter(F.col("count") > max_bucket_rows), F.lit(1)
    )
    if not has_hot_keys:
        return _verify_candidate_edges(keyed_nodes, ["key"], max_distance)
    hot_nodes = keyed_nodes.join(hot_keys, "key", "semi").drop("key").distinct()
    return _verify_candidate_edges(
        keyed_nodes.join(hot_keys, "key", "anti"), ["key"], max_distance
    ).union(
        _verify_candidate_edges(
            _add_masked_keys(hot_nodes, max_distance), ["mask", "key"], max_distance
        )
    )


def _add_golay_keys(nodes: DataFrame, max_distance: int) -> DataFrame:
    error_table = golay.build_error_table()
    fuzzy_keys = golay.fuzzy_keys

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, keys in fuzzy_keys(
                batch["fingerprint"].to_numpy(), max_distance, error_table
            ):
                yield batch.take(row_indices).add_column(0, "key", pa.array(keys))

    return nodes.select("fingerprint", "node").mapInArrow(add_keys, _KEYED_SCHEMA)


def _add_masked_keys(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Add one key for each way of masking out ``max_distance`` hex digits of the fingerprint.

    Matching fingerprints are equal under at least one mask. Each bucket holds at most
    ``16 ** max_distance`` fingerprints, however densely they are clustered.
    """
    digit_combinations = combinations(range(16), max_distance)
    masked_bits = np.array(
        [sum(0xF << 4 * digit for digit in digits) for digits in digit_combinations],
        np.uint64,
    )
    masked_nodes = nodes.withColumn(
        "mask", F.explode(F.lit(~masked_bits.view(np.int64)))
    )
    return masked_nodes.withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _verify_candidate_edges(
    keyed_nodes: DataFrame, keys: list[str], max_distance: int
) -> DataFrame:
    """Compare fingerprints within each bucket, emitting a spanning forest instead of all pairs."""

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (buckets,) in (batch.columns for batch in batches):
            fingerprints, members = (
                field.to_numpy() for field in buckets.flatten().flatten()
            )
            bucket_sizes = buckets.value_lengths().to_numpy()
            bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
            nodes, node_indices = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            left = np.arange(len(members))
            for offset in range(1, bucket_sizes.max(initial=0)):
                left = left[left + offset < bucket_ends[left]]
                distances = np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
                )
                matches = left[distances <= max_distance]
                roots = union_find_roots(
                    roots, node_indices[matches], node_indices[matches + offset]
                )
            is_non_root = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]}
            )

    members = F.collect_list(F.struct("fingerprint", "node")).alias("members")
    buckets = keyed_nodes.groupBy(*keys).agg(members).filter(F.size("members") > 1)
    return buckets.select("members").mapInArrow(
        build_spanning_forests, "high bigint, low bigint"
    )
