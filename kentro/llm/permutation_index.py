"""Approximate maximum inner product search with a permutation index.

Each vector is represented by an ordered list of its nearest pivots, and is added to each pivot's
posting list along with that pivot's rank. A query reads only the posting lists of its own nearest
pivots, which gives Spearman's footrule distance to every vector (Amato and Savino, "Approximate
Similarity Search in Metric Spaces Using Inverted Files", 2008). The closest candidates are then
reranked exactly. The number of candidates needed depends on the data, so it is calibrated against
exact results for a sample of the queries.

Vectors are partitioned into regions by their nearest pivot, and a query probes only the regions of
its own nearest pivots. Each region is split into shards of bounded size, each with its own inverted
file, so a hot pivot cannot overload a single task. Pivots capture only direction, so each shard
holds vectors of similar norm.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from kentro import limits
from kentro.functions.geometry import nested_literal
from kentro.llm.arrays import factorize_rows, concat_ranges, run_start_mask
from kentro.llm.corpus import bind_once, deduplicate_by_key
from kentro.operators.skew import skew_safe_join, get_task_count, top_n_per_group
from kentro.operators.vectors import infer_vector_width
from kentro.storage import materialize, measure

# Maximum ratio between the largest and smallest vector norms in a band.
_BAND_RATIO = 1.1

# Minimum recall for each sampled query. Mean recall alone would hide a small cluster of
# near-duplicates, whose footrule order is a poor predictor of their inner products.
_QUERY_COVERAGE = 0.9

_FULL_SHARD_DEPTH = 2**31
_PERMUTATION_BATCH_ROWS = 512
_PERMUTATION_SCHEMA = (
    "vec_id bigint, embedding array<double>, band bigint, pivots array<int>"
)
_SHARD_KEYS = ("region", "band", "part")
_SHARDS_SCHEMA = (
    "region bigint, band bigint, part bigint, ids binary, id_starts binary, vectors binary, "
    "homes binary, list_starts binary, list_rows binary, list_places binary"
)
_MATCHES_SCHEMA = (
    "query_id bigint, vec_id bigint, home bigint, depth bigint, score double"
)


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index. ``table`` has one row per shard, and ``regions`` maps pivots to regions."""

    table: DataFrame
    shards: int
    shard_rows: int
    pivots: Broadcast
    regions: np.ndarray
    prefix: int


def build_index(
    vectors_df: DataFrame,
    num_pivots: int = 4096,
    prefix_length: int = 64,
    shard_rows: int = 8192,
    seed: int = 0,
) -> PermutationIndex:
    """Index each ``vec_id`` and ``embedding`` row by its ``prefix_length`` nearest pivots.

    Pivots are distinct unit vectors from a sample of at most ``2 * num_pivots`` rows. Identical
    vectors are stored once per shard. Rows are skipped if the id is null, or if the vector is null,
    zero, not of the most common dimension, or contains a null or non-finite value. Rows are
    deduplicated by id. Other columns are ignored, and empty input produces an empty index.
    """
    spark = vectors_df.sparkSession
    valid_df = _filter_and_band_vectors(vectors_df)
    width = infer_vector_width(valid_df, "embedding") or 1
    valid_df = valid_df.filter(F.size("embedding") == width)
    pivots = factorize_rows(
        _l2_normalize(_sample_vectors(valid_df, 2 * num_pivots, width, seed)[1])
    )[0][:num_pivots]
    broadcast_pivots, prefix_length = spark.sparkContext.broadcast(pivots.copy()), min(
        prefix_length, len(pivots)
    )
    shard_rows = max(min(shard_rows, limits.MODEL_VALUES // width), 1)

    def add_permutations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for batch, _ in _iter_pivot_permutations(
                batches, broadcast_pivots.value, prefix_length
            )
        )

    permutations_df = materialize(
        valid_df.mapInArrow(add_permutations, _PERMUTATION_SCHEMA)
    )
    first_pivot = F.col("pivots")[0]
    pivot_counts = np.zeros(len(pivots), np.int64)
    for pivot, count in permutations_df.groupBy(first_pivot).count().collect():
        pivot_counts[pivot] = count
    regions = _assign_regions(pivot_counts, shard_rows)
    assigned_df = permutations_df.withColumn(
        "region", nested_literal(regions.tolist(), "array<bigint>")[first_pivot]
    )

    part_counts_df = assigned_df.groupBy("region", "band").agg(
        F.ceil(F.count("*") / shard_rows).alias("parts")
    )
    assigned_df = skew_safe_join(assigned_df, part_counts_df, ["region", "band"])
    assigned_df = assigned_df.withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    shard_groups = _repartition_and_group(
        assigned_df, _SHARD_KEYS, pivot_counts.sum() // shard_rows + 1
    )
    shards_df = shard_groups.applyInArrow(
        lambda rows: _build_shard_postings(rows, len(regions)), _SHARDS_SCHEMA
    )
    return PermutationIndex(
        *measure(shards_df, F.lit(1)),
        shard_rows,
        broadcast_pivots,
        regions,
        prefix_length,
    )


def search(
    index: PermutationIndex,
    queries_df: DataFrame,
    k: int,
    depth: int | None = None,
    probes: int | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries_df`` has the same columns as the indexed table and is filtered the same way. A query
    never matches its own id. It searches the regions of its ``probes`` nearest pivots, where each
    shard reranks the ``depth`` distinct vectors with the smallest footrule distance. Both default
    to the values from ``calibrate``. Scores are double-precision inner products, with ties broken
    by the lower id.
    """
    if not (depth and probes):
        calibrated_depth, calibrated_probes = calibrate(index, queries_df, k)
        depth = depth or calibrated_depth
        probes = probes or calibrated_probes
    top_k_df = _search_top_k(
        index, _filter_valid_queries(queries_df, index), k, depth, probes
    )
    return top_k_df.select(
        "query_id", F.col("place").cast("int").alias("rank"), "vec_id", "score"
    )


def calibrate(
    index: PermutationIndex,
    queries_df: DataFrame,
    k: int,
    coverage: float = 0.98,
    sample_rows: int = 256,
) -> tuple[int, int]:
    """Return a depth and probe count that reach ``coverage`` recall on ``sample_rows`` queries.

    The sample is scored against every vector to find the depth and probe count that each exact
    top-``k`` match requires. Every sampled query also reaches at least 90% recall. Neither setting
    has an upper bound: if the pivots are uninformative, entire shards in all regions are reranked.

    The depth is at least ``40 * k``. Each pivot's region contains at least the pivot itself, so
    more than ``k`` probes always return ``k`` rows.
    """
    pivots = index.pivots.value
    spark = queries_df.sparkSession
    sample, vectors = _sample_vectors(
        _filter_valid_queries(queries_df, index), sample_rows, pivots.shape[1], seed=1
    )
    exact_df = _search_top_k(
        index, spark.createDataFrame(sample), k, _FULL_SHARD_DEPTH, len(pivots)
    )
    pivot_ranks = (_l2_normalize(-vectors) @ pivots.T).argsort(axis=1).argsort(axis=1)
    pivot_ranks = dict(zip(sample["vec_id"].to_pylist(), pivot_ranks))
    requirements = defaultdict(list)
    for query_id, depth, first_pivot in exact_df.select(
        "query_id", "depth", "home"
    ).collect():
        requirements[query_id].append((depth, pivot_ranks[query_id][first_pivot] + 1))

    lower_bounds = [
        (40 * k, k + 1),
        *(
            _params_for_coverage(pairs, _QUERY_COVERAGE)
            for pairs in requirements.values()
        ),
    ]
    if requirements:
        lower_bounds.append(
            _params_for_coverage(
                [pair for pairs in requirements.values() for pair in pairs], coverage
            )
        )
    depth, probes = np.max(lower_bounds, axis=0)
    return int(depth), int(probes)


def choose_probes(
    index: PermutationIndex, queries_df: DataFrame, k: int, **calibrate_kwargs: float
) -> int:
    """Return the probe count from ``calibrate``, forwarding any keyword arguments."""
    return calibrate(index, queries_df, k, **calibrate_kwargs)[1]


def measure_recall(
    index: PermutationIndex, queries_df: DataFrame, k: int, **search_kwargs: int
) -> float:
    """Return the recall@k of ``search``. Runs an exhaustive search to get the ground truth."""
    results_df = search(index, queries_df, k, **search_kwargs).withColumn(
        "hit", F.lit(1)
    )
    exact_df = search(
        index, queries_df, k, depth=_FULL_SHARD_DEPTH, probes=len(index.regions)
    )
    hits_df = exact_df.join(results_df, ["query_id", "vec_id"], "left").fillna(
        0, ["hit"]
    )
    return hits_df.agg(F.coalesce(F.avg("hit"), F.lit(1.0))).first()[0]


def _params_for_coverage(
    requirements: list[tuple[int, int]], coverage: float
) -> np.ndarray:
    """Return a depth and probe count that jointly satisfy ``coverage`` of the ``requirements``.

    The allowed miss rate is split evenly between the two parameters.
    """
    return np.quantile(requirements, (1 + coverage) / 2, axis=0, method="inverted_cdf")


def _search_top_k(
    index: PermutationIndex, queries_df: DataFrame, k: int, depth: int, probes: int
) -> DataFrame:
    """Find each query's top ``k`` by cogrouping a region's shards with blocks of its queries.

    This tiling keeps any one task from receiving all of a region's queries or shards.
    """
    pivots = index.pivots
    regions = index.regions
    prefix_length = index.prefix

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, distances in _iter_pivot_permutations(
            batches, pivots.value, prefix_length
        ):
            kth = min(probes, len(regions)) - 1
            is_pivot_probed = (
                distances <= np.partition(distances, kth, axis=1)[:, [kth]]
            )
            is_region_probed = np.logical_or.reduceat(
                is_pivot_probed, np.flatnonzero(run_start_mask(regions)), 1
            )
            probed_regions = pa.array(
                [np.flatnonzero(row) for row in is_region_probed], pa.list_(pa.int64())
            )
            yield batch.append_column("regions", probed_regions)

    def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        matches = (
            _search_shard(shard, query_block, k, depth)
            if len(shard) and len(query_block)
            else ()
        )
        empty_columns = *np.empty((4, 0), np.int64), np.empty(0)
        columns = map(np.concatenate, zip(empty_columns, *matches))
        return pa.table(list(columns), ["query_id", "vec_id", "home", "depth", "score"])

    routed_df = queries_df.mapInArrow(
        route_queries, f"{_PERMUTATION_SCHEMA}, regions array<bigint>"
    )
    routed_df, num_queries = measure(routed_df, F.lit(1))
    probes_df = routed_df.select(
        "vec_id", "embedding", "pivots", F.explode("regions").alias("region")
    )
    block_counts_df = probes_df.groupBy("region").agg(
        F.ceil(F.count("*") / index.shard_rows).alias("blocks")
    )
    shards_df = skew_safe_join(index.table, block_counts_df, ["region"])
    probes_df = skew_safe_join(
        probes_df, shards_df.select(*_SHARD_KEYS, "blocks"), ["region"]
    )

    sides = (
        shards_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        ),
        probes_df.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")),
    )
    num_tiles = index.shards * (num_queries // index.shard_rows + 1)
    # Re-alias the columns with toDF so Spark treats the two sides' keys as distinct attributes.
    left, right = (
        _repartition_and_group(
            side.toDF(*side.columns), (*_SHARD_KEYS, "block"), num_tiles
        )
        for side in sides
    )
    matches_df = left.cogroup(right).applyInArrow(search_tile, _MATCHES_SCHEMA)
    return top_n_per_group(matches_df, ["query_id"], [F.desc("score"), "vec_id"], k)


def _repartition_and_group(
    df: DataFrame, keys: tuple[str, ...], num_groups: int
) -> GroupedData:
    """Repartition explicitly and group by ``keys``.

    The groups are compute-heavy for their size, so Spark would otherwise use too few tasks.
    """
    num_partitions = min(2 * int(num_groups) + 1, get_task_count(df.sparkSession))
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _assign_regions(pivot_counts: np.ndarray, shard_rows: int) -> np.ndarray:
    """Return each pivot's region, grouping consecutive pivots into regions of about one shard."""
    total_rows = max(int(pivot_counts.sum()), 1)
    region_rows = total_rows / math.ceil(total_rows / shard_rows)
    buckets = (
        np.minimum(np.cumsum(pivot_counts) - pivot_counts, total_rows - 1)
        // region_rows
    )
    return np.unique(buckets, return_inverse=True)[1]


def _filter_valid_queries(queries_df: DataFrame, index: PermutationIndex) -> DataFrame:
    return _filter_and_band_vectors(queries_df).filter(
        F.size("embedding") == index.pivots.value.shape[1]
    )


def _filter_and_band_vectors(vectors_df: DataFrame) -> DataFrame:
    """Deduplicate by id, drop invalid vectors and add ``band``, a log-scale bucket of the L2 norm.

    The range of a double spans about 15,000 bands.
    """
    df = deduplicate_by_key(vectors_df.select("vec_id", "embedding"), "vec_id")
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    is_valid = F.forall("embedding", lambda value: F.abs(value) < math.inf) & (
        max_abs > 0
    )

    def log_norm(scale):
        sum_of_squares = F.aggregate(
            "embedding", F.lit(0.0), lambda acc, x: acc + (x / scale) ** 2
        )
        return F.log(scale) + F.log(sum_of_squares) / 2

    band = F.round(bind_once(max_abs, log_norm) / math.log(_BAND_RATIO)).cast("bigint")
    return df.filter(is_valid).withColumn("band", F.when(is_valid, band))


def _sample_vectors(
    valid_df: DataFrame, num_rows: int, width: int, seed: int
) -> tuple[pa.Table, np.ndarray]:
    sample = (
        valid_df.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id")
        .limit(num_rows)
        .toArrow()
    )
    return sample, (
        _lists_to_matrix(sample["embedding"]) if len(sample) else np.empty((0, width))
    )


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pa.chunked_array(lists)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(lists), -1)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _iter_pivot_permutations(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, prefix_length: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches with their nearest ``pivots`` appended, plus distances to all pivots."""
    for batch in batches:
        for start in range(
            0, len(batch) if prefix_length else 0, _PERMUTATION_BATCH_ROWS
        ):
            chunk = batch.slice(start, _PERMUTATION_BATCH_ROWS)
            distances = _l2_normalize(-_lists_to_matrix(chunk["embedding"])) @ pivots.T
            nearest_pivots = np.argpartition(distances, prefix_length - 1, axis=1)[
                :, :prefix_length
            ]
            order = np.argsort(
                np.take_along_axis(distances, nearest_pivots, 1), axis=1, kind="stable"
            )
            permutations = list(
                np.take_along_axis(nearest_pivots, order, 1).astype(np.int32)
            )
            yield chunk.append_column(
                "pivots", pa.array(permutations, pa.list_(pa.int32()))
            ), distances


def _build_shard_postings(rows: pa.Table, num_pivots: int) -> pa.Table:
    """Build one shard row with its distinct vectors, their ids, and a posting list per pivot."""
    rows = rows.sort_by("vec_id")
    vectors, vector_indices = factorize_rows(_lists_to_matrix(rows["embedding"]))
    vector_order = np.argsort(vector_indices, kind="stable")
    id_starts = np.searchsorted(
        vector_indices[vector_order], np.arange(len(vectors) + 1)
    )
    permutations = _lists_to_matrix(rows["pivots"])[vector_order[id_starts[:-1]]]
    postings = np.argsort(permutations, axis=None, kind="stable")
    posting_rows, posting_ranks = np.unravel_index(postings, permutations.shape)
    arrays = {
        "ids": rows["vec_id"].to_numpy()[vector_order],
        "id_starts": id_starts,
        "vectors": vectors,
        "homes": permutations[:, 0],
        "list_starts": np.searchsorted(
            permutations.flat[postings], np.arange(num_pivots + 1)
        ),
        "list_rows": posting_rows.astype(np.int32),
        "list_places": posting_ranks.astype(np.int16),
    }
    shard_key = {name: rows[name][:1] for name in _SHARD_KEYS}
    return pa.table(
        shard_key | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, depth: int
) -> Iterator[tuple]:
    """Yield each query's top matches, with their first pivot and the minimum depth to find them."""

    def read_array(name: str, dtype: str) -> np.ndarray:
        return np.frombuffer(shard[name][0].as_py(), dtype)

    ids = read_array("ids", "i8")
    id_starts = read_array("id_starts", "i8")
    first_pivots = read_array("homes", "i4")
    vectors = read_array("vectors", "f8").reshape(len(first_pivots), -1)
    posting_lists = (
        read_array("list_starts", "i8"),
        read_array("list_rows", "i4"),
        read_array("list_places", "i2"),
    )
    row_indices = np.arange(len(vectors))
    products = np.empty_like(vectors[:depth])
    # Of identical vectors, only the lowest ids can reach the top k, and one may be the query's own.
    id_counts = np.minimum(np.diff(id_starts), k + 1)

    query_matrices = (
        _lists_to_matrix(queries[name]) for name in ("embedding", "pivots")
    )
    for query_id, query_vector, query_pivots in zip(
        queries["vec_id"].to_pylist(), *query_matrices
    ):
        distances = (
            footrule_distances(query_pivots, *posting_lists, len(vectors))
            * len(vectors)
            + row_indices
        )
        candidates = np.argpartition(distances, min(depth, len(vectors)) - 1)[:depth]
        np.multiply(
            vectors.take(candidates, 0, products, "clip"), query_vector, out=products
        )
        scores = products.sum(axis=1)
        candidate_distances = distances[candidates]
        kth = min(k, len(candidates) - 1)
        is_below_cutoff = scores < -np.partition(-scores, kth)[kth]
        candidates = candidates[~is_below_cutoff]
        scores = np.repeat(scores[~is_below_cutoff], id_counts[candidates])
        candidate_ids = ids[concat_ranges(id_starts[candidates], id_counts[candidates])]
        top_k = np.lexsort((candidate_ids, -scores))[: k + 1]
        top_k = top_k[candidate_ids[top_k] != query_id][:k]
        match_rows = np.repeat(candidates, id_counts[candidates])[top_k]
        min_depths = (
            np.searchsorted(np.sort(candidate_distances), distances[match_rows]) + 1
        )
        yield np.full(len(top_k), query_id), candidate_ids[top_k], first_pivots[
            match_rows
        ], min_depths, scores[top_k]


def footrule_distances(
    query_pivots: np.ndarray,
    list_starts: np.ndarray,
    posting_rows: np.ndarray,
    posting_ranks: np.ndarray,
    num_vectors: int,
) -> np.ndarray:
    """Return the footrule distance (sum of pivot rank differences) from a query to each vector.

    A pivot missing from one side is given a rank of twice the prefix length on that side. Every
    vector starts at the distance between disjoint prefixes, and each shared pivot reduces it.
    """
    prefix_length = len(query_pivots)
    list_lengths = list_starts[query_pivots + 1] - list_starts[query_pivots]
    postings = concat_ranges(list_starts[query_pivots], list_lengths)
    missing_rank = 2 * prefix_length
    max_ranks = np.maximum(
        posting_ranks[postings], np.repeat(np.arange(prefix_length), list_lengths)
    )
    reductions = np.bincount(
        posting_rows[postings], 2 * (missing_rank - max_ranks), num_vectors
    )
    return prefix_length * (2 * missing_rank - prefix_length + 1) - reductions
