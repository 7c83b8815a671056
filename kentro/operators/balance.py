"""Balanced clustering by stable matching of points to capacity-constrained centroids.

Each centroid has a cutoff, the worst proposal that it accepts, and each point proposes to the
nearest centroid that accepts it (Azevedo and Leshno, 2016). A centroid over capacity lowers its
cutoff until it is exactly full. Both sides rank by the same distances, so the lowest new cutoff is
final, and k centroids need at most k adjustments.

Finding an exact cutoff takes several passes, and the next adjustment may change it again. Cutoffs
are therefore first lowered to the proposals of sampled points, which takes one pass per
adjustment. Once few points can still move, they are collected to the driver and matched exactly.
The sample does not affect the result, and the points are never shuffled.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro import limits
from kentro.functions.geometry import as_long, distance
from kentro.functions.nearest import centroid_array
from kentro.model import get_centroid_locations
from kentro.operators.assign import (
    Centroids,
    assign_nearest,
    collect_centroids,
    filter_valid_points,
)
from kentro.operators.blocks import Blocks

# A proposal is a byte string that sorts by exact squared distance, encoded as its quotient and
# remainder on division by four, and then by point id.
_PROPOSAL_DTYPE = np.dtype([("quarter", ">u8"), ("remainder", "u1"), ("point", ">u8")])
_PROPOSAL_BYTES_DTYPE = np.dtype(("S", _PROPOSAL_DTYPE.itemsize))
_MAX_PROPOSAL = b"\xff" * _PROPOSAL_DTYPE.itemsize
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_POINT_SCHEMA = "x bigint, y bigint, id bigint"

# Maps a block of x, y and id to each point's target centroid index and its proposal.
_ProposalFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class _CutoffSearch(NamedTuple):
    """The search interval for a cutoff, from ``low`` to ``high``.

    ``kept`` counts the proposals up to ``low``, which are guaranteed to be accepted.
    """

    kept: int = 0
    low: bytes | None = None
    high: bytes = _MAX_PROPOSAL


def assign_balanced_clusters(
    points: DataFrame, centroids: Centroids, id_column: str = "point_id"
) -> DataFrame:
    """Assign points to clusters so that no cluster gets more than ``ceil(n / k)`` of them.

    Points rank centroids by distance, then by ``ord``. Centroids rank points by distance, then by
    id, which must be unique. The matching is stable: no point and centroid both prefer each other
    to their assignment. Adds ``cluster_id``, its ``distance``, and ``nearest_cluster``, which
    ignores capacity.

    An input with only bigint ``x``, ``y`` and id columns is scanned once. Any other input is
    scanned twice, which preserves its columns without storing or joining them.
    """
    centroid_list = collect_centroids(centroids)
    point_columns = ("x", "y", id_column)
    nearest_df = assign_nearest(points, centroid_list)
    long_columns = [as_long(name) for name in point_columns]
    cutoffs = np.full(len(centroid_list), _MAX_PROPOSAL, _PROPOSAL_BYTES_DTYPE)
    propose = partial(
        _compute_proposals,
        centroids=get_centroid_locations(centroid_list),
        cutoffs=cutoffs,
    )

    with Blocks(
        nearest_df.select(*long_columns),
        lambda batch: _columns_to_matrix(*batch.columns),
        height=3,
    ) as blocks:
        if not blocks.is_empty:
            _solve_cutoffs(blocks, propose, cutoffs, n=blocks.size // len(long_columns))

    @F.arrow_udf("int")
    def assign_centroid_index(x: pa.Array, y: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(propose(_columns_to_matrix(x, y, ids))[0])

    if dict(filter_valid_points(points).dtypes) == dict.fromkeys(
        point_columns, "bigint"
    ):
        schema = f"{_POINT_SCHEMA}, _claimed int"
        matched_df = blocks.map(
            lambda block: (*block, propose(block)[0]), schema, cached=False
        )
        matched_df = matched_df.withColumn(id_column, F.col("id")).select(
            *points.columns, "_claimed"
        )
        assigned_df = assign_nearest(matched_df, centroid_list)
    else:
        assigned_df = nearest_df.withColumn(
            "_claimed", assign_centroid_index(*long_columns)
        )

    label_columns = {
        "cluster_id": F.col("_own.ord"),
        "distance": distance(cx="_own.cx", cy="_own.cy"),
    }
    assigned_df = assigned_df.withColumnRenamed("cluster_id", "nearest_cluster")
    assigned_df = assigned_df.withColumn(
        "_own", centroid_array(centroid_list)[F.col("_claimed")]
    )
    return assigned_df.withColumns(label_columns).drop("_own", "_claimed", "cx", "cy")


def _columns_to_matrix(*columns: pa.Array) -> np.ndarray:
    return np.array([column.to_numpy() for column in columns], dtype=np.int64)


def _compute_proposals(
    block: np.ndarray, centroids: tuple, cutoffs: np.ndarray
) -> tuple:
    x, y, ids = block
    proposals = np.full(len(ids), _MAX_PROPOSAL, _PROPOSAL_BYTES_DTYPE).view(
        _PROPOSAL_DTYPE
    )
    proposals["point"] = id_keys = ids.view(np.uint64) ^ np.uint64(1 << 63)
    min_distance_key = (
        proposals["quarter"].astype(np.uint64),
        proposals["remainder"].copy(),
    )
    assignments = np.zeros(len(ids), np.int32)
    for cluster, ((cx, cy), cutoff) in enumerate(
        zip(centroids, cutoffs.view(_PROPOSAL_DTYPE).tolist())
    ):
        dx, dy = x - cx, y - cy
        quotient = ((dx >> 1) * (dx + 1 >> 1) + (dy >> 1) * (dy + 1 >> 1)).view(
            np.uint64
        )
        distance_key = quotient, ((dx & 1) + (dy & 1)).astype(np.uint8)
        is_better = _lexicographic_less(
            distance_key, min_distance_key
        ) & ~_lexicographic_less(cutoff, (*distance_key, id_keys))
        for target, value in zip(
            (*min_distance_key, assignments), (*distance_key, cluster)
        ):
            np.copyto(target, value, where=is_better)
    proposals["quarter"], proposals["remainder"] = min_distance_key
    return assignments, proposals.view(_PROPOSAL_BYTES_DTYPE)


def _lexicographic_less(left: tuple, right: tuple) -> np.ndarray:
    is_less = False
    for a, b in zip(reversed(left), reversed(right)):
        is_less = (a < b) | (a == b) & is_less
    return is_less


def _solve_cutoffs(
    blocks: Blocks, propose: _ProposalFn, cutoffs: np.ndarray, n: int
) -> None:
    """Lower ``cutoffs`` in place until the ``n`` points are balanced across the centroids.

    ``propose`` reads the same ``cutoffs`` array. Each sample of movable points is reused until it
    no longer lowers any cutoff.
    """
    capacity = -(-n // len(cutoffs))
    max_collected = limits.SELECTION_KEYS * len(cutoffs)
    searches, num_movable = [_CutoffSearch()] * len(cutoffs), n
    for seed in itertools.count(1):
        fraction = max_collected / num_movable
        sample = _sample_movable_points(blocks, propose, searches, fraction, seed)
        if num_movable <= max_collected:
            _finalize_cutoffs(sample, propose, searches, cutoffs, capacity)
            return
        for proposals_by_cluster in _iter_sample_proposals(sample, propose, cutoffs):
            pivots = [
                _choose_pivots(proposals, search, capacity, fraction)
                for proposals, search in zip(proposals_by_cluster, searches)
            ]
            sizes, searches = _narrow_searches(
                blocks, propose, searches, pivots, capacity
            )
            if max(sizes) <= capacity:
                return
            num_movable = n - sum(search.kept for search in searches)
            upper_bounds = np.array(
                [search.high for search in searches], _PROPOSAL_BYTES_DTYPE
            )
            for proposals, size, upper_bound, cutoff in zip(
                proposals_by_cluster, sizes, upper_bounds, cutoffs
            ):
                if size > capacity:
                    _check_duplicate_ids(proposals, size, cutoff, upper_bound)
            if num_movable <= max_collected or (upper_bounds == cutoffs).all():
                break
            cutoffs[:] = upper_bounds


def _iter_unresolved_indices(
    assignments: np.ndarray, proposals: np.ndarray, searches: list[_CutoffSearch]
) -> Iterator:
    """Yield, for each centroid, the indices of the proposals that it may still reject."""
    for cluster, search in enumerate(searches):
        indices = np.flatnonzero(assignments == cluster)
        yield (
            indices if search.low is None else indices[proposals[indices] > search.low]
        )


def _sample_mask(proposals: np.ndarray, fraction: float, seed: int = 1) -> np.ndarray:
    """Return a mask that selects about ``fraction`` of the proposals by hashing the point id."""
    hashed = (
        proposals.view(_PROPOSAL_DTYPE)["point"] + np.uint64(seed)
    ) * _HASH_MULTIPLIER
    return (hashed ^ hashed >> 32) * _HASH_MULTIPLIER / 2.0**64 <= fraction


def _sample_movable_points(
    blocks: Blocks,
    propose: _ProposalFn,
    searches: list[_CutoffSearch],
    fraction: float,
    seed: int,
) -> np.ndarray:
    """Collect about ``fraction`` of the movable points as one block; all if ``fraction >= 1``."""

    def sample_block(block: np.ndarray) -> np.ndarray:
        assignments, proposals = propose(block)
        movable_indices = np.concatenate(
            list(_iter_unresolved_indices(assignments, proposals, searches))
        )
        return block[
            :, movable_indices[_sample_mask(proposals[movable_indices], fraction, seed)]
        ]

    return _columns_to_matrix(
        *blocks.map(sample_block, _POINT_SCHEMA).toArrow().columns
    )


def _iter_sample_proposals(
    sample: np.ndarray, propose: _ProposalFn, cutoffs: np.ndarray
) -> Iterator[list]:
    """Yield the sample's sorted proposals per centroid, updated each time the cutoffs change."""
    assignments, proposals = propose(sample)
    while True:
        yield [
            np.sort(proposals[assignments == cluster])
            for cluster in range(len(cutoffs))
        ]
        is_rejected = proposals > cutoffs[assignments]
        assignments[is_rejected], proposals[is_rejected] = propose(
            sample[:, is_rejected]
        )


def _choose_pivots(
    proposals: np.ndarray, search: _CutoffSearch, capacity: int, fraction: float
) -> np.ndarray:
    """Choose the sampled proposals to rank: all near the expected cutoff, and a few elsewhere."""
    unresolved = proposals if search.low is None else proposals[proposals > search.low]
    ranks = np.arange(len(unresolved))
    rank_error = math.isqrt(limits.SELECTION_KEYS)
    is_near_cutoff = abs(ranks - (capacity - search.kept) * fraction) <= 4 * rank_error
    return unresolved[is_near_cutoff | (ranks[::-1] % rank_error == 0)]


def _narrow_searches(
    blocks: Blocks,
    propose: _ProposalFn,
    searches: list[_CutoffSearch],
    pivots: list[np.ndarray],
    capacity: int,
) -> tuple[np.ndarray, list[_CutoffSearch]]:
    """Return each centroid's proposal count and its search narrowed by the ranks of ``pivots``."""
    num_buckets = max(map(len, pivots)) + 1

    def count_proposals(block: np.ndarray) -> np.ndarray:
        assignments, proposals = propose(block)
        pivots_and_indices = zip(
            pivots, _iter_unresolved_indices(assignments, proposals, searches)
        )
        bucket_counts = [
            np.bincount(
                cluster_pivots.searchsorted(proposals[indices]), minlength=num_buckets
            )
            for cluster_pivots, indices in pivots_and_indices
        ]
        accepted_counts = np.bincount(assignments, minlength=len(searches)) - np.sum(
            bucket_counts, axis=1
        )
        return np.column_stack([accepted_counts, bucket_counts]).astype(float)

    # Doubles hold counts exactly up to 2**53 and are much faster to collect than decimals.
    totals = blocks.total(
        count_proposals, (len(searches), num_buckets + 1), exact=False
    ).astype(np.int64)
    sizes = totals.sum(axis=1)
    # A rejected point may displace another, starting a rejection chain. Proposals get worse along
    # a chain, so it displaces at most one point per centroid. Each excess proposal starts one chain.
    safe_rank = capacity - np.maximum(sizes - capacity, 0).sum()
    narrowed = []
    for search, cluster_pivots, ranks in zip(searches, pivots, totals.cumsum(axis=1)):
        edges = [search.low, *cluster_pivots.tolist(), search.high]
        ranks = ranks[: len(cluster_pivots) + 1]
        low = ranks[1:].searchsorted(safe_rank, side="right")
        high = ranks.searchsorted(capacity)
        narrowed.append(_CutoffSearch(int(ranks[low]), edges[low], edges[high]))
    return sizes, narrowed


def _finalize_cutoffs(
    movable_points: np.ndarray,
    propose: _ProposalFn,
    searches: list[_CutoffSearch],
    cutoffs: np.ndarray,
    capacity: int,
) -> None:
    """Set the exact cutoffs in place, given all points that can still move."""
    for proposals_by_cluster in _iter_sample_proposals(
        movable_points, propose, cutoffs
    ):
        sizes = np.array(
            [
                search.kept + len(proposals)
                for search, proposals in zip(searches, proposals_by_cluster)
            ]
        )
        if max(sizes) <= capacity:
            return
        for cluster in np.flatnonzero(sizes > capacity):
            proposals, search = proposals_by_cluster[cluster], searches[cluster]
            accepted = proposals[: capacity - search.kept]
            new_cutoff = max([search.low or b"", *accepted[-1:]])
            _check_duplicate_ids(
                proposals, sizes[cluster], cutoffs[cluster], new_cutoff
            )
            cutoffs[cluster] = new_cutoff


def _check_duplicate_ids(
    proposals: np.ndarray, size: int, cutoff: bytes, new_cutoff: bytes
) -> None:
    """Raise if an over-capacity centroid has duplicate proposals at its new cutoff.

    No cutoff can separate equal proposals. When the cutoff decreases, a sample of the centroid's
    ``size`` proposals is also checked for duplicates.
    """
    fraction = limits.SELECTION_KEYS / size if new_cutoff < cutoff else 0
    to_check = proposals[(proposals == new_cutoff) | _sample_mask(proposals, fraction)]
    if (to_check[1:] == to_check[:-1]).any():
        raise ValueError("points share an id, so no centroid can choose between them")
