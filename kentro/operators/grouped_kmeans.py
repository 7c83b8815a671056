"""Fit one k-means model per group, for a large number of groups with heavily skewed sizes.

Models are stored in a DataFrame, so there is no limit on their number. A group that fits in one
block is fitted entirely within one task. Larger groups are split across blocks and iterate together.
If their combined centroids fit within the size limit for one model, the centroids are shipped with
the tasks and each iteration is a single Spark job. Otherwise they are joined to the blocks.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro import limits
from kentro.arrow import Records, map_blocks, create_small_dataframe, stack_fields
from kentro.errors import EmptyModelError
from kentro.functions.geometry import as_long, distance, format_pair
from kentro.functions.kernels import (
    make_cluster_aggregator,
    find_run_starts,
    z_order_argsort,
)
from kentro.functions.nearest import centroid_array
from kentro.model import Fit, KMeansStep, StopRule
from kentro.operators.assign import Centroids, collect_centroids, filter_valid_points
from kentro.operators.blocks import Blocks, decode, encode
from kentro.operators.kmeans import MODEL_COLUMNS, fit_centroids
from kentro.operators.skew import (
    split_by_group_size,
    collect_rows_by_key,
    skew_safe_join_with_size,
    null_safe_join,
    skew_safe_join,
    estimate_row_bytes,
    split_groups_into_blocks,
)
from kentro.operators.steps import to_centroid_matrix
from kentro.operators.update import with_mean
from kentro.storage import materialize, measure

_MODEL_SCHEMA = (
    "ord bigint, cx bigint, cy bigint, n bigint, iterations bigint, converged boolean"
)
_TOTALS_SCHEMA = (
    "cx bigint, cy bigint, n bigint, sum_x decimal(28,0), sum_y decimal(28,0)"
)


def fit_groups(
    points: DataFrame,
    by: Sequence[str],
    initial_centroids: Centroids,
    rule: StopRule = StopRule(),
) -> DataFrame:
    """Fit each group independently and return its final ``by, ord, cx, cy, n, iterations, converged``.

    ``initial_centroids`` is either one list shared by all groups, or a DataFrame with the ``by``
    columns and any number of centroids per group. A group with no points or no initial centroids
    produces no rows.
    """
    points = filter_valid_points(points).select(*by, "x", "y")
    if not (
        isinstance(initial_centroids, DataFrame)
        and set(by) <= set(initial_centroids.columns)
    ):
        shared_centroids = collect_centroids(initial_centroids)
        if not shared_centroids:
            raise EmptyModelError("the start list has no centroids")
        centroids_col = centroid_array(shared_centroids)
        return _fit_small_models(
            points, by, lambda df: df.withColumn("centroids", centroids_col), rule
        )

    small_models, large_models = split_by_group_size(
        materialize(initial_centroids), by, limits.JOIN_CENTROIDS
    )
    centroid_struct = F.struct(
        *(as_long(name).alias(name) for name in ("ord", "cx", "cy"))
    )
    centroid_lists = small_models.groupBy(*by).agg(
        F.sort_array(F.collect_list(centroid_struct)).alias("centroids")
    )
    small_results = _fit_small_models(
        points, by, lambda df: skew_safe_join(df, centroid_lists, by), rule
    )
    large_results = (
        ()
        if large_models is None
        else _fit_large_models(points, by, large_models, rule)
    )
    return reduce(DataFrame.unionByName, large_results, small_results)


def _fit_large_models(
    points: DataFrame, by: Sequence[str], initial_centroids: DataFrame, rule: StopRule
) -> Iterator[DataFrame]:
    """Fit the groups whose centroid lists are too large for a single row.

    Each such model saturates the Spark cluster on its own, so they are fitted one at a time.
    """
    for key in initial_centroids.select(*by).distinct().toLocalIterator():
        key_literals = {
            name: F.lit(key[name]).cast(points.schema[name].dataType) for name in by
        }
        in_group = reduce(
            operator.and_,
            (F.col(name).eqNullSafe(value) for name, value in key_literals.items()),
        )
        yield fit_centroids(
            points.filter(in_group), initial_centroids.filter(in_group), rule
        ).withColumns(key_literals)


def _fit_small_models(
    points: DataFrame,
    by: Sequence[str],
    with_initial_centroids: Callable,
    rule: StopRule,
) -> DataFrame:
    """Fit the groups whose centroid lists fit in a single row.

    ``with_initial_centroids`` adds each group's initial ``centroids`` array to a DataFrame.
    """
    small_groups, large_groups = split_by_group_size(
        points, by, limits.GROUP_FIT_POINTS
    )
    group_blocks = with_initial_centroids(
        collect_rows_by_key(small_groups, by, "x", "y", F.lit(1).alias("n"))
    )
    fitted = map_blocks(
        group_blocks, by, ["rows", "centroids"], _make_fit_kernel(rule), _MODEL_SCHEMA
    )
    if large_groups is None:
        return fitted
    group_ids = (
        large_groups.select(*by)
        .distinct()
        .withColumn("_group", F.monotonically_increasing_id())
    )
    centroid_lists, centroid_count = measure(
        with_initial_centroids(group_ids), F.size("centroids")
    )
    if centroid_count <= limits.MODEL_CENTROIDS:
        return fitted.unionByName(
            _fit_group_batch(large_groups, centroid_lists, by, rule)
        )
    weighted_points = materialize(
        large_groups.groupBy(*by, "x", "y").agg(F.count("*").alias("n"))
    )
    blocks = split_groups_into_blocks(
        weighted_points, by, ["x", "y"], limits.GROUP_FIT_POINTS
    )
    blocks = collect_rows_by_key(blocks, [*by, "block"], "x", "y", "n")
    return reduce(
        DataFrame.unionByName,
        _fit_distributed(blocks, centroid_lists, by, rule),
        fitted,
    )


def _build_block(locations: Records) -> np.ndarray:
    block = stack_fields(locations, ["x", "y", "n"], np.int64)
    return block.take(z_order_argsort(block[:2]), axis=1)


def _make_fit_kernel(rule: StopRule) -> Callable:
    def kernel(locations: Records, initial_centroids: Records) -> Iterator[Sequence]:
        compute_totals = make_cluster_aggregator(_build_block(locations))
        fit = Fit(
            zip(initial_centroids["cx"].tolist(), initial_centroids["cy"].tolist()),
            rule,
        )
        while not fit.finished:
            centroids = fit.centroids
            fit.steps.append(
                KMeansStep.from_totals(
                    centroids, compute_totals(to_centroid_matrix(centroids))
                )
            )
        yield list(zip(*_iter_model_rows(fit)))

    return kernel


def _iter_model_rows(fit: Fit) -> Iterator[tuple]:
    for position, cluster in enumerate(fit.steps[-1].clusters):
        yield position, *cluster.mean, cluster.n, fit.iterations, fit.converged


def _fit_group_batch(
    points: DataFrame, centroid_lists: DataFrame, by: Sequence[str], rule: StopRule
) -> DataFrame:
    """Fit the groups in ``centroid_lists`` together, keeping their models on the driver.

    Each group needs a ``_group`` id, and the total centroid count must be within one model's limit.
    """
    initial_rows = centroid_lists.select(
        "_group", "centroids.cx", "centroids.cy"
    ).collect()
    fits = {group_id: Fit(zip(cx, cy), rule) for group_id, cx, cy in initial_rows}
    group_ids = centroid_lists.select(*by, "_group")
    weighted_points = (
        null_safe_join(points, F.broadcast(group_ids), by)
        .groupBy("x", "y", "_group")
        .count()
    )

    def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
        matrix = np.array(
            [column.to_numpy() for column in batch.columns], dtype=np.int64
        )
        order = z_order_argsort(matrix[:2])
        return matrix.take(order[matrix[3, order].argsort(kind="stable")], axis=1)

    with Blocks(
        weighted_points.select("x", "y", "count", "_group"), to_matrix, height=4
    ) as blocks:
        while active_fits := {
            group_id: fit for group_id, fit in fits.items() if not fit.finished
        }:
            _step_group_batch(blocks, active_fits)
    rows = (
        (group_id, *row)
        for group_id, fit in fits.items()
        for row in _iter_model_rows(fit)
    )
    models = create_small_dataframe(
        points.sparkSession, rows, f"_group bigint, {_MODEL_SCHEMA}"
    )
    return group_ids.join(F.broadcast(models), "_group").drop("_group")


def _step_group_batch(blocks: Blocks, fits: dict[int, Fit]) -> None:
    end_offsets = list(accumulate(len(fit.centroids) for fit in fits.values()))
    matrices = (to_centroid_matrix(fit.centroids) for fit in fits.values())
    models = dict(zip(fits, zip(matrices, end_offsets)))
    shape = (end_offsets[-1], 3)

    def kernel(block: np.ndarray) -> np.ndarray:
        totals = np.zeros(shape, dtype=object)
        for group_block in np.hsplit(block, find_run_starts(block[3])[1:]):
            if model := models.get(group_block[3, 0]):
                centroids, end = model
                totals[end - centroids.shape[1] : end] += make_cluster_aggregator(
                    group_block
                )(centroids)
        return totals

    totals = np.split(blocks.total(kernel, shape, exact=True), end_offsets[:-1])
    for fit, group_totals in zip(fits.values(), totals):
        fit.steps.append(KMeansStep.from_totals(fit.centroids, group_totals))


def _encode_block_kernel(locations: Records) -> Iterator[Sequence]:
    yield ([encode(_build_block(locations))],)


def _block_totals_kernel(packed: pa.Buffer, model: Records) -> Iterator[Sequence]:
    centroids = stack_fields(model, ["cx", "cy"], np.int64)
    yield (*centroids, *make_cluster_aggregator(decode(packed))(centroids).T.tolist())


def _fit_distributed(
    blocks: DataFrame, centroid_lists: DataFrame, by: Sequence[str], rule: StopRule
) -> list[DataFrame]:
    """Iterate until all groups finish and return their models, batched by final iteration."""
    blocks = map_blocks(
        blocks, by, ["rows"], _encode_block_kernel, "packed binary"
    ).persist()
    try:
        (active_models, active_bytes), results = (
            measure(centroid_lists, estimate_row_bytes(centroid_lists)),
            [],
        )
        for iteration in count(1):
            if not active_bytes:
                return results
            centroid_lists = active_models.select(*by, "centroids")
            joined = skew_safe_join_with_size(
                blocks,
                centroid_lists,
                active_bytes,
                by,
                "inner",
                limits.GROUP_FIT_POINTS,
            )
            totals = map_blocks(
                joined,
                by,
                ["packed", "centroids"],
                _block_totals_kernel,
                _TOTALS_SCHEMA,
            )
            is_finished = F.when(F.col("converged"), rule.stops(iteration, True))
            is_finished = is_finished.otherwise(rule.stops(iteration, False))
            models = _update_models(totals, by, rule.threshold)
            models, active_bytes = measure(
                models, F.when(~is_finished, estimate_row_bytes(models))
            )
            active_models = models.filter(~is_finished)
            if rule.stops(iteration, True):
                finished_models = models.filter(is_finished).withColumn(
                    "iterations", F.lit(iteration).cast("bigint")
                )
                results.append(
                    finished_models.select("*", F.inline("centroids")).select(
                        *by, *MODEL_COLUMNS
                    )
                )
    finally:
        blocks.unpersist()


def _update_models(totals: DataFrame, by: Sequence[str], threshold: float) -> DataFrame:
    """Aggregate per-block totals into each group's updated ``centroids`` and ``converged`` flag."""
    sums = totals.groupBy(*by, "cx", "cy")
    sums = sums.agg(*(F.sum(name).alias(name) for name in ("n", "sum_x", "sum_y")))
    updated = with_mean(
        sums.withColumns({"text": format_pair(), "old": F.struct("cx", "cy")})
    )
    non_empty_cluster = F.when(F.col("n") > 0, F.struct("text", "cx", "cy", "n"))
    centroid_lists = updated.groupBy(*by).agg(
        F.sort_array(F.collect_list(non_empty_cluster)).alias("new"),
        F.collect_list("old").alias("old"),
    )

    def with_ordinal(centroid: Column, position: Column) -> Column:
        return centroid.withField("ord", as_long(position)).dropFields("text")

    def is_converged(centroid: Column) -> Column:
        distances = F.transform(
            "old",
            lambda old: distance(centroid["cx"], centroid["cy"], old["cx"], old["cy"]),
        )
        return F.array_min(distances) <= threshold

    return centroid_lists.select(
        *by,
        F.transform("new", with_ordinal).alias("centroids"),
        F.forall("new", is_converged).alias("converged"),
    )
