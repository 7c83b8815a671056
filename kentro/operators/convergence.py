"""Centroid shift and convergence checks, between two centroid lists or across run histories.

A history table has ``iteration`` (1-based), ``ord``, ``cx`` and ``cy``, plus key columns that
identify the run. Centroids are never matched by ``ord``, as it is reassigned in every iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kentro import limits
from kentro.functions.geometry import as_long, distance, distance_sort_keys
from kentro.operators.nearest_join import nearest_join
from kentro.operators.skew import (
    split_by_group_size,
    null_safe_join,
    skew_safe_join,
    with_group_row_index,
    top_n_per_group,
)
from kentro.storage import materialize, measure

RUN_KEYS = ("run_id",)


def centroid_shift(
    previous: DataFrame, current: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``shift`` to each current centroid: its distance to the nearest previous one.

    Centroids are compared within each ``by`` group. The shift is null if the group has no previous
    centroids.
    """
    group_keys = [*by, F.lit(0).alias("_list")]
    old_df = previous.select(*group_keys, _old_centroid_struct())
    new_df = current.select(*group_keys, _new_centroid_struct(current))
    combined_df = old_df.unionByName(new_df, allowMissingColumns=True)
    return _with_nearest_parent(combined_df, [*by, "_list"]).drop("parent")


def _old_centroid_struct() -> Column:
    return F.struct(*(as_long(name).alias(name) for name in ("ord", "cx", "cy"))).alias(
        "_old"
    )


def _new_centroid_struct(current: DataFrame) -> Column:
    fields = (as_long(c).alias(c) if c in ("cx", "cy") else c for c in current.columns)
    return F.struct(*fields).alias("_new")


def _match_history_parents(history: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Match each centroid to the nearest one in the previous iteration, in a single scan.

    Each row is emitted twice: as ``_new`` in its own iteration and as ``_old`` in the next.
    """
    iteration_offset = F.col("_later")
    combined_df = history.withColumn("_later", F.explode(F.lit([0, 1]))).select(
        *run_keys,
        (F.col("iteration") + iteration_offset).alias("iteration"),
        F.when(iteration_offset == 1, _old_centroid_struct()).alias("_old"),
        F.when(iteration_offset == 0, _new_centroid_struct(history)).alias("_new"),
    )
    return _with_nearest_parent(combined_df, [*run_keys, "iteration"])


def _with_nearest_parent(combined_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each ``_new`` row with ``parent``, the ``ord`` of its nearest ``_old``, and ``shift``.

    Small groups are aggregated into one row and compared in the JVM. Large groups use a
    nearest-neighbour join.
    """
    small_groups_df, large_groups_df = split_by_group_size(
        combined_df, by, limits.COMPARED_CENTROIDS
    )
    grouped = small_groups_df.repartition(*by).groupBy(*by)
    grouped = grouped.agg(
        *(F.collect_list(side).alias(side) for side in ("_old", "_new"))
    )
    exploded_df = grouped.withColumn("_new", F.explode("_new"))
    x, y = F.col("_new.cx"), F.col("_new.cy")

    def squared_distance_to(old: Column) -> Column:
        return (x - old["cx"]) ** 2 + (y - old["cy"]) ** 2

    def sort_key(old: Column) -> Column:
        return F.array(*distance_sort_keys(x, y, old["cx"], old["cy"]), old["ord"])

    columns = combined_df.schema["_new"].dataType.names
    matched_df = exploded_df.select(
        *(name if name in by else F.col("_new")[name].alias(name) for name in columns),
        F.array_min(F.transform("_old", sort_key))[2].alias("parent"),
        F.sqrt(F.array_min(F.transform("_old", squared_distance_to))).alias("shift"),
    )
    return (
        matched_df
        if large_groups_df is None
        else matched_df.unionByName(_match_parents_by_join(large_groups_df, by))
    )


def _match_parents_by_join(combined_df: DataFrame, by: Sequence[str]) -> DataFrame:
    old_df = combined_df.filter(F.col("_old").isNotNull()).select(*by, "_old.*")
    new_df = combined_df.filter(F.col("_new").isNotNull()).select(*by, "_new")
    joined_df = nearest_join(
        new_df.withColumns({"x": F.col("_new.cx"), "y": F.col("_new.cy")}), old_df, by
    )
    return joined_df.select(
        "_new.*", F.col("cluster_id").alias("parent"), distance().alias("shift")
    )


def has_converged(
    previous: DataFrame, current: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return one row with ``max_shift`` and ``converged``, true if all shifts are within threshold.

    The check is asymmetric: a dropped centroid is not detected, and an empty ``current`` passes.
    """
    not_converged = F.col("shift").isNull() | (F.col("shift") > threshold)
    return centroid_shift(previous, current).agg(
        F.max("shift").alias("max_shift"),
        (F.count_if(not_converged) == 0).alias("converged"),
    )


def compute_centroid_shifts(
    history: DataFrame, run_keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Return every centroid from iteration 2 on, with its ``shift`` from the previous iteration."""
    return (
        _match_history_parents(history, run_keys)
        .filter(F.col("iteration") >= 2)
        .drop("parent")
    )


def compute_iteration_shifts(
    history: DataFrame, run_keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Return ``k`` and ``max_shift`` for each saved iteration.

    ``max_shift`` is null if the previous iteration is missing.
    """
    grouped_shifts = _match_history_parents(history, run_keys).groupBy(
        *run_keys, "iteration"
    )
    return grouped_shifts.agg(
        F.count("*").alias("k"), F.max("shift").alias("max_shift")
    )


def settled_within(threshold: float) -> Column:
    """Return a non-null boolean column that is true when ``max_shift <= threshold``."""
    return F.coalesce(F.col("max_shift") <= threshold, F.lit(False))


def summarise_runs(
    history: DataFrame, threshold: float = 0.5, run_keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Return each run's final state and the first iteration at which it converged."""
    convergence_df = compute_iteration_shifts(history, run_keys).withColumn(
        "converged", settled_within(threshold)
    )
    return convergence_df.groupBy(*run_keys).agg(
        F.max("iteration").alias("iterations"),
        *(
            F.max_by(name, "iteration").alias(name)
            for name in ("k", "max_shift", "converged")
        ),
        F.min(F.when(F.col("converged"), F.col("iteration"))).alias("first_converged"),
    )


def centroid_lineage(
    history: DataFrame, run_keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Trace each centroid through its nearest predecessors to get a stable id within its run.

    Adds ``origin_iteration`` and ``origin_ord``, which identify the root of the lineage, and the
    cumulative distance ``travelled``. A lineage restarts after a missing iteration. Uses pointer
    jumping, so a run of n iterations takes about log2(n) passes.
    """
    is_origin = F.col("parent").isNull()
    lineage_columns = {
        "origin_iteration": F.when(is_origin, F.col("iteration")).otherwise(
            F.col("iteration") - 1
        ),
        "origin_ord": F.coalesce("parent", "ord"),
        "travelled": F.coalesce("shift", F.lit(0.0)),
        "complete": is_origin,
    }
    lineage_df = _match_history_parents(history, run_keys).withColumns(lineage_columns)
    lineage_df, num_incomplete = measure(
        lineage_df.drop("parent", "shift"), ~F.col("complete")
    )

    join_keys = [*run_keys, "origin_iteration", "origin_ord"]
    lineage_updates = {name: F.col("ancestor")[name] for name in lineage_columns}
    lineage_updates["travelled"] += F.col("travelled")
    while num_incomplete:
        ancestors_df = lineage_df.select(
            *run_keys, "iteration", "ord", F.struct(*lineage_columns)
        ).toDF(*join_keys, "ancestor")
        updated_df = (
            skew_safe_join(lineage_df, ancestors_df, join_keys)
            .withColumns(lineage_updates)
            .drop("ancestor")
        )
        lineage_df, num_incomplete = measure(updated_df, ~F.col("complete"))
    return lineage_df.drop("complete")


def run_diagnostics(
    history: DataFrame, run_keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Report what the convergence check misses: lost clusters, missing iterations and cycles.

    ``first_repeat`` is the first iteration whose ordered centroid list already occurred, ``period``
    iterations earlier. Lists are compared by 128-bit fingerprints to avoid collecting a whole list
    into one row.
    """
    indexed_df = with_group_row_index(
        history, [*run_keys, "iteration"], ["ord"], "position"
    )
    fingerprint = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(salt), "position", "cx", "cy"))
            for salt in range(2)
        )
    )
    iterations = indexed_df.groupBy(*run_keys, "iteration")
    iterations = materialize(
        iterations.agg(F.count("*").alias("k"), fingerprint.alias("fingerprint"))
    )

    run_stats_df = iterations.groupBy(*run_keys).agg(
        (F.min_by("k", "iteration") - F.max_by("k", "iteration")).alias(
            "lost_clusters"
        ),
        (
            F.greatest(F.max("iteration"), F.lit(0))
            - F.count_if(F.col("iteration") >= 1)
        ).alias("missing_iterations"),
    )
    fingerprint_keys = [*run_keys, "k", "fingerprint"]
    cycles_df = (
        top_n_per_group(iterations, fingerprint_keys, ["iteration"], 2)
        .groupBy(*fingerprint_keys)
        .agg(F.min("iteration").alias("first"), F.max("iteration").alias("second"))
        .filter(F.col("second") > F.col("first"))
        .groupBy(*run_keys)
        .agg(
            F.min("second").alias("first_repeat"),
            F.min_by(F.col("second") - F.col("first"), "second").alias("period"),
        )
    )
    return null_safe_join(run_stats_df, cycles_df, run_keys, "left")
