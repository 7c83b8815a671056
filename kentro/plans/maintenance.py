"""Incremental maintenance of stored labels and cluster sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kentro.operators.assign import (
    CENTROID_SCHEMA,
    Centroids,
    assign_nearest,
    create_centroid_dataframe,
    snapshot_centroids,
    with_cluster_id,
)
from kentro.operators.fixes import get_unapplied_fixes
from kentro.operators.update import decimal_sum_aggregates, with_mean
from kentro.sinks.files import require_path_absent
from kentro.sinks.tables import KeyedTable, VersionedTable
from kentro.storage import materialize

_CHANGE_SCHEMA = (
    "point_id bigint, x bigint, y bigint, fix_id bigint, changed_at timestamp_ntz"
)
_SUM_COLUMNS = ("n", "sum_x", "sum_y")


class LabelStore:
    """A versioned table of labelled points, stored with the model used for each version.

    A deleted point is kept as a tombstone row with a null cluster, so that a late-arriving older
    change cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._labels = KeyedTable(
            spark,
            f"{folder}/labels",
            f"{_CHANGE_SCHEMA}, cluster_id bigint",
            ["point_id"],
        )
        self._models = VersionedTable(spark, f"{folder}/models", CENTROID_SCHEMA)

    def create(self, points: DataFrame, centroids: Centroids) -> None:
        """Label the points and write the initial version. The folder must not already exist."""
        require_path_absent(self.spark, self.folder)
        model = snapshot_centroids(centroids)
        null_fix_columns = {"fix_id": F.lit(None), "changed_at": F.lit(None)}
        self._commit(assign_nearest(points, model).withColumns(null_fix_columns), model)

    def labels(self) -> DataFrame:
        """Return ``point_id, x, y, cluster_id`` and the last applied ``fix_id``, if any."""
        return self._live().select("point_id", "x", "y", "cluster_id", "fix_id")

    def model(self) -> Centroids:
        return snapshot_centroids(self._models.read([self._labels.version()]))

    def merge(self, fixes: DataFrame) -> None:
        """Apply updates, inserts and deletes. Stale and already applied changes are skipped."""
        changes = materialize(get_unapplied_fixes(fixes, self._labels.read()))
        if not changes.isEmpty():
            model = self.model()
            self._commit(with_cluster_id(changes, model), model)

    def cluster_means(self) -> DataFrame:
        """Recompute each centroid as the mean of its stored points, preserving its ``ord``."""
        sums = (
            self._live()
            .groupBy(F.col("cluster_id").alias("ord"))
            .agg(*decimal_sum_aggregates())
        )
        return with_mean(sums).select("ord", "cx", "cy")

    def roll_out(self, centroids: Centroids) -> DataFrame:
        """Switch to a new model, upserting only the labels that change.

        Returns the changed labels as ``point_id``, ``old_cluster`` and ``new_cluster``.
        """
        model = snapshot_centroids(centroids)
        stored = self._live().withColumnRenamed("cluster_id", "old_cluster")
        relabelled = assign_nearest(stored, model)
        changed = materialize(
            relabelled.filter(F.col("cluster_id") != F.col("old_cluster"))
        )
        self._commit(changed, model)
        return changed.select(
            "point_id", "old_cluster", F.col("cluster_id").alias("new_cluster")
        )

    def _live(self) -> DataFrame:
        return self._labels.read().filter(F.col("cluster_id").isNotNull())

    def _commit(self, updates: DataFrame, model: Centroids) -> None:
        """Write the model before the labels, so that every committed version has a model."""
        version = self._labels.version() + 1
        self._models.write(
            create_centroid_dataframe(self.spark, model).hint("rebalance"), version
        )
        self._labels.upsert(updates, version)


class ClusterSumStore:
    """Versioned per-cluster sums of a point table, stored with the changes applied so far."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        sum_schema = ", ".join(f"{name} bigint" for name in _SUM_COLUMNS)
        self._sums = VersionedTable(
            spark, f"{folder}/sums", f"{CENTROID_SCHEMA}, {sum_schema}"
        )
        self._applied = KeyedTable(
            spark, f"{folder}/applied", _CHANGE_SCHEMA, ["point_id"]
        )

    def create(self, points: DataFrame, centroids: Centroids) -> None:
        """Write the sums for every centroid as version 0. The folder must not already exist."""
        require_path_absent(self.spark, self.folder)
        model = snapshot_centroids(centroids)
        zero_sums = create_centroid_dataframe(self.spark, model).withColumns(
            dict.fromkeys(_SUM_COLUMNS, F.lit(0))
        )
        self._sums.write(
            _apply_deltas(zero_sums, points.withColumn("sign", F.lit(1)), model), 0
        )

    def sums(self, version: int | None = None) -> DataFrame:
        """Return ``ord, cx, cy, n, sum_x, sum_y`` per centroid at ``version`` (default: latest)."""
        return self._sums.read(self._sums.latest() if version is None else [version])

    def apply(self, points: DataFrame, fixes: DataFrame) -> None:
        """Update the sums by subtracting each changed point's old location and adding its new one.

        ``points`` is the table that the store was created from. It is only used to look up the
        old location of points that change for the first time.
        """
        (version,) = self._sums.latest()
        applied = self._applied.read(as_of=version)
        changes = materialize(get_unapplied_fixes(fixes, applied))
        if changes.isEmpty():
            return

        def filter_changed(df: DataFrame) -> DataFrame:
            return df.join(changes, "point_id", "semi").select("point_id", "x", "y")

        old_points = (
            filter_changed(points)
            .join(applied, "point_id", "anti")
            .unionByName(filter_changed(applied))
        )
        deltas = old_points.withColumn("sign", F.lit(-1)).unionByName(
            changes.select("point_id", "x", "y", F.lit(1).alias("sign"))
        )
        # Writing the sums last commits the version. Until then, the changes remain unapplied.
        self._applied.upsert(changes, version + 1)
        current = self.sums(version)
        self._sums.write(
            _apply_deltas(current, deltas, snapshot_centroids(current)), version + 1
        )


def _apply_deltas(sums: DataFrame, deltas: DataFrame, model: Centroids) -> DataFrame:
    """Add each point to its cluster's sums, or subtract it if its ``sign`` is -1."""
    sign = F.col("sign")
    increments = {"n": sign, "sum_x": sign * F.col("x"), "sum_y": sign * F.col("y")}
    signed = assign_nearest(deltas, model).withColumns(
        {"ord": F.col("cluster_id"), **increments}
    )
    grouped = sums.unionByName(signed.select(*sums.columns)).groupBy("ord", "cx", "cy")
    return grouped.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
