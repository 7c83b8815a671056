"""Versioned Parquet tables.

A version is committed once its folder has a ``_SUCCESS`` marker, written by Spark or, failing that,
by this module. A failed write therefore leaves the table unchanged, and rewriting a version is
idempotent. Each table supports only one writer at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kentro import storage
from kentro.operators.skew import null_safe_join
from kentro.sinks.files import safe_overwrite_writer

Schema = StructType | str

# Number of recent versions tracked in a table's manifest file to avoid directory listings.
_RECENT_VERSIONS = 32


class VersionedTable:
    """An append-only table stored as one ``version=N`` folder per version."""

    def __init__(self, spark: SparkSession, folder: str, schema: Schema) -> None:
        self.spark, self.folder = spark, folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self, up_to: float = math.inf, after: int = -1) -> list[int]:
        """Return the committed versions in ``(after, up_to]``, oldest first."""
        return list(self._newest_first(up_to, after))[::-1]

    def latest(self, up_to: float = math.inf) -> list[int]:
        """Return the latest committed version as a one-element list, or an empty list."""
        return list(islice(self._newest_first(up_to, -1), 1))

    def write(self, rows: DataFrame, version: int) -> None:
        started_versions, tracked_from = self._recent() or (self._listed(), 0)
        started_versions = sorted({*started_versions, version})
        if len(started_versions) > _RECENT_VERSIONS:
            started_versions = started_versions[-_RECENT_VERSIONS:]
            tracked_from = max(tracked_from, started_versions[0])
        manifest = {"begun": started_versions, "listed_below": tracked_from}
        storage.write_json(self.spark, f"{self.folder}/_recent.json", manifest)

        folder = self._version_folder(version)
        typed_df = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        safe_overwrite_writer(typed_df, folder).parquet(folder)
        if not self._is_complete(version):
            storage.write_small_file(self.spark, f"{folder}/_SUCCESS", "")

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        versions = self.versions() if versions is None else versions
        if not versions:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._version_folder, versions)
        )

    def _newest_first(self, up_to: float, after: int) -> Iterator[int]:
        """Yield the committed versions in ``(after, up_to]``, newest first.

        The folder is listed only if the range includes versions that the manifest does not track.
        """
        started_versions, tracked_from = self._recent() or ([], math.inf)
        in_range = (
            v
            for v in reversed(started_versions)
            if max(after + 1, tracked_from) <= v <= up_to
        )
        yield from filter(self._is_complete, in_range)
        if after + 1 < tracked_from:
            older_versions = (
                version
                for version in reversed(self._listed())
                if version < tracked_from
            )
            yield from (
                version for version in older_versions if after < version <= up_to
            )

    def _recent(self) -> tuple[list[int], int] | None:
        """Return the manifest's versions and the version it tracks from, or None if unavailable.

        The manifest records every write that was started, including uncommitted ones.
        """
        manifest = storage.read_json(self.spark, f"{self.folder}/_recent.json")
        return manifest and (manifest["begun"], manifest["listed_below"])

    def _listed(self) -> list[int]:
        markers = storage.glob(self.spark, f"{self.folder}/version=*/_SUCCESS")
        return sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def _is_complete(self, version: int) -> bool:
        return storage.exists(self.spark, f"{self._version_folder(version)}/_SUCCESS")

    def _version_folder(self, version: int) -> str:
        return f"{self.folder}/version={version}"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus later change sets.

    An upsert writes only the changed rows. Once ``max_changes`` change sets have accumulated, they
    are compacted into a new snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Schema,
        keys: Sequence[str],
        max_changes: int = 16,
    ) -> None:
        self.keys, self.max_changes = keys, max_changes
        self._snapshots = VersionedTable(spark, f"{folder}/snapshots", schema)
        self._changes = VersionedTable(spark, f"{folder}/changes", schema)

    def version(self) -> int:
        """Return the latest committed version, or -1 if nothing has been written."""
        return max([-1, *self._snapshots.latest(), *self._changes.latest()])

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows`` as the given version. The input must have at most one row per key."""
        snapshot, changes = self._parts(version - 1)
        if len(changes) >= self.max_changes:
            self._snapshots.write(self.read(changes[-1]), changes[-1])
        (self._changes if snapshot else self._snapshots).write(rows, version)

    def accumulate(self, increments: DataFrame, version: int) -> None:
        """Add ``increments`` to the stored totals by key and upsert them as the given version."""
        existing_df = self.read(version - 1)
        matched_df = null_safe_join(
            existing_df, increments.select(*self.keys), self.keys, "semi"
        )
        sums = (
            F.sum(name).alias(name) for name in existing_df.drop(*self.keys).columns
        )
        self.upsert(
            increments.unionByName(matched_df).groupBy(*self.keys).agg(*sums), version
        )

    def read(self, as_of: float = math.inf) -> DataFrame:
        snapshot, changes = self._parts(as_of)
        snapshot_df = self._snapshots.read(snapshot)
        if not changes:
            return snapshot_df
        changes_df = self._changes.read(changes)
        if len(changes) > 1:
            version = F.regexp_extract(
                "_metadata.file_path", r"version=(\d+)/[^/]*$", 1
            )
            latest_row = F.max_by(
                F.struct(*snapshot_df.columns), version.cast("bigint")
            ).alias("_newest")
            changes_df = (
                changes_df.groupBy(*self.keys).agg(latest_row).select("_newest.*")
            )
        return null_safe_join(
            snapshot_df, changes_df.select(*self.keys), self.keys, "anti"
        ).unionByName(changes_df)

    def _parts(self, as_of: float) -> tuple[list[int], list[int]]:
        """Return the versions of the latest snapshot, if any, and of the change sets after it."""
        snapshot = self._snapshots.latest(as_of)
        return snapshot, self._changes.versions(as_of, after=max(snapshot, default=-1))
