"""Deduplicate point change records (fixes), which are delivered at least once and in any order.

A fix has ``fix_id``, ``point_id``, ``deleted``, ``x``, ``y`` and ``changed_at``. The latest fix
for a point is the one with the greatest ``changed_at``, with ties going to the greatest ``fix_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest fix for each point, with null coordinates for deletions.

    Uses an aggregation, so a point with very many fixes is reduced before the shuffle and a
    streaming query keeps one row of state per point.
    """
    latest_fix = F.max(F.struct("changed_at", "fix_id", "deleted", "x", "y")).alias(
        "latest"
    )
    latest_df = fixes.groupBy("point_id").agg(latest_fix).select("point_id", "latest.*")
    return latest_df.withColumns(
        {axis: F.when(~F.col("deleted"), F.col(axis)) for axis in "xy"}
    )


def get_unapplied_fixes(fixes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each point's latest fix if it is newer than the last applied one or there is none."""
    version = F.struct("changed_at", "fix_id")
    applied_versions_df = applied.filter(F.col("fix_id").isNotNull()).select(
        "point_id", version.alias("applied")
    )
    joined_df = get_latest_fixes(fixes).join(applied_versions_df, "point_id", "left")
    return joined_df.filter(
        F.col("applied").isNull() | (version > F.col("applied"))
    ).drop("applied")
