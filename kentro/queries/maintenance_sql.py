"""DuckDB reference queries for ``kentro.queries.maintenance``, using full recomputation."""

from kentro.queries.common_sql import (
    LATEST_FIXES,
    VALID_POINTS,
    assign_nearest_sql,
    start_list,
)

_CHANGED_POINTS = f"""
SELECT point_id, x::BIGINT AS x, y::BIGINT AS y, fix_id FROM (
    SELECT point_id, x, y, fix_id FROM ({LATEST_FIXES}) WHERE NOT deleted
    UNION ALL
    SELECT point_id, x, y, NULL FROM points ANTI JOIN point_fixes USING (point_id)
) WHERE x IS NOT NULL AND y IS NOT NULL
"""

_LABELS_BEFORE = assign_nearest_sql(VALID_POINTS, start_list("k10"))
_LABELS_AFTER = assign_nearest_sql(_CHANGED_POINTS, start_list("k10"))

UPSERT_LABELS = f"SELECT point_id, x, y, cluster_id, fix_id FROM ({_LABELS_AFTER})"

REFRESH_STATS = f"""
WITH earlier AS (SELECT cluster_id AS ord, count(*) AS n_before FROM ({_LABELS_BEFORE}) GROUP BY ALL),
later AS (SELECT cluster_id AS ord, x, y FROM ({_LABELS_AFTER}))
SELECT ord AS cluster_id, coalesce(any_value(n_before), 0) AS n_before, count(x) AS n,
       coalesce(sum(x), 0)::BIGINT AS sum_x, coalesce(sum(y), 0)::BIGINT AS sum_y,
       (sum(x) // count(x))::BIGINT AS cx, (sum(y) // count(x))::BIGINT AS cy
FROM ({start_list("k10")}) LEFT JOIN earlier USING (ord) LEFT JOIN later USING (ord) GROUP BY ord
"""

_CLUSTER_MEANS = """
SELECT cluster_id AS ord, sum(x) // count(*) AS cx, sum(y) // count(*) AS cy
FROM earlier GROUP BY cluster_id
"""

RELABEL_NEW_MODEL = f"""
WITH earlier AS ({_LABELS_BEFORE})
SELECT point_id, old_cluster, cluster_id AS new_cluster
FROM ({assign_nearest_sql("SELECT point_id, x, y, cluster_id AS old_cluster FROM earlier", _CLUSTER_MEANS)})
WHERE cluster_id <> old_cluster
"""
