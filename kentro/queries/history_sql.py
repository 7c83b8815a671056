"""DuckDB reference queries for ``kentro.queries.history``."""

from kentro.queries.common_sql import square

_SHIFTS = f"""
SELECT now.run_id, now.iteration, now.ord, now.cx::BIGINT AS cx, now.cy::BIGINT AS cy,
       min(sqrt({square("now.cx", "now.cy", "old.cx", "old.cy")})) AS shift
FROM centroid_history now
LEFT JOIN centroid_history old ON old.run_id = now.run_id AND old.iteration = now.iteration - 1
GROUP BY ALL
"""

_VERDICTS = f"""
SELECT run_id, iteration, count(*) AS k, max(shift) AS max_shift,
       coalesce(max_shift <= 0.5, false) AS converged,
       coalesce(max_shift <= 5, false) AS converged_loose
FROM ({_SHIFTS}) GROUP BY run_id, iteration
"""

CENTROID_SHIFT = f"SELECT * FROM ({_SHIFTS}) WHERE iteration >= 2"

HAS_CONVERGED = f"SELECT * EXCLUDE (k) FROM ({_VERDICTS}) WHERE iteration >= 2"

RUN_SUMMARY = f"""
SELECT run_id, iteration AS iterations, k, max_shift, converged,
       min(iteration) FILTER (converged) OVER (PARTITION BY run_id) AS first_converged
FROM ({_VERDICTS}) QUALIFY iteration = max(iteration) OVER (PARTITION BY run_id)
"""

CENTROID_LINEAGE = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT now.*, old.ord AS parent, {square("now.cx", "now.cy", "old.cx", "old.cy")} AS square
    FROM centroid_history now
    LEFT JOIN centroid_history old ON old.run_id = now.run_id AND old.iteration = now.iteration - 1
    QUALIFY row_number() OVER (
        PARTITION BY now.run_id, now.iteration, now.ord ORDER BY square, old.ord
    ) = 1
), trails AS (
    SELECT *, iteration AS origin_iteration, ord AS origin_ord, 0::DOUBLE AS travelled
    FROM links WHERE parent IS NULL
    UNION ALL
    SELECT now.*, origin_iteration, origin_ord, travelled + sqrt(now.square)
    FROM links now JOIN trails old
    ON old.run_id = now.run_id AND old.iteration = now.iteration - 1 AND old.ord = now.parent
)
SELECT * EXCLUDE (parent, square) REPLACE (cx::BIGINT AS cx, cy::BIGINT AS cy) FROM trails
"""

RUN_DIAGNOSTICS = """
WITH lists AS (
    SELECT run_id, iteration, count(*) AS k, list([cx, cy] ORDER BY ord) AS centroids
    FROM centroid_history GROUP BY run_id, iteration
), repeats AS (
    SELECT *, iteration - lag(iteration) OVER alike AS gap
    FROM lists WINDOW alike AS (PARTITION BY run_id, centroids ORDER BY iteration)
)
SELECT run_id, arg_min(k, iteration) - arg_max(k, iteration) AS lost_clusters,
       max(iteration) - count(*) AS missing_iterations,
       min(iteration) FILTER (gap IS NOT NULL) AS first_repeat,
       arg_min(gap, iteration) FILTER (gap IS NOT NULL) AS period
FROM repeats GROUP BY run_id
"""
