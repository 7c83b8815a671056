"""DuckDB reference queries for ``kentro.queries.programs``."""

from kentro.queries.common_sql import (
    LINE_POINTS,
    VALID_POINTS,
    assign_nearest_sql,
    fit,
    start_file_sql,
    start_list,
)

_LINE_POINTS_CTE = f"WITH RECURSIVE pts AS MATERIALIZED ({LINE_POINTS})"

KMEANS_STEP = f"""
{_LINE_POINTS_CTE}, {fit("run", "pts", start_file_sql("k5.csv"), 1)}
SELECT ord, cx, cy, n, converged FROM run_last
"""

KMEANS_FIXED = f"""
{_LINE_POINTS_CTE}, {fit("run", "pts", start_file_sql("k10.csv"), 30, stop_early=False)}
SELECT iteration, ord, cx, cy, n, (SELECT bool_and(converged) FROM run_last) AS converged
FROM run WHERE iteration > 0
"""

KMEANS_CONVERGE = f"""
{_LINE_POINTS_CTE}, {fit("run", "pts", start_file_sql("k10.csv"), 50)}
SELECT ord, cx, cy, n, iterations, converged FROM run_last
"""

KMEANS_COMBINED = f"""
{_LINE_POINTS_CTE}, {fit("run", "pts", start_file_sql("k10.csv"), 100, threshold=0.7)}
SELECT ord, cx, cy, sum_x, sum_y, n, iterations, converged FROM run_last
"""

KMEANS_LABEL = f"""
{_LINE_POINTS_CTE}, {fit("run", "pts", start_file_sql("k10.csv"), 30)}
SELECT file_id, line_no, raw, cx, cy FROM ({assign_nearest_sql("FROM pts", "FROM run_last")})
"""

KMEANS_RUN_PROGRAMS = f"""
WITH RECURSIVE pts AS MATERIALIZED ({VALID_POINTS}),
{fit("step", "pts", start_list("k5"), 1, model="'step'")},
{fit("fixed", "pts", start_list("k10"), 30, stop_early=False, model="'fixed'")},
{fit("converge", "pts", start_list("k10"), 50, model="'converge'")},
{fit("combined", "pts", start_list("k10"), 100, threshold=0.7, model="'combined'")},
{fit("labelling", "pts", start_list("k10"), 30, model="'label'")}
SELECT model AS program, iterations, count(*) AS k, converged FROM (
    FROM step_last UNION ALL FROM fixed_last UNION ALL FROM converge_last
    UNION ALL FROM combined_last UNION ALL FROM labelling_last
) GROUP BY ALL
"""
