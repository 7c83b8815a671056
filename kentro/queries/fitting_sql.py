"""DuckDB reference queries for the exact results of ``kentro.queries.fitting``."""

from kentro.queries.common_sql import (
    DISTINCT_EVENTS,
    VALID_POINTS,
    fit,
    square,
    start_list,
)

_POINTS_CTE = f"WITH RECURSIVE pts AS MATERIALIZED (SELECT point_id, dataset_id, x, y FROM ({VALID_POINTS}))"

_FIT_OUTCOMES = f"""
SELECT * FROM (SELECT model, count(*) AS clusters, iterations, converged FROM run_last GROUP BY ALL)
JOIN (
    SELECT model, sum(error) AS sse
    FROM (SELECT model, min({square()}) AS error FROM pts, run_last GROUP BY model, point_id)
    GROUP BY model
) USING (model)
"""

_PER_DATASET_STARTS = (
    f"FROM (SELECT DISTINCT dataset_id FROM pts), ({start_list('k5')})"
)

_DATASET_FITS = fit(
    "run",
    "pts",
    _PER_DATASET_STARTS,
    30,
    model="dataset_id",
    match="model = dataset_id",
)

KMEANS_PER_DATASET = f"""
{_POINTS_CTE}, {_DATASET_FITS}
SELECT model AS dataset_id, ord, cx, cy, n, iterations, converged FROM run_last
"""

LABEL_PER_DATASET = f"""
{_POINTS_CTE}, {_DATASET_FITS}
SELECT point_id, dataset_id, ord AS cluster_id, cx, cy, sqrt({square()}) AS distance
FROM pts JOIN run_last ON model = dataset_id
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY {square()}, ord) = 1
"""

_CANDIDATE_STARTS = (
    "FROM start_centroids WHERE list_name IN ('try1', 'try2', 'try3', 'try4')"
)

KMEANS_BEST_START = f"""
{_POINTS_CTE}, {fit("run", "pts", _CANDIDATE_STARTS, 30, model="list_name")}
SELECT model AS list_name, clusters AS k, iterations, converged, o.sse::DOUBLE AS sse,
       row_number() OVER (ORDER BY o.sse, model) = 1 AS is_best
FROM ({_FIT_OUTCOMES}) o
"""

_START_PREFIXES = f"""
SELECT * FROM range(2, 11) sizes(k), ({start_list("k10")})
QUALIFY row_number() OVER (PARTITION BY k ORDER BY ord) <= k
"""

KMEANS_ELBOW = f"""
{_POINTS_CTE}, {fit("run", "pts", _START_PREFIXES, 30, model="k")}
SELECT model AS k, clusters, iterations, converged, sse::DOUBLE AS sse FROM ({_FIT_OUTCOMES})
"""

KMEANS_ERROR_TRACE = f"""
{_POINTS_CTE}, {fit("run", "pts", start_list("rough"), 30)}, given AS (
    SELECT iteration + 1 AS step, point_id, ord, old_ord, {square()} AS error FROM pts, run
    QUALIFY row_number() OVER (PARTITION BY iteration, point_id ORDER BY error, ord) = 1
)
SELECT iteration, k, sum(now.error)::DOUBLE AS sse,
       sum((now.old_ord <> earlier.ord)::INTEGER)::BIGINT AS switched
FROM (SELECT iteration, count(*) AS k FROM run GROUP BY iteration)
JOIN given now ON now.step = iteration
LEFT JOIN given earlier ON earlier.step = now.step - 1 AND earlier.point_id = now.point_id
GROUP BY iteration, k
"""

KMEANS_MANY_CENTROIDS = f"""
{_POINTS_CTE}, {fit("run", "pts", start_list("k256"), 10, stop_early=False)}
SELECT ord, cx, cy, n FROM run_last
"""

KMEANS_WARM_START = f"""
{_POINTS_CTE}, grown AS MATERIALIZED (SELECT x, y FROM pts UNION ALL SELECT x, y FROM ({DISTINCT_EVENTS})),
{fit("cold", "pts", start_list("k5"), 30, model="1")},
{fit("warm", "grown", "FROM cold_last", 30, model="2")}
SELECT model::BIGINT AS phase, ord, cx, cy, n, iterations, converged
FROM (FROM cold_last UNION ALL FROM warm_last)
"""

FARTHEST_FIRST_START = f"""
{_POINTS_CTE}, picks(ord, point_id, cx, cy, distance, chosen) AS (
    (SELECT 0::BIGINT, point_id, x, y, NULL::DOUBLE, [[x, y]] FROM pts ORDER BY point_id LIMIT 1)
    UNION ALL
    SELECT ord + 1, id, x, y, sqrt(gap), list_append(chosen, [x, y]) FROM (
        SELECT ord, chosen, pts.point_id AS id, x, y,
               list_min(list_transform(chosen, lambda c: {square(cx="c[1]", cy="c[2]")})) AS gap
        FROM picks, pts WHERE ord < 9
    ) WHERE gap > 0 QUALIFY row_number() OVER (ORDER BY gap DESC, id) = 1
)
SELECT ord, point_id, cx, cy, distance FROM picks
"""
