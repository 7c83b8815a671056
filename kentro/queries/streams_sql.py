"""DuckDB SQL reference queries computing the final ``kentro.queries.streams`` results in batch."""

from kentro.queries.common_sql import (
    DISTINCT_EVENTS,
    LATEST_FIXES,
    LINE_POINTS,
    assign_nearest_sql,
    square,
    start_file_sql,
    start_list,
)

_LABELS = assign_nearest_sql(DISTINCT_EVENTS, start_list("k10"))

STREAM_LABEL_POINTS = (
    f"SELECT event_id, dataset_id, x, y, cluster_id, distance FROM ({_LABELS})"
)

STREAM_INGEST_LINES = f"""
SELECT file_id, coalesce(won.cluster_id, -1) AS cluster_id, count(*) AS n FROM point_lines
LEFT JOIN ({assign_nearest_sql(LINE_POINTS, start_file_sql("k5.csv"))}) won USING (file_id, line_no) GROUP BY ALL
"""

_PLACED = "FROM latest WHERE NOT deleted AND x IS NOT NULL AND y IS NOT NULL"

STREAM_LATEST_LABELS = f"""
WITH latest AS ({LATEST_FIXES})
SELECT point_id, latest.fix_id, latest.deleted, cluster_id
FROM latest LEFT JOIN ({assign_nearest_sql(_PLACED, start_list("k10"))}) USING (point_id)
"""

STREAM_RUNNING_STATS = f"""
SELECT dataset_id, cluster_id, count(*) AS n, sum(x)::BIGINT AS sum_x, sum(y)::BIGINT AS sum_y,
       sum_x // n AS cx, sum_y // n AS cy
FROM ({assign_nearest_sql(DISTINCT_EVENTS, start_list("k5"))}) GROUP BY dataset_id, cluster_id
"""

STREAM_HOURLY_COUNTS = f"""
SELECT observed_at::DATE AS day, hour(observed_at) AS hour, cluster_id, count(*) AS n,
       avg(distance) AS mean_distance
FROM ({_LABELS}) WHERE logged_at <= observed_at + INTERVAL 24 HOURS GROUP BY ALL
"""

STREAM_DRIFT_ALERTS = f"""
WITH days AS (
    SELECT observed_at::DATE AS day, cluster_id, count(*) AS n,
           (sum(x) // n)::BIGINT AS cx, (sum(y) // n)::BIGINT AS cy
    FROM ({_LABELS}) WHERE observed_at IS NOT NULL GROUP BY day, cluster_id
), earliest AS (
    SELECT cluster_id, arg_min(cx, day) AS x, arg_min(cy, day) AS y FROM days GROUP BY cluster_id
)
SELECT days.*, sqrt({square()}) AS shift, shift > 250 AS drifted
FROM days JOIN earliest USING (cluster_id)
"""

STREAM_KMEANS = f"""
WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT event_id, x, y, logged_at::DATE AS day, dense_rank() OVER (ORDER BY day) AS turn
    FROM ({DISTINCT_EVENTS})
), models(done, ord, cx, cy, n, sum_x, sum_y) AS (
    SELECT 0::BIGINT, ord, cx, cy, 0::BIGINT, 0::HUGEINT, 0::HUGEINT FROM ({start_list("k10")})
    UNION ALL (
        WITH offered AS (
            SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {square()}, ord) = 1 AS wins
            FROM models JOIN arrivals ON turn = done + 1
        ), totals AS (
            SELECT turn, ord, cx, cy, n + count(*) FILTER (wins) AS size,
                   sum_x + sum(if(wins, x, 0)) AS all_x, sum_y + sum(if(wins, y, 0)) AS all_y
            FROM offered GROUP BY turn, ord, cx, cy, n, sum_x, sum_y
        )
        SELECT turn, ord, coalesce(all_x // nullif(size, 0), cx),
               coalesce(all_y // nullif(size, 0), cy), size, all_x, all_y
        FROM totals
    )
)
SELECT day, ord, cx, cy, n FROM models JOIN (SELECT DISTINCT day, turn FROM arrivals) ON turn = done
"""
