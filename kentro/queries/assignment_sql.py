"""DuckDB reference queries for ``kentro.queries.assignment``."""

from kentro.queries.common_sql import (
    VALID_POINTS,
    assign_nearest_sql,
    fit,
    square,
    start_list,
)


def _labels(list_name: str) -> str:
    return assign_nearest_sql(VALID_POINTS, start_list(list_name))


_FIRST_ORDERS = (
    "SELECT o_orderkey AS ord, x AS cx, y AS cy FROM pts ORDER BY ord LIMIT 5"
)

ORDER_SEGMENTS = f"""
WITH RECURSIVE pts AS (
    SELECT o_orderkey, try_cast(floor(o_totalprice / 50) AS INTEGER) AS x,
           try_cast(4 * (o_orderdate::DATE - DATE '1995-01-01') AS INTEGER) AS y
    FROM orders WHERE x IS NOT NULL AND y IS NOT NULL
), {fit("run", "pts", _FIRST_ORDERS, 1)}
SELECT ord, cx, cy, n FROM run_last
"""

CENTROID_DISTANCES = f"""
SELECT point_id, ord, sqrt({square()}) AS distance FROM ({VALID_POINTS}), ({start_list("k5")})
"""

ASSIGN_NEAREST = f"""
SELECT point_id, dataset_id, x, y, extra, cluster_id, cx, cy FROM ({_labels("rough")})
"""

ASSIGN_MANY_CENTROIDS = f"""
SELECT point_id, (best % 1000000)::BIGINT AS cluster_id, sqrt(best // 1000000) AS distance FROM (
    SELECT point_id, min({square()} * 1000000 + ord) AS best
    FROM ({VALID_POINTS}), ({start_list("k4096")}) GROUP BY point_id
)
"""

UPDATE_CENTROIDS = f"""
SELECT row_number() OVER (ORDER BY old_cx || ',' || old_cy) - 1 AS ord, * FROM (
    SELECT (sum(x) // count(*))::BIGINT AS cx, (sum(y) // count(*))::BIGINT AS cy, count(*) AS n,
           cluster_id AS old_ord, won.cx AS old_cx, won.cy AS old_cy
    FROM ({_labels("rough")}) won GROUP BY cluster_id, won.cx, won.cy
)
"""

PARTIAL_STATS = f"""
SELECT dataset_id, coalesce(strftime(observed_at, '%Y-%m-%d'), 'unknown') AS day,
       cluster_id, cx, cy, sum(x)::BIGINT AS sum_x, sum(y)::BIGINT AS sum_y, count(*) AS n
FROM ({_labels("k5")}) GROUP BY ALL
"""

MERGE_STATS = """
SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY r.cx || ',' || r.cy) - 1 AS ord,
       r.cx::BIGINT AS old_cx, r.cy::BIGINT AS old_cy, sum(r.n)::BIGINT AS n,
       (sum(sum_x) // sum(r.n))::BIGINT AS cx, (sum(sum_y) // sum(r.n))::BIGINT AS cy
FROM (SELECT DISTINCT * FROM shard_sums WHERE sum_x IS NOT NULL AND sum_y IS NOT NULL AND n >= 1) r
GROUP BY model_id, r.cx, r.cy
"""

ORDER_BY_CLUSTER = f"""
SELECT point_id, cx, cy, dense_rank() OVER (ORDER BY cx || ',' || cy) - 1 AS cluster_rank,
       row_number() OVER (ORDER BY cx || ',' || cy, point_id) - 1 AS position
FROM ({_labels("k10")})
"""

CLUSTER_PROFILE = f"""
WITH won AS (SELECT * EXCLUDE (cx, cy) FROM ({_labels("rough")}))
SELECT ord AS cluster_id, cx, cy, count(x) AS n,
       count(x) / greatest((SELECT count(*) FROM won), 1) AS share,
       count(DISTINCT dataset_id) AS datasets,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       avg(distance) AS mean_distance, max(distance) AS max_distance,
       coalesce(sum({square()}), 0)::DOUBLE AS sse
FROM ({start_list("rough")}) LEFT JOIN won ON won.cluster_id = ord GROUP BY ord, cx, cy
"""

CLUSTER_OUTLIERS = f"""
SELECT cluster_id,
       row_number() OVER (PARTITION BY cluster_id ORDER BY {square()} DESC, point_id) AS place,
       point_id, x, y, distance
FROM ({_labels("k10")}) QUALIFY place <= 20
"""

COMPARE_MODELS = f"""
WITH labels AS (
    SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b
    FROM ({_labels("k10")}) a JOIN ({_labels("try1")}) b USING (point_id)
), cells AS (
    SELECT cluster_a, cluster_b, count(*) AS n, count(*) * (count(*) - 1) / 2 AS pairs,
           grouping(cluster_a, cluster_b) AS margin
    FROM labels GROUP BY CUBE (cluster_a, cluster_b)
), agreement AS (
    SELECT sum(pairs) FILTER (margin = 1) AS in_a, sum(pairs) FILTER (margin = 2) AS in_b,
           sum(pairs) FILTER (margin = 0) AS in_both,
           in_a * in_b / nullif(sum(pairs) FILTER (margin = 3), 0) AS chance
    FROM cells
)
SELECT cluster_a, cluster_b, n,
       n / (sum(n) OVER (PARTITION BY cluster_a) + sum(n) OVER (PARTITION BY cluster_b) - n)
           AS jaccard,
       coalesce((in_both - chance) / nullif((in_a + in_b) / 2 - chance, 0), 1) AS adjusted_rand
FROM cells, agreement WHERE margin = 0
"""

# Deferred acceptance: a centroid over capacity keeps its nearest candidates and rejects the rest.
EQUAL_SIZE_CLUSTERS = f"""
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT point_id, ord, {square()} AS square,
           row_number() OVER (ORDER BY square, point_id, ord) AS claim
    FROM ({VALID_POINTS}), ({start_list("k10")})
), room AS (
    SELECT (count(DISTINCT point_id) - 1) // nullif(count(DISTINCT ord), 0) + 1 AS room FROM pairs
), cutoffs(turn, ord, cutoff) AS (
    SELECT 0, ord, max(claim) FROM pairs GROUP BY ord
    UNION ALL (
        WITH old AS (FROM cutoffs), claims AS (
            SELECT arg_min(ord, claim) AS ord, min(claim) AS claim
            FROM pairs JOIN old USING (ord) WHERE claim <= cutoff GROUP BY point_id
        ), refused AS (
            SELECT ord, claim FROM claims, room
            QUALIFY row_number() OVER (PARTITION BY ord ORDER BY claim) = room + 1
        )
        SELECT turn + 1, ord, coalesce(claim - 1, cutoff) FROM old LEFT JOIN refused USING (ord)
        WHERE EXISTS (FROM refused)
    )
)
SELECT point_id, arg_min(ord, claim) FILTER (claim <= cutoff) AS cluster_id,
       sqrt(min(square) FILTER (claim <= cutoff)) AS distance,
       arg_min(ord, claim) AS nearest_cluster
FROM pairs JOIN (SELECT ord, min(cutoff) AS cutoff FROM cutoffs GROUP BY ord) USING (ord)
GROUP BY point_id
"""
