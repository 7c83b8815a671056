"""DuckDB SQL reference queries giving the exact results of ``kentro.queries.scoring``."""

from kentro.queries.common_sql import (
    LISTED_MEMBERS,
    LABELLED_MEMBERS,
    VALID_POINTS,
    assign_nearest_sql,
    fit,
    scores,
    square,
    start_list,
)

_SCORES = f"WITH {scores(LABELLED_MEMBERS, 'clustering_id')}"

_PAIRS = f"""
SELECT clustering_id, m.cluster_id, o.cluster_id AS other_cluster,
       {square("m.x", "m.y", "o.x", "o.y")} AS square
FROM ({LABELLED_MEMBERS}) m JOIN ({LABELLED_MEMBERS}) o USING (clustering_id)
"""

SILHOUETTE = f"""
WITH {scores(LISTED_MEMBERS, "file_id")}
SELECT file_id, cluster_id, pos, x, y, silhouette FROM scored
"""

WRITE_SILHOUETTE = f"{_SCORES} SELECT x, y, cluster_id, silhouette FROM scored"

_FIRST_FIVE = """
SELECT clustering_id, member_id AS ord, x AS cx, y AS cy FROM pts
QUALIFY row_number() OVER (PARTITION BY clustering_id ORDER BY member_id) <= 5
"""

_NEW_LABELS = f"""
SELECT pts.*, ord AS cluster_id, cx, cy FROM pts JOIN run_last ON model = clustering_id
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY {square()}, ord) = 1
"""

FIT_LABEL_SCORE = f"""
WITH RECURSIVE pts AS (
    SELECT member_id, clustering_id, x, y FROM labelled_points WHERE x IS NOT NULL AND y IS NOT NULL
), {fit("run", "pts", _FIRST_FIVE, 30, model="clustering_id", match="model = clustering_id")},
{scores(_NEW_LABELS, "clustering_id")}
SELECT member_id, clustering_id, cx, cy, silhouette FROM scored
"""

MEAN_CLUSTER_DISTANCES = f"""
{_SCORES} SELECT clustering_id, member_id, cluster_id, other_cluster, mean_distance FROM means
"""

COHESION_SEPARATION = (
    f"{_SCORES} SELECT member_id, clustering_id, cluster_id, a, b FROM scored"
)

SILHOUETTE_SUMMARY = f"""
{_SCORES}
SELECT clustering_id, cluster_id, count(*) AS n, avg(silhouette) AS mean_score,
       min(silhouette) AS min_score, count(*) FILTER (silhouette < 0) AS n_negative,
       sum(sum(silhouette)) OVER whole / sum(count(*)) OVER whole AS clustering_mean
FROM scored GROUP BY clustering_id, cluster_id WINDOW whole AS (PARTITION BY clustering_id)
"""

SILHOUETTE_TEXTBOOK = f"""
{_SCORES}, nearest AS (
    SELECT member_id, min(other_cluster) AS neighbour_cluster, min(mean_distance) AS b FROM (
        FROM means WHERE other_cluster <> cluster_id
        QUALIFY mean_distance * (1 - 1e-12) <= min(mean_distance) OVER (PARTITION BY member_id)
    ) GROUP BY member_id
), own AS (
    SELECT *, mean_distance * size / nullif(size - 1, 0) AS a FROM means
    WHERE other_cluster = cluster_id
)
SELECT member_id, clustering_id, cluster_id, neighbour_cluster,
       CASE WHEN b IS NULL THEN NULL
            WHEN a IS NULL OR abs(a - b) <= 1e-12 * greatest(a, b) THEN 0
            ELSE (b - a) / greatest(a, b) END AS silhouette
FROM own LEFT JOIN nearest USING (member_id)
"""

_BESIDE_MEANS = f"""
WITH means AS (
    SELECT clustering_id, cluster_id AS other, sum(x) // count(*) AS cx, sum(y) // count(*) AS cy
    FROM ({LABELLED_MEMBERS}) GROUP BY clustering_id, cluster_id
), compared AS (
    SELECT m.*, min({square()}) FILTER (other = cluster_id) AS own, min({square()}) AS least,
           first(other ORDER BY {square()}, other) AS nearest_cluster
    FROM ({LABELLED_MEMBERS}) m JOIN means USING (clustering_id) GROUP BY ALL
)
"""

MISPLACED_MEMBERS = f"""
{_BESIDE_MEANS}
SELECT member_id, clustering_id, cluster_id, x, y,
       sqrt(own) AS own_distance, nearest_cluster, sqrt(least) AS nearest_distance
FROM compared WHERE least < own
"""

DISTANCE_HISTOGRAM = f"""
{_BESIDE_MEANS}
SELECT clustering_id, below // 2 AS at_least, below,
       count(*) AS members, count(*) FILTER (least < own) AS misplaced
FROM compared JOIN (SELECT 1::BIGINT << band AS below FROM range(34) bands(band))
ON sqrt(own) >= below // 2 AND sqrt(own) < below
GROUP BY clustering_id, below
"""


def _squared_mean_distance_sql(left: str, right: str) -> str:
    """Return SQL for the squared distance between two means.

    Each mean is given as coordinate sums and a count to avoid losing precision.
    """
    diffs = (
        f"({left}.{axis} * {right}.n - {right}.{axis} * {left}.n) / ({left}.n * {right}.n)"
        for axis in "xy"
    )
    return "({})".format(" + ".join(f"({diff}) ** 2" for diff in diffs))


VALIDITY_INDICES = f"""
WITH centred AS (
    SELECT clustering_id, cluster_id, {{x: x::HUGEINT, y: y::HUGEINT, n: 1}} AS point,
           {{x: sum(x) OVER own, y: sum(y) OVER own, n: count(*) OVER own}} AS centre,
           {{x: sum(x) OVER whole, y: sum(y) OVER whole, n: count(*) OVER whole}} AS middle
    FROM ({LABELLED_MEMBERS})
    WINDOW own AS (PARTITION BY clustering_id, cluster_id), whole AS (PARTITION BY clustering_id)
), clusters AS (
    SELECT clustering_id, cluster_id, centre,
           avg(sqrt({_squared_mean_distance_sql("point", "centre")})) AS scatter
    FROM centred GROUP BY ALL
), worst AS (
    SELECT clustering_id, bool_or({_squared_mean_distance_sql("c.centre", "o.centre")} = 0) AS coincide,
           max((c.scatter + o.scatter) / sqrt({_squared_mean_distance_sql("c.centre", "o.centre")})) AS ratio
    FROM clusters c JOIN clusters o USING (clustering_id) WHERE c.cluster_id <> o.cluster_id
    GROUP BY clustering_id, c.cluster_id
), totals AS (
    SELECT clustering_id, count(*) AS n, count(DISTINCT cluster_id) AS k,
           sum({_squared_mean_distance_sql("point", "centre")}) AS wss,
           sum({_squared_mean_distance_sql("centre", "middle")}) AS bss
    FROM centred GROUP BY clustering_id
)
SELECT clustering_id, n, k, wss,
       if(k > 1 AND wss > 0, (bss / (k - 1)) / (wss / (n - k)), NULL) AS calinski_harabasz,
       (SELECT if(bool_or(coincide), NULL, avg(ratio)) FROM worst
        WHERE worst.clustering_id = totals.clustering_id) AS davies_bouldin
FROM totals
"""

CLUSTER_GAPS = f"""
SELECT *, min(gap) OVER whole / nullif(max(diameter) OVER whole, 0) AS dunn FROM (
    SELECT clustering_id, cluster_id,
           sqrt(max(square) FILTER (other_cluster = cluster_id)) AS diameter,
           sqrt(min(square) FILTER (other_cluster <> cluster_id)) AS gap,
           first(other_cluster ORDER BY square, other_cluster)
               FILTER (other_cluster <> cluster_id) AS nearest_cluster
    FROM ({_PAIRS}) GROUP BY clustering_id, cluster_id
) WINDOW whole AS (PARTITION BY clustering_id)
"""

CLUSTER_MEDOIDS = f"""
{_SCORES}, central AS (
    FROM means WHERE other_cluster = cluster_id QUALIFY mean_distance * (1 - 1e-12)
        <= min(mean_distance) OVER (PARTITION BY clustering_id, cluster_id)
)
SELECT clustering_id, cluster_id, member_id, x, y, mean_distance, size AS n FROM central
QUALIFY member_id = min(member_id) OVER (PARTITION BY clustering_id, cluster_id)
"""

SILHOUETTE_BY_CENTROIDS = f"""
SELECT point_id, ord AS cluster_id, sqrt({square()}) AS a, lead(ord) OVER near AS second_cluster,
       lead(sqrt({square()})) OVER near AS b, if(b = 0, 0, (b - a) / b) AS silhouette
FROM ({VALID_POINTS}), ({start_list("k10")})
WINDOW near AS (PARTITION BY point_id ORDER BY {square()}, ord) QUALIFY row_number() OVER near = 1
"""

SILHOUETTE_SQUARED = f"""
WITH won AS ({assign_nearest_sql(VALID_POINTS, start_list("k10"))}), moments AS (
    SELECT cluster_id AS other_cluster, count(*) AS size, sum(x) AS sum_x, sum(y) AS sum_y,
           sum({square(cx="0", cy="0")}) AS squares
    FROM won GROUP BY cluster_id
), sums AS (
    SELECT *, size * {square(cx="0", cy="0")} - 2 * (x * sum_x + y * sum_y) + squares AS total
    FROM won, moments
), separated AS (
    SELECT cluster_id, min(total / nullif(size - 1, 0)) FILTER (other_cluster = cluster_id) AS a,
           min(total / size) FILTER (other_cluster <> cluster_id) AS b
    FROM sums GROUP BY point_id, cluster_id
), scored AS (
    SELECT cluster_id, if(a IS NULL AND b IS NOT NULL, 0, (b - a) / greatest(a, b)) AS score
    FROM separated
)
SELECT cluster_id, count(*) AS n, avg(score) AS mean_score,
       (SELECT avg(score) FROM scored) AS overall_score
FROM scored GROUP BY cluster_id
"""
