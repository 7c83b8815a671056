"""DuckDB SQL fragments shared by the reference queries of several jobs.

The SQL defines each job's expected result using simple brute-force logic. It is never run on Spark.
"""

from __future__ import annotations

VALID_POINTS = """
SELECT * REPLACE (x::BIGINT AS x, y::BIGINT AS y) FROM points WHERE x IS NOT NULL AND y IS NOT NULL
"""

LABELLED_MEMBERS = """
SELECT * REPLACE (x::BIGINT AS x, y::BIGINT AS y) FROM labelled_points
WHERE cluster_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
"""

DISTINCT_EVENTS = """
SELECT DISTINCT * REPLACE (x::BIGINT AS x, y::BIGINT AS y) FROM point_feed
WHERE x IS NOT NULL AND y IS NOT NULL
"""

LATEST_FIXES = """
SELECT * FROM point_fixes
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY changed_at DESC, fix_id DESC) = 1
"""

RAW_LINE = r"regexp_replace(line, '\r$', '')"


def square(x: str = "x", y: str = "y", cx: str = "cx", cy: str = "cy") -> str:
    """Build a SQL expression for the exact squared distance between two integer points."""
    dx = f"({x}::HUGEINT - {cx})"
    dy = f"({y}::HUGEINT - {cy})"
    return f"({dx} * {dx} + {dy} * {dy})"


def is_integer(field: str) -> str:
    return f"coalesce(regexp_full_match({field}, '[+-]?[0-9]+'), false)"


def is_int32(field: str) -> str:
    return f"({is_integer(field)} AND try_cast({field} AS INTEGER) IS NOT NULL)"


def validated_lines_sql(table: str) -> str:
    """Build a query that parses point or centroid lines into ``raw``, ``valid``, ``x``, ``y``."""
    return f"""
    SELECT *, {is_int32("fields[1]")} AND {is_int32("fields[2]")} AS valid,
           try_cast(fields[1] AS BIGINT) AS x, try_cast(fields[2] AS BIGINT) AS y
    FROM (SELECT *, {RAW_LINE} AS raw, string_split({RAW_LINE}, ',') AS fields FROM {table})
    """


LINE_POINTS = f"""
SELECT file_id, line_no, raw, x, y FROM ({validated_lines_sql("point_lines")}) WHERE valid
"""

CLUSTER_RECORDS = f"""
SELECT file_id, line_no, list_transform(
    string_split(rtrim({RAW_LINE}, '|'), '|')[2:], lambda token: string_split(rtrim(token, ','), ',')
) AS records
FROM cluster_lines
"""

CLUSTER_LISTS = f"""
SELECT file_id, line_no AS cluster_id, len(records) AS n, list_transform(
    records, lambda r: {{'x': try_cast(r[1] AS BIGINT), 'y': try_cast(r[2] AS BIGINT)}}
) AS members
FROM ({CLUSTER_RECORDS})
QUALIFY sum(len(list_filter(
    records, lambda r: NOT (len(r) = 2 AND {is_int32("r[1]")} AND {is_int32("r[2]")})
))) OVER (PARTITION BY file_id) = 0
"""

LISTED_MEMBERS = f"""
SELECT file_id, cluster_id, unnest(range(n)) AS pos, unnest(members, recursive := true)
FROM ({CLUSTER_LISTS})
"""


def start_list(list_name: str) -> str:
    return f"""
    SELECT ord, cx::BIGINT AS cx, cy::BIGINT AS cy FROM start_centroids WHERE list_name = '{list_name}'
    """


def start_file_sql(file_name: str) -> str:
    return f"""
    SELECT line_no AS ord, x AS cx, y AS cy FROM ({validated_lines_sql("centroid_lines")})
    WHERE valid AND file_name = '{file_name}'
    """


def assign_nearest_sql(points: str, centroids: str) -> str:
    """Build a query that assigns each point to its nearest centroid.

    Adds the columns ``cluster_id``, ``cx``, ``cy`` and ``distance``.
    """
    return f"""
    SELECT p.*, ord AS cluster_id, cx, cy, sqrt({square()}) AS distance
    FROM ({points}) p, ({centroids}) c
    QUALIFY rank() OVER (PARTITION BY x, y ORDER BY {square()}, ord) = 1
    """


def fit(
    cte_name: str,
    points: str,
    initial_centroids: str,
    max_iterations: int,
    threshold: float = 0.5,
    stop_early: bool = True,
    model: str = "0",
    match: str = "true",
) -> str:
    """Build two k-means CTEs: ``<cte_name>`` (all iterations) and ``<cte_name>_last`` (the last).

    Iteration 0 holds the initial centroids. To fit several models in one query, set ``model`` to
    the key that identifies each set of initial centroids, and ``match`` to the join condition
    between points and models.
    """
    return f"""
    {cte_name}(model, iteration, ord, cx, cy, n, sum_x, sum_y, old_ord, converged) AS (
        SELECT model, 0::BIGINT, row_number() OVER (PARTITION BY model ORDER BY ord) - 1,
               cx::BIGINT, cy::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, NULL::BIGINT, false
        FROM (SELECT {model} AS model, ord, cx, cy FROM ({initial_centroids}))
        UNION ALL (
            WITH old AS (
                SELECT * FROM {cte_name} WHERE iteration < {max_iterations}
                AND NOT ({stop_early} AND iteration >= 2 AND converged)
            ), won AS (
                SELECT model, p.*, arg_min(ord, ({square()} << 32) + ord) AS ord
                FROM (SELECT *, count(*) AS copies FROM {points} GROUP BY ALL) p
                JOIN old ON {match} GROUP BY ALL
            ), summed AS (
                SELECT model, ord, sum(copies) AS n,
                       sum(x * copies) AS sum_x, sum(y * copies) AS sum_y
                FROM won GROUP BY model, ord
            ), moved AS (
                SELECT s.* RENAME (ord AS old_ord), iteration, cx || ',' || cy AS old_text,
                       s.sum_x // s.n AS x, s.sum_y // s.n AS y
                FROM summed s JOIN old USING (model, ord)
            ), tested AS (
                SELECT moved.*, min(sqrt({square()})) AS shift
                FROM moved JOIN old USING (model) GROUP BY ALL
            )
            SELECT model, iteration + 1,
                   row_number() OVER (PARTITION BY model ORDER BY old_text) - 1,
                   x, y, n, sum_x, sum_y, old_ord,
                   max(shift) OVER (PARTITION BY model) <= {threshold}
            FROM tested
        )
    ), {cte_name}_last AS (
        SELECT *, iteration AS iterations FROM {cte_name} WHERE iteration > 0
        QUALIFY iteration = max(iteration) OVER (PARTITION BY model)
    )
    """


def scores(members: str, by: str, distance: str | None = None) -> str:
    """Build the silhouette CTEs ``means`` (per member and cluster) and ``scored`` (per member)."""
    distance = distance or f"sqrt({square('m.x', 'm.y', 'o.x', 'o.y')})"
    return f"""
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS serial FROM ({members})),
    means AS (
        SELECT m.*, o.cluster_id AS other_cluster, count(*) AS size,
               favg({distance}) AS mean_distance
        FROM numbered m JOIN numbered o USING ({by}) GROUP BY ALL
    ), separated AS (
        SELECT serial, own.mean_distance AS a, min(other.mean_distance) FILTER (
            abs(other.mean_distance - own.mean_distance)
            > 1e-12 * greatest(other.mean_distance, own.mean_distance)
        ) AS b
        FROM means own JOIN means other USING (serial)
        WHERE own.cluster_id = own.other_cluster GROUP BY ALL
    ), scored AS (
        SELECT *, coalesce((b - a) / greatest(a, b), 1) AS silhouette
        FROM numbered JOIN separated USING (serial)
    )
    """
