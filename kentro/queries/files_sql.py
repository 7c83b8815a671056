"""DuckDB reference queries for ``kentro.queries.files``."""

from kentro.queries.common_sql import (
    CLUSTER_LISTS,
    CLUSTER_RECORDS,
    LINE_POINTS,
    LISTED_MEMBERS,
    LABELLED_MEMBERS,
    VALID_POINTS,
    RAW_LINE,
    assign_nearest_sql,
    validated_lines_sql,
    fit,
    is_int32,
    is_integer,
    start_file_sql,
    start_list,
)

READ_POINTS = f"""
SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS point_id, file_id, line_no, x, y, raw
FROM ({validated_lines_sql("point_lines")}) QUALIFY valid
"""

READ_CENTROIDS = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS ord,
       x AS cx, y AS cy
FROM ({validated_lines_sql("centroid_lines")}) QUALIFY bool_and(valid) OVER (PARTITION BY file_name)
"""

READ_CLUSTER_LISTS = CLUSTER_LISTS

EXPLODE_MEMBERS = LISTED_MEMBERS

READ_VECTOR_CENTROIDS = rf"""
SELECT file_name, line_no, try_cast(fields[1] AS BIGINT) AS cluster_id, len(fields) - 1 AS width,
       list_transform(fields[2:], lambda field: try_cast(field AS DOUBLE)) AS center
FROM (SELECT *, string_split({RAW_LINE}, ',') AS fields FROM vector_centroid_lines)
WINDOW file AS (PARTITION BY file_name)
QUALIFY min(len(fields)) OVER file = max(len(fields)) OVER file AND bool_and(
    len(fields) > 1 AND {is_int32("fields[1]")} AND list_bool_and(list_transform(
        fields[2:],
        lambda field: regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
    ))
) OVER file
"""

VALIDATE_RECORDS = f"""
WITH lines AS (
    SELECT 'points' AS layout, file_id, line_no,
           [string_split(rtrim({RAW_LINE}, ','), ',')[:2]] AS records
    FROM point_lines
    UNION ALL
    SELECT 'clusters', * FROM ({CLUSTER_RECORDS})
), verdicts AS (
    SELECT *, ['field_count', 'not_integer', 'out_of_range'][list_min(list_transform(
        records,
        lambda r: CASE WHEN len(r) <> 2 THEN 1
                       WHEN NOT ({is_integer("r[1]")} AND {is_integer("r[2]")}) THEN 2
                       WHEN NOT ({is_int32("r[1]")} AND {is_int32("r[2]")}) THEN 3 END
    ))] AS reason
    FROM lines
)
SELECT layout, file_id, line_no, reason IS NULL AS is_valid, reason FROM verdicts
"""

LOAD_POINT_FILES = f"""
SELECT file_id, count(*) AS n_lines, count(*) FILTER (NOT valid) AS bad_lines,
       min(line_no) FILTER (NOT valid) AS first_bad_line, bool_and(valid) AS accepted,
       if(bool_and(valid), count(*), 0) AS stored
FROM ({validated_lines_sql("point_lines")}) GROUP BY file_id
"""

GROUP_MEMBERS = f"""
SELECT clustering_id, cluster_id, count(*) AS n,
       cluster_id || '|' || string_agg(x || ',' || y, '|' ORDER BY x, y) AS line
FROM ({LABELLED_MEMBERS}) GROUP BY clustering_id, cluster_id
"""

EXPORT_CLUSTER_PARTS = f"""
SELECT cluster_id, part, count(*) AS n, cluster_n,
       cluster_id || ',' || part || '|' || string_agg(x || ',' || y, '|' ORDER BY x, y) AS line
FROM (
    SELECT *, (row_number() OVER (PARTITION BY cluster_id ORDER BY x, y) - 1) // 1000 AS part,
           count(*) OVER (PARTITION BY cluster_id) AS cluster_n
    FROM ({assign_nearest_sql(VALID_POINTS, start_list("k10"))})
)
GROUP BY cluster_id, part, cluster_n
"""

WRITE_CENTROIDS = """
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY ord) - 1 AS line_no,
       cx || ',' || cy AS line
FROM start_centroids
"""

WRITE_HISTORY = f"""
WITH RECURSIVE pts AS MATERIALIZED ({VALID_POINTS}),
{fit("earlier", "pts", start_list("k10"), 5, stop_early=False)},
{fit("later", "pts", start_list("k5"), 3, stop_early=False)}
SELECT iteration, ord, cx, cy
FROM (FROM earlier WHERE iteration > 3 UNION ALL FROM later WHERE iteration > 0)
"""

WRITE_ASSIGNMENTS = f"""
SELECT cx || ',' || cy AS centroid, raw FROM ({assign_nearest_sql(LINE_POINTS, start_file_sql("k5.csv"))})
"""
