"""DuckDB SQL reference queries giving the exact results of ``kentro.queries.vectors``."""

from kentro.queries.common_sql import RAW_LINE, is_int32, scores


def _is_finite_sql(vector: str) -> str:
    return f"len(list_filter({vector}, lambda value: isfinite(value))) = len({vector})"


def _nearest(vectors: str, centres: str) -> str:
    return f"""
    SELECT rows.*, cluster_id, list_distance(v, centre) AS distance FROM {vectors} rows, {centres}
    QUALIFY rank() OVER (PARTITION BY v ORDER BY distance, cluster_id) = 1
    """


def _vector_fit_sql(initial_centres: str, width: str) -> str:
    """Return CTEs that run k-means on ``vectors``, with the final iteration in ``fitted``."""
    return f"""
    run(iteration, cluster_id, centre, n, converged) AS (
        SELECT 0::BIGINT, cluster_id::BIGINT, centre::DOUBLE[], 0::BIGINT, false FROM ({initial_centres})
        UNION ALL (
            WITH old AS (FROM run WHERE iteration < 30 AND NOT (iteration >= 2 AND converged)),
            axes AS (
                SELECT cluster_id, axis, favg(v[axis + 1]) AS mean, count(*) AS size
                FROM ({_nearest("vectors", "old")}), (SELECT unnest(range({width})) AS axis)
                GROUP BY cluster_id, axis
            ), moved AS (
                SELECT cluster_id AS id, size, list(mean ORDER BY axis) AS v FROM axes GROUP BY ALL
            )
            SELECT iteration + 1, id, v, size, max(min(list_distance(v, centre))) OVER () <= 0.0001
            FROM moved, old GROUP BY iteration, id, v, size
        )
    ), fitted AS (
        SELECT *, iteration AS iterations FROM run WHERE iteration > 0
        QUALIFY iteration = max(iteration) OVER ()
    )
    """


_FEATURES_CTE = f"""
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_id, batch_id, class_name, features AS v FROM feature_rows
    WHERE len(features) = 14 AND {_is_finite_sql("features")}
), centres AS MATERIALIZED (
    SELECT try_cast(fields[1] AS BIGINT) AS cluster_id, centre FROM (
        SELECT line_no, string_split({RAW_LINE}, ',') AS fields,
               list_transform(fields[2:], lambda field: try_cast(field AS DOUBLE)) AS centre
        FROM vector_centroid_lines WHERE file_name = 'v5.csv'
    ) WHERE {is_int32("fields[1]")} AND len(centre) = 14 AND {_is_finite_sql("centre")}
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY line_no) = 1
), won AS ({_nearest("vectors", "centres")})
"""

VECTOR_ASSIGN = f"""
{_FEATURES_CTE} SELECT row_id, cluster_id, distance FROM feature_rows LEFT JOIN won USING (row_id)
"""

VECTOR_KMEANS = f"""
{_FEATURES_CTE}, {_vector_fit_sql("FROM centres", "14")}
SELECT cluster_id, unnest(range(1, 15)) AS dim, unnest(centre) AS value, n, iterations, converged
FROM fitted
"""

VECTOR_SILHOUETTE = f"""
{_FEATURES_CTE}, {scores("FROM won", "batch_id", "list_distance(m.v, o.v)")}
SELECT row_id, batch_id, cluster_id, silhouette FROM scored
"""

VECTOR_CLUSTER_PURITY = f"""
{_FEATURES_CTE}, shares AS (
    SELECT cluster_id, class_name, count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS share
    FROM won WHERE class_name IS NOT NULL GROUP BY cluster_id, class_name
)
SELECT *
FROM (SELECT cluster_id, count(*) AS n, count(class_name) AS n_labelled FROM won GROUP BY ALL)
LEFT JOIN (
    SELECT cluster_id, first(class_name ORDER BY share DESC, class_name) AS top_class,
           max(share) AS purity, sum(share * log2(1 / share)) AS entropy
    FROM shares GROUP BY cluster_id
) USING (cluster_id)
"""

NEAREST_CENTROID_CLASSIFY = f"""
{_FEATURES_CTE}, classes AS (
    SELECT class_name AS cluster_id, list(mean ORDER BY axis) AS centre FROM (
        SELECT class_name, axis, favg(v[axis]) AS mean FROM vectors, range(1, 15) axes(axis)
        WHERE class_name IS NOT NULL GROUP BY class_name, axis
    ) GROUP BY class_name
)
SELECT row_id, cluster_id AS predicted, distance FROM ({_nearest("vectors", "classes")})
WHERE class_name IS NULL
"""

_MEASURE_COLUMNS = ("quantity", "extendedprice", "discount", "tax")
_DIAGONAL_CENTRES = (
    "SELECT i AS cluster_id, repeat([0.1 + 0.2 * i], 4) AS centre FROM range(5) ids(i)"
)

SCALED_COLUMNS_KMEANS = f"""
WITH RECURSIVE measures AS (
    SELECT [{", ".join(f"l_{name}" for name in _MEASURE_COLUMNS)}] AS m FROM lineitem WHERE {_is_finite_sql("m")}
), ranges AS (
    SELECT [min(m[1]), min(m[2]), min(m[3]), min(m[4])] AS low,
           [max(m[1]), max(m[2]), max(m[3]), max(m[4])] AS high
    FROM measures
), vectors AS MATERIALIZED (
    SELECT list_transform(
        m, lambda value, i: if(high[i] = low[i], 0, (value - low[i]) / (high[i] - low[i]))
    ) AS v FROM measures, ranges
), {_vector_fit_sql(_DIAGONAL_CENTRES, "4")}, restored AS (
    SELECT *, list_transform(centre, lambda value, i: low[i] + value * (high[i] - low[i])) AS m
    FROM fitted, ranges
)
SELECT cluster_id, n, {", ".join(f"m[{i}] AS {name}" for i, name in enumerate(_MEASURE_COLUMNS, 1))},
       iterations, converged
FROM restored
"""

_FIRST_TEN_CENTRES = """
SELECT row_number() OVER (ORDER BY vec_id) - 1 AS cluster_id, v AS centre FROM vectors
QUALIFY cluster_id < 10
"""

WIDE_VECTOR_KMEANS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) > 0 AND {_is_finite_sql("embedding")}
), common AS (
    SELECT len(v) AS width FROM usable GROUP BY width ORDER BY count(*) DESC, width LIMIT 1
), vectors AS MATERIALIZED (FROM usable WHERE len(v) = (FROM common)),
{_vector_fit_sql(_FIRST_TEN_CENTRES, "(FROM common)")}
SELECT vec_id, cluster_id, distance FROM ({_nearest("vectors", "fitted")})
"""

EXPLAIN_CLUSTERS = f"""
{_FEATURES_CTE}, entries AS (
    SELECT cluster_id, generate_subscripts(v, 1) AS dim, unnest(v) AS value
    FROM ({_nearest("vectors", "centres")})
), dims AS (
    SELECT dim, favg(value) AS middle, if(min(value) < max(value), var_pop(value), NULL) AS variance
    FROM entries GROUP BY dim
)
SELECT cluster_id, dim, n, mean_value, (mean_value - middle) / sqrt(variance) AS z_score,
       sum(n * (mean_value - middle) ** 2) OVER own / sum(n) OVER own / variance AS explained
FROM (SELECT cluster_id, dim, count(*) AS n, favg(value) AS mean_value FROM entries GROUP BY ALL)
JOIN dims USING (dim)
WINDOW own AS (PARTITION BY dim)
"""

FILL_MISSING_FEATURES = f"""
{_FEATURES_CTE}, entries AS (
    SELECT row_id, dim, if(isfinite(value), value, NULL) AS known FROM (
        SELECT row_id, generate_subscripts(features, 1) AS dim, unnest(features) AS value
        FROM feature_rows WHERE len(features) = 14
    ) QUALIFY count(known) OVER (PARTITION BY row_id) > 0
), placed AS (
    SELECT row_id, cluster_id, centre FROM entries, centres GROUP BY row_id, cluster_id, centre
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY sum((known - centre[dim]) ** 2 ORDER BY dim), cluster_id
    ) = 1
)
SELECT row_id, dim, cluster_id, coalesce(favg(known) OVER own, centre[dim]) AS value,
       count(known) OVER own AS donors
FROM entries JOIN placed USING (row_id)
WINDOW own AS (PARTITION BY cluster_id, dim)
QUALIFY known IS NULL
"""
