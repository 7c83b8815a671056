"""DuckDB reference queries for the parts of the corpus jobs that can be expressed in SQL."""

# Exact baseline for the approximate index: scores each query against every other valid vector.
EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_count(embedding) = len(embedding)
      AND list_bool_and(list_transform(embedding, lambda x: isfinite(x)))
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

# Quality signal counts and the ``base_failed`` flag for each document.
QUALITY_SIGNALS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# Each document's size, with the size and target of its source. Sources reach their cap in order
# of size / weight, and the correct number of capped sources maximizes the allocation per unit of
# weight for the rest.
SOURCE_TARGETS_SQL = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
),
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER so_far - source_size))
           / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources
    WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""
