"""DuckDB reference implementations of the exact deduplication queries, used to compute expected results in tests.

They read from the ``documents`` view and are not designed to scale.
"""

REPEATS_REMOVED_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split),
runs AS (
    SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (SELECT doc_id, place, word, size = 35 AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM runs),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM starts)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""WITH RECURSIVE
lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM lowered),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 5
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""
