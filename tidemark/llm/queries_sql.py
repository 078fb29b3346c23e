"""DuckDB SQL equivalents of ``queries``, where they can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from tidemark.llm.words import WORD_PATTERN

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
        regexp_extract_all(lowered, '{WORD_PATTERN}') AS words
    FROM documents
), held AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n : n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN held USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM held AS a JOIN held AS b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
    ) JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM texts
    UNION
    SELECT other, origin FROM reached JOIN links ON doc_id = one WHERE origin < other
)
SELECT doc_id, size AS n_shingles, min(origin) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS newest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id < newest, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', newest, NULL) AS refers_to
FROM payloads
"""
