"""Brute-force DuckDB SQL reference implementations of the exact corpus queries. Intended for small tables."""

NEAR_COPIES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words), 2)), lambda i: concat_ws(' ', words[i], words[i + 1]))
    ) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one.doc_id AS src, other.doc_id AS dst
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS one
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
    GROUP BY src, dst, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reachable (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT dst, origin FROM reachable JOIN links ON src = doc_id
)
SELECT doc_id, n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

REPEATED_PASSAGES = """
WITH stretches AS MATERIALIZED (
    SELECT doc_id, start, substr(digits, 2 * start + 1, 2 * (256 + 49)) AS digits
    FROM (SELECT doc_id, hex(encode(text)) AS digits, unnest(range(0, strlen(text), 256)) AS start FROM documents)
), windows AS (
    SELECT doc_id, start + step AS place, substr(digits, 2 * step + 1, 100) AS content
    FROM (SELECT *, unnest(range(least(256, strlen(digits) // 2))) AS step FROM stretches)
), judged AS (
    SELECT *, length(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat FROM windows
), covered AS (
    SELECT
        doc_id,
        place,
        content[:2] AS byte,
        bool_or(is_repeat) OVER (in_order ROWS 49 PRECEDING) AS is_removed,
        bool_or(is_repeat) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id,
    count(byte) AS n_bytes,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_RECORDS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (('0x' || substr(sha1(payload), 1 + i // 4 * 5, 5))::INTEGER >> (15 - i % 4 * 5) & 31)
    ]), '') AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""
