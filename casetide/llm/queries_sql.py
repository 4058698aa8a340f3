"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS last_id
    FROM pages
), judged AS (
    SELECT *, payload_bytes >= 1000 AND page_id < last_id AS is_revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, last_id, NULL) AS refers_to
FROM judged
"""
