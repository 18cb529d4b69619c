"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_COPIES = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS form
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY form ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY form) AS group_size,
       doc_id = keep_id AS kept,
       sha256(form) AS text_sha256
FROM compared
"""
