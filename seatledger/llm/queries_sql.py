"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

EXACT_DUPLICATES = f"""
    SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
        doc_id = max(doc_id) OVER equals AS kept, text_sha256
    FROM (
        SELECT doc_id,
            sha256(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'))
                AS text_sha256
        FROM documents
    )
    WINDOW equals AS (PARTITION BY text_sha256)
"""
