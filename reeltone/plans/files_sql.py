"""DuckDB reference queries for the expected results of the file jobs that need no CSV parser."""

DECODED_FILES = """
SELECT file_id, octet_length(content) AS n_bytes, decoded IS NOT NULL AS is_valid, length(decoded) AS n_chars, decoded
FROM (SELECT *, try(decode(content)) AS decoded FROM review_files)
"""

EXPORTED_REVIEWS = (
    "SELECT review_id, film_id, posted_at, review, sentiment FROM reviews"
)
