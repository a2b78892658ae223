"""DuckDB reference queries for the expected results of the streaming jobs once all input has been processed."""

from reeltone.plans.text_sql import (
    LATEST_LABELS,
    LATEST_MESSAGES,
    MESSAGES,
    scored,
    explode_terms,
    utc_date,
)

CURRENT_SCORES = f"""
SELECT review_id, message_id, film_id, written_at, score, predicted FROM {scored(LATEST_MESSAGES, "message_id")}
"""

DAILY_SENTIMENT = f"""
SELECT film_id, {utc_date("written_at")} AS written_day, count(*) FILTER (predicted = 'positive') AS n_positive,
    count(*) FILTER (predicted = 'negative') AS n_negative, avg(score) AS mean_score
FROM {scored(MESSAGES, "message_id")} WHERE written_at IS NOT NULL GROUP BY ALL
"""

DAILY_ACCURACY = f"""
SELECT {utc_date("labelled_at")} AS labelled_day, count(*) AS n_labelled,
    count(*) FILTER (predicted = sentiment) AS n_correct, n_correct / n_labelled AS accuracy
FROM ({CURRENT_SCORES}) JOIN {LATEST_LABELS} USING (review_id)
WHERE sentiment IN ('positive', 'negative') GROUP BY labelled_day
"""

DOCUMENT_FREQUENCIES = f"""
WITH documents AS (
    SELECT 'review ' || review_id AS document, review FROM reviews
    UNION ALL SELECT 'message ' || message_id, review FROM {MESSAGES})
SELECT *, ln(((SELECT count(*) FROM documents) + 1) / (doc_freq + 1)) AS idf
FROM (
    SELECT term, count(*) AS term_count, count(DISTINCT document) AS doc_freq
    FROM {explode_terms("documents", "document")} GROUP BY term)
"""
