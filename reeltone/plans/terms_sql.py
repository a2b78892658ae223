"""DuckDB reference queries for the expected results of the vocabulary, hashing and TF-IDF jobs."""

from reeltone.plans.text_sql import (
    LABELLED,
    MESSAGES,
    TOKENS,
    bucket,
    hash_terms,
    explode_terms,
    utc_date,
)

_IDF = "ln(((SELECT count(*) FROM reviews) + 1) / (doc_freq + 1))"
_TERMS = f"terms AS MATERIALIZED {explode_terms('reviews', 'review_id, film_id')}"
_RANKED = f"""{_TERMS},
ranked AS (
    SELECT term, (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INT AS term_index, term_count, doc_freq,
        {_IDF} AS idf
    FROM (SELECT term, count(*) AS term_count, count(DISTINCT review_id) AS doc_freq FROM terms GROUP BY term)),
vocabulary AS (FROM ranked WHERE term_index < 262144)"""
_BUCKETS = f"""{_TERMS},
counts AS (
    SELECT review_id, {bucket(262144)} AS bucket, count(*) AS tf
    FROM terms JOIN {hash_terms("terms")} USING (term) GROUP BY ALL),
weights AS (
    SELECT *, (SELECT count(*) FROM reviews) AS n_docs, {_IDF} AS idf
    FROM (SELECT bucket, count(*) AS doc_freq FROM counts GROUP BY bucket))"""

VOCABULARY = f"WITH {_RANKED} FROM vocabulary"

TOP_TERM_COUNTS = f"""
WITH {_RANKED}
SELECT review_id, term_index, term, count(*) AS tf
FROM terms JOIN vocabulary USING (term) WHERE term_index < 1000 GROUP BY ALL
"""

VOCABULARY_TFIDF = f"""
WITH {_RANKED}
SELECT review_id, term_index, term, count(*) AS tf, count(*) * any_value(idf) AS tfidf
FROM terms JOIN vocabulary USING (term) GROUP BY ALL
"""

MESSAGE_TFIDF = f"""
WITH {_RANKED}
SELECT message_id, term_index, term, count(*) AS tf, count(*) * any_value(idf) AS tfidf
FROM {explode_terms(MESSAGES, "message_id")} JOIN vocabulary USING (term) GROUP BY ALL
"""

UNKNOWN_TERMS_PER_DAY = f"""
WITH {_RANKED}
SELECT {utc_date("received_at")} AS received_day, count(DISTINCT message_id) AS n_messages, count(term) AS n_terms,
    count(term) - count(term_index) AS n_unknown, n_unknown / nullif(n_terms, 0) AS unknown_share
FROM {MESSAGES} LEFT JOIN {explode_terms(MESSAGES, "message_id")} USING (message_id) LEFT JOIN vocabulary USING (term)
GROUP BY received_day
"""

HASHED_TOKEN_COUNTS = f"""
WITH tokens AS MATERIALIZED (SELECT review_id, unnest({TOKENS}) AS term FROM reviews)
SELECT review_id, {bucket(5000)} AS bucket, count(*) AS tf
FROM tokens JOIN {hash_terms("tokens")} USING (term) GROUP BY ALL
"""

BUCKET_WEIGHTS = f"WITH {_BUCKETS} FROM weights"

HASHED_TFIDF = f"""
WITH {_BUCKETS}
SELECT review_id, bucket, tf, tf * idf AS tfidf FROM counts JOIN weights USING (bucket)
"""

HASH_COLLISIONS = f"""
WITH {_TERMS},
widths(n_buckets) AS (VALUES (5000), (262144)),
loads AS (SELECT n_buckets, {bucket("n_buckets")}, count(*) AS n FROM {hash_terms("terms")}, widths GROUP BY ALL)
SELECT n_buckets, coalesce(sum(n), 0)::BIGINT AS n_terms, count(n) AS n_used,
    coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS n_colliding, coalesce(max(n), 0) AS max_load
FROM widths LEFT JOIN loads USING (n_buckets) GROUP BY n_buckets
"""

DISTINCTIVE_TERMS = f"""
WITH holders AS (
    SELECT sentiment, term, count(DISTINCT review_id) AS n_own
    FROM {explode_terms(LABELLED, "review_id, sentiment")} GROUP BY ALL),
compared AS (SELECT *, (sum(n_own) OVER (PARTITION BY term) - n_own)::BIGINT AS n_other FROM holders)
SELECT sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY ratio DESC, term)::INT AS rank, term, n_own,
    n_other, ratio
FROM (SELECT *, (n_own + 1) / (n_other + 1) AS ratio FROM compared) QUALIFY rank <= 50
"""

FILM_KEYWORDS = f"""
WITH {_RANKED},
totals AS (
    SELECT film_id, term, count(*) AS tf, count(*) * any_value(idf) AS tfidf
    FROM terms JOIN ranked USING (term) WHERE film_id IS NOT NULL GROUP BY ALL)
SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY tfidf DESC, term)::INT AS rank, term, tf, tfidf
FROM totals QUALIFY rank <= 10
"""
