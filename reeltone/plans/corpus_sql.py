"""DuckDB reference queries for the expected results of the corpus jobs."""

from reeltone.plans.text_sql import LATEST_LABELS, LATEST_MESSAGES


def _hash_fraction(salt: str) -> str:
    return f"('0x' || left(md5('{salt}:1:' || review_id), 8))::BIGINT / 4294967296"


FIRST_REVIEWS = """
SELECT review_id,
    if(length(review) > 20, left(review, 17) || '...', review) AS review,
    if(length(sentiment) > 20, left(sentiment, 17) || '...', sentiment) AS sentiment
FROM reviews ORDER BY review_id LIMIT 20
"""

NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null FROM reviews"
    for name in ("review_id", "film_id", "posted_at", "review", "sentiment")
)

CLASS_COUNTS = "SELECT sentiment, count(*) AS n_reviews FROM reviews GROUP BY sentiment"

NUMERIC_LABELS = """
SELECT review_id, sentiment, label
FROM reviews LEFT JOIN (
    SELECT sentiment, (row_number() OVER (ORDER BY count(*) DESC, sentiment) - 1)::INT AS label
    FROM reviews WHERE sentiment IS NOT NULL GROUP BY sentiment
) USING (sentiment)
"""

SIDES = f"SELECT review_id, sentiment, if({_hash_fraction('side')} < 0.7, 'train', 'test') AS side FROM reviews"

HOLDOUT_SIDES = f"SELECT review_id, sentiment, if({_hash_fraction('side')} < 0.75, 'train', 'test') AS side FROM reviews"

FOLDS = f"SELECT review_id, side, if(side = 'train', floor({_hash_fraction('fold')} * 5)::INT, NULL) AS fold FROM ({SIDES})"

MERGED_CORPUS = f"""
SELECT review_id,
    if(message_id IS NULL, stored.film_id, message.film_id) AS film_id,
    if(message_id IS NULL, stored.review, message.review) AS review,
    if(label_id IS NULL, stored.sentiment, label.sentiment) AS sentiment,
    stored.review_id IS NULL AS is_new
FROM reviews AS stored
FULL JOIN {LATEST_MESSAGES} AS message USING (review_id)
LEFT JOIN {LATEST_LABELS} AS label USING (review_id)
"""
