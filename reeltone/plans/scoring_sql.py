"""DuckDB reference queries for the expected results of the jobs that apply the external linear model."""

from reeltone.plans.text_sql import LABELLED, MESSAGES, scored

_SCORED = scored(LABELLED, "review_id")


def _confusion(actual: str, predicted: str) -> str:
    return f"""count(*) FILTER ({actual} AND {predicted}) AS tp, count(*) FILTER (NOT {actual} AND {predicted}) AS fp,
    count(*) FILTER ({actual} AND NOT {predicted}) AS fn, count(*) FILTER (NOT {actual} AND NOT {predicted}) AS tn,
    tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall"""


MESSAGE_SCORES = f"""
SELECT message_id, review_id, n_matched, score, 1 / (1 + exp(-score)) AS p_positive, predicted
FROM {scored(MESSAGES, "message_id")}
"""

ACCURACY = f"""
SELECT count(*) AS n_labelled, count(*) FILTER (predicted = sentiment) AS n_correct,
    n_correct / nullif(n_labelled, 0) AS accuracy,
    greatest(avg((sentiment = 'positive')::INT), avg((sentiment = 'negative')::INT)) AS majority_share
FROM {_SCORED}
"""

CONFUSION = f"""
SELECT class AS sentiment, {_confusion("(s.sentiment = class)", "(predicted = class)")},
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (VALUES ('positive'), ('negative')) AS classes(class) LEFT JOIN {_SCORED} AS s ON true GROUP BY class
"""

THRESHOLD_CURVE = f"""
SELECT pct::INT AS threshold_pct, {_confusion("(sentiment = 'positive')", "(1 / (1 + exp(-score)) > pct / 100)")},
    (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
FROM range(1, 100) AS thresholds(pct) LEFT JOIN {_SCORED} ON true GROUP BY pct
"""

WORST_ERRORS = f"""
SELECT sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY abs(score) DESC, review_id)::INT AS rank,
    review_id, score, review
FROM {_SCORED} WHERE predicted <> sentiment QUALIFY rank <= 20
"""

FILM_SENTIMENT = f"""
SELECT film_id, count(*) AS n_reviews, count(*) FILTER (predicted = 'positive') AS n_predicted_positive,
    avg(score) AS mean_score, count(*) FILTER (sentiment IN ('positive', 'negative')) AS n_labelled,
    count(*) FILTER (predicted = sentiment) / nullif(n_labelled, 0) AS accuracy
FROM {scored("reviews", "review_id")} GROUP BY film_id
"""
