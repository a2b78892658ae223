"""DuckDB reference queries for the expected results of the pretrained word vector jobs."""

from reeltone.plans.text_sql import TOKENS

_COMPLETE = """complete AS MATERIALIZED (
    SELECT word, vector::DOUBLE[] AS vector FROM pretrained_words
    WHERE len(vector) = 30 AND len(list_filter(vector, lambda x: isfinite(x))) = 30)"""
_USABLE = f"{_COMPLETE}, usable AS MATERIALIZED (FROM complete WHERE list_dot_product(vector, vector) > 0)"

MEAN_PRETRAINED_VECTORS = f"""
WITH {_COMPLETE},
tokens AS (SELECT review_id, unnest({TOKENS}) AS token FROM reviews)
SELECT review_id, dim::INT AS dim, count(token) AS n_tokens, count(word) AS n_known,
    coalesce(sum(vector[dim + 1]) / count(token), 0) AS component
FROM reviews LEFT JOIN tokens USING (review_id) LEFT JOIN complete ON word = token, range(30) AS dims(dim)
GROUP BY ALL
"""

SIMILAR_WORDS = f"""
WITH {_USABLE},
pairs AS (
    SELECT query_id, other.word AS neighbour, list_cosine_similarity(asked.vector, other.vector) AS similarity
    FROM word_queries JOIN usable AS asked USING (word) JOIN usable AS other ON other.word <> asked.word
    WHERE minus_word IS NULL AND plus_word IS NULL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, neighbour)::INT AS rank, neighbour,
    similarity
FROM pairs QUALIFY rank <= 10
"""

ANALOGY_ANSWERS = f"""
WITH {_USABLE},
targets AS (
    SELECT query_id, [a.word, b.word, c.word] AS given,
        list_transform(a.vector, lambda x, i: x - b.vector[i] + c.vector[i]) AS target
    FROM word_queries AS q JOIN usable AS a ON a.word = q.word JOIN usable AS b ON b.word = minus_word
    JOIN usable AS c ON c.word = plus_word),
pairs AS (
    SELECT query_id, word AS answer, list_cosine_similarity(target, vector) AS similarity
    FROM targets JOIN usable ON NOT list_contains(given, word) WHERE list_dot_product(target, target) > 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, answer)::INT AS rank, answer,
    similarity
FROM pairs QUALIFY rank <= 5
"""
