"""DuckDB reference queries for the expected results of the cleaning jobs."""

from reeltone.plans.text_sql import (
    PUNCTUATION,
    STOP_LIST,
    TOKENS,
    WHITE_SPACE,
    strip_text_noise,
    join_words,
    clean_words,
    lowercase,
    pieces,
    regexp_replace_all,
    stems_of,
    explode_words,
)

_LOWERED = lowercase("review")
_WITHOUT_TAGS = regexp_replace_all(_LOWERED, "<[^>]+>", "")
_WITHOUT_PUNCTUATION = regexp_replace_all(_WITHOUT_TAGS, PUNCTUATION, " ")

CLEAN_TEXTS = f"""
WITH occurrences AS MATERIALIZED {explode_words("reviews", "review_id")},
stemmed AS (
    SELECT review_id, list(stem ORDER BY position) AS stems
    FROM occurrences JOIN {stems_of("occurrences")} USING (word) GROUP BY review_id)
SELECT review_id, {join_words("stems")} AS clean_text FROM reviews LEFT JOIN stemmed USING (review_id)
"""

UNSTEMMED_TEXTS = f"SELECT review_id, {lowercase(join_words(clean_words('review')))} AS clean_text FROM reviews, {STOP_LIST}"

UNCLEANED_TEXTS = "SELECT review_id, review AS clean_text FROM reviews"

TEXTS_WITHOUT_TAGS = f"""
SELECT review_id, {regexp_replace_all("review", "<[^>]+>", "")} AS stripped, len(regexp_extract_all(review, '<[^>]+>')) AS n_tags
FROM reviews
"""

CHARACTER_FILTERS = f"""
SELECT review_id,
    {_LOWERED} AS lowered,
    {regexp_replace_all("review", PUNCTUATION, " ")} AS no_punctuation,
    {regexp_replace_all("review", WHITE_SPACE, " ")} AS single_spaced,
    {regexp_replace_all("review", "[0-9]+", "")} AS no_digits
FROM reviews
"""

WORD_FILTERS = f"""
SELECT review_id,
    {join_words("list_filter(words, lambda word: NOT list_contains(stop_list, word))")} AS without_stop_words,
    {join_words("list_filter(words, lambda word: length(word) >= 3)")} AS without_short_words
FROM (SELECT *, {pieces(_LOWERED)} AS words FROM reviews), {STOP_LIST}
"""

STEM_DICTIONARY = f"""
WITH counts AS (SELECT word, count(*) AS n_occurrences FROM {explode_words("reviews", "review_id")} GROUP BY word)
SELECT word, stem, n_occurrences, count(*) OVER (PARTITION BY stem) AS n_forms
FROM counts JOIN {stems_of("counts")} USING (word)
"""

WORDS_AFTER_EACH_STEP = f"""
WITH unstemmed AS MATERIALIZED (
    SELECT 0 AS step, review_id, unnest({pieces("review")}) AS word FROM reviews
    UNION ALL SELECT 1, review_id, unnest({pieces(_LOWERED)}) FROM reviews
    UNION ALL SELECT 2, review_id, unnest({pieces(_WITHOUT_TAGS)}) FROM reviews
    UNION ALL SELECT 3, review_id, unnest({pieces(_WITHOUT_PUNCTUATION)}) FROM reviews
    UNION ALL SELECT 4, review_id, unnest({pieces(regexp_replace_all(_WITHOUT_PUNCTUATION, WHITE_SPACE, " "))}) FROM reviews
    UNION ALL SELECT 5, review_id, unnest({pieces(strip_text_noise(_LOWERED))}) FROM reviews),
unlisted AS (SELECT review_id, word FROM unstemmed WHERE step = 5 AND word NOT IN (SELECT word FROM stop_words)),
long AS (SELECT * FROM unlisted WHERE length(word) >= 3),
words AS (
    FROM unstemmed
    UNION ALL SELECT 6, * FROM unlisted
    UNION ALL SELECT 7, * FROM long
    UNION ALL SELECT 8, review_id, stem FROM long JOIN {stems_of("long")} USING (word))
SELECT step, step_name, count(word) AS n_words, count(DISTINCT word) AS n_distinct,
    (SELECT count(review) FROM reviews) - count(DISTINCT review_id) AS n_empty
FROM (VALUES (0, 'raw'), (1, 'lowercase'), (2, 'tags'), (3, 'punctuation'), (4, 'white_space'), (5, 'digits'),
    (6, 'stop_words'), (7, 'short_words'), (8, 'stems')) AS steps(step, step_name)
LEFT JOIN words USING (step) GROUP BY step, step_name
"""

MARKED_TOKENS = rf"""
WITH split AS (
    SELECT review_id, regexp_split_to_array({regexp_replace_all(_LOWERED, r"[ \x09-\x0D]+$", "")}, '[ \x09-\x0D]') AS tokens
    FROM reviews WHERE NOT regexp_full_match(review, '[ \x09-\x0D]+'))
SELECT *, token NOT IN ('amp', '<br />') AS kept
FROM (SELECT review_id, (generate_subscripts(tokens, 1) - 1)::INT AS ordinal, unnest(tokens) AS token FROM split)
"""

NONEMPTY_TOKENS = f"""
SELECT review_id, (generate_subscripts(tokens, 1) - 1)::INT AS ordinal, unnest(tokens) AS token
FROM (SELECT review_id, {TOKENS} AS tokens FROM reviews)
"""
