"""Brute-force DuckDB reference queries for the exact parts of the training-data jobs' results."""

URL_RULE_VERDICTS = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BASE_QUALITY_RULES = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest([{'place': i, 'run': words[i : i + 4]} FOR i IN range(1, len(words) - 3)], max_depth := 2)
    FROM split
), twins AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM twins, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

CHAT_PERSPECTIVES = r"""
WITH sized AS (
    SELECT DISTINCT conv_id, turn, turn - (turn % 512 + 512) % 512 AS run, role, coalesce(text, '') AS said,
           least(strlen(said) + 64, 4194304 // 2) AS size
    FROM conversations
), summed AS (
    SELECT *, sum(size) OVER (PARTITION BY conv_id, turn) AS turn_size,
           sum(size) OVER (PARTITION BY conv_id, run ORDER BY turn) AS so_far
    FROM sized
), numbered AS (
    SELECT *, (so_far - turn_size) // 4194304 AS number, ceil(turn_size / 4194304)::BIGINT AS n_slices FROM summed
), messages AS (
    SELECT conv_id, turn, role, said,
           CASE number WHEN 0 THEN run ELSE min(turn) OVER (PARTITION BY conv_id, run, number) END AS first_turn,
           ('0x' || left(md5(concat_ws(chr(10), role, said)), 15))::BIGINT % n_slices AS slice
    FROM numbered
), participants AS (
    SELECT DISTINCT conv_id, role AS perspective FROM messages WHERE role != 'system'
), rendered AS (
    SELECT *, regexp_replace(said, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body,
           '<|im_start|>' || CASE role WHEN perspective THEN 'assistant' WHEN 'system' THEN 'system'
               ELSE 'user name=' || regexp_replace(coalesce(role, 'unknown'), '[^\p{L}\p{N}.-]', '_', 'g')
           END || chr(10) || body || chr(10) AS message
    FROM messages JOIN participants USING (conv_id)
), placed AS (
    SELECT *, sum(length(message)) OVER (
        PARTITION BY conv_id, perspective, first_turn, slice
        ORDER BY turn NULLS FIRST, role NULLS FIRST, said) - 1 AS stop
    FROM rendered
)
SELECT conv_id, perspective, first_turn, slice, count(*) AS n_messages,
       string_agg(message, '' ORDER BY stop) AS text,
       coalesce(string_agg((stop - length(body)) || ':' || stop, ',' ORDER BY stop) FILTER (role = perspective), '')
           AS loss_spans
FROM placed GROUP BY conv_id, perspective, first_turn, slice
"""

NEAR_DUPLICATE_CLUSTERS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents WHERE len(words) > 0
), shingles AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, unnest(
            [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split
    )
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM shingles AS one JOIN shingles AS other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT partner, member FROM reached JOIN links USING (doc_id) WHERE member < partner
)
SELECT doc_id, min(member) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""
