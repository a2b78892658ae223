"""DuckDB SQL fragments for words, stems, terms, hash buckets and linear scores.

Each `*_sql` module states the results of the jobs beside it in SQL that shares no code with them, and the tests hold
the jobs to it. A statement expects the input tables as views under their own names.
"""

WHITE_SPACE = r"[\x09-\x0D\x1C-\x1F\x{85}\p{Z}]+"
PUNCTUATION = r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+"


def lowercase(text: str) -> str:
    """DuckDB lowercases letter by letter, so the dotted capital I and the final sigma are dealt with first."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def regexp_replace_all(text: str, pattern: str, by: str) -> str:
    return f"regexp_replace({text}, '{pattern}', '{by}', 'g')"


def pieces(text: str, separator: str = WHITE_SPACE) -> str:
    return f"list_filter(regexp_split_to_array({text}, '{separator}'), lambda piece: piece <> '')"


def join_words(words: str) -> str:
    return f"CASE WHEN review IS NOT NULL THEN coalesce(array_to_string({words}, ' '), '') END"


def strip_text_noise(text: str) -> str:
    """Without tags, punctuation and digits."""
    return regexp_replace_all(
        regexp_replace_all(regexp_replace_all(text, "<[^>]+>", ""), PUNCTUATION, " "),
        "[0-9]+",
        "",
    )


STOP_LIST = "(SELECT coalesce(list(word), []) AS stop_list FROM stop_words)"
TOKENS = pieces(lowercase("coalesce(review, '')"), r"[ \x09-\x0D]+")
LABELLED = "(SELECT * FROM reviews WHERE sentiment IN ('positive', 'negative'))"
MESSAGES = "(SELECT DISTINCT * FROM review_feed)"


def clean_words(text: str) -> str:
    """The words that survive cleaning. Needs `STOP_LIST` in the FROM clause."""
    return f"list_filter({pieces(strip_text_noise(text))}, lambda word: length(word) >= 3 AND NOT list_contains(stop_list, word))"


def utc_date(instant: str) -> str:
    return f"make_timestamp(epoch_us({instant}))::DATE"


_CONSONANTS = "[^aeiou][^aeiouy]*"
_VOWELS = "[aeiouy][aeiou]*"
_HAS_VOWEL = f"^({_CONSONANTS}[aeiouy]|[aeiou])[aeiou]*"
_MEASURE_ABOVE_0 = _HAS_VOWEL + _CONSONANTS
_MEASURE_ABOVE_1 = _MEASURE_ABOVE_0 + _VOWELS + _CONSONANTS
_ONE_SHORT_SYLLABLE = f"^{_CONSONANTS}[aeiouy][^aeiouwxy]$"


def _suffix_step(rules: str, condition: str) -> str:
    """`rules` lists suffix>replacement pairs; only the longest matching suffix is considered."""
    pairs = sorted(
        (rule.partition(">")[::2] for rule in rules.split()),
        key=lambda pair: -len(pair[0]),
    )
    branches = " ".join(
        f"WHEN ends_with(w, '{old}') THEN"
        f" if(regexp_matches(left(w, -{len(old)}), '{condition}'), left(w, -{len(old)}) || '{new}', w)"
        for old, new in pairs
    )
    return f"CASE {branches} ELSE w END"


_BASE = "regexp_replace(w, '(ed|ing)$', '')"
_STEMMING_STEPS = [
    _suffix_step("sses>ss ies>i ss>ss s", ""),
    f"""CASE
        WHEN ends_with(w, 'eed') THEN {_suffix_step("eed>ee", _MEASURE_ABOVE_0)}
        WHEN {_BASE} = w OR NOT regexp_matches({_BASE}, '{_HAS_VOWEL}') THEN w
        WHEN regexp_matches({_BASE}, '(at|bl|iz)$|{_ONE_SHORT_SYLLABLE}') THEN {_BASE} || 'e'
        WHEN {_BASE}[-1] = {_BASE}[-2] AND NOT contains('aeiouylsz', {_BASE}[-1]) THEN left({_BASE}, -1)
        ELSE {_BASE} END""",
    _suffix_step("y>i", _HAS_VOWEL),
    _suffix_step(
        "ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e ousli>ous ization>ize"
        " ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble",
        _MEASURE_ABOVE_0,
    ),
    _suffix_step("icate>ic ative alize>al iciti>ic ical>ic ful ness", _MEASURE_ABOVE_0),
    "if(regexp_matches(w, '[^st]ion$'), w, "
    + _suffix_step(
        "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize",
        _MEASURE_ABOVE_1,
    )
    + ")",
    f"if(regexp_matches(left(w, -1), '{_ONE_SHORT_SYLLABLE}'), w, {_suffix_step('e', _MEASURE_ABOVE_0)})",
    f"if(ends_with(w, 'll') AND regexp_matches(w, '{_MEASURE_ABOVE_1}'), left(w, -1), w)",
]


def stems_of(words: str) -> str:
    """A (word, stem) relation for the distinct values of `word` in the relation `words`."""
    steps = "".join(
        f", step_{number + 1} AS MATERIALIZED (SELECT word, {step} AS w FROM step_{number})"
        for number, step in enumerate(_STEMMING_STEPS)
    )
    return f"""(WITH step_0 AS (SELECT DISTINCT word, word AS w FROM {words}){steps}
        SELECT word, w AS stem FROM step_{len(_STEMMING_STEPS)})"""


def explode_words(rows: str, columns: str) -> str:
    """One row of (columns, position, word) per occurrence of a cleaned, unstemmed word."""
    return f"""(SELECT {columns}, generate_subscripts(words, 1) AS position, unnest(words) AS word
        FROM (SELECT {columns}, {clean_words(lowercase("review"))} AS words FROM {rows}, {STOP_LIST}))"""


def explode_terms(rows: str, columns: str) -> str:
    """One row of (columns, term) per occurrence of a term."""
    return f"""(WITH occurrences AS MATERIALIZED {explode_words(rows, columns)}
        SELECT {columns}, stem AS term
        FROM occurrences JOIN {stems_of("occurrences")} USING (word) WHERE stem <> 'amp')"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296)::UBIGINT"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 1 << bits)} + ({value} >> {32 - bits}))"


def hash_terms(terms: str) -> str:
    """A (term, hash) relation: 32-bit x86 MurmurHash3 with seed 42, signed, for the distinct values of `term`."""
    block = " + ".join(
        f"(coalesce(bytes[4 * i + {n + 1}], 0) << {8 * n})" for n in range(4)
    )
    scrambled = _multiply_uint32(
        _rotate_left(_multiply_uint32("k", 0xCC9E2D51), 15), 0x1B873593
    )
    mixed = _multiply_uint32(f"{_rotate_left('xor(h, k)', 13)} * 5 + {0xE6546B64}", 1)
    return f"""(WITH
        spelled AS (SELECT DISTINCT term, hex(encode(term)) AS digits, strlen(term) AS n FROM {terms}),
        split AS (SELECT term, n, list_transform(range(n), lambda i: ('0x' || substr(digits, 2 * i + 1, 2))::UBIGINT)
            AS bytes FROM spelled),
        blocks AS (SELECT term, n,
            list_transform(list_transform(range(n // 4 + 1), lambda i: {block}), lambda k: {scrambled}) AS ks
            FROM split),
        body AS (SELECT term, xor(xor(list_reduce([42::UBIGINT] || ks[:-2], lambda h, k: {mixed}), ks[-1]), n::UBIGINT)
            AS a FROM blocks),
        once AS (SELECT term, {_multiply_uint32("xor(a, a >> 16)", 0x85EBCA6B)} AS b FROM body),
        twice AS (SELECT term, {_multiply_uint32("xor(b, b >> 13)", 0xC2B2AE35)} AS c FROM once)
        SELECT term, (xor(c, c >> 16)::BIGINT + 2147483648) % 4294967296 - 2147483648 AS hash FROM twice)"""


def bucket(n_buckets: int | str) -> str:
    return f"((hash % {n_buckets} + {n_buckets}) % {n_buckets})::INT"


def scored(rows: str, key: str) -> str:
    """The rows with the linear model's n_matched, score and predicted."""
    return f"""(WITH sums AS (
            SELECT {key}, count(*) AS n, sum(weight) AS total
            FROM (SELECT {key}, unnest({TOKENS}) AS term FROM {rows}) JOIN term_weights USING (term)
            WHERE isfinite(weight) GROUP BY {key})
        SELECT texts.*, coalesce(n, 0) AS n_matched, coalesce(total, 0) AS score,
            if(total > 0, 'positive', 'negative') AS predicted
        FROM {rows} AS texts LEFT JOIN sums USING ({key}))"""


LATEST_MESSAGES = """(SELECT * FROM review_feed
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY written_at DESC NULLS LAST, message_id DESC) = 1)"""
LATEST_LABELS = """(SELECT * FROM late_labels
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY labelled_at DESC, label_id DESC) = 1)"""
