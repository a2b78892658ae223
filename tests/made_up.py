"""Synthetic test tables. Malformed texts, files and vectors are intentional."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)
NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "null",
    "N/A",
    "\\N",
    '"',
    '""',
    "ends in a backslash\\",
    '\\" , "\\',
    "#not a comment",
    " A  b ",
    "tab\there, comma\r\nCRLF\nLF\rCR",
    "\n\nblank lines\n\n",
    'a "quoted\0" NUL',
    "\ufeffstarts with a byte order mark",
    "good<br />film &amp; cast AMP amps",
    "<a\nhref='x'<b>>good<> bad < never closed <again",
    "<br /><br />",
    "no tag <> before<i>one",
    "the and The AND don't",
    "r2d2 10/10 １２３ ٣ th3e",
    "GOOD\u00a0good\u2003good\u2028bad\x1fbad\x85bad\u200bbad\u3000Good",
    "İSTANBUL ΟΔΟΣ STRAẞE Café cafe\u0301 ПЛОХО",
    "电影很好看 🎬🍿 🎬🍿🎬 ￮￮￮",
    "Movie movie film film, relational ponies hopping sky yyying",
    "huge " * 3,
    "tiny " * 3,
    "long good review, " * 3000 + "dull",
]
SENTIMENTS = ["positive", "negative"] * 5 + [
    None,
    "",
    "Positive",
    " negative",
    "a sentiment that is rather long",
]

EDGE_CASE_FILES = [
    b"",
    b"review,sentiment",
    b"\xef\xbb\xbfreview,sentiment\r\n",
    b'\xef\xbb\xbf"review","sentiment"\r\n"a\r\nb\nc","positive"\r\n\r\n"",""\r\n,\r\nx,negative\r\ny,',
    b'review,sentiment\n\n\nonly one\none,two,three\n" outer ", negative\n""\n \nnull,N/A\n\\N,"say ""hi"", go"\n',
    b"review,sentiment\nbad \xff byte,positive\ncut \xe2\x82,negative\nend\\,positive\r\n#hash,positive\n,,\n",
    b"other,header,entirely\nsame,positive\nsame,positive\nreview,sentiment\n",
    b'review,sentiment\n"line\n\nbreaks\n",negative\n"\t",\t\n',
]


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample from a small set of timestamps around midnight to produce ties and exercise date boundaries."""
    return BASE_TIMESTAMP + timedelta(
        days=rng.randrange(4), microseconds=rng.choice([-1, 0, 123_456])
    )


def _make_word_vectors(rng: random.Random) -> list[tuple]:
    def make_vector() -> list[float]:
        return [rng.randrange(-64, 65) / 16 for _ in range(30)]

    good, bad = make_vector(), make_vector()
    invalid_vectors = [
        None,
        [],
        good[:15],
        good + [1.0],
        [0.0] * 30,
        [NAN] + good[1:],
        [INFINITY] + good[1:],
        [None] + good[1:],
    ]
    return [
        ("good", good),
        ("bad", bad),
        ("both", [g + b for g, b in zip(good, bad)]),
        *((f"twin{letter}", good) for letter in "zyxwvutsrqpoé🎬￮"),
        *(
            (word, make_vector())
            for word in ("film", "long", "review,", "", "amp", 'a "b"')
        ),
        *zip(
            ("null", "a", "b", "the", "movie", "and", "huge", "tiny"), invalid_vectors
        ),
    ]


def awkward_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, ties, duplicates and malformed text where allowed, skewed to one text and one film."""
    rng = random.Random(7)
    texts = EDGE_CASE_TEXTS * 2 + ["good good spam"] * 30
    film_ids = [None, 1, 1, 1, 2, 1 << 40]
    reviews = [
        (
            3 * n - 20,
            rng.choice(film_ids),
            rng.choice([None, _random_timestamp(rng)]),
            text,
            rng.choice(SENTIMENTS),
        )
        for n, text in enumerate(texts)
    ]
    feed = [
        (
            n,
            rng.randrange(-25, 25),
            rng.choice(film_ids),
            _random_timestamp(rng) if n % 5 else None,
            _random_timestamp(rng),
            text,
        )
        for n, text in enumerate(rng.sample(texts, len(texts)))
    ]
    labels = [
        (n, rng.randrange(-30, 40), _random_timestamp(rng), rng.choice(SENTIMENTS))
        for n in range(120)
    ]
    word_vectors = _make_word_vectors(rng)
    query_words = [
        None,
        "good",
        "good",
        "Good",
        " good",
        "twinz",
        "",
        "film",
        "movie",
        "and",
        "unknown",
        'a "b"',
    ]
    analogies = [
        ("good", "both", "bad"),
        ("good", "good", "good"),
        ("both", "bad", "film"),
        ("both", "bad", "film"),
        ('a "b"', "", "amp"),
        ("good", "bad", None),
        ("good", "movie", "bad"),
    ]
    weights = {
        "good": 1.0,
        "bad": -1.5,
        "dull": -0.25,
        "a": 0.0,
        "GOOD": 9.0,
        "a b": 9.0,
        "": 9.0,
        "οδος": -2.0,
    }
    # The finite weights are large enough to overflow exp(), but their sums are exact in any order.
    extreme_weights = {
        "huge": 4096.0,
        "tiny": -4096.0,
        "film": NAN,
        "null": INFINITY,
        "the": -INFINITY,
    }
    return {
        "reviews": reviews,
        "review_files": [
            (n, _random_timestamp(rng), content)
            for n, content in enumerate(EDGE_CASE_FILES * 2, start=-2)
        ],
        "review_feed": feed + feed[::3] + feed[::9],
        "late_labels": labels + labels[::4],
        "pretrained_words": word_vectors,
        "term_weights": list((weights | extreme_weights).items()),
        "stop_words": [
            (word,) for word in ("the", "the", "and", "don't", "Movie", "film ", "")
        ],
        "word_queries": [
            (n, *query)
            for n, query in enumerate(
                [(word, None, None) for word in query_words] + analogies
            )
        ],
    }


SENTIMENT_WORDS = {
    "positive": ["like", "great", "wonderful", "good", "superb"],
    "negative": ["bad", "awful", "boring", "dull", "weak"],
}
NEUTRAL_WORDS = ["movie", "plot", "actor", "the", "scene"]


def make_separable_records(num_records: int, seed: int) -> list[tuple[str, str]]:
    """(review, sentiment) pairs whose classes share only neutral words."""
    rng = random.Random(seed)
    sentiments = [rng.choice(list(SENTIMENT_WORDS)) for _ in range(num_records)]
    return [
        (
            " ".join(rng.choices(SENTIMENT_WORDS[sentiment] * 3 + NEUTRAL_WORDS, k=30)),
            sentiment,
        )
        for sentiment in sentiments
    ]


def as_csv(records) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("review", "sentiment"), *records])
    return buffer.getvalue().encode()


def make_separable_tables() -> dict[str, list[tuple]]:
    """Build an easily separable corpus, including a few rows with no usable text or label."""
    invalid_records = [
        (None, "positive"),
        ("", "negative"),
        ("<br />", "positive"),
        ("great", None),
        ("bad", "neutral"),
    ]
    records = make_separable_records(300, seed=1)
    records += invalid_records + records[:20]
    messages = [text for text, _ in make_separable_records(40, seed=2)] + [
        None,
        "unheard of",
    ]
    feed = [
        (n, 1000 + n, 1, BASE_TIMESTAMP, BASE_TIMESTAMP + timedelta(hours=n), text)
        for n, text in enumerate(messages)
    ]
    return {
        "reviews": [
            (n, 1, BASE_TIMESTAMP, text, sentiment)
            for n, (text, sentiment) in enumerate(records)
        ],
        "review_files": [
            (1, BASE_TIMESTAMP, as_csv(records[:100])),
            (2, BASE_TIMESTAMP, as_csv([*records[100:], ("cut off",)])),
        ],
        "review_feed": feed + feed[:5],
        "stop_words": [("the",), ("this",)],
    }
