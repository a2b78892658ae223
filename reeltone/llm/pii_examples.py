"""Generate labelled passages from an unlabelled corpus by injecting synthetic PII and hard negatives.

The synthetic PII covers formats that the strict patterns miss, such as obfuscated email addresses, national phone
numbers, IPv6 and mistyped card numbers. Hard negatives train the tagger to ignore dates, prices, versions and hashes.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from reeltone.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans

PASSAGE_CHARS = 72

# In these templates # is a digit and ^ an uppercase letter or digit. See `_fill_template` for the other placeholders.
PII_TEMPLATES = {
    "email": (
        "{w}@{w}.{t}",
        "{w}.{w}@{w}.{t}",
        "{W}.{W}@{w}.{t}",
        "{w}.{n}@{w}#.{w}.{t}",
        "{w}{n}@{w}-{w}.{t}",
        "{w}_{w}@{w}.{w}.{t}",
        "{w}[at]{w}.{t}",
        "{w}.{w}(at){w}.{t}",
        "{w}[at]{w}[dot]{t}",
    ),
    "ip": (
        "{o}.{o}.{o}.{o}",
        "{o}.{o}.{o}.{o}",
        "{o}.{o}.#.#",
        "{x}:{x}:{x}:{x}:{x}:{x}:{x}:{x}",
        "{x}:{x}::{x}:{x}",
    ),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## ### #######",
        "+#-###-###-####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    *(
        "#",
        "{n}",
        "{o}",
        "####",
        "#####",
        "########",
        "#.#",
        "{n}.{n}.{n}",
        "v#.{n}",
        "{o},###",
        "${o}.##",
        "{n}%",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "####-####",
        "{n}-{n}",
        "##:##",
        "##:##:##",
        "(####)",
        "+{n}",
        "[{n}]",
    ),
    *(
        "{x}{x}{x}{x}{x}{x}{x}{x}",
        '"{x}{x}{x}{x}{x}{x}{x}{x}{x}{x}"',
        "{w}={x}{x}{x}{x}",
        "^^^^^^^^^^^^^^^^^^^^",
    ),
    *(
        "@{w}",
        "{w}.{t}",
        "https://{w}.{t}/{w}",
        "({w})",
        "[{w}]",
        "{w}-{w}",
        "{w}_{w}",
        "{w}{n}",
        "{p}",
        "{p}{p}{p}",
    ),
    *("{w}.{w}", "{W}.{w}", "{w}.{w}.{t}", "{w},{w}"),
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io", "co.uk")
FALLBACK_PASSAGE = "Please write or call when the parcel is at the door, and we will send the rest of it."


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 1
) -> list[tuple[str, list[Span]]]:
    """Generate `count` (passage, spans) examples, skipping source passages that already match a PII pattern."""
    rng = Random(seed)
    clean_passages = [
        FALLBACK_PASSAGE,
        *(passage for passage in passages if not find_pattern_spans(passage)),
    ]
    vocabulary = sorted(
        set(re.findall(r"[^\W\d_]{2,10}", " ".join(clean_passages).lower()))
    )
    return [
        _inject_values(rng.choice(clean_passages), vocabulary, rng)
        for _ in range(count)
    ]


def _inject_values(
    passage: str, vocabulary: Sequence[str], rng: Random
) -> tuple[str, list[Span]]:
    """Insert up to two PII values or hard negatives between words, and crop the passage around the last insertion."""
    parts = [(word, None) for word in passage.split(" ")]
    insert_index = 0
    for kind in rng.choices(
        [*PII_KINDS, None, None, None], k=rng.choice([0, 1, 1, 1, 1, 2, 2])
    ):
        insert_index = rng.randint(0, len(parts))
        parts.insert(
            insert_index,
            (
                _fill_template(
                    rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)),
                    vocabulary,
                    rng,
                ),
                kind or "decoy",
            ),
        )

    text, spans, midpoint = "", [], 0
    for index, (part, kind) in enumerate(parts):
        prefix, suffix = _sample_punctuation(rng) if kind else ("", "")
        start = len(text) + len(prefix)
        if kind in PII_KINDS:
            spans.append((start, start + len(part), kind))
        if index == insert_index:
            midpoint = start + len(part) // 2
        text += f"{prefix}{part}{suffix} "
    offset = max(
        0,
        min(
            midpoint - PASSAGE_CHARS // 2, len(text) - PASSAGE_CHARS + rng.randrange(8)
        ),
    )
    return text[offset:-1][:PASSAGE_CHARS], [
        (start - offset, end - offset, kind) for start, end, kind in spans
    ]


def _sample_punctuation(rng: Random) -> tuple[str, str]:
    symbols = rng.choice("!#$%&*?;") * rng.randint(1, 3)
    choices = [
        ("", ""),
        ("", "."),
        ("", ","),
        ("", symbols),
        ("(", ")"),
        ("<", ">"),
        ('"', '"'),
    ]
    return rng.choices(choices, weights=[10, 3, 2, 2, 1, 1, 1])[0]


def _fill_template(template: str, vocabulary: Sequence[str], rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "{n}": lambda: str(rng.randrange(100)),
        "{o}": lambda: str(rng.randrange(256)),
        "{x}": lambda: f"{rng.randrange(1 << 16):04x}",
        "{p}": lambda: rng.choice(string.punctuation),
        "{w}": lambda: rng.choice(vocabulary),
        "{W}": lambda: rng.choice(vocabulary).capitalize(),
        "{t}": lambda: rng.choice(TOP_LEVEL_DOMAINS),
    }
    value = re.sub(
        r"[#^]|\{.\}", lambda placeholder: generators[placeholder[0]](), template
    )
    return value.upper() if rng.random() < 0.05 else value
