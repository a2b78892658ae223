r"""Detect PII with regular expressions and validation checks.

For each PII kind, take the leftmost non-overlapping matches and drop those that fail validation:

    email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    ip     [0-9]+(\.[0-9]+){3}              no octet above 255
    card   [0-9]([ -]?[0-9])+               12 to 19 digits that pass the Luhn check
    phone  \+[0-9][ ().0-9-]+[0-9]          9 to 15 digits

The email and IP patterns are implemented in an equivalent form that takes linear time on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone")
# (start, end, kind), with offsets in code points and an exclusive end.
Span = tuple[int, int, str]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Minimal pattern that a value of each kind must contain, regardless of formatting.
_REQUIRED_PATTERNS = {
    "email": re.compile(r"@|\Wat\W", re.IGNORECASE),
    "ip": re.compile(r"(?:[.:]\w*+){3}"),
    "card": re.compile(r"(?:[0-9]\W*+){12}"),
    "phone": re.compile(r"(?:[0-9]\W*+){7}"),
}


def is_plausible_pii(kind: str, value: str) -> bool:
    """Return False if the value lacks the pattern required for its kind, e.g. an email with neither "@" nor "at"."""
    return kind not in _REQUIRED_PATTERNS or bool(
        _REQUIRED_PATTERNS[kind].search(value)
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return all matching PII spans, grouped by kind. Spans of different kinds may overlap."""
    return [
        *_find_emails(text),
        *(
            (*match.span(), "ip")
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        *(
            (*match.span(), "card")
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        *(
            (*match.span(), "phone")
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain first, then extend left over the local part without crossing the previous address or "@"."""
    lower_bound = 0
    for domain in _DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_LOCAL_PART)
        )
        lower_bound = domain.start()
        if start < domain.start():
            yield start, domain.end(), "email"
            lower_bound = domain.end()


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _is_octet(part: str) -> bool:
    return int(part.lstrip("0")[:4] or 0) <= 255


def _is_card(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
