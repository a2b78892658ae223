"""Porter stemmer, based on M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980."""

from collections.abc import Callable

# The suffixes of the paper's steps 1a, 2, 3 and 4, with their replacements.
PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)
# Words without one of these endings are unchanged by every step.
_ENDINGS = (
    *PLURALS,
    "e",
    "y",
    "ed",
    "ing",
    "ll",
    *RESIDUAL_SUFFIXES,
    *DERIVATIONAL_SUFFIXES,
    *DOUBLE_SUFFIXES,
)
_CONSONANT_VOWEL_TABLE = bytes(
    ord("v" if chr(code) in "aeiou" else "c") for code in range(256)
)


def _consonant_vowel_pattern(word: str) -> str:
    """Return a word's consonant/vowel pattern: 'toy' is 'cvc' and 'try' is 'ccv'."""
    if "y" not in word:
        return (
            word.encode("ascii", "replace").translate(_CONSONANT_VOWEL_TABLE).decode()
        )
    pattern = []
    letter_type = "v"
    for letter in word:
        letter_type = (
            "v" if letter in "aeiou" or (letter == "y" and letter_type == "c") else "c"
        )
        pattern.append(letter_type)
    return "".join(pattern)


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_in_short_syllable(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _make_suffix_step(rules: dict[str, str], min_measure: int) -> Callable[[str], str]:
    """Build a step that replaces the longest matching suffix if the stem's measure is at least `min_measure`."""
    longest_first = tuple(sorted(rules, key=len, reverse=True))

    def replace_suffix(word: str) -> str:
        if not word.endswith(longest_first):
            return word
        suffix = next(filter(word.endswith, longest_first))
        base = word.removesuffix(suffix)
        if _measure(base) < min_measure or (
            suffix == "ion" and not base.endswith(("s", "t"))
        ):
            return word
        return base + rules[suffix]

    return replace_suffix


def _strip_participle_suffix(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) > 0 else word
    base = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if _consonant_vowel_pattern(base).endswith("cc") and base[-1] == base[-2]:
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _measure(base) == 1 and _ends_in_short_syllable(base) else base


def _replace_final_y(word: str) -> str:
    return (
        word[:-1] + "i"
        if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1])
        else word
    )


def _normalize_ending(word: str) -> str:
    if word.endswith("e"):
        measure = _measure(word[:-1])
        if measure > 1 or (measure == 1 and not _ends_in_short_syllable(word[:-1])):
            word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


_STEPS = (
    _make_suffix_step(PLURALS, min_measure=0),
    _strip_participle_suffix,
    _replace_final_y,
    _make_suffix_step(DOUBLE_SUFFIXES, min_measure=1),
    _make_suffix_step(DERIVATIONAL_SUFFIXES, min_measure=1),
    _make_suffix_step(RESIDUAL_SUFFIXES, min_measure=2),
    _normalize_ending,
)


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Characters outside a-z are treated as consonants."""
    if not word.endswith(_ENDINGS):
        return word
    for step in _STEPS:
        word = step(word)
    return word
