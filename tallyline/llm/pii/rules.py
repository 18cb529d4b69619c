"""Rule-based detection of standard PII formats, using regexes and simple validation checks."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_PATTERNS = {
    "email": re.compile(
        rf"{_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Matching only at the start of each run of local-part characters keeps the search linear.
_NEXT_EMAIL_RE = re.compile(f"(?<!{_EMAIL_LOCAL_CHARS}){_PATTERNS['email'].pattern}")
_DIGIT_RE = re.compile("[0-9]")
_EMAIL_LIKE_RE = re.compile(
    r"\w ?(?:@|[\[(]at[\])]) ?\w.*(?:\.|dot[\])] ?)\w", re.IGNORECASE
)


class Span(NamedTuple):
    """A PII span with code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_candidate_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping those of implausible size."""
    kinds = ["email"] * ("@" in text) + list(PII_KINDS[1:]) * bool(
        _DIGIT_RE.search(text)
    )
    return [
        Span(kind, *match.span())
        for kind in kinds
        for match in _iter_matches(kind, text)
        if kind == "email" or is_plausible(kind, match[0])
    ]


def find_validated_spans(text: str) -> list[Span]:
    """Return ``find_candidate_spans`` results, excluding card numbers that fail the Luhn check."""
    spans = find_candidate_spans(text)
    return [s for s in spans if s.kind != "card" or passes_luhn(text[s.start : s.end])]


def is_plausible(kind: str, value: str) -> bool:
    """Return whether a value has the structure its PII kind requires, regardless of format."""
    if kind == "email":
        return bool(_EMAIL_LIKE_RE.search(value))
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", value)]
        return len(octets) == 4 and all(
            len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
        )
    num_digits = len(_DIGIT_RE.findall(value))
    return 13 <= num_digits <= 19 if kind == "card" else 9 <= num_digits <= 15


def passes_luhn(number: str) -> bool:
    """Return whether the number ends in a valid Luhn check digit, as payment cards do."""
    digits = [int(digit) for digit in reversed(_DIGIT_RE.findall(number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _iter_matches(kind: str, text: str) -> Iterator[re.Match]:
    if kind != "email":
        yield from _PATTERNS[kind].finditer(text)
        return
    end = 0
    while match := _PATTERNS[kind].match(text, end) or _NEXT_EMAIL_RE.search(text, end):
        yield match
        end = match.end()
