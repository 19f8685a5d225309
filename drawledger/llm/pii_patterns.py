"""Rule-based PII detection using regex patterns and validation checks."""

from __future__ import annotations

from typing import NamedTuple

import regex

PATTERN_PII_TYPES = ("email", "ip", "card", "phone")

# The leading assertions in the first two patterns don't change the matches. They stop the search
# from restarting inside a run that has just failed, which would take quadratic time.
_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Lookup table of Luhn checksum contributions for every second digit from the right.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII type that pass validation."""
    return [
        Span(pii_type, *match.span())
        for pii_type, pattern in _PATTERNS.items()
        if pii_type != "email" or "@" in text
        for match in pattern.finditer(text)
        if _is_valid(pii_type, match[0])
    ]


def passes_luhn(digits: list[int]) -> bool:
    """Return whether the trailing Luhn check digit is valid."""
    return (
        sum(digits[::-2]) + sum(LUHN_DOUBLED[digit] for digit in digits[-2::-2])
    ) % 10 == 0


def _is_valid(pii_type: str, value: str) -> bool:
    if pii_type == "email":
        return True
    if pii_type == "ip":
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = [int(character) for character in value if character.isdigit()]
    if pii_type == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15
