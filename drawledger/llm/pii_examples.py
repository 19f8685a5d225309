"""Synthetic training sentences for the default tagger. They contain no real personal data.

In a template, ``9`` stands for a digit, ``f`` for a hexadecimal digit, ``x`` for a letter or digit,
``w`` for a word and ``o`` for an octet (0-255). Text in braces is literal.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from drawledger.llm.pii_patterns import Span, passes_luhn
from drawledger.llm.semi_crf import Example
from drawledger.llm.span_features import CUES

# Formats that count as PII regardless of context.
STANDALONE_PII_TEMPLATES = {
    "email": (
        "w@w.w",
        "w.w@w.w",
        "w99@w.w.w",
        "w.99@w9.w.w",
        "w_w@w-w.w",
        "w+w@w.w",
        "w [at] w.w",
        "w [at] w [{dot}] w",
        "w(at)w.w",
        "w.w (at) w ({dot}) w",
        "w[at]w[{dot}]w",
        "w (at) w.w",
    ),
    "ip": ("o.o.o.o", "o.o.o.o", "o.o.o.o", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff"),
    "card": (
        "9" * 16,
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "+99 99 9999 9999",
        "+9 999 999 9999",
        "+9-999-999-9999",
        "+99999999999",
        "+99 9 99 99 99 99",
    ),
    "ssn": ("999-99-9999",),
}

# Formats that count as PII only when preceded by a cue word.
CONTEXTUAL_PII_TEMPLATES = {
    "secret": (
        "f" * 32,
        "f" * 40,
        "f" * 64,
        "x" * 20,
        "x" * 36,
        "w_" + "x" * 24,
        "w-" + "x" * 40,
    ),
    "phone": ("9" * 10, "999 999 9999", "999-9999", "9999 9999999"),
    "ssn": ("9" * 9, "999 99 9999"),
}

# Formats of non-PII numbers and codes, used as negative examples.
NON_PII_TEMPLATES = (
    "9",
    "99",
    "999",
    "9999",
    "99999",
    "999999",
    "9" * 7,
    "9" * 8,
    "9" * 12,
    "9" * 13,
    "9" * 22,
    "9.9",
    "9.99",
    "9.9.9",
    "9.99.9",
    "9,999",
    "99,999.99",
    "9 999 999",
    "9999-99-99",
    "99.99.9999",
    "99/99/9999",
    "99:99",
    "99:99:99",
    "99%",
    "(9999)",
    "9999-9999",
    "999-9-99-999999-9",
    "w9",
    "w99999",
    "w-99",
    "@w",
    "w @ 9.99",
    "9.9.99999.9999",
    "9 99 9 999 99",
    "9999 9999",
    "xxxxxxxx",
    "9999-99-99 99:99:99",
    "+99",
    "-9.9",
)

_CUE_SEPARATORS = (
    " ",
    ": ",
    " = ",
    "=",
    " is ",
    ' = "',
    ': "',
    '": "',
    " #",
    " number ",
)
_ENDINGS = ("",) * 10 + (
    ".",
    ".",
    ",",
    ",",
    ";",
    "!",
    "?",
    "!!",
    "***",
    "...",
    " |",
    " -",
    ")",
)
_ALPHABETS = {
    "9": string.digits,
    "f": "0123456789abcdef",
    "x": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield examples of random words containing one or two PII entities or hard negatives."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.choice((1, 1, 2))):
            pii_type, prefix, value = _random_mention(rng)
            text += _random_filler(rng) + prefix
            if pii_type:
                spans.append(Span(pii_type, len(text), len(text) + len(value)))
            text += value + '"' * prefix.endswith('"') + rng.choice(_ENDINGS) + " "
        yield text + _random_filler(rng), spans


def _random_mention(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random PII type (None for a negative example), cue prefix and value."""

    def random_cue(cue_type: str, probability: float = 1) -> str:
        prefix = rng.choice(CUES.get(cue_type, "from").split()) + rng.choice(
            _CUE_SEPARATORS
        )
        return prefix if rng.random() < probability else ""

    draw = rng.random()
    if draw < 0.45:
        pii_type = rng.choice([*STANDALONE_PII_TEMPLATES, "email", "phone", "ip"])
        return (
            pii_type,
            random_cue(pii_type, 0.2),
            _fill_template(
                rng.choice(STANDALONE_PII_TEMPLATES[pii_type]), rng, pii_type == "card"
            ),
        )
    pii_type = rng.choice([*CONTEXTUAL_PII_TEMPLATES, "secret"])
    if draw < 0.6:
        return (
            pii_type,
            random_cue(pii_type),
            _fill_template(rng.choice(CONTEXTUAL_PII_TEMPLATES[pii_type]), rng),
        )
    if draw < 0.72:
        return (
            None,
            random_cue("harmless", 0.4),
            _fill_template(rng.choice(CONTEXTUAL_PII_TEMPLATES[pii_type]), rng),
        )
    if draw < 0.75:
        return None, random_cue("harmless"), _fill_template("9" * 16, rng)
    return (
        None,
        random_cue(rng.choice(list(CUES)), 0.3),
        _fill_template(rng.choice(NON_PII_TEMPLATES), rng),
    )


def _fill_template(
    template: str, rng: random.Random, has_check_digit: bool = False
) -> str:
    """Fill a template at random. Only half of check digits are corrected, to simulate typos."""

    def fill_placeholder(match: re.Match) -> str:
        if match[1]:
            return match[1]
        if match[0] == "w":
            return _random_word(rng)
        if match[0] == "o":
            return str(rng.randrange(rng.choice((16, 256, 256))))
        return (
            "".join(rng.choices(_ALPHABETS[match[0][0]], k=len(match[0]) - 1))
            + random_digit()
        )

    def random_digit() -> str:
        return rng.choice(string.digits)

    value = re.sub(r"\{(\w+)\}|9+|f+|x+|[wo]", fill_placeholder, template)
    if has_check_digit and rng.random() < 0.5:
        while not passes_luhn(
            [int(character) for character in value if character.isdigit()]
        ):
            value = value[:-1] + random_digit()
    return value


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _random_filler(rng: random.Random) -> str:
    words = (
        _random_word(rng) if rng.random() < 0.93 else "at"
        for _ in range(rng.randrange(4))
    )
    return "".join(word + rng.choice(_ENDINGS) + " " for word in words)
