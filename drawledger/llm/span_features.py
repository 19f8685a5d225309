"""Candidate segment generation with hashed span-level features.

A token is an alphanumeric run or any other single non-whitespace character. An entity has at most
``MAX_TOKENS`` tokens and contains an *anchor*: a digit, an at sign, or "at" in brackets. Tokens too
far from any anchor cannot be part of an entity, so dropping them does not affect the result.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from drawledger.llm.arrays import GOLDEN_RATIO_64, mix64, offsets_of
from drawledger.llm.pii_patterns import LUHN_DOUBLED

MAX_TOKENS = 16
CUE_WINDOW = 4
FEATURE_BITS = 16

ANCHOR_PATTERN = r"[0-9@]|[\[(](?:at|AT)[\])]"

# Context keywords that indicate what kind of value follows.
CUES = {
    "secret": "token key apikey secret password passwd bearer credential",
    "phone": "phone tel telephone telefon mobile cell fax call",
    "card": "card visa mastercard amex",
    "ssn": "ssn security",
    "harmless": "order invoice tracking serial isbn commit checksum version build",
}

_TOKEN = re.compile(r"[^\W_]+|\S")
_ANCHOR = re.compile(ANCHOR_PATTERN)
_HEXADECIMAL = re.compile("[0-9a-f]+")
_CUE_IDS = {
    word: n for n, words in enumerate(CUES.values(), 1) for word in words.split()
}
_POSITION_MULTIPLIERS = mix64(np.arange(1, MAX_TOKENS + 1)).view(np.int64) | 1


class CandidateSegments(NamedTuple):
    """Candidate token ranges ``[first, end)``, with one row of ``features`` per candidate."""

    first: np.ndarray
    end: np.ndarray
    features: np.ndarray


class AnchorContext:
    """The tokens near a text's anchors. ``starts`` and ``ends`` are code point offsets."""

    def __init__(self, text: str):
        bounds = np.fromiter(
            (token.span() for token in _TOKEN.finditer(text)), (np.int64, 2)
        )
        anchors = np.fromiter(
            (anchor.start() for anchor in _ANCHOR.finditer(text)), np.int64
        )
        is_anchor = np.zeros(len(bounds), bool)
        is_anchor[np.searchsorted(bounds[:, 0], anchors, "right") - 1] = True
        anchor_sums = offsets_of(is_anchor)
        pos = np.arange(len(bounds))
        radius = MAX_TOKENS + CUE_WINDOW
        is_near = anchor_sums.take(pos + radius, mode="clip") > anchor_sums.take(
            pos - radius, mode="clip"
        )
        self.starts, self.ends = bounds[is_near].T
        tokens = [
            text[start:end]
            for start, end in zip(self.starts.tolist(), self.ends.tolist())
        ]
        features = np.fromiter(map(_token_features, [*tokens, "", ""]), (np.int64, 7)).T
        self._shapes, self._forms, cues = features[:3]
        self._digits, self._words, self._large, self._ats = map(
            offsets_of, features[3:]
        )
        self._anchors = offsets_of(is_anchor[is_near])
        self._spaced = np.ones(len(tokens) + 2, np.int64)
        self._spaced[1 : len(tokens)] = self.starts[1:] > self.ends[:-1]
        self._spaces = offsets_of(self._spaced)
        self._cues = np.zeros_like(cues)
        for lag in range(CUE_WINDOW, 0, -1):
            self._cues[lag:] = np.where(cues[:-lag], cues[:-lag], self._cues[lag:])
        self._luhn = _luhn_sums("".join(filter(_is_number, tokens)))

    def __len__(self) -> int:
        return len(self.starts)

    def segments(self, tokens_per_batch: int = 2048) -> Iterator[CandidateSegments]:
        """Yield all candidate entity spans in batches of bounded size."""
        for offset in range(0, len(self), tokens_per_batch):
            firsts = np.arange(offset, min(offset + tokens_per_batch, len(self)))[
                :, None
            ]
            positions = firsts + np.arange(MAX_TOKENS)
            lasts = np.minimum(positions, len(self) - 1)
            valid = (positions == lasts) & (
                self._anchors[lasts + 1] > self._anchors[firsts]
            )
            gaps = self._spaced[lasts] * (lasts > firsts)
            shape, form = (
                np.cumsum((2 * codes[lasts] + gaps) * _POSITION_MULTIPLIERS, axis=1)[
                    valid
                ]
                for codes in (self._shapes, self._forms)
            )
            first = np.broadcast_to(firsts, valid.shape)[valid]
            end = lasts[valid] + 1
            yield CandidateSegments(first, end, self._features(first, end, shape, form))

    def _features(
        self, first: np.ndarray, end: np.ndarray, shape: np.ndarray, form: np.ndarray
    ) -> np.ndarray:
        num_digits, num_words, num_large, num_at_signs = (
            sums[end] - sums[first]
            for sums in (self._digits, self._words, self._large, self._ats)
        )
        num_spaces = np.minimum(self._spaces[end] - self._spaces[first + 1], 5)
        hi, lo = self._digits[end], self._digits[first]
        luhn_valid = (self._luhn[hi % 2, hi] - self._luhn[hi % 2, lo]) % 10 == 0
        joined_left = 1 - self._spaced[first]
        joined_right = 1 - self._spaced[end]
        left_context = joined_left * (
            2 * self._forms[first - 1] + self._spaced[first - 1]
        )
        right_context = joined_right * (2 * self._forms[end] + self._spaced[end + 1])
        cue = self._cues[first]
        feature_crosses = [
            (np.zeros_like(first),),
            (shape,),
            (shape, cue),
            (form, num_large > 0),
            (
                np.minimum(num_digits, 20),
                np.minimum(num_words, 2),
                luhn_valid & (num_digits >= 14),
            ),
            (num_at_signs, num_spaces, np.minimum(num_words, 3)),
            (left_context, self._forms[first]),
            (right_context, self._forms[end - 1]),
            (
                joined_left << self._spaced[first - 1],
                joined_right << self._spaced[end + 1],
            ),
            (cue,),
        ]
        hashes = np.empty((len(first), len(feature_crosses)), np.uint64)
        for index, parts in enumerate(feature_crosses):
            hashes[:, index] = index + 1
            for part in parts:
                hashes[:, index] = hashes[:, index] * GOLDEN_RATIO_64 + part.astype(
                    np.uint64
                )
        return (mix64(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.uint16)


def _is_number(token: str) -> bool:
    return token.isascii() and token.isdigit()


def _token_features(token: str) -> tuple[int, ...]:
    return (
        _cached_token_features(token)
        if len(token) <= 16
        else _compute_token_features(token)
    )


def _compute_token_features(token: str) -> tuple[int, ...]:
    """Return (fine shape, coarse form, cue ID, digit count, is word, is above 255, is at sign)."""
    word = token.lower()
    num_digits = len(token) if _is_number(token) else 0
    if num_digits:
        shape, form = f"9*{min(num_digits, 20)}", "9"
    elif word in ("at", "dot") or not token.isalnum():
        shape = form = word if word in ("at", "dot", *"@.-+():/[]_") else "#"
    elif token.isalpha():
        shape = form = "a"
    else:
        size_bin = min(len(token).bit_length(), 6)
        shape = f"{'f' if _HEXADECIMAL.fullmatch(word) else 'x'}*{size_bin}"
        form = "ax"[size_bin > 4]
    codes = zlib.crc32(shape.encode()), zlib.crc32(form.encode()), _CUE_IDS.get(word, 0)
    is_large = num_digits > 3 or num_digits == 3 and token > "255"
    return (
        *codes,
        num_digits,
        token.isalnum() and not num_digits,
        is_large,
        word in ("@", "at"),
    )


_cached_token_features = functools.lru_cache(maxsize=2**16)(_compute_token_features)


def _luhn_sums(number: str) -> np.ndarray:
    """Return Luhn prefix sums for spans ending at even (row 0) and odd (row 1) positions."""
    digits = np.frombuffer(number.encode(), np.uint8) - ord("0")
    doubled = np.take(LUHN_DOUBLED, digits)
    parity = np.arange(len(digits)) % 2
    return np.stack(
        [offsets_of(np.where(parity == end, doubled, digits)) for end in (0, 1)]
    )
