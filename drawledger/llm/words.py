"""Compute 64-bit hashes of the words and word shingles in a batch of texts.

A word is a lowercased sequence of letters, digits and combining marks in any script.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from drawledger.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    offsets_of,
    concat_ranges,
)

SHINGLE_WORDS = 5

# Translation tables that map token bytes to 1 and delimiter bytes to 0.
WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
NON_SPACE_BYTES = bytes(not bytes([byte]).isspace() for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Tokens:
    """Token byte spans in ``data``. Text ``i`` has the tokens at ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each token as a uint64."""
        return (
            sliding_uint64_view(self.data)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, size)]
        )

    def hashes(self) -> RaggedArray:
        """Hash each token in full, in eight-byte chunks."""
        hashes = mix64(self.prefixes(8))
        long_indices = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_indices] - 1) // 8
        token_indices = np.repeat(long_indices, chunk_counts)
        byte_offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = sliding_uint64_view(self.data)[
            self.starts[token_indices] + byte_offsets
        ]
        chunks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[token_indices] - byte_offsets, 8)
        ]
        np.add.at(
            hashes,
            token_indices,
            mix64(chunks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return RaggedArray(hashes, self.offsets)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 at each byte offset but the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def split_tokens(texts: pa.Array, token_bytes: bytes) -> Tokens:
    """Split texts into runs of the bytes flagged in ``token_bytes``, which must exclude line feed."""
    lines = RaggedArray.from_bytes(
        pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b"\n")
    )
    data = lines.values.tobytes() + b"\n" * 8
    token_mask = np.frombuffer(data.translate(token_bytes), bool)
    boundaries = np.flatnonzero(token_mask[1:] != token_mask[:-1])
    starts = boundaries[::2] + 1
    return Tokens(
        data,
        starts,
        boundaries[1::2] - boundaries[::2],
        np.searchsorted(starts, lines.offsets),
    )


def split_words(texts: pa.StringArray) -> Tokens:
    """Split each text into words. ASCII punctuation between words remains in the data buffer."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    return split_tokens(normalized, WORD_BYTES)


def build_shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash each sliding window of ``width`` words, in text order.

    A text shorter than the window yields one shingle, or none if it has no words.
    """
    word_counts = word_hashes.sizes
    pad_width = width - 1
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_width), 0
    )
    rolling_hashes = np.zeros(max(len(padded) - pad_width, 0), np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : len(rolling_hashes) + shift]
    shingle_counts = np.maximum(word_counts - pad_width, np.minimum(word_counts, 1))
    starts = word_hashes.offsets[:-1] + pad_width * np.arange(len(word_hashes))
    return RaggedArray(
        mix64(rolling_hashes[concat_ranges(starts, shingle_counts)]),
        offsets_of(shingle_counts),
    )


def word_shingles(texts: pa.StringArray, width: int = SHINGLE_WORDS) -> RaggedArray:
    """Return the word shingle hashes of each text."""
    return build_shingles(split_words(texts).hashes(), width)
