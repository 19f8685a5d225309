"""Document fingerprints: b-bit one-permutation MinHash, using only native Spark expressions.

Each shingle is hashed once. The leading bits of the hash select a bin, which keeps its minimum hash.
An empty bin copies the first non-empty bin in its own random probe sequence (optimal
densification, Shrivastava 2017). A few low-order bits of each bin are packed into 64-bit integers.
The computation is row-local, so fingerprinting needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from drawledger.llm.corpus import let, tokenize_words
from drawledger.llm.words import SHINGLE_WORDS

PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Hashes ``width``-word shingles into ``bins`` bins of ``bits`` bits each (both powers of two).

    The defaults use 128 bytes and estimate Jaccard similarity with a standard error below 0.035.
    """

    bins: int = 256
    bits: int = 4
    width: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bins must be a power of two, and bits one from 1 to 32")
        if self.bins * self.bits < 64:
            raise ValueError("a fingerprint needs at least 64 bits")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the bit-packed fingerprint as ``array<bigint>``. It depends only on the words.

        A text with fewer than ``width`` words forms a single shingle. Null, empty and other texts
        without words all have the same fingerprint.
        """
        hashes = let(
            transform(tokenize_words(text), lambda word: xxhash64(word)), self._shingles
        )
        return let(self._minima(hashes), self._packed)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

        The estimate is corrected for chance collisions in the stored bits of different MinHash values.
        """
        low_bit_mask = sum(1 << offset for offset in range(0, 64, self.bits))

        def count_differing_bins(left_bits: Column, right_bits: Column) -> Column:
            diff_bits = left_bits.bitwiseXOR(right_bits)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    shiftrightunsigned(diff_bits, 1 << step)
                )
            return bit_count(
                diff_bits.bitwiseAND(low_bit_mask if self.bits > 1 else -1)
            )

        num_differing = aggregate(
            zip_with(left, right, count_differing_bins), lit(0), _add_columns
        )
        similarity = 1 - num_differing / (self.bins * (1 - 2.0**-self.bits))
        return let(similarity, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingles(self, word_hashes: Column) -> Column:
        starts = sequence(lit(0), greatest(size(word_hashes) - self.width, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(word_hashes, start + i) for i in range(self.width))
            ),
        )

    def _minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if empty. End-of-bin sentinels preserve empty bins."""
        shift = 65 - self.bins.bit_length()
        value_mask = (1 << shift) - 1
        prefixes = sequence(lit(-self.bins // 2).cast("long"), lit(self.bins // 2 - 1))
        sentinels = transform(
            prefixes, lambda prefix: shiftleft(prefix, shift).bitwiseOR(value_mask)
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            def is_first_in_bin(value: Column, index: Column) -> Column:
                return (index == 0) | (
                    shiftright(value.bitwiseXOR(sorted_hashes[index - 1]), shift) != 0
                )

            return F.filter(sorted_hashes, is_first_in_bin)

        minhashes = let(sort_array(concat(hashes, sentinels)), take_first_per_bin)
        return transform(
            minhashes,
            lambda value: when(value.bitwiseAND(value_mask) != value_mask, value),
        )

    def _packed(self, minhashes: Column) -> Column:
        bins_per_long = 64 // self.bits

        def pack_bins(non_empty_bins: Column) -> Column:
            def append_bin(acc: Column, bin_id: Column) -> Column:
                # Rehash with the bin id so chance collisions of densified values stay independent.
                value = xxhash64(
                    self._densified(minhashes, non_empty_bins, bin_id), bin_id
                )
                return shiftleft(acc, self.bits).bitwiseOR(
                    value.bitwiseAND(2**self.bits - 1)
                )

            def pack_long(first_bin: Column) -> Column:
                bin_ids = sequence(first_bin, first_bin + (bins_per_long - 1))
                return aggregate(bin_ids, lit(0).cast("long"), append_bin)

            return transform(lit(list(range(0, self.bins, bins_per_long))), pack_long)

        all_bins = sequence(lit(0), lit(self.bins - 1))
        return let(
            F.filter(all_bins, lambda bin_id: minhashes[bin_id].isNotNull()), pack_bins
        )

    def _densified(
        self, minhashes: Column, non_empty_bins: Column, bin_id: Column
    ) -> Column:
        """Return the bin's minimum hash or, if empty, that of the first non-empty bin probed.

        After ``PROBES`` probes, all bins are tried in random order, so a value is always found.
        """
        bin_mask = self.bins - 1
        probed = (
            minhashes[F.hash(bin_id, lit(probe)).bitwiseAND(bin_mask)]
            for probe in range(PROBES)
        )
        sort_keys = transform(
            non_empty_bins,
            lambda source: xxhash64(bin_id, source).bitwiseAND(~bin_mask) + source,
        )
        fallback = minhashes[array_min(sort_keys).bitwiseAND(bin_mask).cast("int")]
        return coalesce(minhashes[bin_id], *probed, fallback)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_parts = transform(fingerprint, lambda value: lpad(F.hex(value), 16, "0"))
    return lower(array_join(hex_parts, ""))


def _add_columns(left: Column, right: Column) -> Column:
    return left + right
