"""Ragged arrays that store one list per text in a flat buffer, and related hashing utilities."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is a bijection."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def permutation_multipliers(count: int) -> np.ndarray:
    """Return fixed odd multipliers, each defining a pseudorandom permutation of 32-bit hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
        np.uint32
    ) | np.uint32(1)


def offsets_of(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of contiguous lists, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = offsets_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: Sequence[np.ndarray], dtype: type = np.uint64) -> RaggedArray:
        return cls(
            np.concatenate([np.empty(0, dtype), *lists]), offsets_of([*map(len, lists)])
        )

    @classmethod
    def from_bytes(cls, array: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """View a string or binary array as lists of ``dtype``. It must not contain nulls."""
        array = array.cast(pa.binary())
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int32, len(array) + 1, 4 * array.offset
        ).astype(np.int64)
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_bytes(self) -> pa.BinaryArray:
        """Convert to an Arrow array with one binary value per list."""
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], sizes)], offsets_of(sizes)
        )

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-list sums of integer ``weights``, which are aligned with ``values``."""
        return np.diff(offsets_of(weights)[self.offsets])


def build_list_array(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split ``values`` into contiguous lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(sizes), pa.int32()), values)


class KeyIndex:
    """Sorted index of a small set of hashes, with a bitmap prefilter that rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._mask = keys.dtype.type(2 ** min(24, len(keys).bit_length() + 6) - 1)
        self._bitmap = np.zeros(int(self._mask) + 1, bool)
        self._bitmap[keys & self._mask] = True

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and key indices of all matches, ordered by probe index."""
        candidates = np.flatnonzero(
            self._bitmap.take((probes & self._mask).astype(np.intp))
        )
        starts = np.searchsorted(self._keys, probes[candidates], "left")
        counts = np.searchsorted(self._keys, probes[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]
