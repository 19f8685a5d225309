"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles."""

from __future__ import annotations

import numpy as np

from drawledger.llm.arrays import GOLDEN_RATIO_64, mix64, run_start_mask

HASHES_PER_CHUNK = 2**20


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Rehash repeats of a shingle with their occurrence index so each gets a distinct value."""
    if run_start_mask(np.sort(shingles)).all():
        return shingles
    order = np.argsort(shingles, kind="stable")
    positions = np.arange(len(shingles), dtype=np.uint64)
    occurrence_index = np.empty_like(positions)
    occurrence_index[order] = positions - np.maximum.accumulate(
        positions * run_start_mask(shingles[order])
    )
    return np.where(
        occurrence_index, mix64(shingles + occurrence_index * GOLDEN_RATIO_64), shingles
    )


def order_minhash(
    shingles: np.ndarray, multipliers: np.ndarray, num_picks: int
) -> np.ndarray:
    """Hash each permutation's ``num_picks`` lowest-ranked labelled shingles in text order.

    Two texts get the same hash only if they share these shingles, with the same occurrence indices
    and in the same order. A text without shingles has an empty sketch.
    """
    if not len(shingles):
        return shingles
    labelled = label_occurrences(shingles)
    hashes32 = labelled.astype(np.uint32)
    chunk_size = max(1, HASHES_PER_CHUNK // len(shingles))
    selected_indices = np.empty((len(multipliers), num_picks), np.intp)
    for start in range(0, len(multipliers), chunk_size):
        ranks = multipliers[start : start + chunk_size, None] * hashes32
        for pick in range(num_picks):
            selected_indices[start : start + chunk_size, pick] = min_indices = (
                ranks.argmin(axis=1)
            )
            ranks[np.arange(len(ranks)), min_indices] = 2**32 - 1
    selected_indices.sort(axis=1)
    keys = multipliers.astype(np.uint64)
    for selected_shingles in labelled[selected_indices].T:
        keys = keys * GOLDEN_RATIO_64 + selected_shingles
    return keys
