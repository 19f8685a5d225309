"""Edit similarity between two hash sequences, computed with banded alignment."""

from __future__ import annotations

import numpy as np

STRIP_ROWS = 2048


def max_allowed_edits(max_length: int | np.ndarray, threshold: float) -> np.ndarray:
    """Return the maximum number of edits for which ``1 - edits / max_length >= threshold``."""
    return np.floor((1 - threshold) * max_length + 1e-9).astype(np.int64)


def is_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Check whether ``1 - edit_distance / max(len(left), len(right))`` meets the threshold."""
    shorter, longer = sorted((left, right), key=len)
    max_edits = int(max_allowed_edits(len(longer), threshold))
    min_edits = max(
        len(longer) - len(shorter), np.count_nonzero(~np.isin(longer, shorter))
    )
    if min_edits > max_edits:
        return False
    rows = longer.tolist()
    columns = shorter.tolist()
    band = min(max_edits, int(min_edits) + STRIP_ROWS)
    while banded_edit_distance(rows, columns, band) > max_edits:
        if band == max_edits:
            return False
        band = min(max_edits, 4 * band)
    return True


def banded_edit_distance(
    rows: list, columns: list, band: int, strip_rows: int = STRIP_ROWS
) -> int:
    """Return the exact edit distance if it is at most ``band``, otherwise an upper bound.

    The matrix is processed in strips of rows, each limited to ``band`` columns from the diagonal.
    Between strips, ``deltas`` holds the differences along the last row, so memory use is linear.
    """
    deltas = [1] * len(columns)
    corner_distance = 0
    band_start = 0
    for row_offset in range(0, len(rows), strip_rows):
        strip = rows[row_offset : row_offset + strip_rows]
        start = max(0, row_offset - band)
        end = row_offset + len(strip) + band
        corner_distance = corner_distance + sum(deltas[band_start:start]) + len(strip)
        band_start = start
        deltas[start:end] = _compute_strip_deltas(
            strip, columns[start:end], deltas[start:end]
        )
    return corner_distance + sum(deltas[band_start:])


def _compute_strip_deltas(
    strip: list, columns: list, prev_deltas: list[int]
) -> list[int]:
    """Compute a strip's last-row deltas using Myers' bit-parallel algorithm, one bit per row."""
    match_masks: dict[int, int] = {}
    for row, symbol in enumerate(strip):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(strip)) - 1
    last_row = len(strip) - 1
    v_pos, v_neg, deltas = full_mask, 0, []
    for symbol, delta in zip(columns, prev_deltas):
        match_mask = match_masks.get(symbol, 0)
        vertical = match_mask | v_neg
        match_mask |= delta < 0
        horizontal = ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask
        h_pos = v_neg | full_mask & ~(horizontal | v_pos)
        h_neg = v_pos & horizontal
        deltas.append((h_pos >> last_row) - (h_neg >> last_row))
        h_pos = h_pos << 1 | (delta > 0)
        h_neg = h_neg << 1 | (delta < 0)
        v_pos = full_mask & (h_neg | ~(vertical | h_pos))
        v_neg = h_pos & vertical
    return deltas
