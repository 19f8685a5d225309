"""Bin packing for one shard: best-fit decreasing, then a swap-based local search on underfull bins."""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np

from drawledger.llm.arrays import concat_ranges


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, longest first, to the fullest bin it fits in and return the bin ids."""
    bins = np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        position = bisect_left(open_bins, (length, 0))
        if position < len(open_bins):
            free_space, bin_id = open_bins.pop(position)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


class SwapSearch:
    """Local search that consolidates bins by increasing the sum of squared bin loads.

    An underfull bin takes one item from another bin in exchange for up to two of its own. Either
    bin may end up fuller. Every swap increases the objective, so the search terminates, either at
    a local optimum or at the lower bound on the number of bins.
    """

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int):
        self._lengths = lengths
        self._bins = bins.copy()
        self._capacity = capacity
        self._fills = np.bincount(bins, lengths).astype(np.int64)
        self._contents: list[dict[int, int]] = [{} for _ in self._fills]
        for item, (bin_id, length) in enumerate(zip(bins.tolist(), lengths.tolist())):
            self._contents[bin_id][item] = length

    def run(self) -> np.ndarray:
        """Return the improved bin assignments. Emptied bins leave gaps in the bin ids."""
        min_bins = -(-int(self._lengths.sum()) // self._capacity)
        while np.count_nonzero(self._fills) > min_bins and self._sweep():
            pass
        return self._bins

    def _sweep(self) -> bool:
        candidates = np.flatnonzero(self._fills[self._bins] < self._capacity)
        candidates = candidates[np.argsort(self._lengths[candidates], kind="stable")]
        sizes, changed = self._lengths[candidates], False
        for target in np.argsort(-self._fills, kind="stable").tolist():
            while 0 < self._fills[target] < self._capacity and self._swap(
                target, candidates, sizes
            ):
                changed = True
        return changed

    def _swap(self, target: int, candidates: np.ndarray, sizes: np.ndarray) -> bool:
        """Apply the best improving swap into bin ``target`` and return whether one was found.

        ``candidates`` must be sorted by ascending ``sizes``. Swapping a single item for a smaller
        one is handled when the other bin is the target.
        """
        subsets = self._offers(target)
        target_load = self._fills[target]
        outgoing = np.fromiter(subsets, np.int64)
        starts = sizes.searchsorted(
            outgoing * [len(items) < 2 for items in subsets.values()], "right"
        )
        counts = (
            sizes.searchsorted(outgoing + (self._capacity - target_load), "right")
            - starts
        )
        if not counts.any():
            return False
        items = candidates[concat_ranges(starts, counts)]
        outgoing = outgoing.repeat(counts)
        sources = self._bins[items]
        deltas = self._lengths[items] - outgoing
        source_loads = self._fills[sources]
        feasible = (sources != target) & (
            np.maximum(source_loads + 1, source_loads - deltas) <= self._capacity
        )
        gains = deltas * (target_load + deltas - source_loads) * feasible
        best = gains.argmax()
        if gains[best] <= 0:
            return False
        for item in subsets[outgoing[best]]:
            self._move(item, sources[best])
        self._move(items[best], target)
        return True

    def _offers(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Return subsets of up to two of the bin's items, keyed by their total length."""
        contents = self._contents[bin_id]
        first_by_length = {length: item for item, length in reversed(contents.items())}
        last_by_length = {length: item for item, length in contents.items()}
        subsets = {
            0: (),
            **{length: (item,) for length, item in first_by_length.items()},
        }
        for pair in combinations(
            sorted({*first_by_length.values(), *last_by_length.values()}), 2
        ):
            subsets[contents[pair[0]] + contents[pair[1]]] = pair
        return subsets

    def _move(self, item: int, target: int) -> None:
        source = self._bins[item]
        self._contents[target][item] = length = self._contents[source].pop(item)
        self._fills[source] -= length
        self._fills[target] += length
        self._bins[item] = target


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset. Items in a bin are contiguous and in input order."""
    bins = SwapSearch(lengths, best_fit_decreasing(lengths, capacity), capacity).run()
    order = np.argsort(bins, kind="stable")
    global_offsets = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty_like(bins)
    offsets[order] = (
        global_offsets - global_offsets[np.searchsorted(bins[order], bins[order])]
    )
    return bins, offsets
