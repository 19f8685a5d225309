"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even if
the item is fully contained. Items are therefore partitioned by size, and each partition is matched
against document windows no longer than its maximum item size. An item of ``q`` shingles with
containment ``t`` then shares a given MinHash value with some window with probability at least
``t * q / (q + window_size)``, which is at least ``t / 3`` for any document length. This bound
determines the number of hash functions. Every candidate is verified by exact shingle containment.

The index is broadcast, so the documents are read once and never shuffled.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, octet_length, pmod, size, xxhash64

from drawledger.llm.arrays import (
    KeyIndex,
    RaggedArray,
    build_list_array,
    offsets_of,
    permutation_multipliers,
    concat_ranges,
)
from drawledger.llm.runtime import apply_text_udf, build_struct_array, sanitize_text
from drawledger.llm.words import SHINGLE_WORDS, word_shingles
from drawledger.workspace import stage_to_parquet

CONTAINMENT_THRESHOLD = 0.5
MISS_RATE = 1e-6
BLOCK_BYTES = 8 * 1024 * 1024
INDEX_BYTES_PER_ITEM = 256


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    width: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each pair at or above ``threshold``.

    Containment is the fraction of an item's distinct ``width``-word shingles that occur anywhere in
    the document, ignoring case and punctuation. An item shorter than ``width`` only matches a
    document of exactly those words, and an item with no words never matches. Duplicate documents
    produce duplicate rows, while items are deduplicated. A benchmark larger than ``block_bytes``
    is searched block by block.
    """
    block_results = [
        stage_to_parquet(
            documents.select("doc_id", matches.alias("leaks")).select(
                "doc_id", inline("leaks")
            ),
            "leaks",
        )
        for matches in _iter_block_matches(benchmark, threshold, width, block_bytes)
    ]
    return functools.reduce(DataFrame.unionByName, block_results)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    width: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, preserving all columns."""
    for block_id, matches in enumerate(
        _iter_block_matches(benchmark, threshold, width, block_bytes)
    ):
        if block_id:
            documents = stage_to_parquet(documents, "uncontaminated")
        documents = documents.filter(size(matches) == 0)
    return documents


def _iter_block_matches(
    benchmark: DataFrame, threshold: float, width: int, block_bytes: int
) -> Iterator[Column]:
    """Yield one column per benchmark block, listing the items that each document contains."""
    if not 0 < threshold <= 1:
        raise ValueError("the containment threshold must be above 0 and at most 1")
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length("text") + INDEX_BYTES_PER_ITEM)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    return_type = (
        f"array<struct<item_id:{dict(items.dtypes)['item_id']},containment:double>>"
    )
    for block_id in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        index = spark.sparkContext.broadcast(
            ContainmentIndex(block_items, threshold, width)
        )
        yield apply_text_udf(
            spark, lambda texts, index=index: index.value.search(texts), return_type
        )


class ContainmentIndex:
    """MinHash values of one block of items, partitioned by the power of two above their size."""

    def __init__(self, items: pa.Table, threshold: float, width: int):
        self._threshold, self._width = threshold, width
        texts = items["text"].combine_chunks().cast(pa.string())
        shingles = RaggedArray.of(
            [np.unique(item) for item in word_shingles(texts, width)]
        )
        non_empty = np.flatnonzero(shingles.sizes)
        self._ids = items["item_id"].combine_chunks().take(non_empty)
        self._shingles = shingles.take(non_empty)
        self._factors = permutation_multipliers(
            math.ceil(math.log(MISS_RATE) / math.log(1 - threshold / 3))
        )
        window_sizes = 2 ** np.ceil(np.log2(self._shingles.sizes)).astype(np.int64)
        self._partitions = [
            self._partition(window_size, np.flatnonzero(window_sizes == window_size))
            for window_size in np.unique(window_sizes).tolist()
        ]

    def _partition(self, window_size: int, item_indices: np.ndarray) -> tuple:
        shingles = self._shingles.take(item_indices)
        hashes = shingles.values.astype(np.uint32)
        starts = shingles.offsets[:-1]
        minhashes = (
            np.minimum.reduceat(hashes * factor, starts) for factor in self._factors
        )
        return window_size, item_indices, [KeyIndex(values) for values in minhashes]

    def search(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the matching items for each text, with their containment."""
        doc_shingles = word_shingles(texts, self._width)
        doc_indices, item_indices = self._candidates(doc_shingles)
        containment = np.zeros(len(item_indices))
        for doc_index, start, count in zip(
            *np.unique(doc_indices, return_index=True, return_counts=True)
        ):
            item_shingles = self._shingles.take(item_indices[start : start + count])
            overlap = item_shingles.totals(
                np.isin(item_shingles.values, doc_shingles[doc_index])
            )
            containment[start : start + count] = overlap / item_shingles.sizes
        is_match = containment >= self._threshold
        matches = build_struct_array(
            item_id=self._ids.take(item_indices[is_match]),
            containment=containment[is_match],
        )
        return build_list_array(
            np.bincount(doc_indices[is_match], minlength=len(texts)), matches
        )

    def _candidates(self, doc_shingles: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (document, item) pairs that share a MinHash value, ordered by document.

        The MinHash values for each window size are rolled up from those of the next smaller size.
        """
        levels = []
        offsets = doc_shingles.offsets
        prev_window_size = 1
        for window_size, _, _ in self._partitions:
            positions, doc_indices, offsets = _split_into_groups(
                offsets, window_size // prev_window_size
            )
            levels.append((positions, doc_indices))
            prev_window_size = window_size
        pairs = np.empty(0, np.int64)
        if not levels:
            return pairs, pairs
        hashes = doc_shingles.values.astype(np.uint32)[levels[0][0]]
        for hash_index, factor in enumerate(self._factors):
            minhashes, pair_chunks = None, [pairs]
            for (positions, doc_indices), (_, item_indices, tables) in zip(
                levels, self._partitions
            ):
                minhashes = (
                    hashes * factor if minhashes is None else minhashes.take(positions)
                ).min(axis=0)
                window_hits, item_hits = tables[hash_index].matches(minhashes)
                pair_chunks.append(
                    doc_indices[window_hits] * len(self._ids) + item_indices[item_hits]
                )
            pairs = np.unique(np.concatenate(pair_chunks))
        return np.divmod(pairs, len(self._ids))


def _split_into_groups(
    offsets: np.ndarray, group_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each list into groups of ``group_size``, padding a short group with its last position.

    Returns the positions (one column per group), each group's parent list index, and the group offsets.
    """
    group_counts = -(-np.diff(offsets) // group_size)
    list_indices = np.repeat(np.arange(len(group_counts)), group_counts)
    starts = offsets[list_indices] + group_size * concat_ranges(0, group_counts)
    steps = np.arange(min(group_size, np.diff(offsets).max(initial=1)))[:, None]
    return (
        np.minimum(starts + steps, offsets[list_indices + 1] - 1),
        list_indices,
        offsets_of(group_counts),
    )
