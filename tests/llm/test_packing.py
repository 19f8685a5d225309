from __future__ import annotations

import random
import zlib
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from drawledger.llm.bin_search import SwapSearch, best_fit_decreasing
from drawledger.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from drawledger.llm.queries import packing_layout
from drawledger.llm.tokenizing import Encoder, vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import to_multiset, frame


def pack_reference(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_path())
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    np.array(chunk, "<u4").tobytes(),
                )
            )
    return pieces


def assert_no_gaps(packed: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = Encoder(vocabulary_path(name))
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    fragments = [*"aZsΣé1.,!*'|  \n\x1c\x85\xa0̸́", "'ll", "<|endoftext|>"]

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments) | st.text(max_size=2)).map("".join)
        )
    )
    def assert_token_ids_match(texts):
        actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


def test_packs_each_piece_exactly_once_including_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a " * 2047),
        (21, "a " * 2048),
        (22, generate_text(0, 30_000)),
    ]
    rows += [(None, "no id"), (23, "twice"), (23, "twice")]
    packed = packing_layout(make_documents_df(spark, rows)).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in pack_reference(rows, 2048)
    ]
    assert to_multiset(piece[:5] for piece in packed) == to_multiset(expected)
    assert assert_no_gaps(packed, 2048) == -(
        -sum(piece.length for piece in packed) // 2048
    )


def test_assembled_sequences_preserve_token_ids(spark):
    rows = [(n, generate_text(n, n)) for n in range(40)]
    packed = pack_pieces(
        tokenize_and_split(make_documents_df(spark, rows), vocabulary_path(), 64),
        64,
        20,
    )
    actual = []
    for sequence in assemble_sequences(packed).collect():
        bounds = zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        )
        actual += [
            (doc_id, bytes(sequence.ids[4 * start : 4 * end]))
            for doc_id, start, end in bounds
        ]
    assert to_multiset(actual) == to_multiset(
        (piece[0], piece[4]) for piece in pack_reference(rows, 64)
    )


def test_identical_rows_are_balanced_across_shards(spark):
    pieces = frame(
        spark, "length long, offset string, shard int", [(3, "old", 7)] * 2000
    )
    packed = pack_pieces(pieces, 9, shard_pieces=500).collect()
    assert len(packed) == 2000 and assert_no_gaps(packed, 9) <= 667 + 3
    assert min(to_multiset((piece.sequence_id % 4,) for piece in packed).values()) > 400


@pytest.mark.parametrize("length", [None, 0, 10])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(PythonException, match="length from 1 to 9"):
        pack_pieces(frame(spark, "length long", [(length,)]), 9).collect()


def test_swap_search_uses_fewer_bins_than_best_fit():
    lengths = np.array([5, 4, 3, 3, 3, 2])
    greedy = best_fit_decreasing(lengths, 10)
    assert (len(set(greedy)), len(set(SwapSearch(lengths, greedy, 10).run()))) == (3, 2)


def test_swap_search_is_near_optimal_on_exact_fit_triplets():
    rng, lengths = random.Random(1), []
    for _ in range(100):
        first = rng.randint(380, 490)
        second = rng.randint(250, 255)
        lengths += first, second, 1000 - first - second
    greedy = best_fit_decreasing(np.array(lengths), 1000)
    assert len(set(greedy)) > 112
    assert len(set(SwapSearch(np.array(lengths), greedy, 1000).run())) <= 104


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=25))
def test_swap_search_stops_at_lower_bound_or_local_optimum(lengths):
    bins = defaultdict(list)
    search = SwapSearch(np.array(lengths), np.arange(len(lengths)), 30)
    for length, bin_id in zip(lengths, search.run()):
        bins[bin_id].append(length)
    assert max(map(sum, bins.values())) <= 30
    if len(bins) > -(-sum(lengths) // 30):
        for dest, source in permutations(
            [items for items in bins.values() if sum(items) < 30], 2
        ):
            for swap_size in [0, *dest, *map(sum, combinations(dest, 2))]:
                loads = [
                    max(sum(dest) + size - swap_size, sum(source) - size + swap_size)
                    for size in source
                ]
                assert not [
                    load for load in loads if max(sum(dest), sum(source)) < load <= 30
                ]
