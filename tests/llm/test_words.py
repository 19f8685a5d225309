from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from drawledger.llm.arrays import KeyIndex
from drawledger.llm.unigrams import tokenize_texts
from drawledger.llm.words import word_shingles
from tests.llm.support import make_shingles

TEXT_LIST_STRATEGY = st.lists(
    st.text("aaaaabBÉé汉1   \t\n\x0b\x1c.—́\x00", max_size=60), max_size=6
)


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY, st.integers(1, 5))
def test_hashes_map_one_to_one_to_shingles(texts, width):
    hashes = word_shingles(pa.array(["cut off", *texts], pa.string())[1:], width)
    expected = [make_shingles(text, width) for text in texts]
    assert hashes.sizes.tolist() == [len(shingles) for shingles in expected]
    pairs = set(zip(hashes.values.tolist(), sum(expected, [])))
    assert len(pairs) == len(set(hashes.values.tolist())) == len(set(sum(expected, [])))


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_tokenize_splits_on_whitespace_and_appends_end_marker(texts):
    expected = [
        [*re.findall(r"[^\x20\x09-\x0d]+", text.replace("B", "b")), ""]
        for text in texts
    ]
    assert tokenize_texts(pa.array(texts, pa.string())).to_pylist() == expected


def test_key_index_returns_all_matching_pairs():
    index = KeyIndex(np.array([7, 2**40 + 7, 7, 9], np.uint64))
    probe_indices, key_indices = index.matches(
        np.array([9, 8, 7, 2**41 + 7], np.uint64)
    )
    assert list(zip(probe_indices, key_indices)) == [(0, 3), (2, 0), (2, 2)]
