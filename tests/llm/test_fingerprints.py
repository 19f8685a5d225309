from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from drawledger.llm.fingerprints import PROBES, Fingerprinter, as_hex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_shingles,
)
from tests.support import evaluate, frame


@pytest.mark.parametrize("bits, spread", [(1, 0.09), (4, 0.05), (16, 0.05)])
def test_jaccard_similarity_estimate_is_unbiased(spark, bits, spread):
    fingerprinter = Fingerprinter(bits=bits)
    pairs = []
    exact = []
    for seed in range(240):
        words = generate_text(seed, (14, 40, 900)[seed % 3]).split()
        offset = 1 + seed * len(words) // 1000
        pairs.append((" ".join(words[offset:]), " ".join(words[:-offset])))
        left, right = (set(make_shingles(text)) for text in pairs[-1])
        exact.append(len(left & right) / len(left | right))
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("a"), fingerprinter.fingerprint("b")
    )
    errors = (
        np.ravel(frame(spark, "a string, b string", pairs).select(similarity).collect())
        - exact
    )
    assert abs(errors.mean()) < 0.015 and errors.std() < spread


def test_densification_and_bit_packing_match_reference(spark):
    def hash_rows(hash_fn, rows: list[tuple], schema: str) -> list[int]:
        return [
            row[0] for row in frame(spark, schema, rows).select(hash_fn("*")).collect()
        ]

    words = generate_text(0, 6).split()
    bins = range(64)
    word_hashes = hash_rows(xxhash64, [(word,) for word in words], "w string")
    min_hashes = {}
    for value in sorted(
        hash_rows(xxhash64, [(h,) for h in word_hashes], "h long"), reverse=True
    ):
        min_hashes[(value >> 58) + 32] = value
    grid = [(i, j) for i in bins for j in bins]
    probes, ranks = (
        dict(zip(grid, hash_rows(h, grid, "a int, b int"))) for h in (F.hash, xxhash64)
    )

    def find_source_bin(i: int) -> int:
        candidates = [i, *(probes[i, probe] % 64 for probe in range(PROBES))]
        candidates += sorted(bins, key=lambda j: ranks[i, j])
        return next(j for j in candidates if j in min_hashes)

    bin_hashes = hash_rows(
        xxhash64, [(min_hashes[find_source_bin(i)], i) for i in bins], "h long, at int"
    )
    actual = evaluate(
        spark, as_hex(Fingerprinter(64, 4, 1).fingerprint("x")), [" ".join(words)]
    )
    assert actual == ["".join(f"{value % 16:x}" for value in bin_hashes)]


def test_edge_case_fingerprints_depend_only_on_words(spark):
    long_text = generate_text(0, 100_000)
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, long_text, long_text.upper().replace(" ", ", ")]
    )
    fingerprints_df = docs_df.select(as_hex(Fingerprinter().fingerprint("text")))
    actual = [row[0] for row in fingerprints_df.collect()]
    assert all(re.fullmatch("[0-9a-f]{256}", fingerprint) for fingerprint in actual)
    assert (
        len(set(actual[:4])) == 1
        and actual[-1] == actual[-2]
        and len(set(actual)) == len(actual) - 4
    )


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, warehouse, capsys):
    docs_df = spark.read.parquet(f"{warehouse}/documents.parquet")
    docs_df.select(Fingerprinter().fingerprint("text")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


@pytest.mark.parametrize("bins, bits", [(100, 4), (256, 3), (16, 2)])
def test_rejects_sizes_that_cannot_be_bit_packed(bins, bits):
    with pytest.raises(ValueError):
        Fingerprinter(bins, bits)
