from __future__ import annotations

import random

import pytest

from drawledger.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    make_shingles,
)
from tests.support import to_multiset, frame

ITEM_SIZES = (5, 6, 7, 9, 13, 20, 21, 37, 70, 300, 2000)
BENCHMARK_ITEMS = [
    *((size, generate_text(size, size)) for size in ITEM_SIZES),
    (None, generate_text(1, 30)),
    (5, generate_text(2, 12)),
]
BENCHMARK_ITEMS += [(1, None), (2, ""), (3, "x")]


def make_contaminated_rows() -> list[tuple]:
    rng, texts = random.Random(0), [*EDGE_CASE_TEXTS]
    for _, item in BENCHMARK_ITEMS[:-3]:
        words = item.split()
        midpoint = len(words) // 2
        fragmented = f"{' '.join(words[midpoint:])} {generate_text(3, 400)} {' '.join(words[:midpoint])}"
        variants = [
            item.upper().replace(" ", ",\n"),
            fragmented,
            " ".join(words[: midpoint + 2]),
        ]
        variants += [
            apply_random_edits(item, len(words) // divisor, divisor)
            for divisor in (5, 8, 20)
        ]
        for variant in variants:
            padding = (
                generate_text(rng.random(), rng.choice([0, 3, 500])) for _ in range(2)
            )
            texts.append(f" {variant} ".join(padding))
    texts.append(
        f"{generate_text(4, 200_000)} {BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[5][1]}"
    )
    return [
        *enumerate(texts),
        (None, BENCHMARK_ITEMS[4][1]),
        (None, BENCHMARK_ITEMS[4][1]),
    ]


def find_leaks_brute_force(rows: list[tuple]) -> list[tuple]:
    item_shingles = [
        (item_id, set(make_shingles(text)))
        for item_id, text in BENCHMARK_ITEMS
        if make_shingles(text)
    ]
    doc_shingles = [(doc_id, set(make_shingles(text))) for doc_id, text in rows]
    overlaps = [
        (d, i, len(item & doc) / len(item))
        for d, doc in doc_shingles
        for i, item in item_shingles
    ]
    return [overlap for overlap in overlaps if overlap[2] >= 0.5]


@pytest.mark.parametrize("block_bytes", [10**6, 8000])
def test_contamination_matches_brute_force(spark, block_bytes):
    rows = make_contaminated_rows()
    benchmark = frame(spark, TABLE_SCHEMAS["benchmark"], BENCHMARK_ITEMS * 2)
    corpus = make_documents_df(spark, rows)
    expected = find_leaks_brute_force(rows)
    assert to_multiset(
        find_contamination(corpus, benchmark, block_bytes=block_bytes)
    ) == to_multiset(expected)
    clean_df = drop_contaminated(corpus, benchmark, block_bytes=block_bytes)
    expected_clean = [
        row for row in rows if row[0] not in {leak[0] for leak in expected}
    ]
    assert clean_df.dtypes == corpus.dtypes and to_multiset(
        clean_df, "doc_id", "text"
    ) == to_multiset(expected_clean)


def test_empty_benchmark_drops_no_documents(spark):
    clean_df = drop_contaminated(
        make_documents_df(spark, EDGE_CASE_TEXTS),
        frame(spark, TABLE_SCHEMAS["benchmark"], []),
    )
    assert clean_df.count() == len(EDGE_CASE_TEXTS)
