from __future__ import annotations

import random

from tokenizers import Tokenizer

from drawledger.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_lengths,
    truncated_totals,
)
from drawledger.llm.tokenizing import vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import to_multiset, frame


def test_token_lengths_match_tokenizer(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, generate_text(0, 30_000)), (4, "x")]
    tokenizer = Tokenizer.from_file(vocabulary_path())
    expected = [
        (n, len(tokenizer.encode(t or "", add_special_tokens=False))) for n, t in rows
    ]
    assert to_multiset(
        token_lengths(make_documents_df(spark, rows), vocabulary_path())
    ) == to_multiset(expected)


def test_histogram_statistics_match_raw_lengths(spark):
    rng = random.Random(0)
    typical_lengths = [int(rng.lognormvariate(6, 2)) for _ in range(95)]
    lengths = sorted([0, 0, 4095, 4096, 10**10, *typical_lengths])
    lengths_df = frame(spark, "length long", [(length,) for length in [*lengths, None]])
    histogram = length_histogram(lengths_df)

    def sum_truncated(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    def make_expected_row(length: int) -> tuple:
        count = lengths.count(length)
        tail = lengths[lengths.index(length) :]
        cumulative = (
            len(tail),
            sum(tail),
            sum_truncated(length),
            (100 - len(tail) + count) / 100,
        )
        return length, count, count * length, *cumulative, 100, sum(lengths)

    assert to_multiset(histogram) == to_multiset(map(make_expected_row, set(lengths)))
    limits = [0, 1, 777, 4096, 10**11]
    assert to_multiset(truncated_totals(histogram, limits)) == to_multiset(
        (limit, sum(length > limit for length in lengths), sum_truncated(limit))
        for limit in limits
    )
    quantile_indices = {0.0: 0, 0.07: 6, 0.5: 49, 0.501: 50, 1.0: 99}
    expected = [
        (quantile, lengths[index]) for quantile, index in quantile_indices.items()
    ]
    assert to_multiset(
        length_quantiles(histogram, list(quantile_indices))
    ) == to_multiset(expected)
