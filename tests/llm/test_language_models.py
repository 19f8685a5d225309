from __future__ import annotations

import math
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from drawledger.llm import context_mixing
from drawledger.llm.bit_mixer import Mixer, initial_parameters
from drawledger.llm.context_mixing import ByteModel, byte_model_scores, fit_byte_model
from drawledger.llm.duckdb_sql import UNIGRAM_SCORES
from drawledger.llm.queries import language_model_scores
from drawledger.llm.unigrams import count_tokens, unigram_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def texts(warehouse):
    return pq.read_table(f"{warehouse}/documents.parquet")["text"].to_pylist()


@pytest.fixture(scope="module")
def model(spark, texts):
    return fit_byte_model(make_documents_df(spark, texts[:800]))


def bits_per_byte(model: ByteModel, texts: list[str]) -> float:
    sizes, bits = (
        column.to_numpy() for column in model.measure(pa.array(texts)).flatten()
    )
    return bits.sum() / sizes.sum()


def test_scores_match_sql_without_holdout_leakage(spark, texts, tmp_path):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts[:80], generate_text(0, 50_000)]
        )
    )
    held_out = [zlib.crc32(str(n).encode()) % 5 == 1 for n, _ in rows]
    actual = sorted(
        language_model_scores(spark, write_corpus(tmp_path, documents=rows)).collect()
    )
    connection = duckdb.connect()
    table = pq.read_table(tmp_path / "documents.parquet").append_column(
        "held_out", [held_out]
    )
    connection.register("documents", table)
    expected = sorted(connection.execute(UNIGRAM_SCORES).fetchall())
    assert [row.held_out for row in actual] == held_out
    assert [(row.doc_id, *row[2:5]) for row in actual] == [row[:4] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[4] for row in expected], 1e-10
    )
    assert all(-math.inf < row.score < 0 for row in actual)

    modified_rows = [
        (n, "something else" if is_held_out else text)
        for (n, text), is_held_out in zip(rows, held_out)
    ]
    rescored_df = language_model_scores(
        spark, write_corpus(tmp_path / "other", documents=modified_rows)
    )
    assert to_multiset(rescored_df.filter("not held_out")) == to_multiset(
        row for row in actual if not row.held_out
    )


def test_unigram_scores_match_with_and_without_broadcast(spark):
    docs_df = make_documents_df(
        spark, [(1, "a A a b"), (1, "a A a b"), (1, "a c"), (None, "a"), (2, None)]
    )
    counts = count_tokens(docs_df.filter("text != 'a c'"))
    a, b, c, eos = (math.log10((count + 0.5) / (12 + 2)) for count in (7, 2, 0, 3))
    expected = [(1, 5, 5, 12, 3 * a + b + eos)] * 2
    expected += [
        (1, 3, 2, 12, a + c + eos),
        (None, 2, 2, 12, a + eos),
        (2, 1, 1, 12, eos),
    ]
    for limit in (0, 1, 100):
        assert to_multiset(
            unigram_scores(docs_df, counts, broadcast_tokens=limit)
        ) == to_multiset(expected)


def test_trained_mixer_compresses_holdout_text_but_not_noise(model, texts):
    trained_bpb = bits_per_byte(model, texts[800:])
    assert trained_bpb < bits_per_byte(
        ByteModel(model.counts, initial_parameters()), texts[800:]
    )
    assert trained_bpb < 2.5 and bits_per_byte(model, [generate_text(0, 500)]) > 6


@pytest.mark.parametrize("context", [b" the", b"\t\t\t\t", b"\xffq\x00z"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context, "little") + (np.arange(256) << 32)
    assert (
        0.5 ** Mixer(model.counts, model.parameters).bits(ngrams)
    ).sum() == pytest.approx(1)


def test_score_sums_over_bytes_regardless_of_batching(spark, model, monkeypatch):
    stream = "\t\t\t\tthe é\x00\x00\x00\x00\x00 of \n".encode()
    ngrams = [
        int.from_bytes(stream[i : i + 5], "little") for i in range(len(stream) - 4)
    ]
    bits = Mixer(model.counts, model.parameters).bits(np.array(ngrams)).sum()
    text = " The\té\x00\x00\x00\x00\x00\n\nOF"
    scored = byte_model_scores(
        make_documents_df(spark, [text, "x", text]), model
    ).collect()
    assert scored[0][1:] == scored[2][1:]
    expected = -bits * math.log10(2), len(ngrams), bits / len(ngrams)
    assert scored[0][1:] == pytest.approx(expected, 1e-5)
    unchunked = model.measure(pa.array(["x", text, ""]))
    monkeypatch.setattr(context_mixing, "BYTES_AT_ONCE", 3)
    assert (
        ByteModel(model.counts, model.parameters).measure(pa.array(["x", text, ""]))
        == unchunked
    )


def test_model_fit_on_empty_corpus_gives_eight_bits_per_byte(spark):
    assert bits_per_byte(fit_byte_model(make_documents_df(spark, []), 10), ["abc"]) == 8
