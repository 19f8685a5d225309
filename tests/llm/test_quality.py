from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from drawledger.llm import quality
from drawledger.llm.corpus import read_corpus_table, sample_labelled_examples
from drawledger.llm.queries import quality_model, quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    make_documents_df,
    compute_holdout_recall,
)
from tests.support import to_multiset, frame


@pytest.fixture(scope="module")
def model(spark, warehouse):
    return quality_model(spark, warehouse)


@pytest.fixture(scope="module")
def texts(warehouse):
    return pq.read_table(f"{warehouse}/documents.parquet")["text"].to_pylist()


def test_holdout_recall_exceeds_thresholds(spark, warehouse):
    labels = read_corpus_table(spark, warehouse, "labels")
    negative_recall, positive_recall = compute_holdout_recall(
        quality_scores(spark, warehouse), labels, "quality"
    )
    assert negative_recall > 0.9 and positive_recall > 0.98


def test_batched_knn_scores_match_per_document_reference(model, texts):
    noisy_texts = [
        text[:600].replace(" ", " | ", i % 80) for i, text in enumerate(texts[:300])
    ]
    expected = []
    for text in noisy_texts:
        latent = quality.term_vectors(pa.array([text]))[0] @ model.basis
        similarities = model.examples @ (
            np.round(latent / np.linalg.norm(latent) * 2048) / 2048
        )
        neighbour_mask = similarities >= sorted(similarities)[-model.neighbours]
        weights = np.exp(similarities[neighbour_mask] / quality.TEMPERATURE)
        expected.append(np.average(model.labels[neighbour_mask], weights=weights))
    assert model.scores(pa.array(noisy_texts)).to_pylist() == pytest.approx(expected)
    assert len(set(expected)) > 10


def test_scoring_handles_edge_cases_and_uses_full_text(spark, model, texts):
    best_text = texts[int(np.argmax(model.scores(pa.array(texts[:20]))))]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, best_text),
        (None, best_text),
        (20, best_text + " BUY!! NOW!!" * 50_000),
    ]
    scores = [
        row.score
        for row in quality.score_quality(
            make_documents_df(spark, rows), model
        ).collect()
    ]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[-3] == scores[-2] > 0.5 > scores[-1]
    filtered_df = quality.drop_low_quality(make_documents_df(spark, rows), model)
    assert to_multiset(filtered_df, "doc_id", "text", "score") == to_multiset(
        (*row, "score") for row, score in zip(rows, scores) if score >= 0.5
    )


def test_sampling_respects_limit_and_drops_ambiguous_labels(spark):
    corpus = make_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (4, 7),
        (None, 1),
        (5, 1),
    ]
    labels = frame(spark, TABLE_SCHEMAS["labels"], label_rows)
    assert to_multiset(
        sample_labelled_examples(corpus, labels, "quality", 2)
    ) == to_multiset([(1, 1, "b"), (2, 0, "")])
    assert sample_labelled_examples(corpus, labels, "quality", 1).count() == 1


@pytest.mark.parametrize(
    "marks, score", [([], 0.5), ([(0, 0)], 0.0), ([(0, 1), (1, 0)], 1.0)]
)
def test_model_fits_with_few_or_no_examples(spark, marks, score):
    corpus = make_documents_df(spark, ["some words", ""])
    model = quality.fit_quality_model(
        corpus, frame(spark, TABLE_SCHEMAS["labels"], marks)
    )
    assert to_multiset(quality.score_quality(corpus, model)) == to_multiset(
        [(0, score), (1, 0.0)]
    )
