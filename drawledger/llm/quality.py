"""Text quality classification by k-nearest-neighbour voting in a latent semantic space.

Each text is a bag of hashed terms of three types: tokens, token shapes (``Word,`` is ``Aa,``) and
repetition features. The bag is weighted by inverse document frequency and projected onto the
leading singular vectors of the labelled examples. The example vectors are broadcast, and each
document is compared with all of them by exact cosine similarity, in blocks. Scores use text only.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from drawledger.llm.arrays import RaggedArray, run_start_mask
from drawledger.llm.corpus import sample_labelled_examples
from drawledger.llm.runtime import apply_text_udf
from drawledger.llm.words import NON_SPACE_BYTES, build_shingles, split_tokens

MAX_EXAMPLES = 10_000
DIMENSIONS = 48
NEIGHBOURS = 9
TEMPERATURE = 0.05

TOKEN_TERMS = 512
SHAPE_TERMS = 512
REPETITION_TERMS = 3
TOTAL_TERMS = TOKEN_TERMS + SHAPE_TERMS + REPETITION_TERMS
TEXTS_PER_BLOCK = 128

_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class QualityModel:
    """``basis`` projects term vectors into the latent space, where ``examples`` are unit length."""

    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.StringArray) -> pa.Array:
        return pa.array(
            np.concatenate(
                [np.empty(0), *map(self._votes, _iter_term_vector_blocks(texts))]
            )
        )

    def _votes(self, terms: np.ndarray) -> np.ndarray:
        has_terms = terms.any(axis=1)
        if not len(self.labels):
            return 0.5 * has_terms
        similarities = _quantize_vectors(terms @ self.basis) @ self.examples.T
        rank = max(len(self.labels) - self.neighbours, 0)
        cutoff = np.partition(similarities, rank, axis=1)[:, rank, None]
        text_idx, example_idx = np.divmod(
            np.flatnonzero(similarities >= cutoff), len(self.labels)
        )
        weights = np.exp(
            (similarities[text_idx, example_idx].astype(np.float64) - 1) / TEMPERATURE
        )
        positive_fraction = np.bincount(
            text_idx, weights * self.labels[example_idx]
        ) / np.bincount(text_idx, weights)
        return positive_fraction * has_terms


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
) -> QualityModel:
    """Fit on up to ``max_examples`` whole documents, using the ``quality`` column of ``labels``.

    The limit bounds the data collected (2 kB per example) and broadcast (0.2 kB per example).
    """

    def vectorize_batch(texts: pa.StringArray) -> pa.Array:
        vectors = [
            row
            for block in _iter_term_vector_blocks(texts)
            for row in block.astype(np.float16)
        ]
        return RaggedArray.of(vectors, np.float16).to_bytes()

    terms_col = apply_text_udf(documents.sparkSession, vectorize_batch, "binary").alias(
        "terms"
    )
    examples = sample_labelled_examples(documents, labels, "quality", max_examples)
    table = examples.select("doc_id", "label", terms_col).toArrow().sort_by("doc_id")
    terms = RaggedArray.from_bytes(
        table["terms"].combine_chunks(), np.float16
    ).values.reshape(-1, TOTAL_TERMS)
    has_terms = terms.any(axis=1)
    terms = terms[has_terms].astype(np.float32)
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    _, eigenvectors = np.linalg.eigh((terms.T @ terms) * np.outer(idf, idf))
    basis = idf[:, None] * eigenvectors[:, TOTAL_TERMS - min(dimensions, len(terms)) :]
    vectors = _quantize_vectors(terms @ basis.astype(np.float32))
    return QualityModel(
        basis, vectors, table["label"].to_numpy()[has_terms], neighbours
    )


def quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str = "text"
) -> Column:
    """Return the similarity-weighted fraction of positive nearest neighbours, from 0 to 1.

    All examples tied with the k-th neighbour are included. A null, empty or blank text scores 0;
    any other text scores 0.5 if the model has no examples.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        spark, lambda texts: broadcast_model.value.scores(texts), "double", text
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row."""
    return documents.select(
        "doc_id", quality_score(documents.sparkSession, model).alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all columns."""
    return documents.filter(
        quality_score(documents.sparkSession, model) >= lit(min_score)
    )


def term_vectors(texts: pa.StringArray) -> np.ndarray:
    """Return the square roots of each text's term counts divided by its token count."""
    tokens = split_tokens(texts, NON_SPACE_BYTES).hashes()
    shapes = split_tokens(_shapes(texts), NON_SPACE_BYTES).hashes()
    counts = np.hstack(
        [
            _count_hashed_terms(tokens, TOKEN_TERMS),
            _count_hashed_terms(shapes, SHAPE_TERMS),
            _repetition_features(tokens),
        ]
    )
    return np.sqrt(counts / np.maximum(tokens.sizes, 1)[:, None])


def _iter_term_vector_blocks(texts: pa.StringArray) -> Iterator[np.ndarray]:
    for start in range(0, len(texts), TEXTS_PER_BLOCK):
        yield term_vectors(texts.slice(start, TEXTS_PER_BLOCK))


def _shapes(texts: pa.StringArray) -> pa.Array:
    """Collapse each run of uppercase, lowercase, digits or a repeated symbol to one character."""
    text_bytes = RaggedArray.from_bytes(texts)
    char_classes = np.frombuffer(
        text_bytes.values.tobytes().translate(_SHAPES), np.uint8
    )
    is_run_start = run_start_mask(char_classes)
    is_run_start[text_bytes.offsets[:-1][text_bytes.sizes > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    return RaggedArray(
        char_classes[run_starts], np.searchsorted(run_starts, text_bytes.offsets)
    ).to_bytes()


def _count_hashed_terms(hashes: RaggedArray, num_terms: int) -> np.ndarray:
    flat_indices = hashes.owners * num_terms + (
        hashes.values.view(np.int64) & (num_terms - 1)
    )
    return np.bincount(flat_indices, minlength=len(hashes) * num_terms).reshape(
        -1, num_terms
    )


def _repetition_features(tokens: RaggedArray) -> np.ndarray:
    """Count tokens equal to the previous two, repeated trigrams and distinct trigrams per text."""
    text_idx = tokens.owners
    trigrams = build_shingles(tokens, 3)
    is_repeat = ~(run_start_mask(tokens.values) | run_start_mask(text_idx))
    repeat_counts = np.bincount(
        text_idx[1:][is_repeat[1:] & is_repeat[:-1]], minlength=len(tokens)
    )
    sorted_keys = np.sort(
        trigrams.owners << 40 | (trigrams.values >> np.uint64(24)).view(np.int64)
    )
    distinct_counts = trigrams.totals(run_start_mask(sorted_keys))
    return np.column_stack(
        [repeat_counts, trigrams.sizes - distinct_counts, distinct_counts]
    )


def _quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors and round to multiples of 1/2048 so their float32 dot products are exact.

    This makes a text's similarities, and therefore its ties and score, independent of its block.
    """
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return (np.round(vectors / norms * 2048) / 2048).astype(np.float32)
