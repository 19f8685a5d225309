"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon assigns roles to words, the grammar (``toxic_grammar``) weights each clause, and logistic
regression maps a text's total weight and weight density to a score. Labelled documents are used to
learn insults in other languages and to fit the coefficients. Scoring requires no shuffle.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    inline,
    lit,
    log1p,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from drawledger.llm.arrays import KeyIndex, mix64, run_start_mask
from drawledger.llm.corpus import sample_labelled_examples, tokenize_words
from drawledger.llm.runtime import apply_text_udf, build_struct_array
from drawledger.llm.toxic_grammar import (
    OFFENSIVE_ROLES,
    CONTEXT_WINDOW,
    LEXICON,
    Role,
    grammar,
)
from drawledger.llm.words import NON_SPACE_BYTES, Tokens, split_tokens, split_words
from drawledger.operators.dimensions import join_dimension
from drawledger.workspace import stage_to_parquet

MAX_EXAMPLES = 20_000
MIN_PRECISION = 0.8
MIN_DOC_FREQUENCY = 2
VOTES_PER_TEXT = 6
STEM_LENGTHS = (4, 5, 6)
MAX_STEM_BYTES = 8
MAX_WORD_BYTES = 64

# Logistic regression coefficients before training: intercept, weight and density.
PRIOR_COEFFICIENTS = (-4.0, 2.0, 2.0)

_CLAUSE_DELIMITERS = bytes(byte in b".!?;\n" for byte in range(256))
_MATCH_SCHEMA = "struct<words:bigint,matched_clauses:bigint,weight:double>"


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """Model parameters. ``insults`` maps extra words or stems (``stem*``) to weights in [0, 1]."""

    insults: Mapping[str, float] = dataclasses.field(default_factory=dict)
    curve: tuple[float, float, float] = PRIOR_COEFFICIENTS


def fit_toxicity_model(
    documents_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model to the ``toxic`` labels of at most ``max_examples`` whole documents.

    With no examples, the model uses the built-in lexicon and the prior coefficients.
    """
    examples_df = stage_to_parquet(
        sample_labelled_examples(documents_df, labels_df, "toxic", max_examples),
        "examples",
    )
    insults = _learn_insult_weights(examples_df)
    matches_df = examples_df.select(
        "label", _match_clauses(documents_df.sparkSession, insults).alias("matches")
    )
    features = [feature.alias(f"x{index}") for index, feature in enumerate(_features())]
    rows = np.array(sorted(matches_df.select("label", *features).collect())).reshape(
        -1, 4
    )
    return ToxicityModel(insults, _fit_logistic_regression(rows[:, 1:], rows[:, 0]))


def score_toxicity(
    documents_df: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``matched_clauses`` and total match ``weight`` for every row.

    Null and empty texts get the same low score as any text with no matches.
    """
    matches = _match_clauses(documents_df.sparkSession, model.insults).alias("matches")
    logit = sum(coef * feature for coef, feature in zip(model.curve, _features()))
    score = (1 / (1 + exp(-logit))).alias("score")
    matches_df = documents_df.select("doc_id", matches)
    return matches_df.select(
        "doc_id", score, "matches.matched_clauses", "matches.weight"
    )


class ClauseMatcher:
    """Runs the grammar on clauses that contain an offensive word, since no others can match.

    Built-in roles take precedence over learned ones, but a slight can be promoted to an insult.
    """

    def __init__(self, insults: Mapping[str, float]):
        entries = {term: (Role.INSULT, weight) for term, weight in insults.items()}
        entries |= {
            word: (role, 1.0)
            for role, words in LEXICON.items()
            for word in words.split()
        }
        stems = tuple(term[:-1] for term in insults if term.endswith("*"))
        for word in LEXICON[Role.SLIGHT].split():
            if word in insults or word.startswith(stems):
                entries[word] = Role.INSULT, 1.0
        terms = sorted(
            entries, key=lambda term: (-entries[term][1], term.endswith("*"), term)
        )
        self._roles, self._weights = map(
            np.array, zip(*(entries[term] for term in terms))
        )
        term_tokens = split_tokens(
            pa.array([term.rstrip("*") for term in terms]), NON_SPACE_BYTES
        )
        if (np.diff(term_tokens.offsets) != 1).any():
            raise ValueError("every term of the lexicon must be one word")
        stem_sizes = term_tokens.lengths * np.array(
            [term.endswith("*") for term in terms]
        )
        if stem_sizes.max() > MAX_STEM_BYTES:
            raise ValueError(f"a stem can have {MAX_STEM_BYTES} bytes at most")
        self._tables = []
        for size in np.unique(stem_sizes).tolist():
            term_ids = np.flatnonzero(stem_sizes == size)
            self._tables.append(
                (size, term_ids, KeyIndex(_keys(term_tokens, size)[term_ids]))
            )

    def match(self, texts: pa.StringArray) -> pa.StructArray:
        words = split_words(texts)
        positions, entries = self._look_up(words)
        ends = np.flatnonzero(
            np.frombuffer(words.data.translate(_CLAUSE_DELIMITERS), bool)
        )
        clause_ids = np.searchsorted(ends, words.starts[positions])
        roles = self._roles[entries]
        is_candidate = np.isin(clause_ids, clause_ids[np.isin(roles, OFFENSIVE_ROLES)])
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        columns = text_indices, clause_ids, positions, roles, self._weights[entries]
        lexicon_hits = zip(*(column[is_candidate].tolist() for column in columns))
        match_counts = np.zeros(len(texts), np.int64)
        weights = np.zeros(len(texts))
        for (text_index, _), clause in groupby(lexicon_hits, itemgetter(0, 1)):
            weight = _clause_weight([word[2:] for word in clause])
            match_counts[text_index] += weight > 0
            weights[text_index] += weight
        return build_struct_array(
            words=np.diff(words.offsets), matched_clauses=match_counts, weight=weights
        )

    def _look_up(self, words: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions of lexicon words and the highest-weight entry for each."""
        hits = []
        for size, term_ids, table in self._tables:
            positions, entries = table.matches(_keys(words, size))
            hits.append(positions * len(self._roles) + term_ids[entries])
        positions, entries = np.divmod(np.sort(np.concatenate(hits)), len(self._roles))
        is_first = run_start_mask(positions)
        return positions[is_first], entries[is_first]


def _keys(words: Tokens, stem_size: int) -> np.ndarray:
    return mix64(words.prefixes(stem_size)) if stem_size else words.hashes().values


def _clause_weight(lexicon_hits: list[tuple[int, int, float]]) -> float:
    """Return the total weight of a clause's matches.

    Runs of unknown words are capped at ``CONTEXT_WINDOW``, after which the state stops changing.
    """
    inputs, prev_pos = [], lexicon_hits[0][0] - 1
    for pos, role, weight in lexicon_hits:
        inputs += [(Role.OTHER, 0.0)] * min(pos - prev_pos - 1, CONTEXT_WINDOW) + [
            (role, weight)
        ]
        prev_pos = pos
    path = zip(grammar().run(role for role, _ in inputs), inputs)
    return sum(
        arc.weight * weight for arc, (_, weight) in path if arc.output == Role.MATCH
    )


def _match_clauses(spark: SparkSession, insults: Mapping[str, float]) -> Column:
    broadcast_matcher = spark.sparkContext.broadcast(ClauseMatcher(insults))
    return apply_text_udf(
        spark, lambda texts: broadcast_matcher.value.match(texts), _MATCH_SCHEMA
    )


def _features() -> list[Column]:
    weight = col("matches.weight")
    return [lit(1.0), log1p(weight), log1p(100 * weight / (col("matches.words") + 50))]


def _learn_insult_weights(examples_df: DataFrame) -> dict[str, float]:
    """Learn weights for words and stems that occur almost exclusively in toxic texts.

    Only the top ``VOTES_PER_TEXT`` terms of each toxic text are kept. This bounds the lexicon size
    and excludes rare benign words from heavily duplicated toxic texts. A term's weight is its
    smoothed precision squared.
    """
    words_df = examples_df.select(
        "doc_id", "label", array_distinct(tokenize_words("text")).alias("words")
    )
    stems = [
        transform("words", functools.partial(_stem, length)) for length in STEM_LENGTHS
    ]
    terms = array_distinct(array_compact(concat("words", *stems)))
    doc_terms_df = words_df.select("doc_id", "label", explode(terms).alias("term"))
    toxic_count = col("toxic")
    doc_count = col("texts")
    weight = (toxic_count / (doc_count + 2)) ** 2
    candidates_df = (
        doc_terms_df.filter(octet_length("term") <= MAX_WORD_BYTES)
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), count("*").alias("texts"))
        .filter(
            (toxic_count >= MIN_DOC_FREQUENCY)
            & (toxic_count >= MIN_PRECISION * doc_count)
        )
        .select(
            "term", weight.alias("weight"), (toxic_count * weight**2).alias("strength")
        )
    )
    ranked_terms = sort_array(
        collect_list(struct("strength", "term", "weight")), asc=False
    )
    top_terms_df = (
        join_dimension(
            doc_terms_df.filter("label = 1"),
            stage_to_parquet(candidates_df, "telling-terms"),
            "term",
        )
        .groupBy("doc_id")
        .agg(F.slice(ranked_terms, 1, VOTES_PER_TEXT).alias("votes"))
        .select(inline("votes"))
        .distinct()
    )
    return {row.term: row.weight for row in top_terms_df.collect()}


def _stem(letters: int, word: Column) -> Column:
    stem = substring(word, 1, letters)
    is_valid = (F.length(word) >= letters) & (octet_length(stem) <= MAX_STEM_BYTES)
    return when(is_valid, concat(stem, lit("*")))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit coefficients by damped Newton steps, with a Gaussian prior at ``PRIOR_COEFFICIENTS``."""
    coefs = np.array(PRIOR_COEFFICIENTS)
    step = np.ones(1)

    def loss(candidate: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ candidate)).sum()
        return log_loss + ((candidate - PRIOR_COEFFICIENTS) ** 2).sum() / 2

    while np.abs(step).max() > 1e-6:
        predicted = 1 / (1 + np.exp(-features @ coefs))
        gradient = features.T @ (labels - predicted) - (coefs - PRIOR_COEFFICIENTS)
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
    return tuple(coefs.tolist())
