"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) for entity tagging.

A segmentation's score is the sum of its entities' feature weights, plus a transition weight for
each pair of adjacent entities. Non-entity tokens score zero.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from drawledger.llm.pii_patterns import Span
from drawledger.llm.span_features import (
    FEATURE_BITS,
    MAX_TOKENS,
    AnchorContext,
    CandidateSegments,
)

Example = tuple[str, Sequence[Span]]

EXAMPLES_PER_STEP = 24
LEARNING_RATE = 0.7
IMPOSSIBLE_SCORE = -1e4


@dataclass(frozen=True)
class SemiCrfTagger:
    """Entity tagger with ``weights[feature, kind]`` and ``transitions[prev_kind, next_kind]``."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, text: str) -> list[Span]:
        """Return the entities of the best segmentation, decoding boundaries and kinds jointly."""
        tokens = AnchorContext(text)
        return [
            Span(self.kinds[kind], int(tokens.starts[first]), int(tokens.ends[end - 1]))
            for end, first, kind, _ in viterbi_decode(
                self._promising(tokens), self.transitions
            )
        ]

    def scores(self, segments: CandidateSegments) -> np.ndarray:
        """Return the score of each segment for each entity kind."""
        return sum(
            self.weights.take(feature, axis=0) for feature in segments.features.T
        )

    def _promising(self, tokens: AnchorContext) -> list[tuple]:
        """Return the candidates that could beat non-entity tokens given best-case transitions."""
        threshold = -2 * self.transitions.max(initial=0)
        candidates = []
        for segments in tokens.segments():
            scores = self.scores(segments)
            rows, kinds = np.nonzero(scores > threshold)
            columns = (
                segments.end[rows],
                segments.first[rows],
                kinds,
                scores[rows, kinds],
            )
            candidates += zip(*(column.tolist() for column in columns))
        return candidates


def viterbi_decode(entities: list[tuple], transitions: np.ndarray) -> list[tuple]:
    """Return the best-scoring sequence of non-overlapping ``(end, first, kind, score)`` tuples."""
    entities = sorted(entities)
    ends = [entity[0] for entity in entities]
    totals = []
    backpointers = []
    prefix_best = [(0.0, -1)]
    for index, (_, first, kind, score) in enumerate(entities):
        lo, hi = bisect_left(ends, first), bisect_right(ends, first)
        adjacent_paths = [
            (totals[i] + transitions[entities[i][2], kind], i) for i in range(lo, hi)
        ]
        total, predecessor = max([prefix_best[lo], *adjacent_paths])
        totals.append(total + score)
        backpointers.append(predecessor)
        prefix_best.append(max(prefix_best[-1], (totals[-1], index)))
    best_path, index = [], prefix_best[-1][1]
    while index >= 0:
        best_path.append(entities[index])
        index = backpointers[index]
    return best_path[::-1]


def fit_tagger(
    examples: Iterable[Example], kinds: Sequence[str], epochs: int = 2
) -> SemiCrfTagger:
    """Fit a tagger on sentence-length examples, maximising conditional likelihood with AdaGrad.

    Raises ``ValueError`` if a labelled span is not a candidate segment (see ``span_features``).
    """
    samples = [
        sample
        for example in examples
        if (sample := _TrainingExample(*example, kinds)).size
    ]
    tagger = SemiCrfTagger(
        tuple(kinds),
        np.zeros((2**FEATURE_BITS, len(kinds))),
        np.zeros((len(kinds),) * 2),
    )
    parameters = tagger.weights, tagger.transitions
    accumulators = [np.full_like(param, 0.1) for param in parameters]
    for _ in range(epochs):
        for start in range(0, len(samples), EXAMPLES_PER_STEP):
            gradients = _compute_gradients(
                tagger, samples[start : start + EXAMPLES_PER_STEP]
            )
            for param, accumulator, (rows, gradient) in zip(
                parameters, accumulators, gradients
            ):
                accumulator[rows] += gradient**2
                param[rows] += LEARNING_RATE * gradient / np.sqrt(accumulator[rows])
    return tagger


class _TrainingExample:
    """An example's candidate segments and its gold entities as (segment, kind) index pairs."""

    def __init__(self, text: str, spans: Sequence[Span], kinds: Sequence[str]):
        tokens = AnchorContext(text)
        self.size, self.entities = len(tokens), []
        empty = np.empty(0, np.int64)
        self.segments = next(
            tokens.segments(self.size + 1), CandidateSegments(empty, empty, empty)
        )
        starts = tokens.starts[self.segments.first]
        ends = tokens.ends[self.segments.end - 1]
        for kind, start, end in sorted(spans, key=lambda span: span[1]):
            matches = np.flatnonzero((starts == start) & (ends == end))
            if not len(matches):
                raise ValueError(
                    f"the {kind} from {start} to {end} is not a candidate segment"
                )
            self.entities.append((matches[0], kinds.index(kind)))


def _compute_gradients(
    tagger: SemiCrfTagger, batch: list[_TrainingExample]
) -> list[tuple]:
    """Return gradients (observed minus expected counts) for active features and for transitions."""
    segments = CandidateSegments(
        *map(np.concatenate, zip(*(sample.segments for sample in batch)))
    )
    sample_ids = np.repeat(
        np.arange(len(batch)), [len(sample.segments.first) for sample in batch]
    )
    indices = segments.first, segments.end - segments.first - 1, sample_ids
    shape = (
        max(sample.size for sample in batch),
        MAX_TOKENS,
        len(batch),
        len(tagger.kinds) + 1,
    )
    scores = np.full(shape, IMPOSSIBLE_SCORE)
    scores[:, 0, :, 0] = 0
    scores[(*indices, slice(1, None))] = tagger.scores(segments)
    marginals, transition_counts = compute_marginals(
        scores, np.pad(tagger.transitions, (1, 0))
    )
    errors = -marginals[indices][:, 1:]
    transition_grads = -transition_counts[1:, 1:]
    for sample, offset in zip(
        batch, np.searchsorted(sample_ids, np.arange(len(batch)))
    ):
        for segment, kind in sample.entities:
            errors[offset + segment, kind] += 1
        for (i, prev_kind), (j, next_kind) in zip(sample.entities, sample.entities[1:]):
            transition_grads[prev_kind, next_kind] += (
                sample.segments.end[i] == sample.segments.first[j]
            )
    has_error = np.abs(errors).max(axis=1) > 1e-5
    rows, inverse = np.unique(segments.features[has_error], return_inverse=True)
    weight_grads = np.zeros((len(rows), len(tagger.kinds)))
    np.add.at(
        weight_grads,
        inverse.reshape(-1, segments.features.shape[1]),
        errors[has_error, None],
    )
    return [(rows, weight_grads), (slice(None), transition_grads)]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts using forward-backward.

    ``scores`` is indexed by first token, length minus one, example and label.
    """
    num_tokens, max_length = scores.shape[:2]
    alpha = np.full((num_tokens + 1, *scores.shape[2:]), IMPOSSIBLE_SCORE)
    alpha[0, :, 0] = 0
    incoming = np.empty_like(alpha[1:])
    for pos in range(num_tokens):
        incoming[pos] = _logsumexp(alpha[pos][:, :, None] + transitions, 1)
        lags = np.arange(min(max_length, pos + 1))
        alpha[pos + 1] = _logsumexp(incoming[pos - lags] + scores[pos - lags, lags], 0)
    beta = np.full((num_tokens + max_length, *scores.shape[2:]), IMPOSSIBLE_SCORE)
    beta[num_tokens] = -_logsumexp(alpha[num_tokens], 1)[:, None]
    marginals = np.empty_like(scores)
    transition_counts = np.zeros_like(transitions)
    for pos in reversed(range(num_tokens)):
        suffix_scores = scores[pos] + beta[pos + 1 : pos + 1 + max_length]
        marginals[pos] = _clipped_exp(incoming[pos] + suffix_scores)
        outgoing = transitions + _logsumexp(suffix_scores, 0)[:, None, :]
        transition_counts += _clipped_exp(alpha[pos][:, :, None] + outgoing).sum(axis=0)
        beta[pos] = _logsumexp(outgoing, 2)
    return marginals, transition_counts


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(
        _clipped_exp(values - max_values).sum(axis=axis)
    ) + max_values.squeeze(axis)


def _clipped_exp(values: np.ndarray) -> np.ndarray:
    """Compute ``exp`` with the input clipped to avoid underflow, which is very slow on CPUs."""
    return np.exp(np.maximum(values, -60))
