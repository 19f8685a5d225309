"""Logistic context mixing that predicts the bits of a byte from the preceding four bytes.

A *gram* packs those five bytes into a little-endian integer, with the target as the highest byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from drawledger.llm.arrays import mix64

GRAM_BYTES = 5

# Masks that select each predictor's context: the preceding zero to four bytes of a gram.
CONTEXT_MASKS = np.array([0, 0xFF000000, 0xFFFF0000, 0xFFFFFF00, 0xFFFFFFFF], np.int64)
NUM_PREDICTORS = len(CONTEXT_MASKS)

PRIOR_COUNT = np.float32(0.05)
CONFIDENCE_LEVELS = 10
NUM_GATES = 2 * CONFIDENCE_LEVELS**2
MAX_LOGIT = 16
NUM_KNOTS = 2 * MAX_LOGIT + 2
NUM_PARAMETERS = NUM_GATES * NUM_PREDICTORS + 256 * NUM_KNOTS
LEARNING_RATE = 0.1


@dataclass(frozen=True)
class BitContexts:
    """The eight target ``bits`` of each gram, with tree ``nodes`` that encode each bit's prefix.

    ``slots`` has one row per predictor, with the shared hash table index of each context and node.
    """

    bits: np.ndarray
    nodes: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, table_size: int) -> BitContexts:
        paths = (grams[:, None] >> 32 | 256) >> np.arange(7, -1, -1)
        predictor_tags = np.arange(1, NUM_PREDICTORS + 1)[:, None] << 32
        context_hashes = mix64(grams & CONTEXT_MASKS[:, None] | predictor_tags).view(
            np.int64
        )
        slots = context_hashes[:, :, None] + (paths >> 1) & table_size - 1
        return cls(
            (paths & 1).ravel(), (paths >> 1).ravel(), slots.reshape(NUM_PREDICTORS, -1)
        )


class Mixer:
    """Gated linear mixer of the predictors' logits, followed by an adaptive probability map.

    The gate selects a weight set from the counts of the two longest contexts and from whether the
    longest is deterministic. The map corrects the mixed logit for each node by interpolating
    between integer knots.
    """

    def __init__(self, counts: np.ndarray, parameters: np.ndarray | None = None):
        self._counts = counts
        self.parameters = initial_parameters() if parameters is None else parameters
        self._weights = self.parameters[: NUM_GATES * NUM_PREDICTORS].reshape(
            NUM_GATES, NUM_PREDICTORS
        )
        self._map = self.parameters[NUM_GATES * NUM_PREDICTORS :]
        self._squared_slopes = np.ones(NUM_PARAMETERS)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each gram's target byte."""
        contexts = BitContexts.of(grams, len(self._counts))
        inputs, gates = self._evidence(self._counts.take(contexts.slots, axis=0))
        refined_logits, _, _ = self._refined(self._mixed(inputs, gates), contexts.nodes)
        surprisal = np.log2(1 + np.exp(refined_logits * (1 - 2 * contexts.bits)))
        return surprisal.reshape(-1, 8).sum(axis=1)

    def learn(self, grams: np.ndarray, gram_counts: np.ndarray) -> None:
        """Take one AdaGrad step, weighted by ``gram_counts``, using leave-one-out predictions."""
        contexts = BitContexts.of(grams, len(self._counts))
        bit_counts = self._counts.take(contexts.slots, axis=0)
        inputs, gates = self._evidence(
            bit_counts - np.eye(2, dtype=np.float32)[contexts.bits]
        )
        mixed_logits = self._mixed(inputs, gates)
        refined_logits, knots, frac = self._refined(mixed_logits, contexts.nodes)
        errors = contexts.bits - _sigmoid(np.stack([mixed_logits, refined_logits]))
        mixer_errors, map_errors = errors * gram_counts.repeat(8)
        weight_indices = gates * NUM_PREDICTORS + np.arange(NUM_PREDICTORS)[:, None]
        knots += NUM_GATES * NUM_PREDICTORS
        gradients = np.bincount(
            np.concatenate([weight_indices.ravel(), knots, knots + 1]),
            np.concatenate(
                [
                    (inputs * mixer_errors).ravel(),
                    map_errors * (1 - frac),
                    map_errors * frac,
                ]
            ),
            NUM_PARAMETERS,
        )
        self._squared_slopes += gradients**2
        self.parameters += LEARNING_RATE * gradients / np.sqrt(self._squared_slopes)

    @staticmethod
    def _evidence(bit_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zeros = bit_counts[..., 0]
        ones = bit_counts[..., 1]
        order3_level, order4_level = np.minimum(
            np.frexp(zeros[-2:] + ones[-2:])[1], CONFIDENCE_LEVELS - 1
        )
        is_deterministic = np.minimum(zeros[-1], ones[-1]) == 0
        gates = (order4_level * CONFIDENCE_LEVELS + order3_level) * 2 + is_deterministic
        return np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT)), gates

    def _mixed(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        logits = (self._weights.T.take(gates, axis=1) * inputs).sum(axis=0)
        return logits.clip(-MAX_LOGIT, MAX_LOGIT)

    def _refined(self, logits: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        floored = np.floor(logits)
        knots = nodes * NUM_KNOTS + floored.astype(np.int64) + MAX_LOGIT
        frac = logits - floored
        correction = (
            self._map.take(knots) * (1 - frac) + self._map.take(knots + 1) * frac
        )
        return logits + correction, knots, frac


def initial_parameters() -> np.ndarray:
    """Return weights that favour the longest observed context, and an identity probability map."""
    order4_conf, order3_conf = 1 - 0.6 ** np.array(
        np.divmod(np.arange(NUM_GATES) // 2, CONFIDENCE_LEVELS)
    )
    backoff = (1 - order4_conf) * (1 - order3_conf)
    weights = [
        0.1 * backoff,
        0.3 * backoff,
        0.5 * backoff,
        (1 - order4_conf) * order3_conf,
        order4_conf,
    ]
    return np.concatenate([np.column_stack(weights).ravel(), np.zeros(256 * NUM_KNOTS)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
