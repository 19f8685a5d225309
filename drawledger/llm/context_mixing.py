"""Language-model scoring by logistic context mixing, as used in state-of-the-art text compressors.

Each text is tokenized (see ``unigrams``) and encoded as UTF-8, with a space after each word and a
line feed as the end marker. Fitting takes three passes, and only the first scans the corpus:

1. Count every byte 5-gram in the training texts.
2. Aggregate the 0 and 1 bit counts for each hashed context into a fixed-size table.
3. Train the mixer online on shuffled shards of the grams, and average the shards' parameters.

The model is frozen during scoring, so each score is independent of the other texts and their order.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, xxhash64

from drawledger.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    offsets_of,
    run_start_mask,
)
from drawledger.llm.bit_mixer import GRAM_BYTES, BitContexts, Mixer, initial_parameters
from drawledger.llm.runtime import (
    apply_text_udf,
    prepare_workers,
    build_struct_array,
    sanitize_text,
)
from drawledger.llm.unigrams import tokenize_texts
from drawledger.llm.words import sliding_uint64_view
from drawledger.workspace import stage_to_parquet

TABLE_BITS = 22
GRAMS_PER_SHARD = 500_000
MIN_SHARDS = 4
GRAMS_PER_STEP = 128

BYTES_AT_ONCE = 2**19
GRAMS_PER_CHUNK = 4096
MAX_PENDING_GRAMS = 2**19
CACHE_BITS = 21

# Code lengths are quantized to multiples of this many bits, so sums are order-independent.
BIT_UNIT = 2.0**-15

# Context for a text's first bytes. Tokens never contain tabs, so padding is never a target.
_START_PADDING = "\t" * (GRAM_BYTES - 1)
_GRAM_BITS = 8 * GRAM_BYTES
_COST_BITS = 64 - _GRAM_BITS


@dataclass
class ByteModel:
    """Byte-level language model: bit ``counts`` per hashed context, and mixer ``parameters``."""

    counts: np.ndarray
    parameters: np.ndarray

    def measure(self, texts: pa.StringArray) -> pa.StructArray:
        """Return the number of modelled bytes and the code length in bits for each text."""
        stream = _to_byte_stream(texts)
        cum_costs = np.zeros(len(stream.offsets), np.int64)
        for start, grams in _iter_gram_chunks(stream):
            cum_costs += offsets_of(self._costs(grams))[
                (stream.offsets - start).clip(0, len(grams))
            ]
        return build_struct_array(
            n_bytes=stream.sizes - len(_START_PADDING),
            bits=np.diff(cum_costs) * BIT_UNIT,
        )

    def _costs(self, grams: np.ndarray) -> np.ndarray:
        """Return code lengths in units of ``BIT_UNIT``. Uses a fixed-size cache, as most grams recur."""
        costs = self._memo.take(_cache_slots(grams)) ^ grams << _COST_BITS
        cache_misses = np.flatnonzero(costs >> _COST_BITS)
        new_grams, inverse = np.unique(grams[cache_misses], return_inverse=True)
        mixer = Mixer(self.counts, self.parameters)
        new_costs = np.zeros(len(new_grams), np.int64)
        for start in range(0, len(new_grams), GRAMS_PER_CHUNK):
            chunk = new_grams[start : start + GRAMS_PER_CHUNK]
            quantized = np.rint(mixer.bits(chunk) / BIT_UNIT).clip(0, 2**_COST_BITS - 1)
            new_costs[start : start + GRAMS_PER_CHUNK] = (
                quantized * _is_prediction_target(chunk)
            )
        costs[cache_misses] = new_costs[inverse]
        self._memo[_cache_slots(new_grams)] = new_grams << _COST_BITS | new_costs
        return costs

    @functools.cached_property
    def _memo(self) -> np.ndarray:
        padding_gram = ord("\t") << _GRAM_BITS - 8
        return np.full(2**CACHE_BITS, padding_gram << _COST_BITS, np.int64)


def fit_byte_model(documents: DataFrame, table_bits: int = TABLE_BITS) -> ByteModel:
    """Fit a model on the full text of every row. The model size is ``8 * 2**table_bits`` bytes.

    If ``documents`` is empty, the model assigns eight bits to every byte.
    """
    prepare_workers(documents.sparkSession)
    partial_counts = documents.select(sanitize_text()).mapInArrow(
        _count_grams, "gram long, count long"
    )
    grams = stage_to_parquet(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")), "grams"
    )
    counts = _compute_bit_counts(grams, 2**table_bits)
    return ByteModel(counts, _fit_mixer_parameters(grams, counts))


def byte_model_scores(
    documents: DataFrame, model: ByteModel, key: str = "doc_id"
) -> DataFrame:
    """Return ``key``, ``score`` (log10 probability), ``n_bytes`` and ``bits_per_byte`` per row.

    Null and blank texts are scored as just the end marker. Identical texts get identical scores.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    metrics = apply_text_udf(
        spark,
        lambda texts: broadcast_model.value.measure(texts),
        "struct<n_bytes:bigint,bits:double>",
    )
    bits = col("measured.bits")
    return documents.select(col(key).alias("key"), metrics.alias("measured")).select(
        col("key").alias(key),
        (-math.log10(2) * bits).alias("score"),
        "measured.n_bytes",
        (bits / col("measured.n_bytes")).alias("bits_per_byte"),
    )


def _to_byte_stream(texts: pa.StringArray) -> RaggedArray:
    joined_tokens = pc.binary_join(tokenize_texts(texts), " ")
    return RaggedArray.from_bytes(
        pc.binary_join_element_wise(_START_PADDING, joined_tokens, "\n", "")
    )


def _iter_gram_chunks(stream: RaggedArray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(start offset, grams)`` chunks, with one gram starting at each byte of the stream."""
    windows = sliding_uint64_view(stream.values.tobytes() + b"\t" * 7)
    for start in range(0, len(windows), BYTES_AT_ONCE):
        chunk = windows[start : start + BYTES_AT_ONCE] & np.uint64(2**_GRAM_BITS - 1)
        yield start, chunk.view(np.int64)


def _is_prediction_target(grams: np.ndarray) -> np.ndarray:
    return grams >> _GRAM_BITS - 8 != ord("\t")


def _cache_slots(grams: np.ndarray) -> np.ndarray:
    slots = grams.view(np.uint64) * GOLDEN_RATIO_64
    slots >>= np.uint64(64 - CACHE_BITS)
    return slots.view(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for _, grams in _iter_gram_chunks(_to_byte_stream(batch[0].cast(pa.string()))):
            pending.append(np.unique(grams, return_counts=True))
            if sum(len(counts) for _, counts in pending) >= MAX_PENDING_GRAMS:
                yield _merge_gram_counts(pending)
                pending = []
    if pending:
        yield _merge_gram_counts(pending)


def _merge_gram_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    grams, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(grams, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(grams[order]))
    grams = grams[order[run_starts]]
    counts = np.add.reduceat(counts[order], run_starts)
    return pa.record_batch({"gram": grams, "count": counts}).filter(
        _is_prediction_target(grams)
    )


def _iter_gram_counts(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        grams = batch["gram"].to_numpy()
        counts = batch["count"].to_numpy()
        for start in range(0, len(grams), chunk_size):
            yield grams[start : start + chunk_size], counts[start : start + chunk_size]


def _compute_bit_counts(grams: DataFrame, table_size: int) -> np.ndarray:
    def count_partition_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_counts = np.zeros(2 * table_size, np.int64)
        for chunk, gram_counts in _iter_gram_counts(batches, GRAMS_PER_CHUNK):
            contexts = BitContexts.of(chunk, table_size)
            for slots in contexts.slots:
                np.add.at(cell_counts, 2 * slots + contexts.bits, gram_counts.repeat(8))
        for indices in np.array_split(np.flatnonzero(cell_counts), 16):
            yield pa.record_batch(
                {"cell": indices.astype(np.int32), "count": cell_counts[indices]}
            )

    partial_counts = grams.mapInArrow(count_partition_bits, "cell int, count long")
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    counts = np.zeros(2 * table_size, np.float32)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts.reshape(table_size, 2)


def _fit_mixer_parameters(grams: DataFrame, counts: np.ndarray) -> np.ndarray:
    broadcast_counts = grams.sparkSession.sparkContext.broadcast(counts)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(broadcast_counts.value)
        num_steps = 0
        for num_steps, (chunk, gram_counts) in enumerate(
            _iter_gram_counts(batches, GRAMS_PER_STEP), 1
        ):
            mixer.learn(chunk, gram_counts)
        if num_steps:
            indices = np.arange(len(mixer.parameters))
            yield pa.record_batch({"place": indices, "value": mixer.parameters})

    num_shards = max(MIN_SHARDS, math.ceil(grams.count() / GRAMS_PER_SHARD))
    mean = avg(col("value").cast("decimal(16,10)")).cast("double")
    averaged = (
        grams.repartition(num_shards, "gram")
        .sortWithinPartitions(xxhash64("gram"))
        .mapInArrow(fit_partition, "place long, value double")
        .groupBy("place")
        .agg(mean.alias("value"))
        .toArrow()
    )
    broadcast_counts.unpersist()
    parameters = initial_parameters()
    parameters[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    return parameters
