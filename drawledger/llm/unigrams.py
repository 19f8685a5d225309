"""An exact unigram model, used as a baseline for better language models.

Tokenization splits on ASCII whitespace, lowercases A-Z and appends one end token per text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
    zeroifnull,
)

from drawledger.llm.arrays import RaggedArray, build_list_array
from drawledger.llm.runtime import (
    apply_text_udf,
    prepare_workers,
    build_struct_array,
    sanitize_text,
)
from drawledger.workspace import stage_to_parquet

END_TOKEN = ""
SMOOTHING = 0.5
MAX_BROADCAST_TOKENS = 400_000
MAX_BROADCAST_TOKEN_BYTES = 64


def tokenize_texts(texts: pa.StringArray) -> pa.ListArray:
    """Tokenize each text. The end token is the empty string, so it cannot collide with a word."""
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token`` across all documents, staged to Parquet."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_counts = tokenize_texts(
                batch[0].cast(pa.string())
            ).values.value_counts()
            yield pa.record_batch(batch_counts.flatten(), names=["token", "count"])

    prepare_workers(documents.sparkSession)
    partial_counts = documents.select(sanitize_text()).mapInArrow(
        count_per_batch, "token string, count long"
    )
    return stage_to_parquet(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )


def unigram_scores(
    documents: DataFrame,
    counts: DataFrame,
    key: str = "doc_id",
    broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return ``key``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each row.

    The score is the sum of ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over the tokens, where ``c``
    is the token's count, ``N`` the total token count and ``V`` the vocabulary size. Null and blank
    texts contain only the end token. Up to ``broadcast_tokens`` short, frequent tokens use a
    broadcast lookup, so hot keys do not skew the join used for the remaining tokens.
    """
    spark = documents.sparkSession
    total_tokens, vocab_size, min_count = _summarize_counts(counts, broadcast_tokens)
    is_short = octet_length("token") <= MAX_BROADCAST_TOKEN_BYTES
    is_frequent = is_short & (col("count") >= min_count)
    broadcast_counts = spark.sparkContext.broadcast(
        counts.filter(is_frequent).toArrow().combine_chunks()
    )
    lookup_result = apply_text_udf(
        spark,
        lambda texts: _look_up(texts, broadcast_counts.value),
        "struct<n_tokens:bigint,log_counts:double,rare:array<string>>",
    )
    doc_stats = documents.select(col(key).alias("key"), lookup_result.alias("found"))
    doc_stats = stage_to_parquet(
        doc_stats.select("key", "found.*", monotonically_increasing_id().alias("row")),
        "lm",
    )
    log_count = log10(col("count") + SMOOTHING).cast("decimal(16,14)")
    rare_stats = (
        doc_stats.select("row", explode("rare").alias("token"))
        .join(counts.filter(~is_frequent), "token")
        .groupBy("row")
        .agg(count("*").alias("rare_known"), F.sum(log_count).alias("rare_log_counts"))
    )
    n_known = col("n_frequent") + zeroifnull("rare_known")
    log_counts = col("log_counts") + zeroifnull("rare_log_counts").cast("double")
    log_counts += (col("n_tokens") - n_known) * math.log10(SMOOTHING)
    log_total = math.log10(total_tokens + SMOOTHING * (vocab_size + 1))
    return (
        doc_stats.withColumn("n_frequent", col("n_tokens") - size("rare"))
        .join(rare_stats, "row", "left")
        .select(
            col("key").alias(key),
            "n_tokens",
            n_known.alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
        )
    )


def _summarize_counts(counts: DataFrame, max_tokens: int) -> tuple[int, int, int]:
    """Return the token total, vocabulary size and a count threshold met by at most ``max_tokens`` tokens."""
    magnitude = length(F.bin("count")).alias("magnitude")
    buckets = counts.groupBy(magnitude).agg(F.sum("count"), count("*")).collect()
    total_tokens, vocab_size, min_count = 0, 0, 1
    for bit_length, n_tokens, n_distinct in sorted(buckets, reverse=True):
        total_tokens = total_tokens + n_tokens
        vocab_size = vocab_size + n_distinct
        if vocab_size > max_tokens:
            min_count = max(min_count, 2**bit_length)
    return total_tokens, vocab_size, min_count


def _look_up(texts: pa.StringArray, frequent_counts: pa.Table) -> pa.StructArray:
    tokens = tokenize_texts(texts)
    encoded = tokens.values.dictionary_encode()
    indices = (
        pc.index_in(frequent_counts["token"], encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    counts = np.zeros(len(encoded.dictionary) + 1)
    counts[indices] = frequent_counts["count"].to_numpy()
    token_ids = RaggedArray(
        encoded.indices.to_numpy(), tokens.offsets.to_numpy().astype(np.int64)
    )
    log_counts = np.where(counts, np.log10(counts + SMOOTHING), 0).take(
        token_ids.values
    )
    is_rare = log_counts == 0
    return build_struct_array(
        n_tokens=token_ids.sizes,
        log_counts=np.bincount(token_ids.owners, log_counts, len(texts)),
        rare=build_list_array(token_ids.totals(is_rare), tokens.values.filter(is_rare)),
    )
