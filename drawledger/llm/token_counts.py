"""Exact corpus token statistics, computed from a single histogram of document lengths.

A corpus of T tokens has at most sqrt(2T) distinct lengths, so the histogram stays small. It can be
stored and queried for any context limit or quantile without rescanning the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, floor, lit, when

from drawledger.llm.runtime import apply_text_udf
from drawledger.llm.tokenizing import encoder_for
from drawledger.workspace import stage_to_parquet

LENGTHS_PER_BLOCK = 4096


def token_lengths(documents_df: DataFrame, vocab_path: str) -> DataFrame:
    """Return ``doc_id`` and ``length`` in tokens per row. Null and empty texts have length 0."""

    def count_tokens(texts: pa.StringArray) -> pa.Array:
        return pa.array(encoder_for(vocab_path).encode(texts).sizes)

    length = apply_text_udf(documents_df.sparkSession, count_tokens, "bigint")
    return documents_df.select("doc_id", length.alias("length"))


def length_histogram(lengths_df: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct ``length``.

    Duplicate rows are counted, null lengths are ignored, and empty input gives an empty result.

    ``documents`` and ``tokens`` are the counts at exactly this length, and their suffix sums are
    ``documents_at_least`` and ``tokens_at_least``. ``truncated_tokens`` is the number of tokens
    left after truncating every document to this length, and ``quantile`` is the fraction of
    documents that need no truncation.
    """
    counts_df = stage_to_parquet(
        lengths_df.groupBy("length").agg(count("*").alias("documents")), "lengths"
    )
    counts_df = counts_df.dropna().withColumns(
        {
            "tokens": col("length") * col("documents"),
            "block": floor(col("length") / LENGTHS_PER_BLOCK),
        }
    )
    measures = ("documents", "tokens")
    running_window = Window.orderBy(desc("block"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals_df = (
        counts_df.groupBy("block")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "block",
            *(
                (F.sum(n).over(running_window) - col(n)).alias(f"{n}_beyond")
                for n in measures
            ),
            *(F.sum(n).over(total_window).alias(f"total_{n}") for n in measures),
        )
    )
    block_window = Window.partitionBy("block").orderBy(desc("length"))
    cumulative_df = counts_df.join(block_totals_df, "block").withColumns(
        {
            f"{n}_at_least": F.sum(n).over(block_window) + col(f"{n}_beyond")
            for n in measures
        }
    )
    dropped_tokens = col("tokens_at_least") - col("length") * col("documents_at_least")
    documents_at_most = (
        col("total_documents") - col("documents_at_least") + col("documents")
    )
    return cumulative_df.select(
        "length",
        *measures,
        "documents_at_least",
        "tokens_at_least",
        (col("total_tokens") - dropped_tokens).alias("truncated_tokens"),
        (documents_at_most / col("total_documents")).alias("quantile"),
        "total_documents",
        "total_tokens",
    )


def truncated_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and the remaining tokens for each ``context_limit``."""
    limit = col("context_limit")
    exceeds_limit = col("length") > limit
    long_docs, long_doc_tokens = (
        F.max(when(exceeds_limit, col(name)).otherwise(0))
        for name in ("documents_at_least", "tokens_at_least")
    )
    limits_array = lit(sorted(set(limits))).cast("array<bigint>")
    return (
        histogram_df.withColumn("context_limit", explode(limits_array))
        .groupBy(limit)
        .agg(
            long_docs.alias("cut_documents"),
            (F.max("total_tokens") - long_doc_tokens + limit * long_docs).alias(
                "truncated_tokens"
            ),
        )
    )


def length_quantiles(histogram_df: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the minimum ``length`` that covers at least each requested ``share`` of documents."""
    quantiles_array = lit([Decimal(str(q)) for q in set(quantiles)]).cast(
        "array<decimal(10,9)>"
    )
    documents_at_most = (
        col("total_documents") - col("documents_at_least") + col("documents")
    )
    return (
        histogram_df.withColumn("share", explode(quantiles_array))
        .filter(documents_at_most >= col("share") * col("total_documents"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("length").alias("length"))
    )
