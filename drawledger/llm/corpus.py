"""Helpers for reading corpus tables, sampling labelled examples and building document expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    lower,
    split,
    struct,
    transform,
    xxhash64,
)

from drawledger.llm.runtime import sanitize_text
from drawledger.sources.tables import open_table, get_table_location


def read_corpus_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from a directory or database."""
    return open_table(spark, get_table_location(corpus, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``; false if null."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase runs of letters, digits and combining marks; empty for null."""
    lowercased = lower(coalesce(text, lit("")))
    return array_remove(split(lowercased, r"[^\p{L}\p{N}\p{M}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so lambdas don't recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def row_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids. Sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("row_key")


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by hash, returning ``doc_id``, ``text`` and ``label``.

    ``label_col`` names the 0/1 column of ``labels``. Other values, nulls and documents with
    conflicting labels are dropped. Duplicate ids are deduplicated by keeping the maximum text.
    """
    sampled_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
        .filter(col("label").isin(0, 1))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", col("label").cast("int").alias("label"))
        .agg(F.max(sanitize_text()).alias("text"))
    )
