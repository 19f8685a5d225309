"""Queries that run the operators on the standard corpus tables with default parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha1,
    sha2,
    size,
    transform,
)

from drawledger.llm import (
    context_mixing,
    decontamination,
    fingerprints,
    near_duplicates,
    packing,
    pii,
    quality,
    token_counts,
    toxicity,
    unigrams,
    warc,
)
from drawledger.llm.corpus import read_corpus_table, in_fold, row_key
from drawledger.llm.pii_patterns import PATTERN_PII_TYPES
from drawledger.llm.tokenizing import vocabulary_path
from drawledger.workspace import make_scratch_path


def archived_pages(spark: SparkSession, corpus: str) -> DataFrame:
    """Write all pages to a scratch WARC archive, read it back and return per-record metadata."""
    archive_path = make_scratch_path(spark, "archive")
    warc.write_archive(read_corpus_table(spark, corpus, "pages"), archive_path)
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = (
        warc.read_archive(spark, archive_path).withColumns(payload_cols).drop("payload")
    )
    return warc.resolve_revisits(records, *payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to", "record_id", "url"
    )


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the placement of each document piece in 2048-token sequences."""
    return packing_layout(read_corpus_table(spark, corpus, "documents"))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_and_split(documents, vocabulary_path())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def duplicate_classes(spark: SparkSession, corpus: str) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(
        read_corpus_table(spark, corpus, "documents")
    )


def document_fingerprints(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute the fingerprint of each document."""
    fingerprint = fingerprints.Fingerprinter().fingerprint("text").alias("fingerprint")
    return read_corpus_table(spark, corpus, "documents").select("doc_id", fingerprint)


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document with the unigram and context-mixing models. A fifth are held out."""
    documents = read_corpus_table(spark, corpus, "documents")
    held_out = in_fold(1, 5)
    train_df = documents.filter(~held_out)
    keyed_df = documents.select(row_key(), "text")
    unigram_df = unigrams.unigram_scores(
        keyed_df, unigrams.count_tokens(train_df), "row_key"
    )
    model = context_mixing.fit_byte_model(train_df)
    byte_model_df = context_mixing.byte_model_scores(
        keyed_df, model, "row_key"
    ).dropDuplicates(["row_key"])
    score_cols = [*unigram_df.columns[1:], *byte_model_df.columns[1:]]
    joined_df = unigram_df.join(byte_model_df, "row_key").select(
        "row_key.doc_id", *score_cols
    )
    return joined_df.select("doc_id", held_out.alias("held_out"), *score_cols)


def personal_data(spark: SparkSession, corpus: str) -> DataFrame:
    """Return per-document counts and a digest of pattern matches, plus all PII spans as text."""

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_matches(pii_type: str) -> Column:
        return size(
            F.filter(pattern_spans, lambda span: span["kind"] == pii_type)
        ).cast("long")

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return pii.detect_pii(read_corpus_table(spark, corpus, "documents")).select(
        "doc_id",
        *(
            count_matches(pii_type).alias(f"n_{pii_type}")
            for pii_type in PATTERN_PII_TYPES
        ),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_length_histogram(spark: SparkSession, corpus: str) -> DataFrame:
    """Count documents by token length, with what a context limit of that length would retain."""
    documents = read_corpus_table(spark, corpus, "documents")
    return token_counts.length_histogram(
        token_counts.token_lengths(documents, vocabulary_path())
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains at least half the item."""
    return decontamination.find_contamination(
        read_corpus_table(spark, corpus, "documents"),
        read_corpus_table(spark, corpus, "benchmark"),
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score the quality of each document. A third of the labels are held out."""
    documents = read_corpus_table(spark, corpus, "documents")
    return _scores_to_predictions(
        quality.score_quality(documents, quality_model(spark, corpus)), in_fold(1, 3)
    )


def quality_model(spark: SparkSession, corpus: str) -> quality.QualityModel:
    """Fit the classifier used by :func:`quality_scores`."""
    labels = read_corpus_table(spark, corpus, "labels").filter(~in_fold(1, 3))
    return quality.fit_quality_model(
        read_corpus_table(spark, corpus, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score the toxicity of each document. A fifth of the labels are held out."""
    documents = read_corpus_table(spark, corpus, "documents")
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, corpus, "labels").filter(~held_out)
    model = toxicity.fit_toxicity_model(documents, labels)
    return _scores_to_predictions(toxicity.score_toxicity(documents, model), held_out)


def _scores_to_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    extra_cols = [name for name in scores.columns if name not in ("doc_id", "score")]
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
