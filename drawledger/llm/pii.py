"""PII detection and masking using regex patterns, plus a semi-Markov CRF for what they miss.

The tagger adds obfuscated email addresses, IPv6 addresses, national phone numbers, mistyped or
adjacent card numbers, social security numbers and secrets. No shuffle is required.
"""

from __future__ import annotations

import functools
from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from drawledger.llm.pii_examples import generate_synthetic_examples
from drawledger.llm.pii_patterns import PATTERN_PII_TYPES, Span, find_pattern_spans
from drawledger.llm.runtime import apply_text_udf
from drawledger.llm.semi_crf import SemiCrfTagger, fit_tagger
from drawledger.llm.span_features import ANCHOR_PATTERN

PII_TYPES = (*PATTERN_PII_TYPES, "secret", "ssn")
DEFAULT_EXAMPLES = 4000

_SPANS_SCHEMA = "array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": "string",
            "start": "int64",
            "end": "int64",
            "by_pattern": "bool",
        }.items()
    )
)


@functools.cache
def default_tagger() -> SemiCrfTagger:
    """Return a tagger trained on synthetic data. For other formats, use ``semi_crf.fit_tagger``."""
    return fit_tagger(
        generate_synthetic_examples(DEFAULT_EXAMPLES), PII_TYPES, epochs=1
    )


def detect_pii(documents: DataFrame, tagger: SemiCrfTagger | None = None) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row; null and empty texts get an empty list.

    A span has ``kind``, ``start`` and ``end`` in code points, and ``by_pattern``. Spans are sorted
    by start, then by type in ``PII_TYPES`` order. Spans of different types may overlap.
    """

    def detect_batch(texts: pa.StringArray, tagger: SemiCrfTagger) -> pa.Array:
        spans = [
            find_pii_spans(text, tagger) if text else []
            for text in _prefilter_texts(texts)
        ]
        return pa.array(spans, _SPANS_ARROW_TYPE)

    spans_col = _apply_tagger_udf(
        documents.sparkSession, tagger, detect_batch, _SPANS_SCHEMA
    )
    return documents.select("doc_id", spans_col.alias("spans"))


def mask_pii(documents: DataFrame, tagger: SemiCrfTagger | None = None) -> DataFrame:
    """Replace each PII span with a placeholder like ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans share one placeholder. If present, ``n_chars`` is updated to the masked
    length. Rows without PII, including those with null text, are unchanged.
    """

    def mask_batch(texts: pa.StringArray, tagger: SemiCrfTagger) -> pa.Array:
        return pa.array(
            [text and _mask_text(text, tagger) for text in _prefilter_texts(texts)],
            pa.string(),
        )

    masked_text = _apply_tagger_udf(
        documents.sparkSession, tagger, mask_batch, "string"
    )
    document = col("document").withField("text", coalesce("masked", "document.text"))
    if length_type := dict(documents.dtypes).get("n_chars"):
        length = coalesce(F.length("masked").cast(length_type), "document.n_chars")
        document = document.withField("n_chars", length)
    rows = documents.select(struct("*").alias("document"), masked_text.alias("masked"))
    return rows.select(document.alias("document")).select("document.*")


def find_pii_spans(
    text: str, tagger: SemiCrfTagger
) -> list[tuple[str, int, int, bool]]:
    """Return all pattern spans, plus the tagger spans not contained in a pattern span."""
    pattern_spans = sorted(find_pattern_spans(text), key=lambda span: span.start)
    starts = [span.start for span in pattern_spans]
    max_ends = list(accumulate((span.end for span in pattern_spans), max, initial=0))

    def is_uncovered(span: Span) -> bool:
        return max_ends[bisect_right(starts, span.start)] < span.end

    spans = [(*span, True) for span in pattern_spans]
    spans += [(*span, False) for span in tagger.tag(text) if is_uncovered(span)]
    type_order = (*PII_TYPES, *tagger.kinds)
    return sorted(spans, key=lambda span: (span[1], type_order.index(span[0]), span[2]))


def _mask_text(text: str, tagger: SemiCrfTagger) -> str | None:
    parts, cursor = [], 0
    for pii_type, start, end, _ in find_pii_spans(text, tagger):
        if start >= cursor:
            parts += text[cursor:start], f"[{pii_type.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if parts else None


def _prefilter_texts(texts: pa.StringArray) -> list[str | None]:
    """Replace texts that don't match ``ANCHOR_PATTERN`` with None, as they can yield no spans."""
    return pc.if_else(
        pc.match_substring_regex(texts, ANCHOR_PATTERN), texts, None
    ).to_pylist()


def _apply_tagger_udf(
    spark: SparkSession,
    tagger: SemiCrfTagger | None,
    batch_fn: Callable[[pa.StringArray, SemiCrfTagger], pa.Array],
    return_type: str,
) -> Column:
    broadcast_tagger = spark.sparkContext.broadcast(tagger or default_tagger())
    return apply_text_udf(
        spark, lambda texts: batch_fn(texts, broadcast_tagger.value), return_type
    )
