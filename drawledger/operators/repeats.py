"""Remove exact duplicates without shuffling columns that are unused downstream."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from drawledger.functions.fingerprints import row_digest


def with_digest(df: DataFrame) -> DataFrame:
    """Add ``digest``, a hash of all columns that identifies exact duplicates."""
    return df.withColumn("digest", row_digest(df.columns))


def distinct_rows(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Compute ``df.distinct().select(*columns)``, using a digest in place of the other columns.

    Rows are also deduplicated before the shuffle, so a heavily duplicated row does not cause skew.
    """
    projected_df = with_digest(df).select("digest", *columns)
    return (
        first_seen(projected_df) if df.isStreaming else projected_df.distinct()
    ).drop("digest")


def first_seen(stream: DataFrame) -> DataFrame:
    """Keep the first row per ``digest`` in a stream, storing only the digests in state.

    Unlike batch ``distinct``, streaming deduplication has no partial aggregation before the shuffle
    and would send all duplicates of a row to one task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch.column("digest")
            yield batch.take(pc.index_in(digests.unique(), digests))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        ["digest"]
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return df.groupBy(df.columns).agg(count(lit(1)).alias("copies"))
