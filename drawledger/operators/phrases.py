"""Match phrases in text using an equi-join on substrings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    substring,
    transform,
)


def join_contained_phrases(
    df: DataFrame, text_column: str, phrases: DataFrame
) -> DataFrame:
    """Join each row to the ``phrases`` rows whose ``phrase`` is a literal substring of its text.

    To avoid a cross join, each text is exploded into its distinct substrings of every phrase
    length, which serve as the join key. An empty phrase matches every text and a null phrase
    matches none. ``phrases`` is read twice, so it should be checkpointed.
    """
    phrase_lengths = phrases.agg(collect_set(F.length("phrase"))).scalar()
    length = col("phrase_length")
    start_positions = sequence(lit(1), F.length(text_column) - length + 1)
    substrings = transform(
        start_positions, lambda start: substring(text_column, start, length)
    )
    return (
        df.withColumn("phrase_lengths", phrase_lengths)
        .withColumn("phrase_length", explode("phrase_lengths"))
        .filter(length <= F.length(text_column))
        .select(*df.columns, explode(array_distinct(substrings)).alias("phrase"))
        .join(phrases, "phrase")
    )
