"""Evaluate expensive column expressions only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that downstream filters can reference without re-evaluating them.

    Catalyst pushes a filter below ``withColumn`` by inlining the column's expression at every
    reference, which would decode a ticket several times. It never inlines generator output, so the
    columns are produced by a single-row generator. Predicates on other columns are still pushed
    down to the scan.
    """
    computed_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(computed_struct)))
