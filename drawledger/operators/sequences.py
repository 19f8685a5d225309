"""Compute running row counts and lag values over arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order_by`` values, and ``rows_before``.

    A plain window would sort all rows for a key in one task. Instead, rows are partitioned into
    blocks that are sorted independently, and the per-key window processes only one summary row per
    block. ``block`` must be non-decreasing in ``order_by``, e.g. a timestamp truncated to the hour.
    Keys and blocks must not be null, and rows must be unique on ``keys`` plus ``order_by``.
    ``weight`` is the number of rows that each input row represents.
    """
    block_keys = [*keys, "block"]
    prepared_df = df.withColumns(
        {
            "block": block,
            "entry": struct(*order_by),
            "weight": lit(1) if weight is None else weight,
        }
    )
    key_window = Window.partitionBy(*keys).orderBy("block")
    block_offsets = (
        prepared_df.groupBy(*block_keys)
        .agg(F.max("entry").alias("last_entry"), F.sum("weight").alias("size"))
        .select(
            *block_keys,
            lag("last_entry").over(key_window).alias("carried_entry"),
            (F.sum("size").over(key_window) - col("size")).alias("carried_rows"),
        )
        .filter(col("carried_rows") > 0)
    )
    block_window = Window.partitionBy(*block_keys).orderBy(*order_by)
    offset_in_block = F.sum("weight").over(block_window) - col("weight")
    return prepared_df.join(block_offsets, block_keys, "left").select(
        *df.columns,
        coalesce(lag("entry").over(block_window), "carried_entry").alias("previous"),
        (coalesce("carried_rows", lit(0)) + offset_in_block).alias("rows_before"),
    )
