"""Compute top-N lists and ranks without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from drawledger.operators.dimensions import join_dimension


def top_n_per_group(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Each task keeps only its local top rows per group before the shuffle. Spark applies this
    window group limit optimization only for small limits, so a larger ``n`` raises ``ValueError``.
    """
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if n >= int(df.sparkSession.conf.get(config_key)):
        raise ValueError(f"raise {config_key} above {n} for a list of this length")
    row_number = F.row_number().over(
        Window.partitionBy(group_column).orderBy(*order_by)
    )
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def with_overall_rank(df: DataFrame, score_column: str, rank_column: str) -> DataFrame:
    """Rank all rows by a low-cardinality score in descending order; ties share a rank.

    Only the per-score counts are sorted. ``df`` is read twice, so it should be checkpointed.
    """
    cumulative_count = F.sum("count").over(Window.orderBy(desc(score_column)))
    ranks = (
        df.groupBy(score_column)
        .count()
        .select(score_column, (cumulative_count - col("count") + 1).alias(rank_column))
    )
    return join_dimension(df, ranks, score_column)
