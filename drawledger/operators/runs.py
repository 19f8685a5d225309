"""Sessionize each station's sales, allowing at most one minute between consecutive sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from drawledger.functions.parsing import is_true
from drawledger.functions.times import (
    format_date,
    period_start,
    add_seconds,
    seconds_between,
)

SESSION_GAP_SECONDS = 60
MIN_BURST_TICKETS = 3
SESSION_COLUMNS = ["station", "first_at", "last_at", "tickets", "sales"]


def aggregate_sales_by_minute(sales: DataFrame) -> DataFrame:
    """Aggregate sales by station and clock minute; each group always falls within one session.

    This yields at most 1,440 rows per station and day, regardless of sales volume.
    """
    return (
        sales.groupBy("station", period_start("sold_at", SESSION_GAP_SECONDS))
        .agg(
            F.min("sold_at").alias("first_at"),
            F.max("sold_at").alias("last_at"),
            count(lit(1)).alias("tickets"),
            F.sum("amount").alias("sales"),
        )
        .select(SESSION_COLUMNS)
    )


def sessionize_sales(sales: DataFrame) -> DataFrame:
    """Group a full sales history into sessions.

    The first pass is partitioned by station and day. Only sessions within a minute of midnight, at
    most two per station and day, are then considered for merging across days.
    """
    day = format_date("first_at")
    padded_bounds = add_seconds("first_at", -SESSION_GAP_SECONDS), add_seconds(
        "last_at", SESSION_GAP_SECONDS
    )
    is_within_day = format_date(padded_bounds[0]) == format_date(padded_bounds[1])
    return merge_sessions(
        merge_sessions(aggregate_sales_by_minute(sales), day), when(is_within_day, day)
    )


def merge_sessions(sessions: DataFrame, block: Column | int = 0) -> DataFrame:
    """Merge sessions that overlap or are at most a minute apart, per station and ``block``."""
    window = Window.partitionBy("station", "block").orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = is_true(
        seconds_between(max_previous_end, "first_at") <= SESSION_GAP_SECONDS
    )
    return (
        sessions.withColumn("block", lit(block))
        .withColumn("starts_run", (~is_same_session).cast("int"))
        .withColumn("run_no", F.sum("starts_run").over(window))
        .groupBy("station", "block", "run_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("tickets").alias("tickets"),
            F.sum("sales").alias("sales"),
        )
        .select(SESSION_COLUMNS)
    )


def is_burst() -> Column:
    """Return whether a session has enough tickets to suggest bulk buying."""
    return col("tickets") >= MIN_BURST_TICKETS
