"""Streaming sales and cancellation totals per product in five-minute tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from drawledger import schemas
from drawledger.functions.arithmetic import sum_or_zero
from drawledger.functions.parsing import is_valid_amount, truncate_to_yuan
from drawledger.functions.times import format_month, period_start, readable_time
from drawledger.operators.repeats import distinct_rows
from drawledger.sinks.versioned import VersionedTable
from drawledger.sources.tables import Source
from drawledger.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start_stream

WINDOW_SECONDS = 300
WINDOW_KEY = ["window_start", "traprod"]


def compute_window_totals(tickets: DataFrame) -> DataFrame:
    """Aggregate deduplicated raw tickets by sale-time window and product (batch or streaming)."""
    sold_at = readable_time("tratime")
    cancel_flag = col("iscancel")
    return (
        distinct_rows(
            tickets.filter(sold_at.isNotNull() & is_valid_amount("traamt")),
            period_start(sold_at, WINDOW_SECONDS).alias("window_start"),
            "traprod",
            "iscancel",
            truncate_to_yuan("traamt").alias("amount"),
        )
        .groupBy(WINDOW_KEY)
        .agg(
            count(lit(1)).alias("tickets"),
            count_if(cancel_flag != 0).alias("cancelled"),
            sum_or_zero(when(cancel_flag == 0, col("amount"))).alias("sales"),
        )
    )


def start_sales_windows(
    spark: SparkSession, source: Source, target: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts ``totals`` under ``target``. Late rows update their windows."""
    totals_table = VersionedTable(spark, f"{target}/totals", ["month"])

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = batch_df.withColumn("month", format_month("window_start"))
        totals_table.upsert(updates_df, [*WINDOW_KEY, "month"])

    tickets = read_stream(spark, source, schemas.TERMINAL_TICKETS, pace)
    return start_stream(
        compute_window_totals(tickets), upsert_batch, target, "update", pace
    )


def stored_windows(spark: SparkSession, target: str) -> DataFrame:
    """Read the current window totals."""
    return VersionedTable(spark, f"{target}/totals").read().drop("month")
