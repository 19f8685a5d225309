"""Detect bursts of rapid sales at a station, a sign of bulk buying, from the ticket feed.

Spark's session windows close at the watermark and then drop late rows. This job instead stores
every session, however short, because a late sale can extend it or merge it with an adjacent one.
Sessions are partitioned by first and last hour, and a batch rewrites only the affected partitions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.streaming import StreamingQuery

from drawledger import schemas
from drawledger.functions.times import hour_text, add_seconds
from drawledger.operators.runs import (
    SESSION_GAP_SECONDS,
    SESSION_COLUMNS,
    is_burst,
    aggregate_sales_by_minute,
    merge_sessions,
)
from drawledger.operators.terminal_tickets import station_sales
from drawledger.sinks.versioned import VersionedTable
from drawledger.sources.tables import Source
from drawledger.storage import Partition
from drawledger.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start_stream


def _find_affected_partitions(
    table: VersionedTable, sales: DataFrame
) -> set[Partition]:
    """Find the partitions whose hour range is within the session gap of any sale."""
    gap_bounds = [
        add_seconds("sold_at", offset)
        for offset in (-SESSION_GAP_SECONDS, SESSION_GAP_SECONDS)
    ]
    hours_df = sales.select(explode(array(*map(hour_text, gap_bounds)))).distinct()
    hours = sorted(hour for (hour,) in hours_df.collect())
    return {
        (first_hour, last_hour)
        for first_hour, last_hour in table.partitions
        if bisect_left(hours, first_hour) < bisect_right(hours, last_hour)
    }


def add_sales(table: VersionedTable, sales: DataFrame, batch: int) -> None:
    """Merge a batch of sales into the stored sessions, skipping already committed batches."""
    if batch <= table.progress.get("batch", -1):
        return
    sessions_df = aggregate_sales_by_minute(sales)
    affected_partitions = set()
    if table.version:
        affected_partitions = _find_affected_partitions(table, sales)
        sessions_df = sessions_df.unionByName(
            table.read(affected_partitions).select(SESSION_COLUMNS)
        )
    partition_columns = {
        "first_hour": hour_text("first_at"),
        "last_hour": hour_text("last_at"),
    }
    table.replace(
        affected_partitions,
        merge_sessions(sessions_df).withColumns(partition_columns),
        batch=batch,
    )


def start_burst_watch(
    spark: SparkSession, source: Source, target: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains all sessions, including open ones, in ``<target>/runs``."""
    sessions_table = VersionedTable(
        spark, f"{target}/runs", ["first_hour", "last_hour"]
    )
    sales = station_sales(read_stream(spark, source, schemas.TERMINAL_TICKETS, pace))
    return start_stream(
        sales, partial(add_sales, sessions_table), target, "append", pace
    )


def stored_bursts(spark: SparkSession, target: str) -> DataFrame:
    """Read the stored sessions that qualify as bursts."""
    return (
        VersionedTable(spark, f"{target}/runs")
        .read()
        .filter(is_burst())
        .select(SESSION_COLUMNS)
    )
