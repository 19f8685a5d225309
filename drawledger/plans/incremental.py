"""Incremental loads that process one batch of load days at a time.

Each batch's rows and progress metadata are committed atomically, so an interrupted run leaves the
previous version readable and the next run resumes from the first uncommitted batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from drawledger import schemas
from drawledger.arguments import Selection, selection_filter
from drawledger.functions.arithmetic import sum_or_zero
from drawledger.functions.fujian import is_cancellation
from drawledger.functions.parsing import is_whole_number, is_non_empty
from drawledger.games import STAKE_YUAN
from drawledger.operators.screening import accepted, first_failure, select_rejects
from drawledger.operators.star import with_draw_and_station
from drawledger.session import run_concurrently
from drawledger.sinks.loads import get_rejects_location
from drawledger.sinks.tables import overwrite_partitions
from drawledger.sinks.versioned import VersionedTable
from drawledger.sources.tables import (
    Source,
    read_fact,
    read_table,
    read_warehouse_table,
)
from drawledger.workspace import make_scratch_path, stage_to_parquet

TICKET_KEY = ["game_code", "serial"]
SUMMARY_KEY = ["issue_name", "s_province"]


def split_days_into_batches(days: list[str], batches: int) -> list[list[str]]:
    """Sort the days and split them into at most ``batches`` batches of roughly equal size."""
    if batches < 1:
        raise ValueError("there must be at least one batch")
    days = sorted(days)
    bounds = [len(days) * i // batches for i in range(batches + 1)]
    return [days[start:end] for start, end in zip(bounds, bounds[1:]) if start < end]


def collect_load_days(df: DataFrame, column: str = "etl_date") -> list[str]:
    """Collect the distinct load days. The result is small: at most one per calendar day."""
    return [row[column] for row in df.select(column).distinct().collect()]


def get_applied_days(table: VersionedTable) -> list[str]:
    """Return the load days already applied to the table."""
    return table.progress.get("load_days", [])


def _plan_batches(
    table: VersionedTable, df: DataFrame, batches: int
) -> list[list[str]]:
    """Batch the load days in ``df``. An empty first run gets an empty batch to create the table."""
    day_batches = split_days_into_batches(collect_load_days(df), batches)
    return day_batches if day_batches or table.version else [[]]


def _merge_ticket_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per ticket, regardless of input order or duplicates."""
    latest = F.max(struct("last_etl_date", "total_cost", "station_id"))
    return (
        states.groupBy(TICKET_KEY)
        .agg(
            F.max("status").alias("status"),
            F.min("cancel_time").alias("cancel_time"),
            F.min("first_etl_date").alias("first_etl_date"),
            latest.alias("latest"),
        )
        .select(*TICKET_KEY, "status", "cancel_time", "first_etl_date", "latest.*")
        .withColumn("first_seen", col("first_etl_date"))
    )


def _merge_status_batch(
    table: VersionedTable, tickets: DataFrame, days: list[str], rejects_location: str
) -> None:
    validation_rules = {
        "serial": is_non_empty("serial"),
        "cancel_flag": is_whole_number("cancel_flag"),
        "bet_total": is_whole_number("bet_total"),
    }
    batch = tickets.filter(selection_filter("etl_date", days))
    validated = batch.withColumn("reason", first_failure(validation_rules))
    cancel_time = when(
        is_cancellation() & is_non_empty("cancel_time"), col("cancel_time")
    )
    states = accepted(validated).select(
        *TICKET_KEY,
        when(is_cancellation(), "1").otherwise("0").alias("status"),
        cancel_time.alias("cancel_time"),
        col("etl_date").alias("first_etl_date"),
        col("etl_date").alias("last_etl_date"),
        (col("bet_total").cast("bigint") * STAKE_YUAN).alias("total_cost"),
        col("agent_id").alias("station_id"),
    )
    rejects = select_rejects(validated, tickets.columns)
    owned_partitions = [(day,) for day in days]
    changes, _ = run_concurrently(
        tickets.sparkSession,
        lambda: stage_to_parquet(_merge_ticket_states(states), "ticket_changes"),
        lambda: overwrite_partitions(
            rejects, rejects_location, ["etl_date"], owned_partitions
        ),
    )
    table.merge(
        changes,
        TICKET_KEY,
        lambda stored, new: _merge_ticket_states(stored.unionByName(new)),
        load_days=sorted({*get_applied_days(table), *days}),
    )


def merge_ticket_statuses(
    spark: SparkSession,
    source: Source,
    target: str,
    load_days: Selection = None,
    batches: int = 1,
) -> VersionedTable:
    """Upsert the current status of each Fujian ticket. Cancellations are final, even if late.

    Without ``load_days``, all unapplied days are merged. Explicitly listed days are merged even if
    already applied, which is idempotent and picks up late-arriving rows. The table is partitioned
    by the day each ticket was first seen, so a batch rewrites only the affected partitions.
    """
    tickets = read_table(spark, source, schemas.FUJIAN_TICKETS)
    table = VersionedTable(spark, target, ["first_seen"])
    is_new = ~selection_filter("etl_date", get_applied_days(table))
    pending = tickets.filter(
        is_new if load_days is None else selection_filter("etl_date", load_days)
    )
    for days in _plan_batches(table, pending, batches):
        _merge_status_batch(table, tickets, days, get_rejects_location(target))
    return table


def _aggregate_batch(
    lines: DataFrame, issues: DataFrame, stations: DataFrame
) -> DataFrame:
    per_station = lines.groupBy("cs_issue_fk", "cs_s_fk", "etl_date").agg(
        count(lit(1)).alias("n_lines"),
        sum_or_zero("cs_ticket_mark").alias("tickets"),
        sum_or_zero("cs_ticket_price").alias("sales"),
    )
    enriched = with_draw_and_station(
        per_station,
        issues.select("issue_pk", "issue_name"),
        stations.select("s_pk", "s_province"),
    )
    return enriched.groupBy(SUMMARY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("n_lines", "tickets", "sales")),
        count_distinct("etl_date").alias("loads"),
        F.max("etl_date").alias("last_etl_date"),
    )


def _merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("n_lines", "tickets", "sales", "loads")
    )
    latest = F.max("last_etl_date").alias("last_etl_date")
    return stored.unionByName(new).groupBy(SUMMARY_KEY).agg(*sums, latest)


def refresh_sales_summary(
    spark: SparkSession,
    fact: Source,
    issues: Source,
    stations: Source,
    target: str,
    load_days: Selection = None,
    batches: int = 1,
) -> VersionedTable:
    """Add the fact lines of new load days to the stored totals per draw and area.

    Each batch reads only its own lines and the stored summary. Days already applied are always
    skipped, so process a day only after its load is complete.
    """
    lines = read_fact(spark, fact).filter(selection_filter("etl_date", load_days))
    issues = read_table(spark, issues, schemas.ISSUES)
    stations = read_table(spark, stations, schemas.STATIONS)
    table = VersionedTable(spark, target)
    pending = lines.filter(~selection_filter("etl_date", get_applied_days(table)))
    for days in _plan_batches(table, pending, batches):
        changes = _aggregate_batch(
            lines.filter(selection_filter("etl_date", days)), issues, stations
        )
        table.merge(
            changes,
            SUMMARY_KEY,
            _merge_totals,
            load_days=sorted(get_applied_days(table) + days),
        )
    return table


def ticket_status_upsert(spark: SparkSession, warehouse: str) -> DataFrame:
    """Upsert the warehouse's Fujian feed in three batches and return each ticket's current row."""
    tickets = read_warehouse_table(spark, warehouse, "fj_tickets")
    table = merge_ticket_statuses(
        spark, tickets, make_scratch_path(spark, "ticket_status"), batches=3
    )
    return table.read().drop("first_seen")
