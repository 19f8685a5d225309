"""Incrementally reconcile reported sales against a stream of fact rows.

Each batch is aggregated by draw and station before the dimension joins, so a busy station doesn't
cause skew. The batch totals are added to the stored totals in the same commit as the batch ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from drawledger import schemas
from drawledger.audit.daily import FAILED, reconcile_amounts
from drawledger.audit.summaries import (
    FACT_TO_REPORT_KEYS,
    REPORT_KEYS,
    FACT_SUMMARY_INPUT_COLUMNS,
    build_draw_lookup,
    summarise_fact,
    summarise_report,
)
from drawledger.functions.times import format_month
from drawledger.operators.dimensions import join_dimension
from drawledger.sinks.versioned import VersionedTable
from drawledger.sources.tables import Source, read_table
from drawledger.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start_stream

STORED_LABEL_COLUMNS = [*REPORT_KEYS, "month"]


def _init_audit_results(report: DataFrame) -> DataFrame:
    """Initialize each distinct reported amount as failed, since no fact rows have arrived yet."""
    reported_sales_df = (
        summarise_report(report).select(*REPORT_KEYS, "sales").distinct()
    )
    return reported_sales_df.withColumns(
        {
            "fact_tickets": lit(None).cast("bigint"),
            "fact_sales": lit(None).cast(schemas.MONEY_TOTAL),
            "result": lit(FAILED),
            "month": format_month("cur_date"),
        }
    )


def _update_audit_results(verdicts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add a batch's totals and reconcile again. A total stays null until a non-null value arrives."""

    def add_null_safe(total_column: str, delta_column: str) -> Column:
        return coalesce(
            col(total_column) + col(delta_column), total_column, delta_column
        )

    return (
        join_dimension(verdicts, totals, STORED_LABEL_COLUMNS, "left", skewed=False)
        .withColumn("fact_tickets", add_null_safe("fact_tickets", "tickets"))
        .withColumn(
            "fact_sales",
            add_null_safe("fact_sales", "ticket_price").cast(schemas.MONEY_TOTAL),
        )
        .withColumn("result", reconcile_amounts("sales", "fact_sales"))
        .select(verdicts.columns)
    )


def start_live_audit(
    spark: SparkSession,
    source: Source,
    report: Source,
    issues: Source,
    stations: Source,
    target: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that updates the audit results in ``<target>/verdicts`` as fact rows arrive.

    The report is read only when the table is created. Running totals are stored in the table
    itself, so the query accumulates no streaming state.
    """
    results_table = VersionedTable(spark, f"{target}/verdicts", ["month"])
    if not results_table.version:
        results_table.append(
            _init_audit_results(read_table(spark, report, schemas.DRAW_REPORTS))
        )
    draws_df = build_draw_lookup(read_table(spark, issues, schemas.ISSUES))
    stations_df = read_table(spark, stations, schemas.STATIONS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= results_table.progress.get("batch", -1):
            return
        totals_df = summarise_fact(batch_df, draws_df, stations_df).withColumn(
            "month", format_month("cur_date")
        )
        updates_df = totals_df.withColumnsRenamed(FACT_TO_REPORT_KEYS).persist()
        try:
            results_table.merge(
                updates_df, STORED_LABEL_COLUMNS, _update_audit_results, batch=batch_id
            )
        finally:
            updates_df.unpersist()

    fact_df = read_stream(spark, source, schemas.FACT, pace).select(
        FACT_SUMMARY_INPUT_COLUMNS
    )
    return start_stream(fact_df, write_batch, target, "append", pace)


def stored_verdicts(spark: SparkSession, target: str) -> DataFrame:
    """Read the current audit results."""
    return VersionedTable(spark, f"{target}/verdicts").read().drop("month")
