"""Resumable end-to-end pipeline from raw Beijing tickets to the audit."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from drawledger import schemas
from drawledger.arguments import DateRange, resolve_run_date
from drawledger.audit.daily import audit_fact_totals
from drawledger.audit.summaries import load_fact_summary, load_report_summary
from drawledger.operators.decoding import is_live
from drawledger.plans.code_migration import current_codes
from drawledger.plans.fact_loads import load_beijing_fact
from drawledger.plans.stages import StagedRun
from drawledger.plans.terminal_loads import LOAD_KEYS, decode_distinct_tickets
from drawledger.session import run_concurrently
from drawledger.sinks.loads import LoadResult, screened_once, write_load
from drawledger.sinks.tables import replace_table
from drawledger.sources.tables import Source, read_table, read_warehouse_tables
from drawledger.workspace import make_scratch_path


def run_terminal_to_audit(
    spark: SparkSession,
    source: Source,
    plays: Source,
    issues: Source,
    stations: Source,
    report: Source,
    run_folder: str,
    run_date: str | date | None = None,
    start: str | date | None = None,
    end: str | date | None = None,
) -> DataFrame:
    """Decode tickets, migrate codes, build the fact table and reconcile its totals with the report.

    Each stage writes its output table and row counts to ``run_folder``. Rerunning with the same
    folder reuses the original dates and skips completed stages. Processes tickets sold in
    ``[start, end)``. If ``start`` is omitted, tickets with an unknown sale time are also included.
    """
    run = StagedRun(spark, run_folder)
    dates = run.pin(
        {"run_date": resolve_run_date(run_date), **asdict(DateRange.of(start, end))}
    )
    load_date = dates.pop("run_date")
    plays = read_table(spark, plays, schemas.PLAYS)

    def decode_and_migrate(tickets: DataFrame, target: str) -> LoadResult:
        decoded, rejects, validated = decode_distinct_tickets(tickets, plays, load_date)
        migrated = decoded.withColumns(current_codes(repeatable=False))
        with screened_once(validated):
            return write_load(migrated, rejects, target, LOAD_KEYS, cluster=False)

    def load_fact(active_tickets: DataFrame, target: str) -> LoadResult:
        dimensions = issues, plays, stations
        return load_beijing_fact(
            spark, active_tickets, *dimensions, target, partitioned_source=True
        )

    def run_warehouse_stages() -> DataFrame:
        raw = read_table(spark, source, schemas.TERMINAL_TICKETS)
        tickets_in_range = raw.filter(DateRange(**dates).holds("tratime"))
        decoded = run.stage("decoded_tickets", tickets_in_range, decode_and_migrate)
        fact = run.stage("fact", decoded.filter(is_live()), load_fact)
        return run.stage(
            "fact_summary",
            fact,
            lambda df, target: load_fact_summary(spark, df, issues, stations, target),
        )

    def run_report_stage() -> DataFrame:
        return run.stage(
            "report_summary",
            read_table(spark, report, schemas.DRAW_REPORTS),
            lambda df, target: load_report_summary(spark, df, target),
        )

    summaries = run_concurrently(spark, run_warehouse_stages, run_report_stage)
    fact_totals, report_totals = (
        summary.fillna("", ["cur_date"]) for summary in summaries
    )
    return run.stage(
        "audit",
        fact_totals,
        lambda df, target: replace_table(audit_fact_totals(df, report_totals), target),
    )


def terminal_to_audit_run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the pipeline on the warehouse's raw tickets and return each total's audit result."""
    table_names = (
        "terminal_tickets",
        "dim_play",
        "dim_issue",
        "dim_station",
        "draw_reports",
    )
    inputs = read_warehouse_tables(spark, warehouse, *table_names)
    return run_terminal_to_audit(
        spark, *inputs, run_folder=make_scratch_path(spark, "audit_run")
    )
