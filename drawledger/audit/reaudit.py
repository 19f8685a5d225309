"""Incremental re-audit for late-arriving facts, with a full history of audit results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    lit,
    max_by,
    struct,
)

from drawledger import schemas
from drawledger.arguments import resolve_run_date, selection_filter
from drawledger.audit.daily import DailyAuditResult, run_daily_audit
from drawledger.audit.summaries import REPORT_KEYS, read_audit_inputs, build_draw_lookup
from drawledger.operators.star import with_draw
from drawledger.sinks.versioned import VersionedTable
from drawledger.sources.database import Database
from drawledger.sources.sales_report import SalesReport
from drawledger.sources.tables import Source, read_fact, read_table
from drawledger.workspace import make_scratch_path

REPORT_FIGURE_COLUMNS = [*REPORT_KEYS, "sales"]
SAMPLE_CUTOFF_DATES = ("2019-12-09", "2019-12-23", "2020-01-06", None)


def reaudit_changed_dates(
    spark: SparkSession,
    report: Source,
    fact: Source,
    issues: Source,
    stations: Source,
    target: str,
    cut_off: str | date | None = None,
    database: Database | None = None,
) -> DailyAuditResult:
    """Audit newly reported dates and dates with new fact rows, and record the changes.

    Reads load dates up to and including ``cut_off`` and report dates before it. ``target`` is the
    output directory for ``run_daily_audit`` and also holds the ``history`` table. If ``database``
    is given, ``report`` names a table in it.

    A run is committed only once its history is written, so the next run recovers from an
    interrupted one. A run with no new data, or a cutoff that excludes previously processed data,
    is a no-op.
    """
    history = VersionedTable(spark, f"{target}/history")
    audited_dates = set(history.progress.get("report_dates", ()))
    previous_counts = history.progress.get("lines_by_load_day", {})
    sales_report = SalesReport(spark, report, database)
    fact_rows = read_fact(spark, fact)
    report_dates = sales_report.dates()
    if cut_off:
        cut_off = resolve_run_date(cut_off)
        fact_rows = fact_rows.filter(col("etl_date") <= cut_off)
        report_dates = {day for day in report_dates if day < cut_off}
    load_date = coalesce("etl_date", lit(""))
    row_counts = dict(fact_rows.groupBy(load_date).count().collect())
    changed_load_dates = [
        day for day, count in row_counts.items() if count != previous_counts.get(day)
    ]
    dates = report_dates - audited_dates
    dates |= _collect_draw_dates(
        spark, fact_rows.filter(selection_filter(load_date, changed_load_dates)), issues
    )
    last_load_date = max(previous_counts, default="")
    last_audited_date = max(audited_dates, default="")
    if cut_off and (last_load_date > cut_off or last_audited_date >= cut_off):
        dates = set()

    report_rows = sales_report.read(sorted(dates & report_dates))
    audit = run_daily_audit(
        spark, report_rows, fact_rows, issues, stations, target, sorted(dates)
    )
    previous_cut_offs = history.progress.get("cut_offs", [])
    if dates or cut_off not in previous_cut_offs:
        history.append(
            _get_changed_results(audit.verdicts, history, sorted(dates)),
            cut_offs=[*previous_cut_offs, cut_off],
            report_dates=sorted(audited_dates | dates & report_dates),
            lines_by_load_day=row_counts if dates else previous_counts,
        )
    return audit


def verdict_history(spark: SparkSession, target: str) -> DataFrame:
    """Return each reported amount's first audit result and every later change in its fact sales."""
    return VersionedTable(spark, f"{target}/history").read()


def late_load_reaudit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Audit the warehouse at four successive cutoffs and return the audit history."""
    inputs = read_audit_inputs(spark, warehouse)
    target = make_scratch_path(spark, "reaudit")
    for cut_off in SAMPLE_CUTOFF_DATES:
        reaudit_changed_dates(spark, *inputs, target, cut_off)
    return verdict_history(spark, target)


def _collect_draw_dates(
    spark: SparkSession, fact_rows: DataFrame, issues: Source
) -> set[str]:
    draws = build_draw_lookup(read_table(spark, issues, schemas.ISSUES))
    dates = (
        with_draw(fact_rows.select("cs_issue_fk").distinct(), draws)
        .select("cur_date")
        .distinct()
    )
    return {day for (day,) in dates.dropna().collect()}


def _get_changed_results(
    results: DataFrame, history: VersionedTable, dates: list[str]
) -> DataFrame:
    join_key = struct(*REPORT_FIGURE_COLUMNS).alias("figure")
    fact_sales = col("fact_ticket_price").alias("fact_sales")
    current = results.select(join_key, fact_sales, "result").distinct()
    previous_result = lit(None).cast("string")
    if history.version:
        history_by_key = (
            history.read().filter(selection_filter("cur_date", dates)).groupBy(join_key)
        )
        latest = history_by_key.agg(
            max_by(struct("fact_sales", "result"), "run_no").alias("last")
        )
        is_unchanged = isnotnull("last") & equal_null("last.fact_sales", "fact_sales")
        current = current.join(latest, "figure", "left").filter(~is_unchanged)
        previous_result = col("last.result")
    return current.select(
        "figure.*",
        lit(history.version + 1).alias("run_no"),
        "fact_sales",
        "result",
        previous_result.alias("previous_result"),
    )
