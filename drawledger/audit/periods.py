"""Monthly and yearly audits by game and area.

Discrepancies can cancel out within a period, so each result includes the number of failures at
the next finer grain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, substring

from drawledger import schemas
from drawledger.arguments import Selection, normalize_selection, selection_filter
from drawledger.audit.daily import (
    AUDIT_FILE_ENCODING,
    FAILED,
    audit_report_rows,
    reconcile_amounts,
)
from drawledger.audit.summaries import (
    FACT_TO_REPORT_KEYS,
    read_audit_inputs,
    build_draw_lookup,
    filter_by_draw_range,
    summarise_fact,
    summarise_report,
)
from drawledger.sinks.csv_files import export_partitioned_csv
from drawledger.sources.tables import Source, read_fact, read_table
from drawledger.workspace import checkpoint_dataframe, make_scratch_path

MONTH_LENGTH = len("yyyy-MM")
YEAR_LENGTH = len("yyyy")
GAME_AREA_KEYS = ["gamename", "provinceid"]
AMOUNT_COLUMNS = ["sales", "fact_tickets", "fact_sales"]


def _truncate_to_period(date_col: str, period_length: int) -> Column:
    return substring(date_col, 1, period_length).alias("period")


def _aggregate_monthly_totals(
    report_rows: DataFrame, fact_summary: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Sum both inputs by month, game and area; ``reported`` flags groups with report rows."""
    fact_totals = fact_summary.withColumnsRenamed(
        {**FACT_TO_REPORT_KEYS, "tickets": "fact_tickets", "ticket_price": "fact_sales"}
    )
    return (
        report_rows.withColumn("reported", lit(True))
        .unionByName(
            fact_totals.withColumn("reported", lit(False)), allowMissingColumns=True
        )
        .groupBy(_truncate_to_period("cur_date", MONTH_LENGTH), *GAME_AREA_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS),
            bool_or("reported").alias("reported"),
            *extra_aggs,
        )
        .withColumn("fact_sales", col("fact_sales").cast(schemas.MONEY_TOTAL))
        .withColumn("result", reconcile_amounts("sales", "fact_sales"))
    )


def audit_months(report_summary: DataFrame, fact_summary: DataFrame) -> DataFrame:
    """Audit each reported month, game and area, and count its failed daily rows."""
    fact_summary = checkpoint_dataframe(fact_summary)
    daily_results = audit_report_rows(report_summary, fact_summary)
    monthly_totals = _aggregate_monthly_totals(
        daily_results.select("cur_date", *GAME_AREA_KEYS, "sales", "result"),
        fact_summary,
        count_if(col("result") == FAILED).alias("failed_rows"),
    )
    columns = ["period", *GAME_AREA_KEYS, *AMOUNT_COLUMNS, "result", "failed_rows"]
    return monthly_totals.filter("reported").select(columns)


def audit_years(report_summary: DataFrame, fact_summary: DataFrame) -> DataFrame:
    """Audit each reported year, game and area, and count its failed months."""
    is_reported = col("reported")
    return (
        _aggregate_monthly_totals(report_summary, fact_summary)
        .groupBy(_truncate_to_period("period", YEAR_LENGTH), *GAME_AREA_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS),
            count_if(is_reported).alias("months"),
            count_if(is_reported & (col("result") == FAILED)).alias("failed_months"),
        )
        .filter(col("months") > 0)
        .select(
            "period",
            *GAME_AREA_KEYS,
            col("sales").cast(schemas.MONEY_TOTAL),
            "fact_tickets",
            col("fact_sales").cast(schemas.MONEY_TOTAL),
            reconcile_amounts("sales", "fact_sales").alias("result"),
            "months",
            "failed_months",
        )
    )


def _run_period_audit(
    spark: SparkSession,
    sources: tuple[Source, Source, Source, Source],
    target: str,
    periods: list[str] | None,
    period_length: int,
    audit_fn: Callable[[DataFrame, DataFrame], DataFrame],
    encoding: str,
) -> DataFrame:
    report, fact, issues, stations = sources
    report = read_table(spark, report, schemas.DRAW_REPORTS)
    fact_rows = read_fact(spark, fact)
    draws = build_draw_lookup(read_table(spark, issues, schemas.ISSUES))
    if periods is not None:
        report = report.filter(
            selection_filter(_truncate_to_period("datadate", period_length), periods)
        )
        draws = draws.filter(
            selection_filter(_truncate_to_period("cur_date", period_length), periods)
        )
        fact_rows = filter_by_draw_range(fact_rows, draws)
    fact_summary = summarise_fact(
        fact_rows, draws, read_table(spark, stations, schemas.STATIONS)
    )
    results = checkpoint_dataframe(audit_fn(summarise_report(report), fact_summary))
    export_partitioned_csv(
        results, target, "period", GAME_AREA_KEYS, encoding, periods or ()
    )
    return results


def run_monthly_audit(
    spark: SparkSession,
    report: Source,
    fact: Source,
    issues: Source,
    stations: Source,
    target: str,
    months: Selection = None,
    encoding: str = AUDIT_FILE_ENCODING,
) -> DataFrame:
    """Audit the selected months (yyyy-MM) and export one CSV file per month under ``target``."""
    sources = (report, fact, issues, stations)
    return _run_period_audit(
        spark,
        sources,
        target,
        normalize_selection(months),
        MONTH_LENGTH,
        audit_months,
        encoding,
    )


def run_yearly_audit(
    spark: SparkSession,
    report: Source,
    fact: Source,
    issues: Source,
    stations: Source,
    target: str,
    years: Selection = None,
    encoding: str = AUDIT_FILE_ENCODING,
) -> DataFrame:
    """Audit the selected years and export one CSV file per year under ``target``."""
    sources = (report, fact, issues, stations)
    return _run_period_audit(
        spark,
        sources,
        target,
        normalize_selection(years),
        YEAR_LENGTH,
        audit_years,
        encoding,
    )


def monthly_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Audit all months in the warehouse using a scratch directory and return the results."""
    target = make_scratch_path(spark, "monthly_audit")
    return run_monthly_audit(spark, *read_audit_inputs(spark, warehouse), target=target)


def yearly_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Audit all years in the warehouse using a scratch directory and return the results."""
    target = make_scratch_path(spark, "yearly_audit")
    return run_yearly_audit(spark, *read_audit_inputs(spark, warehouse), target=target)
