"""Daily audit that reconciles the fact table with reported sales by area and draw."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from drawledger.arguments import Selection, normalize_selection, selection_filter
from drawledger.audit.summaries import (
    REPORT_TO_FACT_KEYS,
    FACT_TO_REPORT_KEYS,
    FACT_KEYS,
    REPORT_KEYS,
    read_audit_inputs,
    load_fact_summary,
    load_report_summary,
    overwrite_date_partitions,
)
from drawledger.operators.dimensions import join_dimension
from drawledger.session import run_concurrently
from drawledger.sinks.csv_files import export_partitioned_csv
from drawledger.sources.tables import Source
from drawledger.workspace import checkpoint_dataframe, make_scratch_path

PASSED = "true"
FAILED = "false"
AUDIT_FILE_ENCODING = "GBK"
ZERO_TOLERANCE = Decimal(0)


class DailyAuditResult(NamedTuple):
    """All results for the audited dates and the subset that failed, both sorted by audit key."""

    verdicts: DataFrame
    failures: DataFrame


def reconcile_amounts(
    report_col: str, fact_col: str, tolerance: Decimal = ZERO_TOLERANCE
) -> Column:
    """Return 'true' if both amounts are non-null and match within the tolerance, else 'false'."""
    return when(F.abs(col(report_col) - col(fact_col)) <= tolerance, PASSED).otherwise(
        FAILED
    )


def audit_report_rows(
    report_summary: DataFrame,
    fact_summary: DataFrame,
    tolerance: Decimal = ZERO_TOLERANCE,
) -> DataFrame:
    """Compare each report row with the fact total for its key, omitting unreported totals."""
    fact_columns = [name for name in fact_summary.columns if name != "cur_date"]
    fact_totals = fact_summary.select(
        *(
            col(fact_key).alias(report_key)
            for fact_key, report_key in FACT_TO_REPORT_KEYS.items()
        ),
        *(col(name).alias(f"fact_{name}") for name in fact_columns),
    )
    report_rows = report_summary.select(*REPORT_KEYS, "sales")
    joined = join_dimension(report_rows, fact_totals, REPORT_KEYS, "left")
    return joined.withColumn(
        "result", reconcile_amounts("sales", "fact_ticket_price", tolerance)
    )


def audit_fact_totals(fact_summary: DataFrame, report_summary: DataFrame) -> DataFrame:
    """Compare each fact total with the sum of reported sales for its key."""
    report_totals = (
        report_summary.withColumnsRenamed(REPORT_TO_FACT_KEYS)
        .groupBy(FACT_KEYS)
        .agg(F.sum("sales").alias("report_sales"))
    )
    joined = fact_summary.join(report_totals, FACT_KEYS, "left")
    return joined.withColumn(
        "result", reconcile_amounts("report_sales", "ticket_price")
    )


def run_daily_audit(
    spark: SparkSession,
    report: Source,
    fact: Source,
    issues: Source,
    stations: Source,
    target: str,
    dates: Selection = None,
    tolerance: Decimal = ZERO_TOLERANCE,
    encoding: str = AUDIT_FILE_ENCODING,
) -> DailyAuditResult:
    """Audit the selected dates and export one sorted CSV file per date.

    Writes the ``report_summary``, ``fact_summary`` and ``failures`` tables and the CSV ``files``
    under ``target``, all partitioned by ``cur_date``. The audit reads the persisted summaries, so
    it stays consistent with them even if the sources change during the run.
    """
    dates = normalize_selection(dates)
    summaries = run_concurrently(
        spark,
        lambda: load_report_summary(
            spark, report, f"{target}/report_summary", dates
        ).read(),
        lambda: load_fact_summary(
            spark, fact, issues, stations, f"{target}/fact_summary", dates
        ).read(),
    )
    report_summary, fact_summary = (
        df.filter(selection_filter("cur_date", dates)) for df in summaries
    )
    results = checkpoint_dataframe(
        audit_report_rows(report_summary, fact_summary, tolerance)
    )
    failures = results.filter(col("result") == FAILED)
    run_concurrently(
        spark,
        lambda: overwrite_date_partitions(failures, f"{target}/failures", dates),
        lambda: export_partitioned_csv(
            results,
            f"{target}/files",
            "cur_date",
            order_by=["gamename", "drawnumber", "provinceid", "sales"],
            encoding=encoding,
            owned=dates or (),
        ),
    )
    return DailyAuditResult(results.orderBy(REPORT_KEYS), failures.orderBy(REPORT_KEYS))


def daily_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Audit all dates in the warehouse using a scratch directory and return the results."""
    target = make_scratch_path(spark, "daily_audit")
    return run_daily_audit(
        spark, *read_audit_inputs(spark, warehouse), target=target
    ).verdicts
