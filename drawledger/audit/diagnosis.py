"""Audit diagnostics: two-way reconciliation, likely failure causes and station drill-down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when, zeroifnull

from drawledger import schemas
from drawledger.audit.daily import FAILED, PASSED, audit_report_rows
from drawledger.audit.summaries import (
    REPORT_TO_FACT_KEYS,
    FACT_TO_REPORT_KEYS,
    FACT_KEYS,
    REPORT_KEYS,
    read_audit_inputs,
    build_draw_lookup,
    summarise_fact,
    summarise_report,
)
from drawledger.functions.arithmetic import sum_or_zero
from drawledger.operators.dimensions import join_dimension
from drawledger.operators.repeats import count_copies
from drawledger.operators.star import with_draw, with_station
from drawledger.workspace import stage_to_parquet


def reconcile_summaries(
    report_summary: DataFrame, fact_summary: DataFrame
) -> DataFrame:
    """Return one row per key in either summary, including unreported and conflicting sales.

    Uses a union and aggregation instead of a join, which takes a single shuffle and avoids
    fan-out on keys that were reported more than once.
    """
    fact_totals = fact_summary.withColumnsRenamed(FACT_TO_REPORT_KEYS).withColumn(
        "in_fact", lit(True)
    )
    combined = (
        report_summary.withColumn("in_fact", lit(False))
        .unionByName(fact_totals, allowMissingColumns=True)
        .groupBy(REPORT_KEYS)
        .agg(
            count_if(~col("in_fact")).alias("report_rows"),
            F.min("sales").alias("low_sales"),
            F.max("sales").alias("high_sales"),
            F.max("ticket_price").alias("fact_sales"),
            bool_or("in_fact").alias("in_fact"),
        )
    )
    status = (
        when(col("report_rows") == 0, "only_fact")
        .when(~col("in_fact"), "only_report")
        .when(col("low_sales") < col("high_sales"), "conflict")
        .when(col("high_sales") == col("fact_sales"), "match")
        .otherwise("mismatch")
    )
    difference = zeroifnull("high_sales") - zeroifnull("fact_sales")
    return combined.withColumns(
        {"status": status, "difference": difference.cast(schemas.MONEY_TOTAL)}
    ).drop("in_fact")


def _build_audit_results(
    report: DataFrame, fact: DataFrame, draws: DataFrame, stations: DataFrame
) -> DataFrame:
    audited = audit_report_rows(
        summarise_report(report), summarise_fact(fact, draws, stations)
    )
    results = audited.select(
        *REPORT_KEYS,
        "sales",
        "result",
        col("fact_ticket_price").alias("fact_sales"),
        col("fact_game_name").isNotNull().alias("is_loaded"),
    )
    return stage_to_parquet(results, "verdicts")


def _get_failed_fact_rows(
    results: DataFrame, fact: DataFrame, draws: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the distinct fact rows for failed totals, with audit key, station and ``copies``.

    Filters to failed totals first, so only those rows are deduplicated across all columns.
    """
    failures = results.filter((col("result") == FAILED) & col("is_loaded"))
    failed_keys = (
        failures.withColumnsRenamed(REPORT_TO_FACT_KEYS).select(FACT_KEYS).distinct()
    )
    failed_totals = join_dimension(failed_keys, draws, FACT_KEYS[:3]).select(
        col("issue_pk").alias("cs_issue_fk"), "province"
    )
    station_areas = stations.select(
        "s_pk", "s_code", col("s_province").alias("province")
    )
    failed_rows = join_dimension(
        with_station(fact, station_areas),
        stage_to_parquet(failed_totals, "failed_totals"),
        ["cs_issue_fk", "province"],
        "left_semi",
    )
    return with_draw(count_copies(failed_rows), draws)


def explain_failures(
    report: DataFrame, fact: DataFrame, issues: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the failed daily audit rows, each with the first matching cause."""
    draws = build_draw_lookup(issues)
    results = _build_audit_results(report, fact, draws, stations)
    deduplicated_prices = (
        _get_failed_fact_rows(results, fact, draws, stations)
        .withColumnsRenamed(FACT_TO_REPORT_KEYS)
        .select(*REPORT_KEYS, "cs_ticket_price")
    )
    diagnostics = (
        results.filter(col("result") == PASSED)
        .unionByName(deduplicated_prices, allowMissingColumns=True)
        .groupBy(REPORT_KEYS)
        .agg(
            F.sum("cs_ticket_price").cast(schemas.MONEY_TOTAL).alias("distinct_sales"),
            count("result").alias("passed_rows"),
        )
    )
    cause = (
        when(col("sales").isNull(), "no_figure")
        .when(~col("is_loaded"), "not_loaded")
        .when(col("sales") == col("distinct_sales"), "double_load")
        .when(col("passed_rows") > 0, "restated")
        .otherwise("unexplained")
    )
    failures = results.filter(col("result") == FAILED)
    return join_dimension(failures, diagnostics, REPORT_KEYS, "left").select(
        *REPORT_KEYS,
        "sales",
        "fact_sales",
        "distinct_sales",
        (col("sales") - col("fact_sales"))
        .cast(schemas.MONEY_TOTAL)
        .alias("difference"),
        cause.alias("cause"),
    )


def drill_down_failures(
    report: DataFrame, fact: DataFrame, issues: DataFrame, stations: DataFrame
) -> DataFrame:
    """Break down failed totals by station and load date, counting duplicate and null-price rows."""
    draws = build_draw_lookup(issues)
    failed_rows = _get_failed_fact_rows(
        _build_audit_results(report, fact, draws, stations), fact, draws, stations
    )
    copies = col("copies")
    price = col("cs_ticket_price")
    return failed_rows.groupBy(*FACT_KEYS, "s_code", "etl_date").agg(
        F.sum(copies).alias("n_lines"),
        F.sum(copies - 1).alias("repeated_lines"),
        sum_or_zero(when(price.isNull(), copies)).alias("unpriced_lines"),
        sum_or_zero(price * copies).alias("sales"),
    )


def audit_two_way(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reconcile the warehouse's sales report and fact table in both directions."""
    report, fact, issues, stations = read_audit_inputs(spark, warehouse)
    fact_summary = summarise_fact(fact, build_draw_lookup(issues), stations)
    return reconcile_summaries(summarise_report(report), fact_summary)


def audit_failure_causes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the warehouse's failed audit rows with their causes."""
    return explain_failures(*read_audit_inputs(spark, warehouse))


def audit_station_drilldown(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the warehouse's failed audit totals by station and load date."""
    return drill_down_failures(*read_audit_inputs(spark, warehouse))
