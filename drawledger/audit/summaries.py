"""Independent report and fact summaries, conformed to the same audit keys for reconciliation."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, when

from drawledger import schemas
from drawledger.arguments import Selection, normalize_selection, selection_filter
from drawledger.functions import labels
from drawledger.functions.parsing import money
from drawledger.operators.star import with_draw_and_station
from drawledger.schemas import MONEY_TOTAL
from drawledger.sinks.tables import Written, overwrite_partitions
from drawledger.sources.tables import (
    Source,
    read_fact,
    read_table,
    read_warehouse_table,
    read_warehouse_tables,
)
from drawledger.workspace import make_scratch_path

REPORT_KEYS = ["cur_date", "gamename", "drawnumber", "provinceid"]
FACT_KEYS = ["cur_date", "game_name", "draw_number", "province"]
FACT_TO_REPORT_KEYS = dict(zip(FACT_KEYS, REPORT_KEYS, strict=True))
REPORT_TO_FACT_KEYS = dict(zip(REPORT_KEYS, FACT_KEYS, strict=True))
FACT_SUMMARY_INPUT_COLUMNS = [
    "cs_issue_fk",
    "cs_s_fk",
    "cs_ticket_mark",
    "cs_total_price",
    "cs_ticket_price",
]


def summarise_report(report: DataFrame) -> DataFrame:
    """Map reported sales to the warehouse's game, draw and area labels.

    Daily instant-ticket totals repeat across draw numbers and are deduplicated. Rows for the
    retired game, whose name was reused by a newer game, are excluded.
    """
    is_instant = col("gameid") == labels.INSTANT_REPORT_ID
    report_date = col("datadate").alias("cur_date")
    area = labels.area_label("provinceid", "provincename").alias("provinceid")
    draw_games = report.filter(
        ~is_instant & (col("gamename") != labels.RETIRED_GAME_NAME)
    ).select(
        report_date,
        "gameid",
        labels.warehouse_game_name("gamename").alias("gamename"),
        labels.draw_label("drawnumber").alias("drawnumber"),
        area,
        "sales",
    )
    instant_tickets = report.filter(is_instant).select(
        report_date,
        lit(labels.INSTANT_GAME_CODE).alias("gameid"),
        "gamename",
        labels.draw_label(replace("datadate", lit("-"))).alias("drawnumber"),
        area,
        "sales",
    )
    return draw_games.unionByName(instant_tickets.distinct())


def build_draw_lookup(issues: DataFrame) -> DataFrame:
    """Map each draw's ``issue_pk`` to its date, game and draw label."""
    is_instant = col("issue_playmode") == labels.INSTANT_PLAY_MODE
    issue_name = when(is_instant, col("issue_dayofyear")).otherwise(col("issue_name"))
    game, draw = labels.game_and_draw(issue_name)
    return issues.select(
        "issue_pk",
        labels.chinese_date_to_iso("issue_dayofyear").alias("cur_date"),
        game.alias("game_name"),
        draw.alias("draw_number"),
    )


def build_station_area_lookup(stations: DataFrame) -> DataFrame:
    """Map each station's ``s_pk`` to its area label."""
    return stations.select("s_pk", col("s_province").alias("province"))


def filter_by_draw_range(fact: DataFrame, draws: DataFrame) -> DataFrame:
    """Filter fact rows to each game's key range in ``draws``, which may include other draws.

    Unlike a join with ``draws``, this predicate is pushed down to the scan and skips most of a
    large fact table.
    """
    key_ranges = (
        draws.groupBy("game_name").agg(F.min("issue_pk"), F.max("issue_pk")).collect()
    )
    predicates = (
        col("cs_issue_fk").between(min_pk, max_pk) for _, min_pk, max_pk in key_ranges
    )
    return fact.filter(functools.reduce(operator.or_, predicates, lit(False)))


def summarise_fact(fact: DataFrame, draws: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate the fact table by audit key, dropping rows with an unknown draw or station.

    ``draws`` comes from :func:`build_draw_lookup`. Rows are pre-aggregated by draw and station
    before any join, which also reduces skew from high-volume stations.
    """
    fact_rows = fact.select(
        "cs_issue_fk",
        "cs_s_fk",
        col("cs_ticket_mark").alias("tickets"),
        money("cs_total_price").alias("total_price"),
        col("cs_ticket_price").alias("ticket_price"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("tickets", "total_price", "ticket_price")
    ]
    totals = fact_rows.groupBy("cs_issue_fk", "cs_s_fk").agg(*sum_exprs)
    enriched = with_draw_and_station(totals, draws, build_station_area_lookup(stations))
    amount_casts = {
        name: col(name).cast(MONEY_TOTAL) for name in ("total_price", "ticket_price")
    }
    return enriched.groupBy(FACT_KEYS).agg(*sum_exprs).withColumns(amount_casts)


def overwrite_date_partitions(df: DataFrame, target: str, dates: Selection) -> Written:
    """Replace the given dates of a table partitioned by ``cur_date``, or all that have rows."""
    return overwrite_partitions(
        df, target, ["cur_date"], [(day,) for day in normalize_selection(dates) or ()]
    )


def load_report_summary(
    spark: SparkSession, report: Source, target: str, dates: Selection = None
) -> Written:
    """Write the sales report for the selected dates, mapped to the warehouse's labels."""
    dates = normalize_selection(dates)
    report_rows = read_table(spark, report, schemas.DRAW_REPORTS).filter(
        selection_filter("datadate", dates)
    )
    return overwrite_date_partitions(summarise_report(report_rows), target, dates)


def load_fact_summary(
    spark: SparkSession,
    fact: Source,
    issues: Source,
    stations: Source,
    target: str,
    dates: Selection = None,
) -> Written:
    """Write fact totals by game, draw and area for the selected draw dates."""
    dates = normalize_selection(dates)
    draws = build_draw_lookup(read_table(spark, issues, schemas.ISSUES))
    fact_rows = read_fact(spark, fact)
    if dates is not None:
        draws = draws.filter(selection_filter("cur_date", dates))
        fact_rows = filter_by_draw_range(fact_rows, draws)
    summary = summarise_fact(
        fact_rows, draws, read_table(spark, stations, schemas.STATIONS)
    )
    return overwrite_date_partitions(summary, target, dates)


def read_audit_inputs(spark: SparkSession, warehouse: str) -> list[DataFrame]:
    """Read the report, fact, issue and station tables, in the order the audits expect."""
    return read_warehouse_tables(
        spark, warehouse, "draw_reports", "cs_fact", "dim_issue", "dim_station"
    )


def report_summary_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the warehouse's report summary to a scratch table and return it."""
    report = read_warehouse_table(spark, warehouse, "draw_reports")
    write_result = load_report_summary(
        spark, report, make_scratch_path(spark, "report_summary")
    )
    return write_result.read()


def fact_summary_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the warehouse's fact summary to a scratch table and return it."""
    inputs = read_warehouse_tables(
        spark, warehouse, "cs_fact", "dim_issue", "dim_station"
    )
    return load_fact_summary(
        spark, *inputs, target=make_scratch_path(spark, "fact_summary")
    ).read()
