"""Load completeness checks: skipped or duplicated loads, and closed draws with no data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    dense_rank,
    isnull,
    least,
    lit,
    nvl2,
    posexplode_outer,
    replace,
    substring_index,
    when,
)

from drawledger.arguments import issue_range_filter
from drawledger.functions import labels
from drawledger.functions.arithmetic import sum_money, sum_or_zero
from drawledger.functions.parsing import money, recode
from drawledger.functions.times import local_timestamp_literal
from drawledger.games import BEIJING, FUJIAN, YUNNAN
from drawledger.operators.decoding import is_live, validate_bet_maps
from drawledger.operators.dimensions import join_dimension
from drawledger.operators.star import with_station
from drawledger.plans.fact_loads import FIRST_ISSUE, LAST_ISSUE
from drawledger.schemas import MONEY_TOTAL
from drawledger.sources.tables import read_warehouse_tables
from drawledger.workspace import stage_to_parquet

LOAD_KEYS = ["province", "etl_date", "game_code"]
LINE_COLUMNS = [
    "cs_ticket_code",
    "cs_index",
    "cs_ticket_mark",
    "cs_ticket_price",
    "cs_total_price",
]
RECONCILIATION_SIDES = ("excluded", "due", "fact")
AS_OF = "2020-01-13 00:00:00"


def reconcile_loads(
    tickets: DataFrame,
    fact_lines: DataFrame,
    first_issue: str | None = FIRST_ISSUE,
    last_issue: str | None = LAST_ISSUE,
) -> DataFrame:
    """Reconcile the lines expected from each load's live tickets one-to-one with its fact lines.

    The issue range applies only to Beijing loads. Live tickets that no load accepts are counted as
    ``excluded_rows``. Duplicate lines can be valid, so occurrences are counted on both sides, in a
    single shuffle.
    """
    actual_lines = fact_lines.withColumn(
        "cs_total_price", money("cs_total_price").cast(MONEY_TOTAL)
    )
    line_counts = (
        _build_expected_lines(tickets, first_issue, last_issue)
        .unionByName(
            actual_lines.select(*LOAD_KEYS, *LINE_COLUMNS, lit("fact").alias("side"))
        )
        .groupBy(*LOAD_KEYS, *LINE_COLUMNS)
        .agg(
            *(
                count_if(col("side") == side).alias(side)
                for side in RECONCILIATION_SIDES
            )
        )
    )
    expected_count = col("due")
    actual_count = col("fact")
    status = (
        when(bool_and(actual_count == expected_count), "balanced")
        .when(F.sum(actual_count) == 0, "skipped")
        .when(F.sum(expected_count) == 0, "no_source")
        .when(bool_and(actual_count == 2 * expected_count), "doubled")
        .otherwise("differs")
    )
    return line_counts.groupBy(LOAD_KEYS).agg(
        F.sum("excluded").alias("excluded_rows"),
        *_build_side_aggregates("due"),
        *_build_side_aggregates("fact"),
        F.sum(expected_count - least(expected_count, actual_count)).alias(
            "missing_lines"
        ),
        F.sum(actual_count - least(expected_count, actual_count)).alias(
            "surplus_lines"
        ),
        status.alias("status"),
    )


def _build_expected_lines(
    tickets: DataFrame, first_issue: str | None, last_issue: str | None
) -> DataFrame:
    province = col("province")
    in_range = issue_range_filter("valid_issue", first_issue, last_issue, numeric=False)
    in_scope = province.isin(YUNNAN, FUJIAN) | ((province == BEIJING) & in_range)
    is_loadable = in_scope & isnull("reason")
    bets = posexplode_outer(when(is_loadable, col("bets"))).alias("cs_index", "bet")
    is_first_line = col("cs_index") == 0
    ticket_total = when(is_first_line, col("total_cost")).otherwise(0).cast(MONEY_TOTAL)
    exploded = validate_bet_maps(tickets.filter(is_live())).select("*", bets)
    return exploded.select(
        "province",
        col("dt").alias("etl_date"),
        "game_code",
        col("serial").alias("cs_ticket_code"),
        "cs_index",
        is_first_line.cast("int").alias("cs_ticket_mark"),
        col("bet.bet_cost").cast("bigint").alias("cs_ticket_price"),
        ticket_total.alias("cs_total_price"),
        nvl2("cs_index", lit("due"), lit("excluded")).alias("side"),
    )


def _build_side_aggregates(side: str) -> list[Column]:
    line_count = col(side)
    return [
        F.sum(line_count).alias(f"{side}_lines"),
        sum_or_zero(line_count * col("cs_ticket_mark")).alias(f"{side}_tickets"),
        sum_money(line_count * col("cs_total_price")).alias(f"{side}_total"),
        sum_money(line_count * col("cs_ticket_price").cast(MONEY_TOTAL)).alias(
            f"{side}_sales"
        ),
    ]


def find_uncovered_draws(
    issues: DataFrame,
    fact: DataFrame,
    stations: DataFrame,
    report: DataFrame,
    as_of: str,
) -> DataFrame:
    """Find draws closed by ``as_of`` with no fact line or report row from an area selling the game.

    An area is considered to sell a game if it has data for any of its draws. ``last_covered_end``
    is the closing time of the most recent earlier draw that the area has data for.
    """
    draws = issues.select("issue_pk", "game_code", "issue_no", "sale_end")
    covered = stage_to_parquet(
        _find_covered_draws(draws, fact, stations, report), "covered-draws"
    )
    expected = join_dimension(
        covered.select("area", "game_code").distinct(), draws, "game_code"
    )
    coverage = (
        covered.withColumn("covered", lit(True))
        .unionByName(expected.withColumn("covered", lit(False)))
        .groupBy("area", *draws.columns)
        .agg(bool_or("covered").alias("covered"))
    )
    game_window = Window.partitionBy("area", "game_code")
    preceding_window = game_window.orderBy("place").rangeBetween(
        Window.unboundedPreceding, -1
    )
    last_covered_end = F.max(when(col("covered"), col("sale_end"))).over(
        preceding_window
    )
    return (
        coverage.withColumn("place", dense_rank().over(game_window.orderBy("sale_end")))
        .withColumn("last_covered_end", last_covered_end)
        .filter(~col("covered") & (col("sale_end") <= local_timestamp_literal(as_of)))
        .drop("covered", "place")
    )


def _find_covered_draws(
    draws: DataFrame, fact: DataFrame, stations: DataFrame, report: DataFrame
) -> DataFrame:
    station_areas = stations.select(
        "s_pk", substring_index("s_province", "$", 1).alias("area")
    )
    loaded = with_station(fact.select("cs_issue_fk", "cs_s_fk"), station_areas)
    loaded = loaded.select("area", col("cs_issue_fk").alias("issue_pk")).distinct()
    is_instant = col("gameid") == labels.INSTANT_REPORT_ID
    issue_no = when(is_instant, replace("datadate", lit("-"))).otherwise(
        col("drawnumber")
    )
    reported = report.select(
        recode("provinceid", labels.AREA_CODES, col("provinceid")).alias("area"),
        when(is_instant, labels.INSTANT_GAME_CODE)
        .otherwise(col("gameid"))
        .alias("game_code"),
        issue_no.alias("issue_no"),
    ).distinct()
    reported_draws = join_dimension(reported, draws, ["game_code", "issue_no"])
    return join_dimension(loaded, draws, "issue_pk").unionByName(reported_draws)


def decoded_to_fact_balance(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report whether each past load wrote exactly its live tickets' lines to the fact table."""
    return reconcile_loads(
        *read_warehouse_tables(spark, warehouse, "d2_sell", "feed_fact")
    )


def draw_load_coverage(
    spark: SparkSession, warehouse: str, as_of: str = AS_OF
) -> DataFrame:
    """Report closed draws for which an area has delivered neither fact lines nor a report row."""
    table_names = ("dim_issue", "cs_fact", "dim_station", "draw_reports")
    return find_uncovered_draws(
        *read_warehouse_tables(spark, warehouse, *table_names), as_of
    )
