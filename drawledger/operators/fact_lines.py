"""Transform decoded tickets into star schema fact lines, one per bet.

Dimensions are looked up once per ticket, before its bets are exploded. To keep the measures
additive, the ticket flag and ticket total are set only on each ticket's first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, try_multiply, when

from drawledger.functions import keys
from drawledger.functions.codes import station_to_machine_code
from drawledger.functions.times import readable_time
from drawledger.games import BEIJING, STAKE_YUAN
from drawledger.operators.dimensions import deduplicate_issues, join_dimension
from drawledger.schemas import FACT

TICKET_COLUMNS = (
    "province",
    "dt",
    "game_code",
    "serial",
    "station_id",
    "sell_issue",
    "valid_issue",
    "order_datetime",
    "total_cost",
    "bets",
)
PROVINCIAL_FACT_COLUMNS = FACT.names[:15]
BEIJING_FACT_COLUMNS = [
    "cs_index",
    "cs_ticket_code",
    "cs_ticket_mark",
    "cs_ticket_price",
    "cs_price",
    "cs_total_price",
    "cs_frequency",
    "cs_issue_fk",
    "cs_date_fk",
    "cs_time_fk",
    "cs_cp_fk",
    "cs_s_fk",
    "cs_multiple_fk",
    "cs_pl_fk",
    "cs_ticket_pl_fk",
    "cs_t_offset_fk",
    "cs_w_fk",
    "cs_issue_sell_fk",
]


def explode_bet_lines(tickets: DataFrame, issues: DataFrame) -> DataFrame:
    """Explode ``bets`` into rows, adding the measures and the draw, time and price level keys."""
    issue_lookup = deduplicate_issues(issues).select(
        "game_code", col("issue_no").alias("valid_issue"), "issue_pk", "sale_end"
    )
    joined_df = join_dimension(
        tickets, issue_lookup, ["game_code", "valid_issue"], "left"
    )
    enriched_df = joined_df.withColumn(
        "sold_at", readable_time("order_datetime")
    ).withColumns(
        {
            "cs_ticket_code": col("serial"),
            "cs_issue_fk": keys.key_or_unknown("issue_pk"),
            "cs_date_fk": keys.date_key("sold_at"),
            "cs_time_fk": keys.time_key("sold_at"),
            "cs_w_fk": keys.week_key("sold_at"),
            "cs_to_fk": keys.hours_to_close("sold_at", "sale_end"),
            "cs_ticket_pl_fk": keys.price_level("total_cost").cast("string"),
        }
    )
    is_first = col("cs_index") == 0
    return enriched_df.select(
        "*", posexplode("bets").alias("cs_index", "bet")
    ).withColumns(
        {
            "cs_ticket_mark": is_first.cast("int"),
            "cs_total_price": when(is_first, col("total_cost"))
            .otherwise(0)
            .cast("string"),
            "cs_ticket_price": col("bet.bet_cost").cast("bigint"),
            "cs_multiple_fk": col("bet.times"),
            "cs_pl_fk": keys.price_level("bet.bet_cost"),
        }
    )


def build_fact_lines(
    tickets: DataFrame, issues: DataFrame, plays: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build fact lines with all foreign keys from decoded tickets that have ``bets``.

    Unknown keys are -1. The station dimension identifies Beijing stations by machine code.
    """
    station_id = col("station_id")
    station_code = when(
        col("province") == BEIJING, station_to_machine_code(station_id)
    ).otherwise(station_id)
    station_keys = stations.groupBy("s_code").agg(F.min("s_pk").alias("s_pk"))
    sell_issue_keys = deduplicate_issues(issues).select(
        "game_code",
        col("issue_no").alias("sell_issue"),
        col("issue_pk").alias("sell_pk"),
    )
    play_keys = plays.select(col("cp_pk").cast("string").alias("play_type"), "cp_pk")

    enriched_df = tickets.select(*TICKET_COLUMNS, station_code.alias("s_code"))
    enriched_df = join_dimension(enriched_df, station_keys, "s_code", "left")
    enriched_df = join_dimension(
        enriched_df, sell_issue_keys, ["game_code", "sell_issue"], "left"
    )
    lines = (
        explode_bet_lines(enriched_df, issues)
        .withColumn("play_type", col("bet.play_type"))
        .drop("bets")
    )
    return join_dimension(lines, play_keys, "play_type", "left").withColumns(
        {
            "cs_s_fk": keys.key_or_unknown("s_pk"),
            "cs_issue_sell_fk": keys.key_or_unknown("sell_pk"),
            "cs_cp_fk": keys.key_or_unknown("cp_pk"),
            "etl_date": col("dt"),
        }
    )


def to_beijing_schema(lines: DataFrame, issue_label: str) -> DataFrame:
    """Project fact lines to the 18-column Beijing schema, plus partition columns.

    ``cs_price`` is the price of one line at the bet's multiple and ``cs_frequency`` is the bet's
    line count, so their product is ``cs_ticket_price``.
    """
    line_price = try_multiply(col("bet.times"), lit(STAKE_YUAN))
    return lines.withColumns(
        {
            "cs_price": line_price,
            "cs_frequency": col("bet.total_num"),
            "cs_t_offset_fk": col("cs_to_fk"),
            "issue": lit(issue_label),
        }
    ).select(*BEIJING_FACT_COLUMNS, "etl_date", "game_code", "issue")


def to_provincial_schema(lines: DataFrame) -> DataFrame:
    """Project fact lines to the 15-column schema used outside Beijing, plus partition columns."""
    issue = keys.extract_issue_number("cs_issue_fk").alias("issue")
    return lines.select(
        *PROVINCIAL_FACT_COLUMNS, "province", "etl_date", "game_code", issue
    )
