"""Validate the Yunnan and Fujian feeds and union them under a common schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from drawledger.functions.fujian import repair_bet_text
from drawledger.functions.parsing import is_whole_number, whole_number
from drawledger.functions.times import readable_time
from drawledger.games import FUJIAN, STAKE_YUAN, YUNNAN
from drawledger.operators.decoding import all_bets_decode, decode_bet_text
from drawledger.operators.screening import first_failure

# The Yunnan source table whose timestamps are reformatted with slashes.
YUNNAN_DASHED_TABLE = "sales_1"


def has_dashed_times() -> Column:
    """Return whether a Yunnan row's timestamp needs reformatting and so must be parseable."""
    return col("src_table") == YUNNAN_DASHED_TABLE


def validate_yunnan_tickets(tickets: DataFrame, plays: DataFrame) -> DataFrame:
    """Add ``bets`` and a rejection ``reason`` naming the first column that fails validation."""
    checks = {
        **{
            name: is_whole_number(name)
            for name in ("ordermethod", "ordernum", "valid_issue")
        },
        "sales_time": ~has_dashed_times() | readable_time("sales_time").isNotNull(),
        "content": all_bets_decode(),
    }
    decoded_df = decode_bet_text(tickets, plays, col("content"))
    return decoded_df.withColumn("reason", first_failure(checks))


def validate_fujian_tickets(tickets: DataFrame, plays: DataFrame) -> DataFrame:
    """Add ``bets`` and a rejection ``reason`` naming the first column that fails validation.

    Malformed bet text is repaired before decoding.
    """
    numeric_columns = (
        "cancel_flag",
        "serial_number",
        "bet_type",
        "bet_total",
        "valid_issue",
    )
    checks = {
        **{name: is_whole_number(name) for name in numeric_columns},
        "bet_number": all_bets_decode(),
    }
    decoded_df = decode_bet_text(tickets, plays, repair_bet_text())
    return decoded_df.withColumn("reason", first_failure(checks))


def union_provincial_tickets(yunnan_df: DataFrame, fujian_df: DataFrame) -> DataFrame:
    """Union all rows of both feeds, with repaired ``bet_text`` and ``declared_cost`` in yuan."""
    yunnan_tickets = yunnan_df.select(
        lit(YUNNAN).alias("province"),
        lit(None).cast("string").alias("serial"),
        col("stationid").alias("station_id"),
        col("sales_time").alias("sale_time"),
        col("content").alias("bet_text"),
        (whole_number("ordernum") * STAKE_YUAN).alias("declared_cost"),
        "game_code",
        "etl_date",
    )
    fujian_tickets = fujian_df.select(
        lit(FUJIAN).alias("province"),
        "serial",
        col("agent_id").alias("station_id"),
        "sale_time",
        repair_bet_text().alias("bet_text"),
        (whole_number("bet_total") * STAKE_YUAN).alias("declared_cost"),
        "game_code",
        "etl_date",
    )
    return yunnan_tickets.unionByName(fujian_tickets)
