"""Transform raw Beijing terminal rows into decoded tickets for table, file and streaming loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when
from pyspark.sql.types import StructType

from drawledger.functions.arithmetic import integer_divide
from drawledger.functions.boards import product_to_game_code
from drawledger.functions.codes import current_station_code, station_to_machine_code
from drawledger.functions.fingerprints import ticket_id
from drawledger.functions.parsing import (
    is_valid_amount,
    is_whole_number,
    is_non_empty,
    truncate_to_yuan,
)
from drawledger.functions.times import readable_time
from drawledger.games import BEIJING, MAX_DRAWS, PCK3, STAKE_YUAN
from drawledger.operators.decoding import (
    all_bets_decode,
    as_decoded_tickets,
    decode_boards,
    has_bets,
    finalize_bets,
)
from drawledger.operators.draws import sequential_issue, explode_draws
from drawledger.operators.projection import with_computed
from drawledger.operators.repeats import distinct_rows
from drawledger.operators.screening import accepted, first_failure

# Raw columns needed to build a decoded ticket, in addition to the issue and board columns.
STORED_COLUMNS = (
    "trasn",
    "tratime",
    "traagt",
    "traprod",
    "entry",
    "draws",
    "traamt",
    "iscancel",
    "ismancan",
)


def is_split_by_draw() -> Column:
    """Return true for three-digit tickets, the only ones stored as one row per purchased draw."""
    return col("traprod") == PCK3.product


def board_requirements() -> dict[str, Column]:
    """Return the board validation rules that apply to every terminal ticket."""
    return {"no_board": has_bets(), "board": all_bets_decode()}


def validate_terminal_tickets(
    tickets: DataFrame, plays: DataFrame, issue_column: str = "indraw"
) -> DataFrame:
    """Add ``game_code``, ``bets`` and a rejection ``reason`` (null for valid rows)."""
    decoded = decode_boards(
        tickets.withColumn("game_code", product_to_game_code()), plays
    )
    rules = {
        "product": col("game_code").isNotNull(),
        "issue": is_whole_number(issue_column),
        "amount": is_valid_amount("traamt"),
        "draws": ~is_split_by_draw() | col("draws").between(1, MAX_DRAWS),
        **board_requirements(),
    }
    return decoded.withColumn("reason", first_failure(rules))


def validate_distinct_tickets(
    tickets: DataFrame, plays: DataFrame, issue_column: str = "indraw"
) -> DataFrame:
    """Deduplicate and validate raw rows, pruning columns to reduce cache and shuffle size.

    Returns ``id``, ``STORED_COLUMNS``, the issue, ``game_code``, ``bets`` and ``reason``. Only
    rejected rows retain the full record, in ``raw``. Raw values pass through decoding in that
    struct so each step copies them as a unit instead of column by column.
    """
    deduplicated = tickets.select(struct(*tickets.columns).alias("raw")).distinct()
    validated = validate_terminal_tickets(
        deduplicated.select("raw", "raw.*"), plays, issue_column
    )
    result_columns = "game_code", "bets", "reason"
    flattened = finalize_bets(validated).select("raw", "raw.*", *result_columns)
    return flattened.select(
        ticket_id(tickets.schema).alias("id"),
        *STORED_COLUMNS,
        issue_column,
        *result_columns,
        when(isnotnull("reason"), col("raw")).alias("raw"),
    )


def common_terminal_columns(cost: Column) -> dict[str, Column]:
    """Return the decoded ticket column expressions shared by all terminal schemas."""
    return {
        "serial": col("trasn"),
        "province": lit(BEIJING),
        "station_id": col("traagt"),
        "machine_id": station_to_machine_code("traagt"),
        "order_method": col("entry"),
        "order_num": integer_divide(cost, STAKE_YUAN),
        "total_cost": cost,
        "status": col("iscancel"),
        "cancel_flag": col("ismancan"),
    }


def to_decoded_terminal_tickets(
    validated: DataFrame,
    raw_schema: StructType,
    load_date: Column,
    issue_column: str = "indraw",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Convert valid rows to decoded tickets, appending the columns in ``keep``."""
    tickets_with_id = accepted(validated).withColumn("id", ticket_id(raw_schema))
    return split_tickets_by_draw(tickets_with_id, load_date, issue_column, keep)


def split_tickets_by_draw(
    tickets_with_id: DataFrame,
    load_date: Column,
    issue_column: str = "indraw",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Convert valid rows with an ``id`` to decoded tickets, appending the columns in ``keep``.

    Three-digit tickets are exploded into one row per draw. Each row gets an equal share of the
    amount, truncated to whole yuan, and issue numbers increment as plain integers.
    """
    draw_count = when(is_split_by_draw(), col("draws")).otherwise(1)
    issue = col(issue_column)
    return as_decoded_tickets(
        explode_draws(tickets_with_id, draw_count),
        keep,
        sell_issue=issue,
        valid_issue=when(is_split_by_draw(), sequential_issue(issue_column)).otherwise(
            issue
        ),
        order_datetime=col("tratime"),
        dt=load_date,
        **common_terminal_columns(
            integer_divide(truncate_to_yuan("traamt"), draw_count)
        ),
    )


def station_sales(tickets: DataFrame) -> DataFrame:
    """Return deduplicated, non-cancelled sales with a time, amount and station (batch or stream).

    Columns: ``station`` (eight-digit code), ``sold_at``, ``amount`` and ``traprod``.
    """
    active_tickets = tickets.filter(
        (col("iscancel") == 0) & is_valid_amount("traamt") & is_non_empty("traagt")
    )
    sales = distinct_rows(active_tickets, "traagt", "tratime", "traamt", "traprod")
    timestamped_sales = with_computed(sales, sold_at=readable_time("tratime"))
    return timestamped_sales.filter(col("sold_at").isNotNull()).select(
        current_station_code("traagt").alias("station"),
        "sold_at",
        truncate_to_yuan("traamt").alias("amount"),
        "traprod",
    )


def daily_station_sales(tickets: DataFrame) -> DataFrame:
    """Aggregate ``tickets`` and ``sales`` for each ``station`` and ``sale_date`` with a sale."""
    return (
        station_sales(tickets)
        .groupBy("station", col("sold_at").cast("date").alias("sale_date"))
        .agg(count(lit(1)).alias("tickets"), F.sum("amount").alias("sales"))
    )
