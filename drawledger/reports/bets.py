"""Bet reports: decoded boards and bet text, single lines, number popularity and prize exposure."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    rank,
    split,
    substring,
    when,
)

from drawledger.functions.arithmetic import integer_divide, sum_or_zero
from drawledger.functions.bets import is_well_formed, split_zones
from drawledger.functions.boards import (
    board_fields,
    format_board,
    filled_boards,
    product_to_game_code,
)
from drawledger.functions.parsing import (
    is_valid_amount,
    is_whole_number,
    matches,
    is_non_empty,
    truncate_to_yuan,
)
from drawledger.games import MAX_DRAWS, PCK3
from drawledger.operators.decoding import (
    explode_boards,
    is_live,
    explode_bet_text,
    validate_bet_maps,
)
from drawledger.operators.draws import explode_draws_by_calendar, explode_draws
from drawledger.operators.feeds import union_provincial_tickets
from drawledger.operators.lines import expand_lines
from drawledger.operators.repeats import distinct_rows, with_digest
from drawledger.operators.screening import accepted
from drawledger.sources.tables import read_warehouse_table, read_warehouse_tables

# The three-digit bet type that wins only with the digits in the order drawn.
STRAIGHT_BET_TYPE = "2000"
DIGITS_DRAWN = 3

DECODED_VALUES = ("cp_pk", "times", "total_num", "total_cost")


def decode_ticket_boards(tickets: DataFrame, plays: DataFrame) -> DataFrame:
    """Decode each filled slot of the distinct raw rows; invalid boards get null decoded values."""
    return explode_boards(tickets.distinct(), plays, "trasn").selectExpr(
        "trasn AS serial",
        "game_code",
        "slot",
        "bet_index",
        "bettype",
        "numbers",
        *DECODED_VALUES,
    )


def round_trip_board_text(tickets: DataFrame) -> DataFrame:
    """Serialize each filled slot as labelled text and parse it back into fields."""
    boards = tickets.select(
        col("trasn").alias("serial"), explode(filled_boards()).alias("board")
    )
    serialized = boards.select(
        "serial", "board.slot", format_board(col("board")).alias("board_text")
    )
    return serialized.select("*", *board_fields("board_text"))


def decode_bet_segments(
    yunnan: DataFrame, fujian: DataFrame, plays: DataFrame
) -> DataFrame:
    """Decode each bet text segment in both feeds; invalid segments get null decoded values."""
    ticket_columns = ("province", "serial", "station_id")
    segments = explode_bet_text(
        union_provincial_tickets(yunnan, fujian), plays, "bet_text", *ticket_columns
    )
    return segments.select(
        *ticket_columns, "game_code", "bet_index", "piece", *DECODED_VALUES
    )


def expand_calendar_draws(tickets: DataFrame, issues: DataFrame) -> DataFrame:
    """Expand all multi-draw tickets by calendar draw; the first draw gets the cost remainder."""
    multi_draw = distinct_rows(
        tickets.filter(is_valid_amount("traamt") & col("draws").between(2, MAX_DRAWS)),
        col("trasn").alias("serial"),
        product_to_game_code().alias("game_code"),
        col("indraw").alias("sell_issue"),
        truncate_to_yuan("traamt").alias("amount"),
        "draws",
    )
    amount = col("amount")
    draw_count = col("draws")
    cost = integer_divide(amount, draw_count) + when(
        col("step") == 0, amount % draw_count
    ).otherwise(0)
    return explode_draws_by_calendar(multi_draw, issues).select(
        "serial",
        "game_code",
        "sell_issue",
        "step",
        "valid_issue",
        cost.alias("total_cost"),
    )


def expand_system_bet_lines(tickets: DataFrame, plays: DataFrame) -> DataFrame:
    """Expand each multi-line bet in the distinct raw rows into single lines."""
    system_bets = (
        explode_boards(with_digest(tickets), plays, "digest", "trasn")
        .filter(col("total_num") > 1)
        .selectExpr(
            "digest", "trasn AS serial", "game_code", "slot", "times", "numbers", "pick"
        )
    )
    return expand_lines(system_bets.distinct().drop("digest"))


def rank_numbers_by_popularity(tickets: DataFrame) -> DataFrame:
    """Rank numbers within each draw and zone by how often live decoded tickets picked them."""
    draw_keys = ["game_code", "valid_issue"]
    live_tickets = accepted(
        validate_bet_maps(tickets.filter(is_live() & is_non_empty("valid_issue")))
    )
    numbers = array_distinct(split("zone", " ").try_cast("array<int>"))
    pick_counts = (
        live_tickets.select(*draw_keys, inline("bets"))
        .filter(is_well_formed("bet_number"))
        .select(
            *draw_keys,
            "times",
            posexplode(split_zones("bet_number")).alias("position", "zone"),
        )
        .withColumn("number", explode(numbers))
        .groupBy(*draw_keys, (col("position") + 1).alias("zone_no"), "number")
        .agg(count(lit(1)).alias("bets"), F.sum("times").alias("multiples"))
    )
    rank_window = Window.partitionBy(*draw_keys, "zone_no").orderBy(desc("bets"))
    return pick_counts.withColumn("popularity", rank().over(rank_window))


def compute_winning_units(tickets: DataFrame, plays: DataFrame) -> DataFrame:
    """Sum the staked units that would win for each three-digit draw and outcome.

    Stakes are aggregated after every step, so only distinct bets and lines are exploded into
    permutations and draws.
    """
    live_tickets = tickets.filter(
        (col("traprod") == PCK3.product)
        & (col("iscancel") == 0)
        & is_whole_number("indraw")
        & col("draws").between(1, MAX_DRAWS)
    )
    is_digit_bet = (col("pick") == DIGITS_DRAWN) & matches(
        "numbers", "[0-9](?: [0-9])*"
    )
    group_keys = ["first_issue", "draws", "is_straight"]
    bets = (
        explode_boards(live_tickets.distinct(), plays, "indraw", "draws")
        .filter(is_digit_bet)
        .withColumn("first_issue", col("indraw").cast("bigint"))
        .withColumn("is_straight", col("bettype") == STRAIGHT_BET_TYPE)
        .groupBy(*group_keys, "numbers", "pick")
        .agg(F.sum("times").alias("units"))
    )
    lines = (
        expand_lines(bets)
        .groupBy(*group_keys, "line")
        .agg(F.sum("units").alias("units"))
    )
    digits = [substring("line", 2 * index + 1, 1) for index in range(DIGITS_DRAWN)]
    digit_permutations = array_distinct(
        array(*(concat(*perm) for perm in permutations(digits)))
    )
    is_straight = col("is_straight")
    units = col("units")
    outcomes = when(is_straight, array(concat(*digits))).otherwise(digit_permutations)
    return (
        explode_draws(lines.withColumn("outcome", explode(outcomes)), col("draws"))
        .groupBy((col("first_issue") + col("step")).alias("issue"), "outcome")
        .agg(
            sum_or_zero(when(is_straight, units)).alias("straight_units"),
            sum_or_zero(when(~is_straight, units)).alias("group_units"),
        )
    )


def board_decode(spark: SparkSession, warehouse: str) -> DataFrame:
    """Decode the boards of the warehouse's raw tickets using each game's bet types."""
    return decode_ticket_boards(
        *read_warehouse_tables(spark, warehouse, "terminal_tickets", "dim_play")
    )


def board_text_round_trip(spark: SparkSession, warehouse: str) -> DataFrame:
    """Serialize the boards of the warehouse's raw tickets as labelled text and parse them back."""
    return round_trip_board_text(
        read_warehouse_table(spark, warehouse, "terminal_tickets")
    )


def bet_text_decode(spark: SparkSession, warehouse: str) -> DataFrame:
    """Decode the warehouse's Yunnan and Fujian tickets into individual bets."""
    tables = read_warehouse_tables(
        spark, warehouse, "yn_tickets", "fj_tickets", "dim_play"
    )
    return decode_bet_segments(*tables)


def multi_draw_calendar_expand(spark: SparkSession, warehouse: str) -> DataFrame:
    """Expand the warehouse's multi-draw tickets to one row per draw using the draw calendar."""
    return expand_calendar_draws(
        *read_warehouse_tables(spark, warehouse, "terminal_tickets", "dim_issue")
    )


def system_bet_expand(spark: SparkSession, warehouse: str) -> DataFrame:
    """Expand the warehouse's system bets into single lines."""
    return expand_system_bet_lines(
        *read_warehouse_tables(spark, warehouse, "terminal_tickets", "dim_play")
    )


def number_popularity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the numbers picked for each draw in the warehouse by how many bets include them."""
    return rank_numbers_by_popularity(read_warehouse_table(spark, warehouse, "d2_sell"))


def digit_game_exposure(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report prize exposure by outcome for the warehouse's three-digit draws."""
    return compute_winning_units(
        *read_warehouse_tables(spark, warehouse, "terminal_tickets", "dim_play")
    )
