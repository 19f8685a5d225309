"""Approximate reports built on mergeable sketches, whose size is bounded regardless of data volume."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    from_json,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    nullif,
    percentile_approx,
    to_json,
)

from drawledger.arguments import Selection, normalize_selection, selection_filter
from drawledger.functions.boards import filled_boards
from drawledger.functions.keys import UNKNOWN_KEY
from drawledger.functions.parsing import is_valid_amount, is_non_empty, truncate_to_yuan
from drawledger.functions.times import format_month
from drawledger.games import terminal_products
from drawledger.operators.repeats import distinct_rows
from drawledger.sinks.tables import Written, overwrite_partitions
from drawledger.sources.tables import Source, read_fact, read_warehouse_table
from drawledger.workspace import make_scratch_path

# 2**14 HLL registers give a standard error of 0.8% in at most 16 KiB.
SKETCH_BITS = 14

PERCENTS = (25, 50, 75, 90, 99)
PERCENTILE_ACCURACY = 10_000

# A frequent-items sketch of this size has a count error of at most 0.035% of all boards.
MAX_TRACKED_BOARDS = 10_000
MIN_BOARD_SHARE = 0.0015


def store_activity_sketches(
    spark: SparkSession, fact: Source, target: str, load_days: Selection = None
) -> Written:
    """Write line counts and HLL sketches of stations and tickets per load day and game."""
    days = normalize_selection(load_days)
    station_key = nullif("cs_s_fk", lit(UNKNOWN_KEY))
    ticket_code = nullif("cs_ticket_code", lit(""))
    sketches = (
        read_fact(spark, fact)
        .filter(selection_filter("etl_date", days))
        .groupBy("etl_date", "game_code")
        .agg(
            count(lit(1)).alias("n_lines"),
            hll_sketch_agg(station_key, SKETCH_BITS).alias("station_sketch"),
            hll_sketch_agg(ticket_code, SKETCH_BITS).alias("ticket_sketch"),
        )
    )
    return overwrite_partitions(
        sketches, target, ["etl_date"], [(day,) for day in days or ()]
    )


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations and tickets from sketches per game and month, per game and overall."""
    return (
        sketches.withColumn("load_month", format_month("etl_date"))
        .rollup("game_code", "load_month")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            hll_sketch_estimate(hll_union_agg("station_sketch")).alias("stations"),
            hll_sketch_estimate(hll_union_agg("ticket_sketch")).alias("tickets"),
        )
    )


def estimate_amount_quantiles(
    tickets: DataFrame, percentiles: tuple[int, ...] = PERCENTS
) -> DataFrame:
    """Estimate amount percentiles per product over deduplicated, non-cancelled tickets."""
    valid_tickets = tickets.filter((col("iscancel") == 0) & is_valid_amount("traamt"))
    amounts = percentile_approx(
        "amount", [percent / 100 for percent in percentiles], PERCENTILE_ACCURACY
    )
    amount_by_percentile = map_from_arrays(lit(list(percentiles)), "amounts")
    return (
        distinct_rows(
            valid_tickets, "traprod", truncate_to_yuan("traamt").alias("amount")
        )
        .groupBy("traprod")
        .agg(count(lit(1)).alias("tickets"), amounts.alias("amounts"))
        .select(
            "traprod",
            "tickets",
            explode(amount_by_percentile).alias("percent", "amount"),
        )
        .select("traprod", "percent", "tickets", "amount")
    )


def find_frequent_boards(
    tickets: DataFrame, min_share: float = MIN_BOARD_SHARE
) -> DataFrame:
    """Return boards whose estimated share of their product's boards is at least ``min_share``.

    Each task keeps a frequent-items sketch, so the millions of rare boards are never shuffled.
    """
    valid_tickets = tickets.filter(
        (col("iscancel") == 0) & col("traprod").isin(terminal_products())
    )
    boards = valid_tickets.select("traprod", inline(filled_boards())).filter(
        is_non_empty("numbers")
    )
    board_json = to_json(array("bettype", "numbers"))
    top_k = call_function(
        "approx_top_k", board_json, lit(ceil(2 / min_share)), lit(MAX_TRACKED_BOARDS)
    )
    board = from_json("item", "array<string>")
    return (
        boards.groupBy("traprod")
        .agg(count(lit(1)).alias("product_boards"), top_k.alias("leaders"))
        .select("traprod", "product_boards", inline("leaders"))
        .filter(col("count") >= col("product_boards") * min_share)
        .select(
            "traprod",
            get(board, 0).alias("bettype"),
            get(board, 1).alias("numbers"),
            "product_boards",
            col("count").alias("plays"),
        )
    )


def approx_active_stations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build per-load sketches of the warehouse fact table and estimate active stations and tickets."""
    fact = read_warehouse_table(spark, warehouse, "cs_fact")
    write_result = store_activity_sketches(
        spark, fact, make_scratch_path(spark, "activity_sketches")
    )
    return estimate_activity(write_result.read())


def approx_ticket_amount_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the warehouse's ticket amount distribution, used for price levels and bet limits."""
    return estimate_amount_quantiles(
        read_warehouse_table(spark, warehouse, "terminal_tickets")
    )


def approx_popular_boards(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find frequently played number combinations in the warehouse's raw tickets."""
    return find_frequent_boards(
        read_warehouse_table(spark, warehouse, "terminal_tickets")
    )
