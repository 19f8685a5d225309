"""Data quality checks for the fact table: control totals, orphan keys and ticket integrity."""

from __future__ import annotations

import functools
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from drawledger.functions import keys
from drawledger.functions.arithmetic import (
    bitmap_bit_mask,
    sum_money,
    integer_divide,
    sum_or_zero,
    bitmap_word_index,
)
from drawledger.functions.parsing import is_true, money, is_non_empty
from drawledger.functions.times import add_seconds
from drawledger.games import MAX_MULTIPLE
from drawledger.operators.dimensions import join_dimension
from drawledger.operators.screening import first_failure
from drawledger.operators.star import with_draw, with_play, with_station
from drawledger.sources.tables import read_warehouse_table, read_warehouse_tables

# Bounds of the date and time-offset dimensions.
START_DATE = date(2019, 1, 1)
END_DATE = date(2020, 12, 31)
MAX_HOURS_TO_CLOSE = 999

# Maps each foreign key in the fact table to the dimension primary key it references.
FOREIGN_KEYS = {
    "cs_issue_fk": "issue_pk",
    "cs_issue_sell_fk": "issue_pk",
    "cs_cp_fk": "cp_pk",
    "cs_s_fk": "s_pk",
}
STAR_SCHEMA_TABLES = ("cs_fact", "dim_issue", "dim_play", "dim_station")


def compute_control_totals(
    fact: DataFrame,
    issues: DataFrame,
    plays: DataFrame,
    stations: DataFrame,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Compute totals per load date and game for fact rows that match all nine dimensions.

    Six dimensions are simple ranges, so range checks replace their joins. The ticket's price
    level is optional: rows without one are retained and also counted separately.
    """
    match_flag = lit(True)
    lines = fact.drop("cs_issue_sell_fk", "cs_index", "cs_ticket_code", "issue")
    lines = with_draw(
        lines, issues.select("issue_pk", match_flag.alias("has_draw")), "left"
    )
    lines = with_play(
        lines, plays.select("cp_pk", match_flag.alias("has_play")), "left"
    )
    lines = with_station(
        lines, stations.select("s_pk", match_flag.alias("has_station")), "left"
    )
    all_keys_valid = (
        col("has_draw")
        & col("has_play")
        & col("has_station")
        & keys.parse_date_key("cs_date_fk").between(start_date, end_date)
        & keys.is_time_key("cs_time_fk")
        & col("cs_multiple_fk").between(1, MAX_MULTIPLE)
        & col("cs_pl_fk").between(1, len(keys.PRICE_LEVEL_LOWER_BOUNDS))
        & col("cs_to_fk").between(0, MAX_HOURS_TO_CLOSE)
    )
    price_levels = [
        str(level) for level, _ in enumerate(keys.PRICE_LEVEL_LOWER_BOUNDS, start=1)
    ]
    is_valid = col("kept")
    has_price_level = is_true(col("cs_ticket_pl_fk").isin(price_levels))
    return (
        lines.withColumn("kept", all_keys_valid)
        .groupBy("etl_date", "game_code")
        .agg(
            count(lit(1)).alias("n_lines"),
            count_if(is_valid).alias("kept_lines"),
            sum_or_zero(when(is_valid, col("cs_ticket_mark"))).alias("tickets"),
            sum_money(when(is_valid, money("cs_total_price"))).alias("total_price"),
            sum_or_zero(when(is_valid, col("cs_ticket_price"))).alias("ticket_price"),
            count_if(is_valid & ~has_price_level).alias("no_level_lines"),
        )
    )


def find_orphan_keys(
    fact: DataFrame, issues: DataFrame, plays: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return foreign key values with no matching dimension row, with their row counts and sales.

    All four key columns are aggregated in a single scan, and only the aggregates are anti-joined
    against the dimensions.
    """
    key_structs = [
        struct(
            lit(foreign_key).alias("key_column"),
            lit(primary_key).alias("dimension"),
            col(foreign_key).alias("key_value"),
        )
        for foreign_key, primary_key in FOREIGN_KEYS.items()
    ]
    key_totals = (
        fact.select(inline(array(*key_structs)), "cs_ticket_price", "etl_date")
        .groupBy("key_column", "dimension", "key_value", "etl_date")
        .agg(
            count(lit(1)).alias("n_lines"),
            sum_or_zero("cs_ticket_price").alias("sales"),
        )
    )
    dimension_key_dfs = (
        table.select(lit(key).alias("dimension"), col(key).alias("key_value"))
        for key, table in {"issue_pk": issues, "cp_pk": plays, "s_pk": stations}.items()
    )
    dimension_keys = functools.reduce(DataFrame.unionByName, dimension_key_dfs)
    return (
        join_dimension(
            key_totals,
            dimension_keys,
            ["dimension", "key_value"],
            "left_anti",
            skewed=False,
        )
        .groupBy("key_column", "key_value")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("sales").alias("sales"),
            F.min("etl_date").alias("first_etl_date"),
            F.max("etl_date").alias("last_etl_date"),
        )
    )


def find_inconsistent_tickets(fact: DataFrame) -> DataFrame:
    """Return tickets with duplicate or missing lines, or an inconsistent ticket mark or total.

    Distinct line indexes are counted using 64-bit bitmaps, so partial aggregation can reduce a
    ticket's lines to one row per bitmap word before the shuffle.
    """
    ticket_key = ["cs_ticket_code", "cs_issue_fk"]
    line_index = col("cs_index")
    partial_totals = (
        fact.filter(is_non_empty("cs_ticket_code"))
        .groupBy(*ticket_key, bitmap_word_index(line_index))
        .agg(
            count(lit(1)).alias("n_lines"),
            F.sum("cs_ticket_mark").alias("marks"),
            F.sum("cs_ticket_price").alias("line_total"),
            F.sum(money("cs_total_price")).alias("stated_total"),
            bit_count(bit_or(bitmap_bit_mask(line_index))).alias("positions"),
            F.min(line_index).alias("lowest"),
            F.max(line_index).alias("highest"),
        )
    )
    ticket_totals = partial_totals.groupBy(ticket_key).agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("n_lines", "marks", "line_total", "positions")
        ),
        sum_money("stated_total").alias("stated_total"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    failure_reason = first_failure(
        {
            "repeated_index": col("positions") == col("n_lines"),
            "missing_index": (col("lowest") == 0)
            & (col("highest") == col("n_lines") - 1),
            "mark": col("marks") == 1,
            "total": col("stated_total") == col("line_total"),
        }
    )
    return ticket_totals.select(
        *ticket_key,
        "n_lines",
        "marks",
        "line_total",
        "stated_total",
        failure_reason.alias("fault"),
    ).filter(col("fault").isNotNull())


def compare_stored_keys(fact: DataFrame, issues: DataFrame) -> DataFrame:
    """Count mismatches between stored and recomputed values, per game and derived key.

    Run this before loading into a fact table populated by another system. A row is checked only
    if the inputs needed to derive the key are present. Sale times are stored at minute precision,
    so an hours-to-close value is accepted if it matches any second within that minute.
    """
    line_index = col("cs_index")
    price = col("cs_ticket_price")
    time_key = col("cs_time_fk")
    ticket_cost = when(line_index == 0, money("cs_total_price"))
    midnight = keys.parse_date_key("cs_date_fk").cast("timestamp_ntz")
    sale_minute = add_seconds(
        midnight, (integer_divide(time_key, 100) * 60 + time_key % 100) * 60
    )
    expected_hours = [
        keys.hours_to_close(add_seconds("sold_at", second), "sale_end")
        for second in (0, 59)
    ]
    key_checks = {
        "cs_ticket_mark": (
            line_index,
            col("cs_ticket_mark") == (line_index == 0).cast("int"),
        ),
        "cs_pl_fk": (price, col("cs_pl_fk") == keys.price_level(price)),
        "cs_ticket_pl_fk": (
            ticket_cost,
            col("cs_ticket_pl_fk") == keys.price_level(ticket_cost).cast("string"),
        ),
        "cs_to_fk": (
            col("sale_end") - col("sold_at"),
            col("cs_to_fk").isin(expected_hours),
        ),
        "issue": (
            col("sale_end"),
            col("issue") == keys.extract_issue_number("cs_issue_fk"),
        ),
    }
    count_exprs = (
        struct(
            count(key_input).alias("checked_lines"),
            count_if(key_input.isNotNull() & ~is_true(is_match)).alias(
                "differing_lines"
            ),
        ).alias(name)
        for name, (key_input, is_match) in key_checks.items()
    )
    return (
        with_draw(fact, issues.select("issue_pk", "sale_end"), "left")
        .withColumn("sold_at", when(keys.is_time_key(time_key), sale_minute))
        .groupBy("game_code")
        .agg(*count_exprs)
        .unpivot("game_code", list(key_checks), "key_column", "counts")
        .select("game_code", "key_column", "counts.*")
    )


def star_control_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return control totals for each load of the warehouse fact table."""
    return compute_control_totals(
        *read_warehouse_tables(spark, warehouse, *STAR_SCHEMA_TABLES)
    )


def fact_orphan_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return orphan foreign keys that cause the warehouse audit to silently drop sales."""
    return find_orphan_keys(
        *read_warehouse_tables(spark, warehouse, *STAR_SCHEMA_TABLES)
    )


def fact_ticket_integrity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return tickets in the warehouse fact table that fail the integrity checks."""
    return find_inconsistent_tickets(read_warehouse_table(spark, warehouse, "cs_fact"))


def fact_key_agreement(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare the keys stored in the warehouse fact table with those the load jobs would derive."""
    return compare_stored_keys(
        *read_warehouse_tables(spark, warehouse, "cs_fact", "dim_issue")
    )
