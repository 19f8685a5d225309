"""Quality checks for instant-ticket pack movements: value, catalog entries and chain of custody."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from drawledger.functions.arithmetic import sum_money
from drawledger.functions.parsing import is_true, money, whole_number
from drawledger.functions.times import period_start
from drawledger.operators.dimensions import join_dimension
from drawledger.operators.packs import (
    CATALOG_LISTS,
    PACK_KEY,
    select_catalog_list,
    parse_movement_times,
)
from drawledger.operators.sequences import with_previous
from drawledger.schemas import MONEY_TOTAL
from drawledger.sources.tables import read_warehouse_table, read_warehouse_tables

BLOCK_SECONDS = 60


def find_value_errors(movements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find movements whose value is unparseable or differs from ticket price times pack size."""
    pack_value = money("price") * whole_number("piecesinunit").cast("int")
    expected_values = (
        select_catalog_list(catalog, "size", "price", "piecesinunit")
        .distinct()
        .select("product", pack_value.cast(MONEY_TOTAL).alias("expected_value"))
    )
    difference = (col("stated_value") - col("expected_value")).cast(MONEY_TOTAL)
    stated_values = movements.select(
        *PACK_KEY,
        "tratime",
        "product",
        money("wageramt").cast(MONEY_TOTAL).alias("stated_value"),
    )
    return (
        join_dimension(stated_values, expected_values, "product")
        .filter(~is_true(difference == 0))
        .select(
            *stated_values.columns,
            "expected_value",
            difference.alias("difference"),
            when(difference.isNull(), "unreadable")
            .otherwise("differs")
            .alias("finding"),
        )
    )


def classify_catalog_join_effects(
    movements: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Classify products by whether the single-ticket load drops, fans out or preserves packs."""
    pack_totals = movements.groupBy("product").agg(
        count(lit(1)).alias("pack_rows"),
        sum_money(money("wageramt")).alias("pack_value"),
    )
    count_exprs = {
        f"{name}_rows": count_if(col("list_name") == name) for name in CATALOG_LISTS
    }
    catalog_counts = catalog.groupBy(col("traprod").alias("product")).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    joined_count = (
        col("pack_rows") * col("game_rows") * col("master_rows") * col("size_rows")
    )
    effect = when(joined_count == 0, "dropped").when(
        joined_count > col("pack_rows"), "multiplied"
    )
    return (
        pack_totals.join(catalog_counts, "product", "left")
        .fillna(0, list(count_exprs))
        .select(
            "product",
            "pack_rows",
            *count_exprs,
            joined_count.alias("pairings"),
            effect.otherwise("ok").alias("effect"),
            "pack_value",
        )
    )


def get_subsequent_movements(movements: DataFrame) -> DataFrame:
    """Return each movement after a pack's first, with its ``sender`` and the previous receiver.

    Movements with the same timestamp and terminals have no defined order. These ties are sorted
    as one group, and each one after the first uses a tied movement as its predecessor.
    """
    order_columns = ["moved_at", "fromtratrm", "totratrm"]
    tie_groups = (
        parse_movement_times(movements.distinct())
        .groupBy(*PACK_KEY, *order_columns)
        .count()
    )
    sequenced = with_previous(
        tie_groups,
        PACK_KEY,
        order_columns,
        period_start("moved_at", BLOCK_SECONDS),
        weight=col("count"),
    ).withColumn("twin", explode(sequence(lit(1), col("count"))))
    previous = when(col("twin") == 1, col("previous")).otherwise(struct(*order_columns))
    numbered = sequenced.select(
        *PACK_KEY,
        (col("rows_before") + col("twin")).cast("int").alias("move_no"),
        "moved_at",
        col("fromtratrm").alias("sender"),
        previous["totratrm"].alias("expected_sender"),
        previous["moved_at"].alias("previous_at"),
    )
    return numbered.filter(col("move_no") > 1)


def find_custody_breaks(movements: DataFrame) -> DataFrame:
    """Find movements whose sender does not match the terminal that last received the pack."""
    sender_matches = col("sender") == col("expected_sender")
    finding = when(sender_matches.isNull(), "unknown").otherwise("other_sender")
    return (
        get_subsequent_movements(movements)
        .filter(~is_true(sender_matches))
        .withColumn("finding", finding)
    )


def pack_value_check(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the warehouse's pack movements with an incorrect or unparseable value."""
    return find_value_errors(
        *read_warehouse_tables(spark, warehouse, "pack_sales", "instant_games")
    )


def pack_catalog_check(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report how the catalog joins in the single-ticket load affect each product's pack rows."""
    return classify_catalog_join_effects(
        *read_warehouse_tables(spark, warehouse, "pack_sales", "instant_games")
    )


def pack_custody_breaks(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report breaks in the chain of custody of the warehouse's packs."""
    return find_custody_breaks(read_warehouse_table(spark, warehouse, "pack_sales"))
