"""Instant-ticket sales and stock reports, derived from pack movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, struct, when

from drawledger.functions.arithmetic import sum_money
from drawledger.functions.labels import INSTANT_KIND
from drawledger.functions.parsing import money
from drawledger.functions.times import readable_time
from drawledger.operators.dimensions import join_dimension
from drawledger.operators.packs import (
    MOVEMENT_ISSUE,
    PACK_KEY,
    MOVEMENT_RETURN,
    select_catalog_list,
    parse_movement_times,
)
from drawledger.sources.tables import read_warehouse_table, read_warehouse_tables


def compute_net_sales(movements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the value of packs issued to stations minus packs returned, per day and game."""
    is_issue = col("settletype") == MOVEMENT_ISSUE
    amount = money("wageramt")
    sale_date = readable_time("tratime").cast("date")
    daily_sales = (
        movements.filter(
            col("settletype").isin(MOVEMENT_ISSUE, MOVEMENT_RETURN)
            & sale_date.isNotNull()
            & amount.isNotNull()
        )
        .distinct()
        .groupBy(sale_date.alias("sale_date"), "product")
        .agg(
            count_if(is_issue).alias("issued_packs"),
            count_if(~is_issue).alias("returned_packs"),
            sum_money(when(is_issue, amount).otherwise(-amount)).alias("net_sales"),
        )
    )
    labels = (
        select_catalog_list(catalog, "master", "gamename")
        .groupBy("product")
        .agg(concat(lit(INSTANT_KIND), F.min("gamename")).alias("game_label"))
    )
    return join_dimension(daily_sales, labels, "product", "left").select(
        "sale_date",
        "product",
        "game_label",
        "issued_packs",
        "returned_packs",
        "net_sales",
    )


def compute_stock_by_holder(movements: DataFrame) -> DataFrame:
    """Compute the stock at each depot and station from the latest movement of each pack."""
    latest_movement = F.max(struct("moved_at", "totraagt", "product", "wageramt"))
    return (
        parse_movement_times(movements)
        .groupBy(PACK_KEY)
        .agg(latest_movement.alias("last_move"))
        .select("last_move.*")
        .groupBy(col("totraagt").alias("holder"), "product")
        .agg(
            count(lit(1)).alias("packs"),
            sum_money(money("wageramt")).alias("stock_value"),
            F.min("moved_at").alias("oldest_receipt"),
        )
    )


def instant_net_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report daily net instant-ticket sales per game from the warehouse."""
    return compute_net_sales(
        *read_warehouse_tables(spark, warehouse, "pack_sales", "instant_games")
    )


def pack_stock_by_holder(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report pack stock per holder and product from the warehouse."""
    return compute_stock_by_holder(read_warehouse_table(spark, warehouse, "pack_sales"))
