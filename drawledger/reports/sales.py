"""Sales reports on the star schema's fact table.

Each report pre-aggregates the fact table by its keys, so the input to joins and windows is bounded
by the cardinality of the dimensions and the date range.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    desc,
    grouping_id,
    lag,
    lit,
    substring,
    when,
)

from drawledger import schemas
from drawledger.functions.arithmetic import (
    bitmap_bit_mask,
    sum_money,
    safe_divide,
    sum_or_zero,
    bitmap_word_index,
)
from drawledger.functions.keys import parse_date_key
from drawledger.functions.labels import play_family
from drawledger.functions.parsing import money
from drawledger.functions.times import add_seconds
from drawledger.operators.star import with_draw, with_draw_and_station, with_play
from drawledger.sinks.tables import Written, replace_table
from drawledger.sources.tables import (
    Source,
    read_fact,
    read_table,
    read_warehouse_table,
    read_warehouse_tables,
)
from drawledger.workspace import make_scratch_path

CUBE_DIMENSIONS = ["playmode", "province", "draw_month", "price_level"]
TREND_WINDOW_DRAWS = 5


def _build_measures() -> list[Column]:
    return [
        count(lit(1)).alias("n_lines"),
        sum_or_zero("cs_ticket_mark").alias("tickets"),
        sum_or_zero("cs_ticket_price").alias("sales"),
    ]


def compute_sales_cube(
    fact: DataFrame, issues: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute a cube of totals and exact station counts by game, province, month and price level.

    ``rolled_up`` is the grouping ID: one bit per rolled-up dimension, with the first dimension in
    the most significant bit. Stations are packed into bitmaps at the finest grain, which reduces
    the number of rows expanded across the 16 grouping sets.
    """
    draw_totals = fact.groupBy(
        "cs_issue_fk", "cs_s_fk", col("cs_pl_fk").alias("price_level")
    ).agg(*_build_measures(), sum_money(money("cs_total_price")).alias("total_price"))
    draws = issues.select(
        "issue_pk",
        col("issue_playmode").alias("playmode"),
        substring("issue_dayofyear", 1, len("yyyy年MM月")).alias("draw_month"),
    )
    station_provinces = stations.select("s_pk", col("s_province").alias("province"))
    measure_sums = [
        F.sum("n_lines").alias("n_lines"),
        F.sum("tickets").alias("tickets"),
        sum_money("total_price").alias("total_price"),
        F.sum("sales").alias("sales"),
    ]
    station_bitmap = bit_or("station_bits").alias("station_bits")
    grouping_sets = [
        ["station_word", *subset]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    return (
        with_draw_and_station(draw_totals, draws, station_provinces)
        .withColumns(
            {
                "station_word": bitmap_word_index("cs_s_fk"),
                "station_bits": bitmap_bit_mask("cs_s_fk"),
            }
        )
        .groupBy("station_word", *CUBE_DIMENSIONS)
        .agg(*measure_sums, station_bitmap)
        .groupingSets(grouping_sets, "station_word", *CUBE_DIMENSIONS)
        .agg(
            *measure_sums, station_bitmap, grouping_id().cast("int").alias("rolled_up")
        )
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*measure_sums, F.sum(bit_count("station_bits")).alias("stations"))
    )


def build_sales_cube(
    spark: SparkSession, fact: Source, issues: Source, stations: Source, target: str
) -> Written:
    """Rebuild and overwrite the sales cube table that audits and reports query."""
    cube = compute_sales_cube(
        read_fact(spark, fact),
        read_table(spark, issues, schemas.ISSUES),
        read_table(spark, stations, schemas.STATIONS),
    )
    return replace_table(cube, target)


def compute_play_family_sales(fact: DataFrame, plays: DataFrame) -> DataFrame:
    """Aggregate sales by game and play family, which groups a play's single and system bets."""
    families = plays.select(
        "cp_pk", "game_code", play_family("cp_play_mode").alias("family")
    )
    return (
        with_play(fact.groupBy("cs_cp_fk").agg(*_build_measures()), families)
        .groupBy("game_code", "family")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count(lit(1)).alias("plays"),
            F.sum("sales").alias("sales"),
        )
        .withColumn(
            "game_share",
            safe_divide("sales", F.sum("sales").over(Window.partitionBy("game_code"))),
        )
    )


def compute_draw_trend(fact: DataFrame, issues: DataFrame) -> DataFrame:
    """Compare each draw's sales with the game's previous draw and the mean of the previous five."""
    draws = issues.select("issue_pk", "game_code", "issue_no", "sale_end")
    draw_window = Window.partitionBy("game_code").orderBy("sale_end", "cs_issue_fk")
    previous_sales = lag("sales").over(draw_window)
    return with_draw(fact.groupBy("cs_issue_fk").agg(*_build_measures()), draws).select(
        "game_code",
        "issue_no",
        "tickets",
        "sales",
        previous_sales.alias("previous_sales"),
        safe_divide(col("sales") - previous_sales, previous_sales).alias("growth"),
        avg("sales")
        .over(draw_window.rowsBetween(-TREND_WINDOW_DRAWS, -1))
        .alias("mean_previous_5"),
    )


def compute_cumulative_sales(fact: DataFrame) -> DataFrame:
    """Compute sales and cumulative share of sales per game and hour before the draw closes."""
    game_window = Window.partitionBy("game_code")
    cumulative_sales = F.sum("sales").over(game_window.orderBy(desc("hours_to_close")))
    return (
        fact.filter(col("cs_to_fk") >= 0)
        .groupBy("game_code", col("cs_to_fk").alias("hours_to_close"))
        .agg(*_build_measures())
        .withColumn(
            "sold_share",
            safe_divide(cumulative_sales, F.sum("sales").over(game_window)),
        )
    )


def compute_advance_sales_balance(fact: DataFrame, issues: DataFrame) -> DataFrame:
    """Compute the amount sold, the amount drawn and the running undrawn balance per game and day."""
    draws = issues.select(
        "issue_pk",
        "game_code",
        add_seconds("sale_end", -1).cast("date").alias("draw_day"),
    )
    sales = (
        with_draw(
            fact.groupBy("cs_issue_fk", "cs_date_fk").agg(*_build_measures()), draws
        )
        .withColumn("sale_day", parse_date_key("cs_date_fk"))
        .filter(col("sale_day").isNotNull())
    )
    events = sales.unpivot(
        ["game_code", "sales"], ["sale_day", "draw_day"], "kind", "balance_date"
    )
    is_sale = col("kind") == "sale_day"
    running_window = Window.partitionBy("game_code").orderBy("balance_date")
    return (
        events.groupBy("game_code", "balance_date")
        .agg(
            sum_or_zero(when(is_sale, col("sales"))).alias("sold"),
            sum_or_zero(when(~is_sale, col("sales"))).alias("drawn"),
        )
        .withColumn("balance", F.sum(col("sold") - col("drawn")).over(running_window))
    )


def materialize_sales_cube(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the warehouse's sales cube to a scratch table and read it back."""
    tables = read_warehouse_tables(
        spark, warehouse, "cs_fact", "dim_issue", "dim_station"
    )
    return build_sales_cube(
        spark, *tables, target=make_scratch_path(spark, "sales_cube")
    ).read()


def play_family_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report sales per play family from the warehouse."""
    return compute_play_family_sales(
        *read_warehouse_tables(spark, warehouse, "cs_fact", "dim_play")
    )


def draw_sales_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report sales per draw from the warehouse, compared with previous draws."""
    return compute_draw_trend(
        *read_warehouse_tables(spark, warehouse, "cs_fact", "dim_issue")
    )


def sales_before_close(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report hourly sales before a draw closes and their cumulative share from the warehouse."""
    return compute_cumulative_sales(read_warehouse_table(spark, warehouse, "cs_fact"))


def advance_sales_balance(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the sales balance for pending draws, which reconciles sale-day and draw-day totals."""
    return compute_advance_sales_balance(
        *read_warehouse_tables(spark, warehouse, "cs_fact", "dim_issue")
    )
