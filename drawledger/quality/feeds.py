"""Quality checks for the Yunnan and Fujian feeds: stake reconciliation, missing and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from drawledger.functions.arithmetic import integer_divide, sum_or_zero
from drawledger.functions.bet_maps import sum_array
from drawledger.functions.parsing import is_whole_number, is_non_empty, whole_number
from drawledger.functions.times import parse_iso_date, readable_time
from drawledger.games import FUJIAN, STAKE_YUAN, YUNNAN
from drawledger.operators.decoding import all_bets_decode, decode_bet_text
from drawledger.operators.feeds import (
    union_provincial_tickets,
    validate_fujian_tickets,
    validate_yunnan_tickets,
)
from drawledger.operators.screening import select_rejects
from drawledger.operators.sequences import with_previous
from drawledger.sources.tables import read_warehouse_table, read_warehouse_tables

COUNTERS_PER_BLOCK = 10_000


def reconcile_stakes(
    yunnan: DataFrame, fujian: DataFrame, plays: DataFrame
) -> DataFrame:
    """Compare declared ticket cost with decoded bet cost by province, load date and game."""
    tickets = decode_bet_text(
        union_provincial_tickets(yunnan, fujian), plays, col("bet_text")
    )
    declared_cost = col("declared_cost")
    decoded_cost = col("decoded_cost")
    bet_cost = sum_array(col("bets.bet_cost"))
    has_both_costs = declared_cost.isNotNull() & decoded_cost.isNotNull()
    return (
        tickets.withColumn("decoded_cost", when(all_bets_decode(), bet_cost))
        .groupBy("province", "etl_date", "game_code")
        .agg(
            count(lit(1)).alias("n_rows"),
            count_if(~has_both_costs).alias("unchecked_rows"),
            sum_or_zero(when(has_both_costs, declared_cost)).alias("declared_cost"),
            sum_or_zero(when(has_both_costs, decoded_cost)).alias("decoded_cost"),
            count_if(declared_cost != decoded_cost).alias("differing_rows"),
        )
    )


def summarize_rejected_stakes(
    yunnan: DataFrame, fujian: DataFrame, plays: DataFrame
) -> DataFrame:
    """Count rejected rows and sum their declared cost by province, load date and reason."""

    def select_rejected_costs(
        province: str, validated: DataFrame, stakes_column: str
    ) -> DataFrame:
        return select_rejects(validated, ["etl_date", stakes_column]).select(
            lit(province).alias("province"),
            "etl_date",
            "reason",
            (whole_number(stakes_column) * STAKE_YUAN).alias("cost"),
        )

    return (
        select_rejected_costs(
            YUNNAN, validate_yunnan_tickets(yunnan, plays), "ordernum"
        )
        .unionByName(
            select_rejected_costs(
                FUJIAN, validate_fujian_tickets(fujian, plays), "bet_total"
            )
        )
        .groupBy("province", "etl_date", "reason")
        .agg(count(lit(1)).alias("n_rows"), sum_or_zero("cost").alias("declared_cost"))
    )


def get_counter_sequence(fujian: DataFrame) -> DataFrame:
    """Return each station's distinct ticket counters with sale times and ``previous`` counter."""
    sold_at = readable_time("sale_time")
    counters = (
        fujian.filter(is_non_empty("agent_id") & is_whole_number("serial_number"))
        .groupBy("agent_id", col("serial_number").cast("bigint").alias("counter"))
        .agg(F.min(sold_at).alias("first_time"), F.max(sold_at).alias("last_time"))
    )
    block = integer_divide("counter", COUNTERS_PER_BLOCK)
    return with_previous(counters, ["agent_id"], ["counter", "last_time"], block)


def find_counter_gaps(fujian: DataFrame) -> DataFrame:
    """Find gaps in each station's counter sequence, with the sale times before and after them."""
    gaps = get_counter_sequence(fujian).select(
        "agent_id",
        (col("previous.counter") + 1).alias("gap_start"),
        (col("counter") - 1).alias("gap_end"),
        (col("counter") - col("previous.counter") - 1).alias("missing"),
        col("previous.last_time").alias("time_before"),
        col("first_time").alias("time_after"),
    )
    return gaps.filter(col("missing") > 0)


def compute_load_completeness(yunnan: DataFrame, fujian: DataFrame) -> DataFrame:
    """Compute the cumulative share of each sale date's rows by days past the expected load date."""
    loads = (
        union_provincial_tickets(yunnan, fujian)
        .groupBy(
            "province",
            readable_time("sale_time").cast("date").alias("sale_date"),
            "etl_date",
        )
        .agg(
            count(lit(1)).alias("n_rows"), sum_or_zero("declared_cost").alias("amount")
        )
        .withColumn("days_late", datediff(parse_iso_date("etl_date"), "sale_date") - 1)
        .filter(col("days_late").isNotNull())
    )
    day_window = Window.partitionBy("province", "sale_date")
    share = F.sum("n_rows").over(day_window.orderBy("days_late")) / F.sum(
        "n_rows"
    ).over(day_window)
    return loads.select(
        "province",
        "sale_date",
        "days_late",
        "n_rows",
        "amount",
        share.alias("complete_share"),
    )


def feed_amount_balance(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reconcile declared and decoded cost for each load of the warehouse's two provincial feeds."""
    tables = read_warehouse_tables(
        spark, warehouse, "yn_tickets", "fj_tickets", "dim_play"
    )
    return reconcile_stakes(*tables)


def feed_reject_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize rejection reasons and rejected amounts for the warehouse's provincial loads."""
    tables = read_warehouse_tables(
        spark, warehouse, "yn_tickets", "fj_tickets", "dim_play"
    )
    return summarize_rejected_stakes(*tables)


def station_counter_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report tickets missing from the warehouse's Fujian feed, based on station counter gaps."""
    return find_counter_gaps(read_warehouse_table(spark, warehouse, "fj_tickets"))


def late_load_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report each sale date's completeness after each load, to identify audits to rerun."""
    return compute_load_completeness(
        *read_warehouse_tables(spark, warehouse, "yn_tickets", "fj_tickets")
    )
