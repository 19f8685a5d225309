"""Data quality checks for the decoded ticket table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, forall, when

from drawledger.functions.bet_maps import sum_array
from drawledger.functions.bets import bet_cost
from drawledger.operators.decoding import validate_bet_maps
from drawledger.operators.screening import first_failure
from drawledger.sources.tables import read_warehouse_table


def find_map_errors(tickets: DataFrame) -> DataFrame:
    """Return tickets with inconsistent bet maps or mismatched bet or ticket costs."""
    all_bet_costs_match = forall(
        "bets", lambda bet: bet["bet_cost"] == bet_cost(bet["times"], bet["total_num"])
    )
    total_bet_cost = sum_array(col("bets.bet_cost"))
    cost_failure_reason = first_failure(
        {
            "bet_cost": all_bet_costs_match,
            "ticket_cost": col("total_cost") == total_bet_cost,
        }
    )
    validated = validate_bet_maps(tickets).select(
        "id",
        "serial",
        "province",
        "dt",
        "game_code",
        "valid_issue",
        "total_cost",
        coalesce("reason", cost_failure_reason).alias("reason"),
        when(col("reason").isNull(), total_bet_cost).alias("map_cost"),
    )
    return validated.filter(col("reason").isNotNull())


def bet_maps_check(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the warehouse's decoded tickets that have invalid bet maps."""
    return find_map_errors(read_warehouse_table(spark, warehouse, "d2_sell"))
