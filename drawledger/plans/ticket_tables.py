"""Maintenance jobs for the decoded ticket table: issue reloads and map-to-array conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, posexplode

from drawledger import schemas
from drawledger.arguments import Selection, issue_range_filter, selection_filter
from drawledger.functions.arithmetic import sum_or_zero
from drawledger.functions.parsing import is_whole_number
from drawledger.operators.decoding import validate_bet_maps, finalize_bet_maps
from drawledger.operators.screening import accepted, select_rejects
from drawledger.sinks.loads import LoadResult, screened_once, write_load
from drawledger.sinks.tables import (
    Written,
    overwrite_partitions,
    require_distinct_locations,
)
from drawledger.sources.tables import Source, read_decoded_tickets, read_warehouse_table
from drawledger.workspace import make_scratch_path

ISSUE_PARTITIONS = ["dt", "game_code", "issue"]


def reload_issues(
    spark: SparkSession,
    source: Source,
    target: str,
    first_issue: str | None = None,
    last_issue: str | None = None,
    statuses: Selection = None,
) -> Written:
    """Overwrite a numeric range of issues in a table partitioned by load date, game and issue.

    Partitions for other issues of the same date and game are left untouched. Tickets whose issue
    is not a whole number are always excluded.
    """
    tickets = read_decoded_tickets(spark, source).filter(
        is_whole_number("valid_issue")
        & issue_range_filter("valid_issue", first_issue, last_issue, numeric=True)
        & selection_filter("status", statuses)
    )
    with_issue = tickets.withColumn("issue", col("valid_issue"))
    return overwrite_partitions(with_issue, target, ISSUE_PARTITIONS)


def partition_totals(tickets: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Return the row count and total cost per issue partition and any extra grouping columns.

    Null partition values are reported as '', so the output's partition columns are never null.
    """
    return (
        tickets.fillna("", ISSUE_PARTITIONS)
        .groupBy(*ISSUE_PARTITIONS, *extra_group_columns)
        .agg(
            count(lit(1)).alias("n_rows"), sum_or_zero("total_cost").alias("total_cost")
        )
    )


def convert_maps_to_list(
    spark: SparkSession, source: Source, target: str
) -> LoadResult:
    """Copy decoded tickets, replacing the five bet maps with an ordered, typed ``bets`` array."""
    require_distinct_locations(spark, source, target)
    tickets = read_decoded_tickets(spark, source)
    validated = finalize_bet_maps(validate_bet_maps(tickets))
    converted = accepted(validated).drop(*schemas.BET_MAP_COLUMNS)
    rejects = select_rejects(validated, tickets.columns)
    with screened_once(validated):
        return write_load(converted, rejects, target, ["province", "game_code"])


def bet_maps_to_list(spark: SparkSession, warehouse: str) -> DataFrame:
    """Convert the warehouse's decoded tickets into a scratch table and return one row per bet."""
    tickets = read_warehouse_table(spark, warehouse, "d2_sell")
    result = convert_maps_to_list(
        spark, tickets, make_scratch_path(spark, "ticket_bets")
    )
    ticket_columns = ["id", "serial", "province", "dt", "game_code", "valid_issue"]
    bets = result.table.read().select(
        *ticket_columns, posexplode("bets").alias("bet_index", "bet")
    )
    return bets.select(*ticket_columns, "bet_index", "bet.*")
