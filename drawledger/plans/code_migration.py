"""Migrate stored Beijing tickets from six-digit to eight-digit station and machine codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from drawledger.arguments import Selection, selection_filter
from drawledger.functions.bet_maps import bet_count
from drawledger.functions.codes import normalize_machine_code, current_station_code
from drawledger.games import BEIJING
from drawledger.sinks.tables import (
    Written,
    validate_partition_value_length,
    overwrite_partitions,
    require_distinct_locations,
)
from drawledger.sources.tables import (
    Source,
    read_decoded_tickets,
    get_table_location,
    read_warehouse_table,
)
from drawledger.workspace import make_scratch_path

# Load date range containing legacy codes (start inclusive, end exclusive).
FIRST_OLD_CODE_DAY = "2019-01-01"
CODE_CHANGE_DAY = "2021-01-01"


def current_codes(repeatable: bool) -> dict[str, Column]:
    """Return expressions for a decoded ticket's eight-digit ``station_id`` and ``machine_id``."""
    return {
        "station_id": current_station_code("station_id"),
        "machine_id": normalize_machine_code("machine_id", repeatable),
    }


def _read_beijing_tickets(
    spark: SparkSession, source: Source, games: Selection
) -> DataFrame:
    in_scope = (col("province") == BEIJING) & selection_filter("game_code", games)
    return read_decoded_tickets(spark, source).filter(in_scope)


def migrate_station_codes(
    spark: SparkSession,
    source: Source,
    target: str,
    games: Selection = None,
    first_day: str = FIRST_OLD_CODE_DAY,
    end_day: str = CODE_CHANGE_DAY,
) -> Written:
    """Migrate tickets loaded before the code change into a table partitioned by issue.

    ``end_day`` is exclusive. The range must contain only legacy codes, since a new machine code
    ending in 01 would be migrated again. Fails if an issue is too long for a directory name.
    """
    require_distinct_locations(spark, source, target)
    migrated = (
        _read_beijing_tickets(spark, source, games)
        .filter((col("dt") >= first_day) & (col("dt") < end_day))
        .withColumns(current_codes(repeatable=False))
        .withColumn(
            "issue",
            validate_partition_value_length("issue", nullif("valid_issue", lit(""))),
        )
    )
    return overwrite_partitions(migrated, target, ["dt", "game_code", "issue"])


def migrate_mixed_station_codes(
    spark: SparkSession, source: Source, target: str, games: Selection = None
) -> Written:
    """Idempotently migrate tickets with a mix of legacy and new codes into ``target``."""
    require_distinct_locations(spark, source, target)
    migrated = _read_beijing_tickets(spark, source, games).withColumns(
        current_codes(repeatable=True)
    )
    return overwrite_partitions(migrated, target, ["dt", "game_code"])


def code_changes(tickets: DataFrame) -> DataFrame:
    """Return each station and machine code pair before and after the idempotent migration."""
    old_station = col("station_id")
    old_machine = col("machine_id")
    new_station, new_machine = current_codes(repeatable=True).values()
    unchanged = new_station.eqNullSafe(old_station) & new_machine.eqNullSafe(
        old_machine
    )
    return (
        tickets.groupBy(old_station, old_machine)
        .count()
        .select(
            old_station.alias("old_station"),
            old_machine.alias("old_machine"),
            new_station.alias("new_station"),
            new_machine.alias("new_machine"),
            col("count").alias("n_rows"),
            (~unchanged).alias("changed"),
        )
    )


def station_code_migration(spark: SparkSession, warehouse: str) -> DataFrame:
    """Migrate the warehouse's legacy Beijing tickets into a scratch table and return them."""
    target = make_scratch_path(spark, "migrated_tickets")
    write_result = migrate_station_codes(
        spark, get_table_location(warehouse, "d2_sell"), target
    )
    return write_result.read().select(
        "id",
        "serial",
        "station_id",
        "machine_id",
        "status",
        "total_cost",
        "dt",
        "game_code",
        "issue",
        bet_count().alias("bet_count"),
    )


def station_code_safe_migration(spark: SparkSession, warehouse: str) -> DataFrame:
    """Idempotently migrate all Beijing tickets into a scratch table and return the code mapping."""
    tickets = _read_beijing_tickets(
        spark, read_warehouse_table(spark, warehouse, "d2_sell"), games=None
    )
    migrate_mixed_station_codes(
        spark, tickets, make_scratch_path(spark, "migrated_tickets")
    )
    return code_changes(tickets)
