"""Load the string-typed Yunnan and Fujian feeds into the decoded ticket table.

Each province has its own target, partitioned by load day, game and issue. Identical rows may be
separate sales, so they are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, when
from pyspark.sql.types import StructType

from drawledger import schemas
from drawledger.arguments import Selection, selection_filter
from drawledger.functions.fingerprints import ticket_id
from drawledger.functions.fujian import is_cancellation, is_garbled, repair_bet_text
from drawledger.games import FUJIAN, STAKE_YUAN, YUNNAN
from drawledger.operators.decoding import (
    as_decoded_tickets,
    finalize_bets,
    with_bet_totals,
)
from drawledger.operators.feeds import (
    has_dashed_times,
    validate_fujian_tickets,
    validate_yunnan_tickets,
)
from drawledger.operators.screening import (
    ValidationResult,
    accepted,
    select_rejects,
    raise_on_rejects,
)
from drawledger.sinks.loads import LoadResult, screened_once, write_load
from drawledger.sources.tables import (
    Source,
    read_table,
    get_table_location,
    read_warehouse_table,
)
from drawledger.workspace import make_scratch_path

LOAD_KEYS = ["etl_date", "game_code"]

# Placeholder serial for Yunnan tickets, which have none. They are identified by id, a row hash.
YUNNAN_SERIAL = "1"


def decode_yunnan_tickets(tickets: DataFrame, plays: DataFrame) -> ValidationResult:
    """Split Yunnan rows into decoded tickets and rejects."""
    normalized_time = when(
        has_dashed_times(), replace("sales_time", lit("-"), lit("/"))
    )
    columns = {
        "serial": lit(YUNNAN_SERIAL),
        "province": lit(YUNNAN),
        "sell_issue": col("sales_issue"),
        "order_datetime": normalized_time.otherwise(col("sales_time")),
        "order_method": col("ordermethod"),
        "status": lit("0"),
        **_station_and_stake_columns("stationid", "ordernum"),
    }
    return _build_validation_result(
        validate_yunnan_tickets(tickets, plays), tickets.schema, columns
    )


def decode_fujian_tickets(
    tickets: DataFrame, plays: DataFrame, trace_repair: bool = False
) -> ValidationResult:
    """Split Fujian rows into decoded tickets and rejects, repairing garbled bets."""
    passthrough = (
        "serial",
        "sell_issue",
        "cancel_flag",
        "cancel_time",
        "print_flag",
        "operator_id",
    )
    columns = {
        **{name: col(name) for name in passthrough},
        "province": lit(FUJIAN),
        "station_order": col("serial_number"),
        "order_datetime": col("sale_time"),
        "order_method": col("bet_type"),
        "status": when(is_cancellation(), "1").otherwise("0"),
        **_station_and_stake_columns("agent_id", "bet_total"),
    }
    if trace_repair:
        columns["shop_serial"] = repair_bet_text()
        columns["issue_serial"] = is_garbled()
        columns["draw_time"] = col("play_serial_number")
    return _build_validation_result(
        validate_fujian_tickets(tickets, plays), tickets.schema, columns
    )


def load_yunnan_tickets(
    spark: SparkSession,
    source: Source,
    plays: Source,
    target: str,
    games: Selection = None,
    load_days: Selection = None,
) -> LoadResult:
    """Decode and load Yunnan tickets for the selected games and load days."""
    tickets = _read_feed(spark, source, schemas.YUNNAN_TICKETS, games, load_days)
    return _write_result(
        decode_yunnan_tickets(tickets, read_table(spark, plays, schemas.PLAYS)), target
    )


def load_fujian_tickets(
    spark: SparkSession,
    source: Source,
    plays: Source,
    target: str,
    games: Selection = None,
    load_days: Selection = None,
    strict: bool = False,
    trace_repair: bool = False,
) -> LoadResult:
    """Decode and load Fujian tickets for the selected games and load days, repairing garbled bets.

    ``strict`` raises before anything is written if a ticket is invalid, and reports that ticket.
    ``trace_repair`` is for testing new play categories: it stores the repaired bet text, whether
    the row was garbled and its terminal menu entry in the three unused columns.
    """
    tickets = _read_feed(spark, source, schemas.FUJIAN_TICKETS, games, load_days)
    plays = read_table(spark, plays, schemas.PLAYS)
    return _write_result(
        decode_fujian_tickets(tickets, plays, trace_repair), target, strict
    )


def _read_feed(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    games: Selection,
    days: Selection,
) -> DataFrame:
    in_scope = selection_filter("game_code", games) & selection_filter("etl_date", days)
    return read_table(spark, source, schema).filter(in_scope)


def _station_and_stake_columns(
    station_column: str, stakes_column: str
) -> dict[str, Column]:
    return {
        "station_id": col(station_column),
        "machine_id": col(station_column),
        "order_num": col(stakes_column),
        "total_cost": col(stakes_column).cast("bigint") * STAKE_YUAN,
    }


def _build_validation_result(
    validated: DataFrame, raw_schema: StructType, columns: dict[str, Column]
) -> ValidationResult:
    columns = {"id": ticket_id(raw_schema), "dt": col("etl_date"), **columns}
    validated = finalize_bets(validated)
    decoded = as_decoded_tickets(accepted(validated), **columns)
    return ValidationResult(
        decoded, select_rejects(validated, raw_schema.names), validated
    )


def _write_result(
    result: ValidationResult, target: str, strict: bool = False
) -> LoadResult:
    decoded, rejects, validated = result
    output = decoded.withColumnRenamed("dt", "etl_date").withColumn(
        "issue", col("valid_issue")
    )
    with screened_once(validated):
        if strict:
            raise_on_rejects(rejects)
        return write_load(output, rejects, target, LOAD_KEYS, subdivide_by=["issue"])


def _read_loaded_tickets(load: LoadResult) -> DataFrame:
    return with_bet_totals(load.table.read()).withColumnRenamed("serial", "ticket_id")


def yunnan_ticket_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the warehouse's Yunnan feed into a scratch table and return the written rows."""
    load = load_yunnan_tickets(
        spark,
        get_table_location(warehouse, "yn_tickets"),
        read_warehouse_table(spark, warehouse, "dim_play"),
        make_scratch_path(spark, "decoded_tickets"),
    )
    return _read_loaded_tickets(load).select(
        "etl_date",
        "game_code",
        "valid_issue",
        "province",
        "ticket_id",
        "status",
        "station_id",
        "machine_id",
        "sell_issue",
        "order_datetime",
        "order_method",
        "order_num",
        "total_cost",
        "bet_count",
        "bet_numbers",
        "bet_cost",
    )


def fujian_ticket_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the warehouse's Fujian feed into a scratch table and return the written rows."""
    load = load_fujian_tickets(
        spark,
        get_table_location(warehouse, "fj_tickets"),
        read_warehouse_table(spark, warehouse, "dim_play"),
        make_scratch_path(spark, "decoded_tickets"),
    )
    return _read_loaded_tickets(load).select(
        "etl_date",
        "game_code",
        "sell_issue",
        "valid_issue",
        "cancel_flag",
        "cancel_time",
        "print_flag",
        "operator_id",
        "province",
        "ticket_id",
        "station_id",
        "machine_id",
        "station_order",
        "order_datetime",
        "order_method",
        "order_num",
        "total_cost",
        "status",
        "bet_numbers",
        "bet_cost",
    )


def fujian_new_category_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the Fujian feed with bet repair tracing enabled and return each ticket's plays."""
    load = load_fujian_tickets(
        spark,
        get_table_location(warehouse, "fj_tickets"),
        read_warehouse_table(spark, warehouse, "dim_play"),
        make_scratch_path(spark, "decoded_tickets"),
        trace_repair=True,
    )
    return _read_loaded_tickets(load).select(
        "etl_date",
        "game_code",
        "valid_issue",
        "province",
        "ticket_id",
        "station_id",
        "total_cost",
        "status",
        "shop_serial",
        "issue_serial",
        "draw_time",
        "play_types",
    )
