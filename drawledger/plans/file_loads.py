"""Load delivered ticket files into the raw table or directly into the decoded ticket table.

Targets are partitioned by delivery date and folder, so a rerun overwrites the output for the same
deliveries and leaves other partitions unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from drawledger import schemas
from drawledger.arguments import Selection
from drawledger.functions.boards import filled_slot_count
from drawledger.functions.times import format_date
from drawledger.games import PCK3, terminal_products
from drawledger.operators.decoding import finalize_bets, with_bet_totals
from drawledger.operators.screening import select_rejects
from drawledger.operators.terminal_tickets import (
    to_decoded_terminal_tickets,
    validate_terminal_tickets,
)
from drawledger.sinks.loads import LoadResult, screened_once, write_load
from drawledger.sources.deliveries import FEED_FOLDERS, read_delivered_lines
from drawledger.sources.tables import Source, read_table, read_warehouse_table
from drawledger.sources.ticket_files import LOADED, parse_ticket_lines
from drawledger.workspace import make_scratch_path

LOAD_KEYS = ["dt", "folder"]
LINEAGE_COLUMNS = ("folder", "file_id", "file_name", "line_no")


def _parse_lines(lines: DataFrame) -> DataFrame:
    return parse_ticket_lines(
        lines.withColumn("dt", format_date("mtime")).drop("mtime")
    )


def ingest_ticket_files(
    spark: SparkSession,
    deliveries: Source | None,
    folders: Selection,
    target: str,
    dates: Selection = None,
) -> LoadResult:
    """Load well-formed lines from delivered files as typed rows and quarantine malformed lines."""
    lines = _parse_lines(read_delivered_lines(spark, deliveries, folders, dates))
    is_valid = col("outcome") == LOADED
    valid_lines = lines.filter(is_valid).select(
        *schemas.TICKET_FILE.names, *LINEAGE_COLUMNS, "dt"
    )
    malformed_lines = lines.filter(~is_valid).selectExpr(
        *LINEAGE_COLUMNS, "dt", "text", "outcome AS reason"
    )
    with screened_once(lines):
        return write_load(valid_lines, malformed_lines, target, LOAD_KEYS)


def decode_ticket_files(
    spark: SparkSession,
    deliveries: Source | None,
    folders: Selection,
    plays: Source,
    target: str,
    game: str = PCK3.name,
    dates: Selection = None,
) -> LoadResult:
    """Decode one game's tickets from delivered files; quarantine malformed and rejected lines."""
    lines = _parse_lines(read_delivered_lines(spark, deliveries, folders, dates))
    is_malformed = col("outcome") != LOADED
    in_scope = lines.filter(
        is_malformed | col("traprod").isin(terminal_products([game]))
    )
    validated = validate_terminal_tickets(
        in_scope, read_table(spark, plays, schemas.PLAYS)
    )
    reason = when(is_malformed, col("outcome")).otherwise(col("reason"))
    validated = finalize_bets(
        validated.withColumns({"reason": reason, "game": lit(game)})
    )
    passthrough_columns = (*LINEAGE_COLUMNS, "game")
    decoded = to_decoded_terminal_tickets(
        validated, schemas.TICKET_FILE, col("dt"), keep=passthrough_columns
    )
    rejects = select_rejects(validated, [*passthrough_columns, "dt", "text"])
    with screened_once(validated):
        return write_load(decoded, rejects, target, ["game", *LOAD_KEYS])


def ticket_csv_ingest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ingest the warehouse's ticket files into scratch tables and return each line's outcome."""
    load_result = ingest_ticket_files(
        spark,
        read_warehouse_table(spark, warehouse, "landed_files"),
        FEED_FOLDERS,
        make_scratch_path(spark, "raw_tickets"),
    )
    loaded = load_result.table.read().select(
        "file_id",
        "line_no",
        lit(LOADED).alias("outcome"),
        "trasn",
        "tratime",
        "traagt",
        "traprod",
        "indraw",
        "draws",
        "traamt",
        "iscancel",
        filled_slot_count().alias("filled_slots"),
    )
    quarantined = load_result.rejects.read().select(
        "file_id", "line_no", col("reason").alias("outcome")
    )
    return loaded.unionByName(quarantined, allowMissingColumns=True)


def ticket_csv_decode(spark: SparkSession, warehouse: str) -> DataFrame:
    """Decode three-digit tickets from the warehouse's files into one row per line and draw."""
    load_result = decode_ticket_files(
        spark,
        read_warehouse_table(spark, warehouse, "landed_files"),
        FEED_FOLDERS,
        read_warehouse_table(spark, warehouse, "dim_play"),
        make_scratch_path(spark, "decoded_tickets"),
    )
    return with_bet_totals(load_result.table.read()).select(
        "file_id",
        "line_no",
        "valid_issue",
        "serial",
        "station_id",
        "machine_id",
        "sell_issue",
        "order_datetime",
        "total_cost",
        "order_num",
        "status",
        "bet_numbers",
        "bet_cost",
    )
