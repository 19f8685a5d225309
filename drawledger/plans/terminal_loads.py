"""Jobs that load raw Beijing terminal tickets into the decoded ticket table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from drawledger import schemas
from drawledger.arguments import (
    DateRange,
    Selection,
    normalize_selection,
    resolve_run_date,
)
from drawledger.functions.fingerprints import ticket_id
from drawledger.functions.parsing import is_valid_amount, truncate_to_yuan
from drawledger.games import KENO, SLTO, terminal_products
from drawledger.operators.decoding import (
    as_decoded_tickets,
    decode_boards,
    finalize_bets,
    with_bet_totals,
)
from drawledger.operators.screening import (
    ValidationResult,
    accepted,
    first_failure,
    select_rejects,
)
from drawledger.operators.terminal_tickets import (
    board_requirements,
    validate_distinct_tickets,
    common_terminal_columns,
    split_tickets_by_draw,
)
from drawledger.session import run_concurrently
from drawledger.sinks.loads import (
    LoadResult,
    get_rejects_location,
    screened_once,
    write_load,
)
from drawledger.sinks.tables import append_rows
from drawledger.sources.tables import (
    Source,
    read_table,
    get_table_location,
    read_warehouse_table,
)
from drawledger.workspace import make_scratch_path

LOAD_KEYS = ["dt", "game_code"]
KENO_CUT_OFF = "2020-01-01"


def read_terminal_tickets(
    spark: SparkSession, source: Source, games: Selection, sale_dates: DateRange
) -> DataFrame:
    """Read raw tickets filtered by game and sale date, which keeps exact duplicates together."""
    game_filter = col("traprod").isin(terminal_products(normalize_selection(games)))
    tickets = read_table(spark, source, schemas.TERMINAL_TICKETS)
    return tickets.filter(game_filter & sale_dates.holds("tratime"))


def decode_distinct_tickets(
    tickets: DataFrame, plays: DataFrame, run_date: str, issue_column: str = "indraw"
) -> ValidationResult:
    """Deduplicate and validate raw tickets, returning the decoded and rejected rows."""
    validated = validate_distinct_tickets(tickets, plays, issue_column)
    return split_validated_tickets(validated, run_date, issue_column)


def split_validated_tickets(
    validated: DataFrame,
    run_date: str,
    issue_column: str = "indraw",
    keep: tuple[str, ...] = (),
) -> ValidationResult:
    """Split the output of ``validate_distinct_tickets`` into decoded and rejected rows.

    The columns in ``keep`` are appended to both outputs.
    """
    load_date = lit(run_date)
    decoded = split_tickets_by_draw(accepted(validated), load_date, issue_column, keep)
    invalid = select_rejects(validated, ["raw", "game_code", *keep])
    rejects = invalid.select(
        "raw.*", "game_code", "reason", load_date.alias("dt"), *keep
    )
    return ValidationResult(decoded, rejects, validated)


def load_terminal_tickets(
    spark: SparkSession,
    source: Source,
    plays: Source,
    target: str,
    games: Selection = None,
    run_date: str | date | None = None,
    issue_column: str = "indraw",
    start: str | date | None = None,
    end: str | date | None = None,
) -> LoadResult:
    """Decode and load raw tickets for the selected games (slto, pck3, loto, keno).

    Overwrites each game's target partition for the run date. ``issue_column`` selects either the
    terminal's issue numbers (``indraw``) or the central system's (``externaldraw``).
    ``start`` and ``end`` filter by sale date, as in ``reload_sale_dates``. Use that job instead
    if the date ranges of different runs may overlap.
    """
    decoded, rejects, validated = decode_distinct_tickets(
        read_terminal_tickets(spark, source, games, DateRange.of(start, end)),
        read_table(spark, plays, schemas.PLAYS),
        resolve_run_date(run_date),
        issue_column,
    )
    with screened_once(validated):
        return write_load(decoded, rejects, target, LOAD_KEYS, cluster=False)


def backfill_keno_tickets(
    spark: SparkSession,
    source: Source,
    plays: Source,
    target: str,
    sold_before: str | date = KENO_CUT_OFF,
    run_date: str | date | None = None,
) -> LoadResult:
    """Backfill keno tickets sold before a cutoff date, using the central system's issue numbers.

    Overwrites the target partitions for the run date and each issue in the input.
    """
    tickets = read_table(spark, source, schemas.TERMINAL_TICKETS)
    # Comparing the full timestamp string with the cutoff is equivalent to comparing its date
    # prefix, and lets predicate pushdown skip row groups.
    in_scope = (col("traprod") == KENO.product) & (
        col("tratime") < resolve_run_date(sold_before)
    )
    decoded, rejects, validated = decode_distinct_tickets(
        tickets.filter(in_scope),
        read_table(spark, plays, schemas.PLAYS),
        resolve_run_date(run_date),
        issue_column="externaldraw",
    )
    with_issue = decoded.withColumn("issue", col("valid_issue"))
    with screened_once(validated):
        return write_load(
            with_issue, rejects, target, LOAD_KEYS, subdivide_by=["issue"]
        )


def append_legacy_tickets(
    spark: SparkSession,
    source: Source,
    plays: Source,
    target: str,
    game_code: str = SLTO.code,
    run_date: str | date | None = None,
) -> LoadResult:
    """Decode one game's tickets from the legacy schema and append them to the target.

    The legacy schema has no reliable issue number, so the issue columns are left empty. This job
    does not deduplicate and is not idempotent: rerunning it appends the same rows again.
    """
    raw = read_table(spark, source, schemas.LEGACY_TICKETS)
    tickets = raw.withColumns(
        {"game_code": lit(game_code), "dt": lit(resolve_run_date(run_date))}
    )
    validation_rules = {
        "time": col("tratime").isNotNull(),
        "amount": is_valid_amount("traamt"),
        **board_requirements(),
    }
    plays = read_table(spark, plays, schemas.PLAYS)
    with_bets = decode_boards(tickets, plays, schemas.LEGACY_SLOT_COLUMNS)
    validated = finalize_bets(
        with_bets.withColumn("reason", first_failure(validation_rules))
    )
    sale_time = col("tratime").cast("string")
    decoded = as_decoded_tickets(
        accepted(validated),
        id=ticket_id(raw.schema),
        sell_issue=lit(""),
        valid_issue=lit(""),
        order_datetime=when(sale_time.contains("."), sale_time).otherwise(
            concat(sale_time, lit(".0"))
        ),
        **common_terminal_columns(truncate_to_yuan("traamt")),
    )
    rejects = select_rejects(validated, tickets.columns).hint("rebalance")
    with screened_once(validated):
        table_result, rejects_result = run_concurrently(
            spark,
            lambda: append_rows(decoded, target, LOAD_KEYS),
            lambda: append_rows(rejects, get_rejects_location(target), LOAD_KEYS),
        )
    return LoadResult(table_result, rejects_result)


def terminal_keno_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backfill the warehouse's keno tickets into a scratch table and return the written rows."""
    result = backfill_keno_tickets(
        spark,
        get_table_location(warehouse, "terminal_tickets"),
        read_warehouse_table(spark, warehouse, "dim_play"),
        make_scratch_path(spark, "decoded_tickets"),
    )
    return with_bet_totals(result.table.read()).select(
        "id",
        "serial",
        "station_id",
        "machine_id",
        "sell_issue",
        "valid_issue",
        "order_datetime",
        "order_method",
        "total_cost",
        "order_num",
        "status",
        "cancel_flag",
        "bet_numbers",
        "bet_cost",
    )


def terminal_product_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load all four games from the warehouse into a scratch table and return the written rows."""
    result = load_terminal_tickets(
        spark,
        get_table_location(warehouse, "terminal_tickets"),
        read_warehouse_table(spark, warehouse, "dim_play"),
        make_scratch_path(spark, "decoded_tickets"),
    )
    return with_bet_totals(result.table.read()).select(
        "id",
        "game_code",
        "serial",
        "station_id",
        "machine_id",
        "sell_issue",
        "valid_issue",
        "order_datetime",
        "total_cost",
        "order_num",
        "status",
        "cancel_flag",
        "bet_numbers",
        "bet_cost",
    )
