"""Load active decoded tickets into the star schema's fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from drawledger import schemas
from drawledger.arguments import (
    Selection,
    issue_range_filter,
    resolve_run_date,
    selection_filter,
)
from drawledger.games import BEIJING, FUJIAN, YUNNAN
from drawledger.operators.decoding import is_live, validate_bet_maps, finalize_bet_maps
from drawledger.operators.fact_lines import (
    TICKET_COLUMNS,
    to_beijing_schema,
    explode_bet_lines,
    build_fact_lines,
    to_provincial_schema,
)
from drawledger.operators.screening import ValidationResult, accepted, select_rejects
from drawledger.sinks.loads import LoadResult, screened_once, write_load
from drawledger.sources.tables import (
    Layout,
    Source,
    read_decoded_tickets,
    read_table,
    read_warehouse_tables,
)
from drawledger.workspace import make_scratch_path

FIRST_ISSUE = "2019001"
LAST_ISSUE = "2020999"


def build_fact(
    spark: SparkSession,
    tickets: DataFrame,
    issues: Source,
    plays: Source,
    stations: Source,
) -> ValidationResult:
    """Build fact lines from active tickets, rejecting those with invalid bet maps."""
    validated = finalize_bet_maps(validate_bet_maps(tickets.filter(is_live())))
    lines = build_fact_lines(
        accepted(validated),
        read_table(spark, issues, schemas.ISSUES),
        read_table(spark, plays, schemas.PLAYS),
        read_table(spark, stations, schemas.STATIONS),
    )
    rejects = select_rejects(validated, schemas.DECODED_TICKETS.names)
    return ValidationResult(
        lines, rejects.withColumnRenamed("dt", "etl_date"), validated
    )


def load_beijing_fact(
    spark: SparkSession,
    source: Source,
    issues: Source,
    plays: Source,
    stations: Source,
    target: str,
    games: Selection = None,
    load_days: Selection = None,
    first_issue: str | None = None,
    last_issue: str | None = None,
    issue_label: str | None = None,
    numeric_issues: bool = False,
    etl_date: str | date | None = None,
    layout: Layout | None = None,
    partitioned_source: bool = False,
) -> LoadResult:
    """Load the active Beijing tickets in an issue range into the fact table.

    The range is inclusive and compared as strings unless ``numeric_issues`` is set. All lines for
    a load date and game go to the ``issue_label`` partition, named after the range by default.
    ``etl_date`` overrides the tickets' load date. ``layout`` maps a non-standard source schema to
    the standard one. Set ``partitioned_source`` to write without a shuffle when the source is
    already partitioned by load date and game, like the fact table.
    """
    label = issue_label or f"{first_issue or 'first'}-{last_issue or 'last'}"
    tickets = read_decoded_tickets(spark, source, layout).filter(
        (col("province") == BEIJING)
        & selection_filter("game_code", games)
        & selection_filter("dt", load_days)
        & issue_range_filter("valid_issue", first_issue, last_issue, numeric_issues)
    )
    if etl_date:
        tickets = tickets.withColumn("dt", lit(resolve_run_date(etl_date)))
    lines, rejects, validated = build_fact(spark, tickets, issues, plays, stations)
    lines = to_beijing_schema(lines, label)
    rejects = rejects.withColumn("issue", lit(label))
    load_keys = ["etl_date", "game_code", "issue"]
    with screened_once(validated):
        return write_load(
            lines, rejects, target, load_keys, cluster=not partitioned_source
        )


def load_provincial_fact(
    spark: SparkSession,
    source: Source,
    issues: Source,
    plays: Source,
    stations: Source,
    target: str,
    provinces: Selection = f"{YUNNAN},{FUJIAN}",
    games: Selection = None,
    load_days: Selection = None,
    layout: Layout | None = None,
) -> LoadResult:
    """Load active Yunnan and Fujian tickets into the fact table.

    The target is partitioned by province, load date, game and issue.
    ``layout`` maps a non-standard source schema to the standard one.
    """
    tickets = read_decoded_tickets(spark, source, layout).filter(
        selection_filter("province", provinces)
        & selection_filter("game_code", games)
        & selection_filter("dt", load_days)
    )
    lines, rejects, validated = build_fact(spark, tickets, issues, plays, stations)
    load_keys = ["province", "etl_date", "game_code"]
    with screened_once(validated):
        return write_load(
            to_provincial_schema(lines), rejects, target, load_keys, ["issue"]
        )


def _read_warehouse_inputs(spark: SparkSession, warehouse: str) -> list[DataFrame]:
    return read_warehouse_tables(
        spark, warehouse, "d2_sell", "dim_issue", "dim_play", "dim_station"
    )


def _read_loaded_lines(load_result: LoadResult, *partition_columns: str) -> DataFrame:
    return load_result.table.read().select(
        *partition_columns,
        "cs_ticket_code",
        "cs_index",
        "cs_ticket_mark",
        col("cs_total_price").cast(schemas.MONEY_TOTAL),
        "cs_ticket_price",
        "cs_multiple_fk",
        "cs_date_fk",
        "cs_time_fk",
        "cs_issue_fk",
        "cs_issue_sell_fk",
        "cs_cp_fk",
        "cs_s_fk",
    )


def beijing_fact_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the 2019 and 2020 Beijing tickets into a scratch fact table and return its lines."""
    load_result = load_beijing_fact(
        spark,
        *_read_warehouse_inputs(spark, warehouse),
        target=make_scratch_path(spark, "fact"),
        first_issue=FIRST_ISSUE,
        last_issue=LAST_ISSUE,
    )
    return _read_loaded_lines(load_result, "etl_date", "game_code")


def yunnan_fujian_fact_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the Yunnan and Fujian tickets into a scratch fact table and return its lines."""
    inputs = _read_warehouse_inputs(spark, warehouse)
    load_result = load_provincial_fact(
        spark, *inputs, target=make_scratch_path(spark, "fact")
    )
    return _read_loaded_lines(load_result, "province", "etl_date", "game_code", "issue")


def fact_level_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the fact table's price-level, time-offset and week keys for each active bet."""
    tickets, issues = read_warehouse_tables(spark, warehouse, "d2_sell", "dim_issue")
    active_tickets = accepted(validate_bet_maps(tickets.filter(is_live()))).select(
        *TICKET_COLUMNS
    )
    return explode_bet_lines(active_tickets, issues).select(
        "province",
        "serial",
        "game_code",
        "valid_issue",
        "cs_index",
        "cs_pl_fk",
        col("cs_ticket_pl_fk").cast("int"),
        "cs_to_fk",
        "cs_w_fk",
    )
