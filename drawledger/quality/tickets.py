"""Quality checks for the raw Beijing terminal feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    lit,
    nvl2,
    size,
    struct,
    transform,
    when,
)

from drawledger import schemas
from drawledger.functions.arithmetic import integer_divide
from drawledger.functions.bet_maps import sum_array
from drawledger.functions.bets import decodes
from drawledger.functions.boards import filled_boards, product_to_game_code
from drawledger.functions.fingerprints import row_digest, ticket_id
from drawledger.functions.parsing import (
    is_true,
    is_valid_amount,
    is_non_empty,
    truncate_to_yuan,
)
from drawledger.functions.times import readable_time, seconds_between
from drawledger.games import MAX_DRAWS
from drawledger.operators.decoding import all_bets_decode, decode_boards, has_bets
from drawledger.operators.draws import (
    sequential_issue,
    explode_draws_by_calendar,
    with_draw_on_sale,
    with_sale_period,
)
from drawledger.operators.projection import with_computed
from drawledger.operators.repeats import count_copies, distinct_rows
from drawledger.operators.screening import accepted
from drawledger.operators.terminal_tickets import (
    is_split_by_draw,
    validate_terminal_tickets,
)
from drawledger.sinks.tables import Written, overwrite_partitions
from drawledger.sources.tables import (
    Source,
    read_table,
    read_warehouse_table,
    read_warehouse_tables,
)
from drawledger.workspace import make_scratch_path

CANCEL_COLUMNS = ["iscancel", "ismancan"]


def fingerprint_tickets(tickets: DataFrame) -> DataFrame:
    """Return the ``id``, ``serial`` and number of ``copies`` of each distinct raw row."""
    return (
        tickets.groupBy(
            row_digest(tickets.columns),
            ticket_id(tickets.schema).alias("id"),
            col("trasn").alias("serial"),
        )
        .agg(count(lit(1)).alias("copies"))
        .select("id", "serial", "copies")
    )


def find_rejected_tickets(tickets: DataFrame, plays: DataFrame) -> DataFrame:
    """Return distinct rejected rows with their ``reason``, first invalid board and ``copies``."""
    first_invalid_pos = array_position(
        transform("written", lambda bet: is_true(decodes(bet))), False
    )
    invalid_board = when(
        col("reason") == "board", get(filled_boards(), first_invalid_pos - 1)
    )
    validated = validate_terminal_tickets(tickets, plays)
    return count_copies(
        validated.filter(col("reason").isNotNull()).select(
            *tickets.columns,
            "reason",
            invalid_board["slot"].alias("bad_slot"),
            invalid_board["numbers"].alias("bad_numbers"),
        )
    )


def quarantine_terminal_tickets(
    spark: SparkSession, source: Source, plays: Source, target: str
) -> Written:
    """Replace the quarantine table, partitioned by reason, with the source's unloadable rows."""
    rejected = find_rejected_tickets(
        read_table(spark, source, schemas.TERMINAL_TICKETS),
        read_table(spark, plays, schemas.PLAYS),
    )
    return overwrite_partitions(rejected, target, ["reason"], owned=[()])


def find_amount_errors(tickets: DataFrame, plays: DataFrame) -> DataFrame:
    """Find distinct decodable rows whose amount or stated board count does not match the boards."""
    in_scope = tickets.filter(col("draws").between(1, MAX_DRAWS))
    decoded = decode_boards(
        in_scope.withColumn("game_code", product_to_game_code()), plays
    )
    expected_amount = col("draws") * sum_array(col("bets.bet_cost"))
    check_exprs = {
        "amount": col("traamt").cast("double"),
        "expected_amount": expected_amount,
        "filled_slots": size("written"),
        "amount_ok": is_true(col("traamt").cast("double") == expected_amount),
        "boards_ok": is_true(col("nbrbrds") == size("written")),
    }
    mismatches = (
        decoded.filter(has_bets() & all_bets_decode())
        .select(
            *tickets.columns, *(expr.alias(name) for name, expr in check_exprs.items())
        )
        .filter(~col("amount_ok") | ~col("boards_ok"))
    )
    return distinct_rows(
        mismatches, "trasn", "traprod", "draws", "nbrbrds", *check_exprs
    )


def compute_split_remainders(tickets: DataFrame) -> DataFrame:
    """Sum the yuan lost to integer division when splitting tickets across draws, by first issue."""
    multi_draw = tickets.filter(
        is_split_by_draw()
        & is_valid_amount("traamt")
        & col("draws").between(2, MAX_DRAWS)
    )
    amount = truncate_to_yuan("traamt")
    draw_count = col("draws")
    return (
        distinct_rows(multi_draw, "indraw", "draws", "traamt")
        .groupBy("indraw")
        .agg(
            count(lit(1)).alias("tickets"),
            F.sum(draw_count).alias("draw_rows"),
            F.sum(amount).alias("amount"),
            F.sum(integer_divide(amount, draw_count) * draw_count).alias("spread"),
            F.sum(amount % draw_count).alias("remainder"),
            count_if(amount % draw_count != 0).alias("uneven_tickets"),
        )
    )


def find_misassigned_draws(
    tickets: DataFrame, plays: DataFrame, issues: DataFrame
) -> DataFrame:
    """Find live three-digit sales that the load stores under the wrong issue.

    The load increments issue numbers as integers, so a ticket that spans the year end is stored
    under 2019366 instead of 2020001. The audit of the correct draw is then short by ``bet_cost``,
    and the ``finding`` is 'misfiled'. If the calendar ends too early to determine the issue, the
    finding is 'beyond_calendar' and ``true_issue`` is null.
    """
    multi_draw = tickets.filter(
        is_split_by_draw() & (col("draws") > 1) & (col("iscancel") == 0)
    )
    valid_tickets = accepted(validate_terminal_tickets(multi_draw.distinct(), plays))
    ticket_totals = valid_tickets.groupBy(
        "game_code", col("indraw").alias("sell_issue"), "draws"
    ).agg(
        count(lit(1)).alias("tickets"),
        F.sum(sum_array(col("bets.bet_cost"))).alias("bet_cost"),
    )
    return (
        explode_draws_by_calendar(ticket_totals, issues)
        .withColumn("stored_issue", sequential_issue("sell_issue"))
        .filter(~col("stored_issue").eqNullSafe(col("valid_issue")))
        .groupBy("stored_issue", col("valid_issue").alias("true_issue"))
        .agg(F.sum("tickets").alias("tickets"), F.sum("bet_cost").alias("bet_cost"))
        .withColumn(
            "finding", nvl2("true_issue", lit("misfiled"), lit("beyond_calendar"))
        )
    )


def _all_equal(value: Column) -> Column:
    return F.min(struct(value)) == F.max(struct(value))


def find_serial_conflicts(tickets: DataFrame) -> DataFrame:
    """Find serials with multiple row versions and classify how the versions differ."""
    compared_columns = ["traamt", *CANCEL_COLUMNS]
    other_digest = row_digest(
        [name for name in tickets.columns if name not in compared_columns]
    ).alias("rest")
    versions = (
        tickets.filter(is_non_empty("trasn"))
        .groupBy("trasn", other_digest, *compared_columns)
        .count()
    )
    conflict_kind = (
        when(~_all_equal(col("rest")), "other")
        .when(~_all_equal(col("traamt")), "amount")
        .otherwise("cancel")
    )
    return (
        versions.groupBy("trasn")
        .agg(
            F.sum("count").alias("n_rows"),
            count(lit(1)).alias("n_versions"),
            count_if(col("iscancel") == 0).alias("live_versions"),
            conflict_kind.alias("kind"),
            F.min(truncate_to_yuan("traamt")).alias("low_amount"),
            F.max(truncate_to_yuan("traamt")).alias("high_amount"),
        )
        .filter(col("n_versions") > 1)
    )


def find_sales_outside_window(tickets: DataFrame, issues: DataFrame) -> DataFrame:
    """Find distinct live rows sold outside their draw's sale period, with the draw then on sale."""
    live_tickets = tickets.filter(col("iscancel") == 0).withColumn(
        "game_code", product_to_game_code()
    )
    timestamped = with_computed(live_tickets, sold_at=readable_time("tratime"))
    is_late = col("sold_at") >= col("sale_end")
    is_early = col("sold_at") < col("sale_start")
    seconds_late = when(is_late, seconds_between("sale_end", "sold_at"))
    findings = distinct_rows(
        with_sale_period(timestamped, issues, "indraw").filter(is_late | is_early),
        "trasn",
        "traagt",
        "game_code",
        "indraw",
        "sold_at",
        when(is_late, "after_close").otherwise("before_open").alias("finding"),
        seconds_late.otherwise(seconds_between("sold_at", "sale_start")).alias(
            "seconds_outside"
        ),
    )
    return with_draw_on_sale(findings, issues)


def ticket_fingerprint(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the content hash and occurrence count of each distinct raw ticket in the warehouse."""
    return fingerprint_tickets(
        read_warehouse_table(spark, warehouse, "terminal_tickets")
    )


def terminal_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quarantine the warehouse's rejected raw tickets in a scratch table and return them."""
    write_result = quarantine_terminal_tickets(
        spark,
        read_warehouse_table(spark, warehouse, "terminal_tickets"),
        read_warehouse_table(spark, warehouse, "dim_play"),
        make_scratch_path(spark, "quarantine"),
    )
    return write_result.read().select(
        "trasn",
        "tratime",
        "traagt",
        "traprod",
        "copies",
        "reason",
        "bad_slot",
        "bad_numbers",
    )


def ticket_amount_check(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the warehouse's raw tickets with an incorrect amount or board count."""
    return find_amount_errors(
        *read_warehouse_tables(spark, warehouse, "terminal_tickets", "dim_play")
    )


def multi_draw_remainder(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the rounding loss from splitting the warehouse's multi-draw tickets across draws."""
    return compute_split_remainders(
        read_warehouse_table(spark, warehouse, "terminal_tickets")
    )


def multi_draw_issue_drift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the warehouse's multi-draw sales that are stored under the wrong issue."""
    tables = read_warehouse_tables(
        spark, warehouse, "terminal_tickets", "dim_play", "dim_issue"
    )
    return find_misassigned_draws(*tables)


def serial_conflicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the warehouse's ticket serials that remain duplicated after exact deduplication."""
    return find_serial_conflicts(
        read_warehouse_table(spark, warehouse, "terminal_tickets")
    )


def sales_outside_window(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the warehouse's tickets sold after their draw closed or before it opened."""
    tables = read_warehouse_tables(spark, warehouse, "terminal_tickets", "dim_issue")
    return find_sales_outside_window(*tables)
