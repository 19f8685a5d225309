"""Streaming ingestion of raw Beijing tickets into the decoded ticket table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from drawledger import schemas
from drawledger.arguments import resolve_run_date
from drawledger.functions.bet_maps import bet_count, map_cost
from drawledger.operators.decoding import is_live
from drawledger.operators.decoding import finalize_bets
from drawledger.operators.repeats import distinct_rows
from drawledger.operators.screening import select_rejects
from drawledger.operators.terminal_tickets import (
    to_decoded_terminal_tickets,
    validate_terminal_tickets,
)
from drawledger.sinks.loads import screened_once
from drawledger.sources.tables import Source, read_table
from drawledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    start_stream,
    write_batch_partitions,
)


def start_ticket_load(
    spark: SparkSession,
    source: Source,
    plays: Source,
    target: str,
    run_date: str | date | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that writes the ``decoded_tickets`` and ``rejects`` tables under ``target``.

    Rows are deduplicated no matter how late duplicates arrive, and follow the same rules as the
    batch load. If ``run_date`` is omitted, each micro-batch uses its processing date.
    """
    tickets = read_stream(spark, source, schemas.TERMINAL_TICKETS, pace)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        play_rules = read_table(spark, plays, schemas.PLAYS)
        validated = finalize_bets(validate_terminal_tickets(batch_df, play_rules))
        decoded = to_decoded_terminal_tickets(
            validated, batch_df.schema, lit(resolve_run_date(run_date))
        )
        rejects = select_rejects(validated, batch_df.columns)
        with screened_once(validated):
            write_batch_partitions(
                target, batch_id, decoded_tickets=decoded, rejects=rejects
            )

    deduplicated_tickets = distinct_rows(tickets, *tickets.columns)
    return start_stream(deduplicated_tickets, write_batch, target, "append", pace)


def loaded_draws(spark: SparkSession, target: str) -> DataFrame:
    """Return control totals for the loaded tickets per game and draw."""
    tickets = spark.read.schema(schemas.DECODED_TICKETS).parquet(
        f"{target}/decoded_tickets"
    )
    return tickets.groupBy("game_code", "valid_issue").agg(
        count(lit(1)).alias("n_rows"),
        count_if(is_live()).alias("live_rows"),
        F.sum("total_cost").alias("total_cost"),
        F.sum(bet_count()).alias("n_bets"),
        F.sum(map_cost()).alias("bet_cost"),
    )
