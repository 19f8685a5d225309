"""Daily pipeline that decodes the Yunnan and Fujian feeds and loads the fact table.

Fujian sends most cancellations as a second row, often on a later day. The standard fact load drops
that row and keeps the sale; this pipeline also removes the sale from its load day's partition.

A run only overwrites whole days with data derived from the stored decoded tickets. It is therefore
idempotent and tracks no progress: it can be rerun after a failure or at any other time.
"""

from __future__ import annotations

import functools
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, to_json

from drawledger import schemas
from drawledger.arguments import Selection, normalize_selection, selection_filter
from drawledger.functions.arithmetic import sum_money, sum_or_zero
from drawledger.functions.keys import UNKNOWN_KEY
from drawledger.functions.parsing import is_non_empty
from drawledger.games import FUJIAN, YUNNAN
from drawledger.operators.decoding import is_live
from drawledger.operators.dimensions import join_dimension
from drawledger.operators.fact_lines import to_provincial_schema
from drawledger.operators.screening import ValidationResult
from drawledger.plans.fact_loads import build_fact
from drawledger.plans.incremental import split_days_into_batches, collect_load_days
from drawledger.plans.provincial_loads import (
    decode_fujian_tickets,
    decode_yunnan_tickets,
)
from drawledger.session import run_concurrently
from drawledger.sinks.loads import screened_once
from drawledger.sinks.tables import Written, overwrite_partitions
from drawledger.sources.tables import Source, read_table, read_warehouse_tables
from drawledger.storage import Partition
from drawledger.workspace import make_scratch_path, stage_to_parquet

LOAD_KEYS = ["province", "etl_date"]
TICKET_KEY = ["province", "game_code", "serial"]
FEEDS = {
    YUNNAN: (schemas.YUNNAN_TICKETS, decode_yunnan_tickets),
    FUJIAN: (schemas.FUJIAN_TICKETS, decode_fujian_tickets),
}


class ProvincialRun(NamedTuple):
    """Write results of a run. Rejects from both stages share one table."""

    decoded: Written
    fact: Written
    decoding_rejects: Written
    fact_rejects: Written


def run_provincial_days(
    spark: SparkSession,
    yunnan: Source | None,
    fujian: Source | None,
    issues: Source,
    plays: Source,
    stations: Source,
    target: str,
    provinces: Selection = f"{YUNNAN},{FUJIAN}",
    load_days: Selection = None,
) -> ProvincialRun:
    """Decode the selected load days and rebuild their fact partitions.

    Other days whose sales are cancelled by these loads are rebuilt as well.

    The ``target`` directory holds the ``decoded``, ``fact`` and ``rejects`` tables, partitioned by
    province and load day. Each reject has a ``stage``, a ``reason`` and its ``raw`` values as JSON.
    """
    plays, days = read_table(spark, plays, schemas.PLAYS), normalize_selection(
        load_days
    )
    sources, provinces = {YUNNAN: yunnan, FUJIAN: fujian}, normalize_selection(
        provinces
    ) or list(FEEDS)
    if missing := [province for province in provinces if sources.get(province) is None]:
        raise ValueError(f"there is no feed for the provinces {missing}")
    decode_results = [
        _decode_feed(spark, code, sources[code], plays, days) for code in provinces
    ]
    owned_partitions = {(province, day) for province in provinces for day in days or ()}
    decoded, decoding_rejects = _write_stage(
        "decoded", decode_results, target, owned_partitions
    )

    partitions = (
        owned_partitions
        | decoded.partitions
        | {values[1:] for values in decoding_rejects.partitions}
    )
    stored = decoded.read().fillna("", LOAD_KEYS)
    affected_partitions = (
        _find_cancelled_tickets(stored, stored.filter(_in_loads(partitions)))
        .select(LOAD_KEYS)
        .distinct()
    )
    partitions |= set(map(tuple, affected_partitions.collect()))
    pending = join_dimension(
        stored.filter(_in_loads(partitions)),
        _stage_cancellation_keys(stored),
        TICKET_KEY,
        "anti",
    )
    pending = pending.withColumnRenamed("etl_date", "dt")
    lines, rejects, validated = build_fact(spark, pending, issues, plays, stations)
    fact_result = ValidationResult(to_provincial_schema(lines), rejects, validated)
    fact, fact_rejects = _write_stage("fact", [fact_result], target, partitions)
    return ProvincialRun(decoded, fact, decoding_rejects, fact_rejects)


def reconcile_row_counts(run: ProvincialRun) -> DataFrame:
    """Break down raw row counts by outcome for each stored province, load day and game."""
    group_keys = [*LOAD_KEYS, "game_code"]
    tickets, lines, rejects = (table.read().fillna("", LOAD_KEYS) for table in run[:3])
    one = lit(1)
    has_unknown_key = (col("cs_issue_fk") == UNKNOWN_KEY) | (
        col("cs_s_fk") == UNKNOWN_KEY
    )
    outcome_dfs = [
        tickets.filter(~is_live()).select(*group_keys, one.alias("cancelled_rows")),
        _find_cancelled_tickets(tickets, tickets).select(
            *group_keys, one.alias("withdrawn_rows")
        ),
        rejects.select(*group_keys, one.alias("rejected_rows")),
        lines.select(
            *group_keys,
            col("cs_ticket_mark").alias("tickets"),
            col("cs_total_price").cast(schemas.MONEY).alias("total_price"),
            col("cs_ticket_price").alias("ticket_price"),
            has_unknown_key.cast("int").alias("unkeyed_lines"),
        ),
    ]
    outcome_columns = ["cancelled_rows", "withdrawn_rows", "tickets", "rejected_rows"]
    return (
        functools.reduce(lambda left, right: left.unionByName(right, True), outcome_dfs)
        .groupBy(group_keys)
        .agg(
            sum(sum_or_zero(name) for name in outcome_columns).alias("raw_rows"),
            *(sum_or_zero(name).alias(name) for name in outcome_columns),
            count("tickets").alias("n_lines"),
            *(sum_money(name).alias(name) for name in ("total_price", "ticket_price")),
            sum_or_zero("unkeyed_lines").alias("unkeyed_lines"),
        )
    )


def provincial_daily_run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the warehouse's feeds into scratch tables in three batches and reconcile row counts."""
    table_names = ("yn_tickets", "fj_tickets", "dim_issue", "dim_play", "dim_station")
    inputs = read_warehouse_tables(spark, warehouse, *table_names)
    target = make_scratch_path(spark, "provinces")
    load_days = collect_load_days(
        inputs[0].select("etl_date").union(inputs[1].select("etl_date"))
    )
    for days in split_days_into_batches(load_days, 3) or [[]]:
        run = run_provincial_days(spark, *inputs, target, load_days=days)
    return reconcile_row_counts(run)


def _decode_feed(
    spark: SparkSession,
    province: str,
    source: Source,
    plays: DataFrame,
    days: Selection,
) -> ValidationResult:
    schema, decode = FEEDS[province]
    raw = read_table(spark, source, schema).filter(selection_filter("etl_date", days))
    tickets, invalid_rows, validated = decode(raw, plays)
    rejects = invalid_rows.withColumn("province", lit(province))
    return ValidationResult(
        tickets.withColumnRenamed("dt", "etl_date"), rejects, validated
    )


def _as_rejects(rows: DataFrame) -> DataFrame:
    raw_json = to_json(
        struct(*rows.drop("reason").columns), {"ignoreNullFields": "false"}
    )
    return rows.select(*LOAD_KEYS, "game_code", "reason", raw_json.alias("raw"))


def _write_stage(
    stage: str,
    results: list[ValidationResult],
    target: str,
    partitions: Collection[Partition],
) -> list[Written]:
    accepted_dfs, rejected_dfs, validated_dfs = zip(*results)
    rows = functools.reduce(DataFrame.union, accepted_dfs)
    rejects = functools.reduce(DataFrame.union, map(_as_rejects, rejected_dfs))
    rejects, reject_partitions = rejects.withColumn("stage", lit(stage)), [
        (stage, *partition) for partition in partitions
    ]
    with screened_once(*validated_dfs):
        return run_concurrently(
            rows.sparkSession,
            lambda: overwrite_partitions(
                rows, f"{target}/{stage}", LOAD_KEYS, partitions
            ),
            lambda: overwrite_partitions(
                rejects, f"{target}/rejects", ["stage", *LOAD_KEYS], reject_partitions
            ),
        )


def _in_loads(partitions: Collection[Partition]) -> Column:
    def build_province_filter(code: str) -> Column:
        days = [day or "" for province, day in partitions if province == code]
        return (col("province") == code) & selection_filter("etl_date", days)

    return build_province_filter(YUNNAN) | build_province_filter(FUJIAN)


def _stage_cancellation_keys(tickets: DataFrame) -> DataFrame:
    is_cancellation = (
        (col("province") == FUJIAN) & (col("status") == "1") & is_non_empty("serial")
    )
    return stage_to_parquet(
        tickets.filter(is_cancellation).select(TICKET_KEY).distinct(), "cancellations"
    )


def _find_cancelled_tickets(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the live tickets that have a matching cancellation row in ``updates``."""
    live_tickets = tickets.filter((col("province") == FUJIAN) & is_live())
    return join_dimension(
        live_tickets.select(*TICKET_KEY, "etl_date"),
        _stage_cancellation_keys(updates),
        TICKET_KEY,
    )
