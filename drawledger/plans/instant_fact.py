"""Build fact lines for instant tickets, which the audit needs to verify their reported sales.

An instant ticket counts as sold when it is issued to a station, unless it is later returned.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from drawledger import schemas
from drawledger.arguments import resolve_run_date
from drawledger.functions import keys
from drawledger.functions.labels import INSTANT_GAME_CODE
from drawledger.functions.parsing import money
from drawledger.functions.times import readable_time
from drawledger.games import BEIJING
from drawledger.operators.dimensions import deduplicate_issues, join_dimension
from drawledger.operators.fact_lines import to_provincial_schema
from drawledger.operators.packs import MOVEMENT_ISSUE, MOVEMENT_RETURN
from drawledger.operators.projection import with_computed
from drawledger.operators.screening import accepted, first_failure, select_rejects
from drawledger.plans.pack_load import instant_pack_load
from drawledger.sinks.loads import LoadResult, get_rejects_location
from drawledger.sinks.tables import (
    clear_stale_partitions,
    overwrite_partitions,
    list_partitions,
)
from drawledger.sources.tables import Source, read_table, read_warehouse_tables
from drawledger.workspace import make_scratch_path

FACT_PARTITIONS = ["province", "etl_date", "game_code", "issue"]


def validate_instant_tickets(tickets: DataFrame) -> DataFrame:
    """Filter to issues and returns, and add ``moved_at``, ``cost`` and any rejection ``reason``."""
    movements = tickets.filter(
        col("jkp_sold_type").isin(MOVEMENT_ISSUE, MOVEMENT_RETURN)
    )
    parsed = with_computed(
        movements, moved_at=readable_time("jkp_date"), cost=money("jkp_cost")
    )
    required_columns = {"code": "jkp_code", "date": "moved_at", "cost": "cost"}
    not_null_checks = {
        reason: col(name).isNotNull() for reason, name in required_columns.items()
    }
    return parsed.withColumn("reason", first_failure(not_null_checks))


def build_instant_fact_lines(
    movements: DataFrame, issues: DataFrame, plays: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build one fact line per ticket whose latest movement is an issue. Unknown keys are -1.

    Timestamp ties are broken by preferring a return, then the highest machine code, then cost.
    """
    sort_key = struct(
        "moved_at",
        (col("jkp_sold_type") == MOVEMENT_RETURN).alias("returned"),
        col("jkp_to_machine").alias("s_code"),
        "cost",
    )
    sold_tickets = (
        movements.groupBy(col("jkp_code").alias("cs_ticket_code"))
        .agg(F.max(sort_key).alias("latest"))
        .select("cs_ticket_code", "latest.*", lit(INSTANT_GAME_CODE).alias("game_code"))
        .filter(~col("returned"))
        .withColumn("issue_no", keys.date_key("moved_at").cast("string"))
    )
    lookups = [
        (deduplicate_issues(issues), ["game_code", "issue_no"]),
        (plays.groupBy("game_code").agg(F.min("cp_pk").alias("cp_pk")), "game_code"),
        (stations.groupBy("s_code").agg(F.min("s_pk").alias("s_pk")), "s_code"),
    ]
    for dimension, join_key in lookups:
        sold_tickets = join_dimension(sold_tickets, dimension, join_key, "left")
    return sold_tickets.withColumns(
        {
            "cs_index": lit(0),
            "cs_ticket_mark": lit(1),
            "cs_multiple_fk": lit(1),
            "cs_total_price": col("cost").cast("string"),
            "cs_ticket_price": col("cost").cast("bigint"),
            "cs_pl_fk": keys.price_level("cost"),
            "cs_ticket_pl_fk": keys.price_level("cost").cast("string"),
            "cs_date_fk": keys.date_key("moved_at"),
            "cs_time_fk": keys.time_key("moved_at"),
            "cs_to_fk": keys.hours_to_close("moved_at", "sale_end"),
            "cs_issue_fk": keys.key_or_unknown("issue_pk"),
            "cs_issue_sell_fk": keys.key_or_unknown("issue_pk"),
            "cs_cp_fk": keys.key_or_unknown("cp_pk"),
            "cs_s_fk": keys.key_or_unknown("s_pk"),
        }
    )


def load_instant_fact(
    spark: SparkSession,
    source: Source,
    issues: Source,
    plays: Source,
    stations: Source,
    target: str,
    run_date: str | date | None = None,
) -> LoadResult:
    """Load fact lines from the single-ticket table, replacing those of all previous runs.

    The target has the same layout as that of ``load_provincial_fact`` and may be the same table:
    only Beijing's instant game is modified. Rejects are written to ``<target>_instant_rejects``.
    """
    validated = validate_instant_tickets(
        read_table(spark, source, schemas.INSTANT_TICKETS)
    )
    lines = build_instant_fact_lines(
        accepted(validated),
        read_table(spark, issues, schemas.ISSUES),
        read_table(spark, plays, schemas.PLAYS),
        read_table(spark, stations, schemas.STATIONS),
    ).withColumns(
        {"province": lit(BEIJING), "etl_date": lit(resolve_run_date(run_date))}
    )
    fact = overwrite_partitions(to_provincial_schema(lines), target, FACT_PARTITIONS)
    partitions = list_partitions(fact, {(BEIJING,)})
    clear_stale_partitions(
        fact, {(BEIJING, day, INSTANT_GAME_CODE) for _, day, _, _ in partitions}
    )
    rejects = overwrite_partitions(
        select_rejects(validated, schemas.INSTANT_TICKETS.names),
        get_rejects_location(f"{target.rstrip('/')}_instant"),
        ["reason"],
        owned=[()],
    )
    return LoadResult(fact, rejects)


def instant_fact_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Explode the warehouse's packs, load them into a scratch fact table and return its lines."""
    load = load_instant_fact(
        spark,
        instant_pack_load(spark, warehouse),
        *read_warehouse_tables(
            spark, warehouse, "dim_issue", "dim_play", "dim_station"
        ),
        target=make_scratch_path(spark, "fact"),
    )
    return load.table.read().select(
        "cs_ticket_code",
        "cs_index",
        "cs_ticket_mark",
        "cs_multiple_fk",
        col("cs_total_price").cast(schemas.MONEY_TOTAL),
        "cs_ticket_price",
        "cs_date_fk",
        "cs_time_fk",
        "cs_issue_fk",
        "cs_cp_fk",
        "cs_s_fk",
    )
