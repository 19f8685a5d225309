"""Load instant-ticket pack movements into the single-ticket table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from drawledger import schemas
from drawledger.arguments import resolve_run_date
from drawledger.operators.packs import validate_packs, explode_packs
from drawledger.sinks.loads import LoadResult, write_load
from drawledger.sinks.tables import clear_stale_partitions
from drawledger.sources.tables import Source, read_table, read_warehouse_table
from drawledger.workspace import make_scratch_path


def load_instant_tickets(
    spark: SparkSession,
    movements: Source,
    catalog: Source,
    target: str,
    run_date: str | date | None = None,
) -> LoadResult:
    """Explode pack movements into individual tickets and overwrite the run date's partition.

    A product missing from one of the catalog's lists produces no tickets, and a product listed
    twice produces duplicates. Run ``pack_catalog_check`` first to detect both cases.
    """
    day = resolve_run_date(run_date)
    validated = validate_packs(
        read_table(spark, movements, schemas.PACK_SALES),
        read_table(spark, catalog, schemas.INSTANT_GAMES),
    )
    load = write_load(
        explode_packs(validated).withColumn("dt", lit(day)),
        validated.filter(col("reason").isNotNull()).withColumn("dt", lit(day)),
        target,
        ["dt"],
        cluster=False,
    )
    clear_stale_partitions(load.table, [(day,)])
    return load


def instant_pack_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Explode the warehouse's pack movements into a scratch table and return its tickets."""
    load = load_instant_tickets(
        spark,
        read_warehouse_table(spark, warehouse, "pack_sales"),
        read_warehouse_table(spark, warehouse, "instant_games"),
        make_scratch_path(spark, "instant_tickets"),
    )
    return load.table.read().drop("dt")
