"""Validate instant-ticket pack movements against the catalog and explode packs into tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, lit, sequence

from drawledger.functions.parsing import is_non_empty, whole_number
from drawledger.functions.times import readable_time
from drawledger.operators.dimensions import join_dimension
from drawledger.operators.projection import with_computed
from drawledger.operators.screening import accepted, first_failure
from drawledger.operators.spreading import repartition_evenly

PACK_KEY = ["batchnumber", "unit"]
CATALOG_LISTS = ("game", "master", "size")
MAX_PACK_SIZE = 10_000

# Settlement types for packs issued to and returned from a station.
MOVEMENT_ISSUE = "1"
MOVEMENT_RETURN = "3"


def select_catalog_list(catalog: DataFrame, list_name: str, *columns: str) -> DataFrame:
    """Select columns from one of the three instant-game catalog lists, keyed by ``product``."""
    entries = catalog.filter(col("list_name") == list_name)
    return entries.select(col("traprod").alias("product"), *columns)


def validate_packs(movements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each movement to its product's game, master and size rows, and validate pack size."""
    joined_df = movements
    for lookup_df in (
        select_catalog_list(catalog, "game", "startdate", "enddate"),
        select_catalog_list(catalog, "master", "gamename"),
        select_catalog_list(catalog, "size", "price", "piecesinunit"),
    ):
        joined_df = join_dimension(joined_df, lookup_df, "product")
    checks = {"pack_size": whole_number("piecesinunit").between(1, MAX_PACK_SIZE)}
    return joined_df.withColumn("reason", first_failure(checks))


def explode_packs(validated_df: DataFrame) -> DataFrame:
    """Explode each accepted pack row into one row per ticket.

    Movements record only the sender's terminal, so it is also used as the sending station.
    """
    positions = sequence(lit(1), col("piecesinunit").try_cast("int"))
    pack_prefix = concat("batchnumber", lit("_"), "unit", lit("_"))
    tickets = (
        repartition_evenly(accepted(validated_df))
        .withColumn("pack_prefix", pack_prefix)
        .withColumn("position", explode(positions))
    )
    return tickets.select(
        concat("pack_prefix", col("position").cast("string")).alias("jkp_code"),
        col("fromtype").alias("jkp_from_type"),
        col("fromtratrm").alias("jkp_from_station"),
        col("fromtratrm").alias("jkp_from_machine"),
        col("totype").alias("jkp_to_type"),
        col("totraagt").alias("jkp_to_station"),
        col("totratrm").alias("jkp_to_machine"),
        col("settletype").alias("jkp_sold_type"),
        col("startdate").alias("jkp_start_date"),
        col("enddate").alias("jkp_end_date"),
        col("tratime").alias("jkp_date"),
        col("batchnumber").alias("jkp_serial"),
        col("gamenumber").alias("jkp_game"),
        col("price").alias("jkp_cost"),
    )


def parse_movement_times(movements: DataFrame) -> DataFrame:
    """Add ``moved_at``, dropping rows with an incomplete pack key or an unparseable timestamp."""
    filtered_df = movements.filter(is_non_empty("batchnumber") & is_non_empty("unit"))
    parsed_df = with_computed(filtered_df, moved_at=readable_time("tratime"))
    return parsed_df.filter(col("moved_at").isNotNull())
