"""Build one typed national ticket table from the three raw provincial feeds."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from drawledger import schemas
from drawledger.functions.boards import product_to_game_code
from drawledger.functions.codes import current_station_code
from drawledger.functions.fujian import is_cancellation
from drawledger.functions.parsing import whole_number, truncate_to_yuan
from drawledger.functions.times import readable_time
from drawledger.games import BEIJING, FUJIAN, STAKE_YUAN, YUNNAN
from drawledger.operators.repeats import distinct_rows
from drawledger.sinks.tables import Written, overwrite_partitions
from drawledger.sources.tables import Source, read_table, read_warehouse_table
from drawledger.workspace import make_scratch_path


def conform_beijing(tickets: DataFrame) -> DataFrame:
    """Deduplicate Beijing terminal rows and map them to the national schema."""
    return distinct_rows(
        tickets,
        col("trasn").alias("serial"),
        current_station_code("traagt").alias("station_id"),
        col("indraw").alias("issue"),
        readable_time("tratime").alias("sold_at"),
        truncate_to_yuan("traamt").alias("amount"),
        (col("iscancel") != 0).alias("cancelled"),
        product_to_game_code().alias("game_code"),
    )


def conform_yunnan(tickets: DataFrame) -> DataFrame:
    """Map Yunnan rows to the national schema.

    Duplicates are kept: the feed has no serials, so identical rows may be separate sales.
    """
    return tickets.select(
        lit(None).cast("string").alias("serial"),
        col("stationid").alias("station_id"),
        col("valid_issue").alias("issue"),
        readable_time("sales_time").alias("sold_at"),
        (whole_number("ordernum") * STAKE_YUAN).alias("amount"),
        lit(False).alias("cancelled"),
        "game_code",
    )


def conform_fujian(tickets: DataFrame) -> DataFrame:
    """Deduplicate Fujian rows and map them to the national schema."""
    return distinct_rows(
        tickets,
        "serial",
        col("agent_id").alias("station_id"),
        col("valid_issue").alias("issue"),
        readable_time("sale_time").alias("sold_at"),
        (whole_number("bet_total") * STAKE_YUAN).alias("amount"),
        is_cancellation().alias("cancelled"),
        "game_code",
    )


def load_national_tickets(
    spark: SparkSession,
    target: str,
    beijing: Source | None = None,
    yunnan: Source | None = None,
    fujian: Source | None = None,
) -> Written:
    """Overwrite only the partitions of provinces whose raw feed is provided.

    No rows are rejected. Unparseable values become null.
    """
    feeds = (
        (BEIJING, beijing, schemas.TERMINAL_TICKETS, conform_beijing),
        (YUNNAN, yunnan, schemas.YUNNAN_TICKETS, conform_yunnan),
        (FUJIAN, fujian, schemas.FUJIAN_TICKETS, conform_fujian),
    )
    province_dfs = {
        province: conform(read_table(spark, source, schema)).withColumn(
            "province", lit(province)
        )
        for province, source, schema, conform in feeds
        if source is not None
    }
    if not province_dfs:
        raise ValueError("give the feed of at least one province")
    tickets = functools.reduce(DataFrame.unionByName, province_dfs.values())
    owned_partitions = [(province,) for province in province_dfs]
    return overwrite_partitions(
        tickets, target, ["province", "game_code"], owned_partitions
    )


def national_ticket_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Conform the warehouse's three feeds into a scratch table and return its tickets."""
    tickets = load_national_tickets(
        spark,
        make_scratch_path(spark, "national_tickets"),
        beijing=read_warehouse_table(spark, warehouse, "terminal_tickets"),
        yunnan=read_warehouse_table(spark, warehouse, "yn_tickets"),
        fujian=read_warehouse_table(spark, warehouse, "fj_tickets"),
    )
    # A null game_code partition means an unknown game only for Beijing; elsewhere, restore ''.
    game_code = coalesce("game_code", when(col("province") != BEIJING, ""))
    return tickets.read().select(
        "province",
        "serial",
        "station_id",
        "issue",
        "sold_at",
        "amount",
        "cancelled",
        game_code.alias("game_code"),
    )
