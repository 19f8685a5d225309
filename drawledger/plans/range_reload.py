"""Reload the decoded Beijing table by sale date range.

Tickets are partitioned by sale date rather than load date, so adjacent, overlapping and repeated
runs store each ticket exactly once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from drawledger import schemas
from drawledger.arguments import (
    DateRange,
    Selection,
    normalize_selection,
    resolve_run_date,
)
from drawledger.functions.arithmetic import sum_or_zero
from drawledger.functions.bet_maps import map_cost
from drawledger.functions.times import format_date, readable_time
from drawledger.games import TERMINAL_GAMES, terminal_products
from drawledger.operators.terminal_tickets import validate_distinct_tickets
from drawledger.plans.terminal_loads import (
    read_terminal_tickets,
    split_validated_tickets,
)
from drawledger.session import session_settings, cap_size_settings
from drawledger.sinks.loads import LoadResult, screened_once, write_load
from drawledger.sinks.tables import clear_stale_partitions, list_partitions
from drawledger.sources.tables import Source, read_table, read_warehouse_tables
from drawledger.workspace import make_scratch_path

RANGE_KEYS = ["game_code", "sale_date"]

# Decoding and writing are expensive per shuffled byte. At Spark's default partition size, straggler
# tasks at the end of each stage would leave most cores idle.
PARTITION_SIZE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024 * 1024
}

# The cached tickets are mostly ids, serials and bets, which the cache's encodings cannot compress.
UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

# (run date, start, end) for each trial run, covering overlapping, adjacent and repeated ranges.
TRIAL_RUNS = (
    ("2019-12-16", None, "2019-12-16"),
    ("2020-01-01", "2019-12-12", "2020-01-01"),
    ("2020-01-20", "2020-01-01", None),
    ("2020-01-01", "2019-12-12", "2020-01-01"),
)


def reload_sale_dates(
    spark: SparkSession,
    source: Source,
    plays: Source,
    target: str,
    games: Selection = None,
    start: str | date | None = None,
    end: str | date | None = None,
    run_date: str | date | None = None,
) -> LoadResult:
    """Overwrite the decoded tickets and rejects for sale dates in ``[start, end)``.

    Tickets with an unparseable timestamp have no sale date and are only included in runs without
    a ``start``.
    """
    date_range = DateRange.of(start, end)
    tickets = validate_distinct_tickets(
        read_terminal_tickets(spark, source, games, date_range),
        read_table(spark, plays, schemas.PLAYS),
    )
    # Rebalance before adding the maps and draws, to minimize the amount of shuffled data.
    with_sale_date = tickets.withColumn(
        "sale_date", format_date(readable_time("tratime"))
    )
    decoded, rejects, validated = split_validated_tickets(
        with_sale_date.hint("rebalance", *RANGE_KEYS),
        resolve_run_date(run_date),
        keep=("sale_date",),
    )
    settings = UNCOMPRESSED_CACHE_CONF | cap_size_settings(spark, PARTITION_SIZE_CONF)
    with session_settings(spark, settings), screened_once(validated):
        load = write_load(decoded, rejects, target, RANGE_KEYS, cluster=False)
    products = terminal_products(normalize_selection(games))
    loaded_games = {(game.code,) for game in TERMINAL_GAMES if game.product in products}
    for table in load:
        partitions = list_partitions(table, loaded_games)
        clear_stale_partitions(
            table, [(game, day) for game, day in partitions if day in date_range]
        )
    return load


def sale_date_totals(load: LoadResult) -> DataFrame:
    """Compute control totals per sale date and game, with their last run's date as ``dt``."""
    stored = load.table.read().select(
        *RANGE_KEYS, "dt", "total_cost", map_cost().alias("bet_cost")
    )
    rejects = load.rejects.read().select(*RANGE_KEYS, "dt", "reason")
    measures = {
        "rejected_rows": count("reason"),
        "n_rows": count_if(isnull("reason")),
        "total_cost": F.sum("total_cost"),
        "bet_cost": F.sum("bet_cost"),
    }
    # max() on a string column forces a sort-based aggregation, so pre-aggregate per run.
    run_totals = (
        stored.unionByName(rejects, allowMissingColumns=True)
        .groupBy(*RANGE_KEYS, "dt")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return run_totals.groupBy(
        col("sale_date").cast("date").alias("sale_date"), "game_code"
    ).agg(
        F.max("dt").alias("dt"), *(sum_or_zero(name).alias(name) for name in measures)
    )


def terminal_range_reload(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the warehouse's raw tickets into a scratch table by date range and return its totals."""
    inputs = read_warehouse_tables(spark, warehouse, "terminal_tickets", "dim_play")
    target = make_scratch_path(spark, "decoded_tickets")
    for run_date, start, end in TRIAL_RUNS:
        load = reload_sale_dates(
            spark, *inputs, target, start=start, end=end, run_date=run_date
        )
    return sale_date_totals(load)
