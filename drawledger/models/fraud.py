"""Rank stations for fraud inspection by combining five signals.

Each signal counts a station's events relative to its exposure (the number of opportunities for
them). It is compared with the rate across all stations in the same feed, using a statistic that
grows with both effect size and sample size. This keeps a station from ranking high just because it
is large, or tiny with a single event. A high rank is a reason to investigate, not proof of fraud.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    max_by,
    sqrt,
    struct,
    when,
)

from drawledger.functions.arithmetic import safe_divide, sum_or_zero
from drawledger.functions.boards import product_to_game_code
from drawledger.functions.codes import current_station_code, machine_to_station_code
from drawledger.functions.fujian import is_cancellation
from drawledger.functions.parsing import is_whole_number, is_non_empty, truncate_to_yuan
from drawledger.functions.times import period_start, readable_time
from drawledger.operators.dimensions import join_dimension
from drawledger.operators.draws import with_sale_period
from drawledger.operators.ranking import with_overall_rank
from drawledger.operators.repeats import distinct_rows
from drawledger.operators.runs import (
    MIN_BURST_TICKETS,
    SESSION_GAP_SECONDS,
    is_burst,
    sessionize_sales,
)
from drawledger.quality.feeds import get_counter_sequence
from drawledger.quality.packs import get_subsequent_movements
from drawledger.reports.stations import clerk_cancellations
from drawledger.sources.tables import read_warehouse_tables
from drawledger.workspace import checkpoint_dataframe, stage_to_parquet

FRAUD_SIGNALS = (
    "cancellations",
    "sales_after_close",
    "bursts",
    "counter_gaps",
    "custody_breaks",
)
HOUR_SECONDS = 3600


def _aggregate_signal(
    df: DataFrame,
    signal: str,
    events: Column,
    chances: Column | int = 1,
    baseline: Column | int = 0,
) -> DataFrame:
    """Aggregate one signal per ``station``. ``baseline`` is the event count expected by chance."""
    return df.groupBy("station", lit(signal).alias("sign")).agg(
        sum_or_zero(events.cast("bigint")).alias("events"),
        sum_or_zero(lit(chances)).alias("chances"),
        lit(baseline).cast("double").alias("usual"),
    )


def _union_signals(feed: str, *signals: DataFrame) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, signals).withColumn(
        "feed", lit(feed)
    )


def _after_close_signal(sales: DataFrame, issues: DataFrame) -> DataFrame:
    is_late = col("sold_at") >= col("sale_end")
    return _aggregate_signal(
        with_sale_period(sales, issues, "issue"), "sales_after_close", is_late
    )


def _burst_signal(sales: DataFrame) -> DataFrame:
    """Count bursts per station, along with the number expected by chance.

    In busy hours, unrelated customers who arrive within a minute of each other also form bursts.
    """
    hourly_counts = (
        sessionize_sales(sales)
        .groupBy("station", period_start("first_at", HOUR_SECONDS))
        .agg(count(lit(1)).alias("runs"), count_if(is_burst()).alias("bursts"))
    )
    arrival_probability = (col("runs") - 1) * SESSION_GAP_SECONDS / HOUR_SECONDS
    expected_bursts = F.sum(
        col("runs") * F.pow(arrival_probability, MIN_BURST_TICKETS - 1)
    )
    return _aggregate_signal(
        hourly_counts, "bursts", col("bursts"), col("runs"), expected_bursts
    )


def compute_beijing_signals(tickets: DataFrame, issues: DataFrame) -> DataFrame:
    """Count cancellations, sales after close and bursts per station in the terminal feed."""
    deduplicated = distinct_rows(
        tickets.filter(is_non_empty("traagt")),
        current_station_code("traagt").alias("station"),
        readable_time("tratime").alias("sold_at"),
        truncate_to_yuan("traamt").alias("amount"),
        product_to_game_code().alias("game_code"),
        col("indraw").alias("issue"),
        "iscancel",
    )
    staged_tickets = stage_to_parquet(deduplicated, "terminal_sales")
    sales = staged_tickets.filter(col("iscancel") == 0).dropna(
        subset=["sold_at", "amount"]
    )
    return _union_signals(
        "beijing",
        _aggregate_signal(staged_tickets, "cancellations", col("iscancel") != 0),
        _after_close_signal(sales, issues),
        _burst_signal(sales),
    )


def compute_fujian_signals(tickets: DataFrame, issues: DataFrame) -> DataFrame:
    """Count cancellations, sales after close and counter gaps per station in the Fujian feed."""
    clerks = clerk_cancellations(tickets).withColumnRenamed("agent_id", "station")
    counters = get_counter_sequence(tickets).withColumnRenamed("agent_id", "station")
    sales = distinct_rows(
        tickets.filter(is_non_empty("agent_id") & ~is_cancellation()).drop("etl_date"),
        col("agent_id").alias("station"),
        readable_time("sale_time").alias("sold_at"),
        col("valid_issue").alias("issue"),
        "game_code",
    )
    return _union_signals(
        "fujian",
        _aggregate_signal(
            clerks, "cancellations", col("cancelled"), chances=col("tickets")
        ),
        _after_close_signal(sales, issues),
        _aggregate_signal(
            counters, "counter_gaps", col("counter") > col("previous.counter") + 1
        ),
    )


def compute_pack_signals(movements: DataFrame) -> DataFrame:
    """Count custody breaks against both the sending and the holding station, excluding depots."""
    parties = array_distinct(array("sender", "expected_sender"))
    transfers = (
        get_subsequent_movements(movements)
        .withColumn("terminal", explode(parties))
        .withColumn(
            "station", current_station_code(machine_to_station_code("terminal"))
        )
        .filter(is_whole_number("station"))
    )
    is_custody_break = col("sender") != col("expected_sender")
    return _union_signals(
        "packs", _aggregate_signal(transfers, "custody_breaks", is_custody_break)
    )


def rank_by_signals(signals: DataFrame) -> DataFrame:
    """Return each station's rank (``place``), ``score``, ``main_sign`` and event count per signal.

    A signal's weight is its Poisson deviance from the feed's rate, or 0 if it does not exceed that
    rate. The score is the square root of the summed weights, so it is comparable to a z-score.
    """
    signals = checkpoint_dataframe(signals)
    events = col("events")
    expected = col("expected")
    excess_events = greatest(F.sum(events) - F.sum("usual"), lit(0))
    rates = signals.groupBy("feed", "sign").agg(
        safe_divide(excess_events, F.sum("chances")).alias("rate")
    )
    deviance = 2 * (events * log(safe_divide(events, expected)) - (events - expected))
    weighted_signals = (
        join_dimension(signals, rates, ["feed", "sign"])
        .withColumn("expected", col("usual") + col("chances") * col("rate"))
        .withColumn("weight", greatest(when(events > expected, deviance), lit(0.0)))
    )
    score = F.round(sqrt(F.sum("weight")), 2)
    stations = weighted_signals.groupBy("station").agg(
        score.alias("score"),
        when(score > 0, max_by("sign", struct("weight", "sign"))).alias("main_sign"),
        *(
            sum_or_zero(when(col("sign") == signal, events)).alias(signal)
            for signal in FRAUD_SIGNALS
        ),
    )
    ranked = with_overall_rank(checkpoint_dataframe(stations), "score", "place")
    return ranked.select("place", *stations.columns)


def rank_stations(
    terminal_tickets: DataFrame,
    fujian_tickets: DataFrame,
    movements: DataFrame,
    issues: DataFrame,
) -> DataFrame:
    """Rank stations across all three feeds, highest fraud score first."""
    signals = compute_beijing_signals(terminal_tickets, issues).unionByName(
        compute_fujian_signals(fujian_tickets, issues)
    )
    return rank_by_signals(
        signals.unionByName(compute_pack_signals(movements))
    ).orderBy("place", "station")


def station_fraud_ranking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank the warehouse's stations by inspection priority."""
    table_names = ("terminal_tickets", "fj_tickets", "pack_sales", "dim_issue")
    return rank_stations(*read_warehouse_tables(spark, warehouse, *table_names))
