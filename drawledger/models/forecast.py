"""Forecast next week's ticket counts per station, as a baseline to detect missing or inflated loads.

Daily counts for a single station are noisy, whereas the network has stable weekly seasonality.
The forecast is therefore top-down: network totals are predicted from weekday means and the recent
level, then allocated by each station's share of network sales since its first sale. The full
history is used, with recent days weighted most heavily.
"""

from __future__ import annotations

from datetime import date
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_add,
    datediff,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from drawledger import schemas
from drawledger.arguments import resolve_run_date
from drawledger.functions.arithmetic import safe_divide
from drawledger.operators.dimensions import join_dimension
from drawledger.operators.terminal_tickets import daily_station_sales
from drawledger.sinks.tables import overwrite_partitions
from drawledger.sources.tables import Source, read_table, read_warehouse_table
from drawledger.workspace import checkpoint_dataframe, make_scratch_path

FIRST_DAY = "2020-01-06"
DAYS_PER_WEEK = 7

# The age at which a day's weight decays to 1/2 for the network level, and to 1/4 for station shares.
LEVEL_HALF_LIFE_DAYS = DAYS_PER_WEEK
SHARE_DECAY_DAYS = 8 * DAYS_PER_WEEK


class Forecast(NamedTuple):
    """Daily forecasts per station and a single row of error metrics against a naive baseline."""

    days: DataFrame
    errors: DataFrame


def forecast_network_totals(history: list[int]) -> list[float]:
    """Forecast the seven daily totals after ``history``, ignoring days before the first sale."""
    first_sale_index = next((i for i, tickets in enumerate(history) if tickets), None)
    if first_sale_index is None:
        return [0.0] * DAYS_PER_WEEK
    totals = dict(
        enumerate(history[first_sale_index:], start=first_sale_index - len(history))
    )
    weekday_means = [
        fmean(
            [
                tickets
                for day, tickets in totals.items()
                if day % DAYS_PER_WEEK == weekday
            ]
            or totals.values()
        )
        for weekday in range(DAYS_PER_WEEK)
    ]
    weights = [0.5 ** (-day / LEVEL_HALF_LIFE_DAYS) for day in totals]
    weighted_sales = sum(
        weight * tickets for weight, tickets in zip(weights, totals.values())
    )
    level = weighted_sales / sum(
        weight * weekday_means[day % DAYS_PER_WEEK]
        for weight, day in zip(weights, totals)
    )
    return [tickets * level for tickets in weekday_means]


def forecast_week(tickets: DataFrame, first_day: date) -> DataFrame:
    """Return ``actual``, ``forecast`` and ``last_week`` counts per station and day for one week."""
    day = col("day")
    counts = checkpoint_dataframe(
        daily_station_sales(tickets)
        .select(
            "station", datediff("sale_date", lit(first_day)).alias("day"), "tickets"
        )
        .filter(day < DAYS_PER_WEEK)
    )
    # Decimal weights make the sums order-independent. Only one total per calendar day is collected.
    weight = F.pow(SHARE_DECAY_DAYS / (SHARE_DECAY_DAYS - day), 2).cast(
        "decimal(13,12)"
    )
    weighted_sales = F.sum(when(day < 0, col("tickets") * weight)).alias("weighted")
    network = (
        counts.filter(day < 0)
        .groupBy("day")
        .agg(F.sum("tickets").alias("tickets"), weighted_sales)
    )
    totals = dict(network.select("day", "tickets").collect())
    history = [totals.get(offset, 0) for offset in range(min(totals, default=0), 0)]

    cumulative_sales = (
        F.sum("weighted").over(Window.orderBy(day.desc())).alias("network_since")
    )
    two_week_sales = collect_list(when(day >= -DAYS_PER_WEEK, struct("day", "tickets")))
    stations = counts.groupBy("station").agg(
        F.min(day).alias("first"),
        weighted_sales,
        map_from_entries(two_week_sales).alias("sold"),
    )
    return (
        join_dimension(
            stations, network.select(day.alias("first"), cumulative_sales), "first"
        )
        .withColumn("share", safe_divide("weighted", "network_since"))
        .select(
            "*",
            posexplode(lit(forecast_network_totals(history))).alias("day", "network"),
        )
        .select(
            "station",
            date_add(lit(first_day), day).alias("sale_date"),
            zeroifnull(try_element_at("sold", day)).alias("actual"),
            (col("share") * col("network")).alias("forecast"),
            zeroifnull(try_element_at("sold", day - DAYS_PER_WEEK)).alias("last_week"),
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of a baseline that repeats last week."""
    return forecasts.agg(
        F.sum("actual").alias("actual"),
        F.sum("forecast").alias("forecast"),
        avg(F.abs(col("forecast") - col("actual"))).alias("forecast_error"),
        avg(F.abs(col("last_week") - col("actual"))).alias("last_week_error"),
    )


def run_sales_forecast(
    spark: SparkSession, source: Source, target: str, first_day: str | date = FIRST_DAY
) -> Forecast:
    """Forecast the week starting on ``first_day`` from earlier sales.

    The ``forecasts`` and ``errors`` tables are written under ``target``, partitioned by week.
    """
    week = resolve_run_date(first_day)

    def write_week_partition(df: DataFrame, table: str) -> DataFrame:
        week_df = df.withColumn("week", lit(week))
        output_table = overwrite_partitions(
            week_df, f"{target}/{table}", ["week"], cluster=False
        )
        return output_table.read().filter(col("week") == week).drop("week")

    tickets = read_table(spark, source, schemas.TERMINAL_TICKETS)
    forecasts = write_week_partition(
        forecast_week(tickets, date.fromisoformat(week)), "forecasts"
    )
    return Forecast(
        forecasts, write_week_partition(forecast_errors(forecasts), "errors")
    )


def station_sales_forecast(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return one week of forecast and actual ticket counts for the warehouse's Beijing stations."""
    tickets = read_warehouse_table(spark, warehouse, "terminal_tickets")
    forecast = run_sales_forecast(spark, tickets, make_scratch_path(spark, "forecast"))
    return forecast.days.drop("last_week")
