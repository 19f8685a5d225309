"""Match tickets to draws in the draw calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    lit,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from drawledger.operators.dimensions import deduplicate_issues, join_dimension


def explode_draws(tickets: DataFrame, draw_count: Column) -> DataFrame:
    """Repeat each row with ``step`` from 0 to ``draw_count - 1``, dropping rows with no draws."""
    steps = when(draw_count > 0, sequence(lit(0), draw_count - 1))
    return tickets.withColumn("step", explode(steps))


def sequential_issue(first_issue: str) -> Column:
    """Return the issue number ``first_issue + step``, ignoring year-end rollover."""
    return (col(first_issue).try_cast("bigint") + col("step")).cast("string")


def explode_draws_by_calendar(tickets: DataFrame, issues: DataFrame) -> DataFrame:
    """Explode tickets with ``game_code``, ``sell_issue`` and ``draws`` into one row per ``step``.

    ``valid_issue`` is the issue ``step`` draws after ``sell_issue`` in the game's calendar, across
    year boundaries, or null past the end of the calendar. Tickets whose first issue is not in the
    calendar are dropped.
    """
    calendar_window = Window.partitionBy("game_code").orderBy("sale_end", "issue_pk")
    calendar = issues.withColumn("place", row_number().over(calendar_window))
    start_positions = calendar.groupBy(
        "game_code", col("issue_no").alias("sell_issue")
    ).agg(min_by("place", "issue_pk").alias("first_place"))
    joined_df = join_dimension(tickets, start_positions, ["game_code", "sell_issue"])
    exploded_df = explode_draws(joined_df, col("draws"))
    return join_dimension(
        exploded_df.withColumn("place", col("first_place") + col("step")),
        calendar.select("game_code", "place", col("issue_no").alias("valid_issue")),
        ["game_code", "place"],
        "left",
    ).drop("first_place", "place")


def with_sale_period(
    tickets: DataFrame, issues: DataFrame, issue_column: str
) -> DataFrame:
    """Add ``sale_start`` and ``sale_end``, dropping tickets whose issue is not in the calendar."""
    periods = (
        deduplicate_issues(issues)
        .withColumnRenamed("issue_no", issue_column)
        .drop("issue_pk")
    )
    return join_dimension(tickets, periods, ["game_code", issue_column])


def with_draw_on_sale(tickets: DataFrame, issues: DataFrame) -> DataFrame:
    """Add ``open_issue``: the game's draw that was on sale at ``sold_at``, if any.

    Avoids a range join by equi-joining on game and day, then filtering that day's few draws.
    """
    start = col("sale_start")
    end = col("sale_end")
    sale_dates = when(start < end, sequence(start.cast("date"), end.cast("date")))
    draws_by_day = (
        issues.select(
            "game_code",
            explode(sale_dates).alias("day"),
            struct("issue_pk", "issue_no", start, end).alias("draw"),
        )
        .groupBy("game_code", "day")
        .agg(sort_array(collect_list("draw")).alias("draws_of_day"))
    )
    sold_at = col("sold_at")
    open_draws = F.filter(
        "draws_of_day",
        lambda draw: (draw["sale_start"] <= sold_at) & (sold_at < draw["sale_end"]),
    )
    tickets_with_day = tickets.withColumn("day", sold_at.cast("date"))
    return join_dimension(
        tickets_with_day, draws_by_day, ["game_code", "day"], "left"
    ).select(*tickets.columns, get(open_draws, 0)["issue_no"].alias("open_issue"))
