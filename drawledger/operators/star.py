"""Join dimensions to fact lines, or to aggregates that retain the fact table's foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from drawledger.operators.dimensions import join_dimension


def with_draw(df: DataFrame, issues: DataFrame, how: str = "inner") -> DataFrame:
    """Add the issue dimension columns for the draw played."""
    issue_lookup = issues.withColumnRenamed("issue_pk", "cs_issue_fk")
    return join_dimension(df, issue_lookup, "cs_issue_fk", how)


def with_station(df: DataFrame, stations: DataFrame, how: str = "inner") -> DataFrame:
    """Add the station dimension columns for the selling station."""
    return join_dimension(
        df, stations.withColumnRenamed("s_pk", "cs_s_fk"), "cs_s_fk", how
    )


def with_play(df: DataFrame, plays: DataFrame, how: str = "inner") -> DataFrame:
    """Add the play dimension columns."""
    return join_dimension(
        df, plays.withColumnRenamed("cp_pk", "cs_cp_fk"), "cs_cp_fk", how
    )


def with_draw_and_station(
    totals: DataFrame, issues: DataFrame, stations: DataFrame
) -> DataFrame:
    """Inner-join totals per draw and station to the issue and station dimensions."""
    station_lookup = stations.withColumnRenamed("s_pk", "cs_s_fk")
    return join_dimension(
        with_draw(totals, issues), station_lookup, "cs_s_fk", skewed=False
    )
