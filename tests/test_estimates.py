"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, when

from drawledger import schemas
from drawledger.functions import duckdb_sql as sql
from drawledger.reports import estimates
from tests.support import make_fact_line, run_sql, make_ticket


def generate_rows(spark, schema, template: dict, num_rows: int, **overrides):
    """Generate copies of a template row, overriding columns with expressions on a sequential ``id``."""
    columns = {
        field.name: lit(template.get(field.name)).cast(field.dataType)
        for field in schema
    }
    return (
        spark.range(num_rows, numPartitions=8)
        .withColumns(columns | overrides)
        .drop("id")
    )


def test_station_and_ticket_counts_are_within_tolerance_at_every_rollup_level(
    spark, rough_warehouse
):
    exact = run_sql(
        rough_warehouse,
        """SELECT game_code, left(etl_date, 7), count(*), count(DISTINCT nullif(cs_s_fk, -1)),
            count(DISTINCT nullif(cs_ticket_code, '')) FROM cs_fact GROUP BY ROLLUP (1, 2)""",
    ).fetchall()
    estimated = estimates.approx_active_stations(spark, rough_warehouse).collect()
    assert {row[:3] for row in estimated} == {row[:3] for row in exact}
    exact_counts = {row[:2]: row[3:] for row in exact}
    for row in estimated:
        assert row[3:] == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=2)


def test_daily_sketches_have_bounded_size_and_deduplicate_stations(spark, target):
    fact_df = generate_rows(
        spark,
        schemas.FACT,
        make_fact_line(),
        300_000,
        cs_s_fk=col("id") % 50_000,
        cs_ticket_code=col("id").cast("string"),
        etl_date=concat(lit("2020-01-0"), col("id") % 3 + 1),
    )
    sketches_df = estimates.store_activity_sketches(spark, fact_df, target).read()
    assert sketches_df.agg(F.max(length("ticket_sketch"))).first()[0] < 17_000
    for row in estimates.estimate_activity(sketches_df).collect():
        assert (row.stations, row.tickets) == pytest.approx((50_000, 300_000), rel=0.05)


def test_quantiles_are_within_rank_error_bounds(spark, rough_warehouse):
    query = f"""SELECT traprod, list_sort(list({sql.AMOUNT_YUAN})) FROM {sql.DISTINCT_TICKETS}
        WHERE iscancel = 0 AND {sql.IS_VALID_AMOUNT} GROUP BY 1"""
    amounts = dict(run_sql(rough_warehouse, query).fetchall())
    estimated = estimates.approx_ticket_amount_quantiles(
        spark, rough_warehouse
    ).collect()
    assert len(estimated) == len(amounts) * len(estimates.PERCENTS)
    for product, percentile, count, amount in estimated:
        assert count == len(amounts[product]) and amount in amounts[product]
        assert (
            bisect_left(amounts[product], amount)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            bisect_right(amounts[product], amount)
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_popular_boards_match_exact_counts(spark, rough_warehouse):
    exact = run_sql(
        rough_warehouse,
        f"""SELECT traprod, bettype, numbers, sum(count(*)) OVER (PARTITION BY traprod), count(*)
        FROM {sql.slots("terminal_tickets")}
        WHERE iscancel = 0 AND numbers <> '' AND {sql.GAME_CODE} IS NOT NULL GROUP BY 1, 2, 3""",
    ).fetchall()
    estimated = estimates.approx_popular_boards(spark, rough_warehouse).collect()
    assert set(estimated) == {
        row for row in exact if row[4] >= estimates.MIN_BOARD_SHARE * row[3]
    }


def test_finds_frequent_board_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    numbers = when(row_id % 500 == 0, "often").when(row_id % 1100 == 1, "seldom")
    tickets_df = generate_rows(
        spark,
        schemas.TERMINAL_TICKETS,
        make_ticket(),
        400_000,
        brd1_4=numbers.otherwise(row_id.cast("string")),
    )
    (board,) = estimates.find_frequent_boards(tickets_df).collect()
    assert (board.numbers, board.product_boards) == ("often", 400_000)
    assert board.plays == pytest.approx(800, abs=200)
