"""Tests for query plan properties that only affect performance at scale."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, when

from drawledger import schemas
from drawledger.audit.summaries import (
    read_audit_inputs,
    build_draw_lookup,
    filter_by_draw_range,
    summarise_fact,
)
from drawledger.functions.bet_maps import bets_to_maps
from drawledger.operators.dimensions import fits_broadcast, join_dimension
from drawledger.operators.screening import select_rejects
from drawledger.operators.terminal_tickets import validate_terminal_tickets
from drawledger.plans.fact_loads import load_beijing_fact
from drawledger.plans.play_codes import play_code_lookup
from drawledger.plans.provincial_loads import load_fujian_tickets
from drawledger.plans.range_reload import reload_sale_dates
from drawledger.plans.terminal_loads import (
    decode_distinct_tickets,
    load_terminal_tickets,
)
from drawledger.plans.terminal_to_audit import terminal_to_audit_run
from drawledger.quality.tickets import sales_outside_window
from drawledger.reports.bets import digit_game_exposure
from drawledger.session import session_settings
from drawledger.sinks import tables as table_sinks
from drawledger.sinks.loads import screened_once
from drawledger.sinks.tables import overwrite_partitions
from drawledger.sources.tables import read_warehouse_tables
from tests.support import (
    PLAYS,
    to_multiset,
    list_data_files,
    frame,
    report_row,
    make_ticket,
    write_warehouse,
)

SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of the last write to each table, keyed by directory name."""
    plans, original_write = {}, table_sinks._write

    def record_write(df, target, *args):
        plans[target.rpartition("/")[2]] = (
            df._jdf.queryExecution().executedPlan().toString()
        )
        return original_write(df, target, *args)

    monkeypatch.setattr(table_sinks, "_write", record_write)
    return plans


def test_daily_summary_prunes_columns_and_pushes_down_draw_filter(
    spark, warehouse, plan
):
    _, fact_df, issues_df, stations_df = read_audit_inputs(spark, warehouse)
    draws_df = build_draw_lookup(issues_df)
    lines_df = filter_by_draw_range(
        fact_df, draws_df.filter(col("cur_date") == "2019-12-31")
    )
    scan = re.search(
        r"cs_fact.parquet.*\n(.*)\n(.*)",
        plan(summarise_fact(lines_df, draws_df, stations_df)),
    )
    assert re.match(r"PushedFilters: .*GreaterThanOrEqual\(cs_issue_fk", scan[1])
    assert scan[2].count("cs_") == 5


def test_decoding_parses_each_board_once_and_allows_predicate_pushdown(
    spark, warehouse, plan
):
    tickets_df, plays_df = read_warehouse_tables(
        spark, warehouse, "terminal_tickets", "dim_play"
    )
    decoded_df = decode_distinct_tickets(tickets_df, plays_df, "2020-01-01").accepted
    assert plan(decoded_df).count("[0-9]{1,2}){0,19}){0,2}") == 1
    keno_rejects_df = select_rejects(
        validate_terminal_tickets(tickets_df, plays_df), ["traprod"]
    ).filter("traprod = '22'")
    assert "EqualTo(traprod,22)" in plan(keno_rejects_df)


@pytest.mark.parametrize(
    "load, tables",
    [
        (load_terminal_tickets, "terminal_tickets dim_play"),
        (load_fujian_tickets, "fj_tickets dim_play"),
        (load_beijing_fact, "d2_sell dim_issue dim_play dim_station"),
    ],
)
def test_load_scans_source_once(spark, warehouse, target, load, tables):
    source_df, *dimensions = read_warehouse_tables(spark, warehouse, *tables.split())
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    table, rejects = load(
        spark, source_df.mapInArrow(count_rows, source_df.schema), *dimensions, target
    )
    assert table.rows and rejects.rows and rows_read.value == source_df.count()


@pytest.mark.parametrize(("split_size", "most_mb"), [("128m", 16), ("4m", 4)])
def test_cached_partition_size_is_capped_for_large_files(
    spark, target, split_size, most_mb
):
    one_mb_rows = pa.table({"body": [bytes(1024 * 1024)] * 40})
    pq.write_table(
        one_mb_rows,
        target,
        row_group_size=1,
        compression="none",
        write_statistics=False,
    )
    config_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(
        spark, {config_key: split_size, "spark.sql.files.minPartitionNum": "1"}
    ):
        df = spark.read.parquet(target)
        with screened_once(df):
            partition_sizes = [
                size for _, size in df.groupBy(spark_partition_id()).count().collect()
            ]
        assert spark.conf.get(config_key) == split_size
    assert (sum(partition_sizes), max(partition_sizes)) == (40, most_mb)


def test_audit_pipeline_writes_fact_without_rebalancing(spark, tmp_path, write_plans):
    tickets = [make_ticket(), make_ticket(trasn="2")]
    warehouse = write_warehouse(
        tmp_path, terminal_tickets=tickets, draw_reports=[report_row(4)]
    )
    audit_df = terminal_to_audit_run(spark, warehouse)
    assert audit_df.select("tickets", "result").collect() == [(2, "true")]
    assert "REBALANCE" not in write_plans["fact"]


def test_range_reload_shuffles_before_building_maps_and_exploding_draws(
    spark, target, write_plans
):
    raw_df = frame(
        spark,
        schemas.TERMINAL_TICKETS,
        [make_ticket(draws=3)] * 2 + [make_ticket(traamt=None)],
    )
    result = reload_sale_dates(
        spark, raw_df, frame(spark, schemas.PLAYS, PLAYS), target
    )
    assert (result.table.rows, result.rejects.rows) == (3, 1)
    after_cache, before_cache = write_plans["target"].split("InMemoryRelation", 1)
    assert "Exchange" not in after_cache and "REBALANCE" in before_cache


def test_raw_values_are_cached_only_for_rejected_tickets(spark):
    rows = [make_ticket(traamt=amount) for amount in (0.0, -0.0, None, None)]
    raw_df = frame(spark, schemas.TERMINAL_TICKETS, rows)
    *_, validated_df = decode_distinct_tickets(
        raw_df, frame(spark, schemas.PLAYS, PLAYS), "2020-01-01"
    )
    assert not [name for name in validated_df.columns if name.startswith("brd")]
    assert to_multiset(validated_df, "reason", "raw.brd1_4") == to_multiset(
        [(None, None), ("amount", "1 2 3")]
    )


def test_bet_maps_are_built_outside_whole_stage_codegen(spark, plan):
    bet_expr = "struct(1 play_type, '7' bet_number, id times, 1 total_num, 2 bet_cost)"
    tickets_df = spark.range(3, 4).select(
        expr(f"array({bet_expr}, {bet_expr})").alias("bets")
    )
    maps_df = tickets_df.withColumns(bets_to_maps("bets"))
    assert maps_df.first()["times_map"] == {"0": "3", "1": "3"}
    assert plan(maps_df, "simple").splitlines()[1].startswith("Project")


def test_large_dimension_is_salted_instead_of_broadcast(spark, plan):
    fact_df = spark.range(10**9).withColumn("key", col("id") % 3)
    small_df, over_row_limit_df, large_df = (
        spark.range(size).toDF("key") for size in (100, 1_000_001, 10**8)
    )
    assert not fits_broadcast(over_row_limit_df)
    assert "BroadcastHashJoin" in plan(join_dimension(fact_df, small_df, "key"))
    salted_plan = plan(join_dimension(fact_df, large_df, "key"))
    assert "Broadcast" not in salted_plan and re.search(
        r"hashpartitioning\(key#\w+, salt", salted_plan
    )


def test_only_skewed_partition_is_written_by_multiple_tasks(spark, target):
    day = when(col("id") < 10, "small").otherwise("hot")
    df = spark.range(100_000, numPartitions=8).withColumn("day", day)
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        assert overwrite_partitions(df, target, ["day"]).rows == 100_000
    assert len(list_data_files(f"{target}/day=small")) == 1
    assert len(list_data_files(f"{target}/day=hot")) >= 4


def test_aqe_skew_join_splits_identical_rows_that_salting_cannot(
    spark, monkeypatch, plan
):
    monkeypatch.setattr("drawledger.operators.dimensions.BROADCAST_LIMIT_BYTES", 0)
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id < 100, id, 7) AS key"
    )
    dim_df = spark.range(100).groupBy(col("id").alias("key")).count()
    with session_settings(spark, SMALL_PARTITION_SETTINGS):
        total_df = join_dimension(skewed_df, dim_df, "key", "left").agg(F.sum("count"))
        assert total_df.collect() == [(300_000,)]
    assert "skew=true" in plan(total_df)


@pytest.mark.parametrize(
    "report", [play_code_lookup, sales_outside_window, digit_game_exposure]
)
def test_plan_has_no_cartesian_joins_nested_loops_or_python_udfs(
    spark, warehouse, plan, report
):
    assert not re.search("Cartesian|NestedLoop|Python", plan(report(spark, warehouse)))
