"""Integration tests for chained jobs and incremental runs."""

from __future__ import annotations

import json
import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col

from drawledger import schemas
from drawledger.arguments import DateRange
from drawledger.audit.reaudit import reaudit_changed_dates, verdict_history
from drawledger.audit.summaries import load_fact_summary
from drawledger.cli import main
from drawledger.plans import provincial_run
from drawledger.plans.code_migration import migrate_station_codes
from drawledger.plans.compaction import append_decoded_tickets, compact_table
from drawledger.plans.fact_loads import load_beijing_fact, load_provincial_fact
from drawledger.plans.instant_fact import load_instant_fact
from drawledger.plans.layout_import import import_decoded_tickets
from drawledger.plans.provincial_loads import load_fujian_tickets
from drawledger.plans.range_reload import reload_sale_dates
from drawledger.plans.terminal_loads import load_terminal_tickets, read_terminal_tickets
from drawledger.quality.decoded import bet_maps_check
from drawledger.quality.facts import star_control_totals
from drawledger.quality.loads import reconcile_loads, find_uncovered_draws
from drawledger.reports.sales import sales_before_close
from drawledger.sources.tables import Layout, open_table, read_warehouse_table
from tests.support import (
    to_multiset,
    make_bet_maps,
    list_data_files,
    make_decoded_ticket,
    make_fact_line,
    frame,
    make_fujian_ticket,
    make_issues_df,
    plays,
    report_row,
    stations,
    make_ticket,
)

TIMES = [
    "2019-12-30 23:59:59",
    "2019/12/31 00:00:00",
    "2019-12-31 10:00:00",
    "2020/01/01 00:00:00",
]
TIMES += ["2019-12-31 25:00:00", "2019-12-31", None]


@pytest.fixture
def dimensions(spark):
    return make_issues_df(spark), plays(spark), stations(spark)


def test_reports_read_loaded_tables_before_and_after_compaction(
    spark, dimensions, target
):
    decoded_path = f"{target}/d2_sell.parquet"
    for name, dim_df in zip(("dim_issue", "dim_play", "dim_station"), dimensions):
        dim_df.write.parquet(f"{target}/{name}.parquet")
    for day, amount in {"2020-01-01": 2.0, "2020-01-02": 4.0}.items():
        raw_df = frame(
            spark,
            schemas.TERMINAL_TICKETS,
            [make_ticket(traagt="11120001", traamt=amount)],
        )
        load_terminal_tickets(
            spark, raw_df, plays(spark), f"{target}/beijing", run_date=day
        )
        append_decoded_tickets(spark, f"{target}/beijing", decoded_path, day)
    for _ in range(2):
        load_beijing_fact(spark, decoded_path, *dimensions, f"{target}/cs_fact.parquet")
        assert to_multiset(
            bet_maps_check(spark, target), "dt", "map_cost"
        ) == to_multiset([("2020-01-02", 2)])
        assert to_multiset(sales_before_close(spark, target)) == to_multiset(
            [("10002", 10, 2, 2, 4, 1.0)]
        )
        assert to_multiset(
            star_control_totals(spark, target), "n_lines", "kept_lines"
        ) == {(1, 1): 2}
        compact_table(spark, decoded_path)
    assert len(list_data_files(decoded_path)) == 3
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(decoded_path)


def test_warehouse_table_accepts_aliases_and_rejects_missing_columns(spark, target):
    raw_df = frame(spark, schemas.FUJIAN_TICKETS, [make_fujian_ticket(bet_total="9")])
    load_fujian_tickets(spark, raw_df, plays(spark), f"{target}/d2_sell.parquet")
    assert to_multiset(bet_maps_check(spark, target), "dt") == to_multiset(
        [("2020-01-01",)]
    )
    raw_df.drop("serial").write.parquet(f"{target}/fj_tickets.parquet")
    with pytest.raises(schemas.SchemaMismatchError, match="serial is missing"):
        read_warehouse_table(spark, target, "fj_tickets")


def test_partition_name_too_long_error_includes_issue(spark, target):
    tickets_df = frame(
        spark, schemas.DECODED_TICKETS, [make_decoded_ticket(valid_issue="7/" * 63)]
    )
    with pytest.raises(PySparkException, match="too long to name a partition: 7/7/"):
        migrate_station_codes(spark, tickets_df, target)


def test_adjacent_date_ranges_match_each_ticket_once_and_are_pushed_down(
    spark, warehouse, capsys
):
    raw_df = frame(
        spark, schemas.TERMINAL_TICKETS, [make_ticket(tratime=time) for time in TIMES]
    )
    bounds = [None, "2019-12-31", "2020-01-01", None]
    expected = TIMES[:1] + TIMES[4:], TIMES[1:3], TIMES[3:4]
    for start, end, times in zip(bounds, bounds[1:], expected):
        result_df = read_terminal_tickets(spark, raw_df, None, DateRange(start, end))
        assert to_multiset(result_df, "tratime") == to_multiset(zip(times))
    stored_df = read_warehouse_table(spark, warehouse, "terminal_tickets")
    stored_df.filter(DateRange("2019-12-31").holds("tratime")).explain("formatted")
    assert "GreaterThanOrEqual(tratime,2019/12/31)" in capsys.readouterr().out


def test_range_reload_deletes_stale_rows_only_within_range(spark, target):
    def reload(rows: list[dict], **bounds):
        raw_df = frame(spark, schemas.TERMINAL_TICKETS, rows)
        return reload_sale_dates(spark, raw_df, plays(spark), target, **bounds)

    reload(
        [
            make_ticket(tratime=time, traamt=amount)
            for time in TIMES
            for amount in (2.0, None)
        ]
    )
    out_of_range_files = list_data_files(
        f"{target}/game_code=10002/sale_date=2020-01-01"
    )
    result = reload([make_ticket(tratime=TIMES[0])], end="2020-01-01")
    assert to_multiset(result.table.read(), "order_datetime") == to_multiset(
        [(TIMES[0],), (TIMES[3],)]
    )
    assert to_multiset(result.rejects.read(), "tratime", "reason") == to_multiset(
        [(TIMES[3], "amount")]
    )
    assert (
        list_data_files(f"{target}/game_code=10002/sale_date=2020-01-01")
        == out_of_range_files
    )


def test_loads_and_imports_catalog_tables_with_schema_mappings(
    spark, dimensions, tmp_path
):
    rows = [
        make_decoded_ticket(dt="", game_id=0),
        make_decoded_ticket(province="35", game_id=0),
    ]
    tickets_df = frame(spark, schemas.DECODED_TICKETS, rows)
    table_name = f"t_{uuid.uuid4().hex}"
    legacy_df = tickets_df.withColumnsRenamed(
        {"operator_id": "clerk", "game_code": "lottery"}
    )
    legacy_df.filter("province = '11'").drop("province").write.saveAsTable(
        f"{table_name}_city"
    )
    legacy_df.filter("province = '35'").drop("game_id").write.saveAsTable(
        f"{table_name}_rest"
    )
    renames = {"clerk": "operator_id", "lottery": "game_code"}
    beijing_mapping = Layout(renames, {"province": "11"})
    provincial_mapping = Layout(renames, {"game_id": 0})
    sources = {
        f"{table_name}_city": beijing_mapping,
        f"{table_name}_rest": provincial_mapping,
    }
    for load_fact, (source, mapping) in zip(
        (load_beijing_fact, load_provincial_fact), sources.items()
    ):
        fact, _ = load_fact(
            spark, source, *dimensions, f"{tmp_path}/{source}", layout=mapping
        )
        assert fact.rows == 1

    with pytest.raises(schemas.SchemaMismatchError, match="game_id is missing"):
        import_decoded_tickets(
            spark, sources | {f"{table_name}_rest": Layout(renames)}, table_name
        )
    with pytest.raises(schemas.SchemaMismatchError, match="province is given twice"):
        import_decoded_tickets(
            spark, {f"{table_name}_rest": beijing_mapping}, table_name
        )
    assert not spark.catalog.tableExists(table_name)
    import_decoded_tickets(spark, sources, table_name)
    (tmp_path / "again.json").write_text(
        json.dumps({f"{table_name}_rest": vars(provincial_mapping)})
    )
    main(
        f"import-decoded-tickets --sources {tmp_path}/again.json --target {table_name}".split(),
        spark,
    )
    assert to_multiset(spark.table(table_name), *tickets_df.columns) == to_multiset(
        tickets_df
    )


def test_instant_fact_overwrites_only_instant_lines_and_feeds_audit_summary(
    spark, dimensions, tmp_path
):
    def make_movement(
        code,
        sold_type="1",
        machine="1112000101",
        cost="5.5",
        time="2020-01-01 08:00:00",
    ):
        columns = "jkp_code", "jkp_sold_type", "jkp_to_machine", "jkp_cost", "jkp_date"
        return dict(zip(columns, (code, sold_type, machine, cost, time)))

    rows = [
        make_movement("back"),
        make_movement("back", "3"),
        make_movement("moved on"),
        make_movement("moved on", "2"),
    ]
    rows += [
        make_movement("tied", cost="10"),
        make_movement("tied", cost="9"),
        make_movement(None),
    ]
    rows += [
        make_movement("tied", machine=None, cost="20"),
        make_movement("moved on", "3", time="later"),
    ]
    issue_row = (
        6420200101,
        "64",
        "20200101",
        "2020年01月01日",
        "2020年01月01日",
        "即开型-即开票",
    )
    issues_df = frame(spark, schemas.ISSUES, [issue_row])
    fact_path = str(tmp_path / "fact")
    draw_tickets_df = frame(spark, schemas.DECODED_TICKETS, [make_decoded_ticket()])
    load_provincial_fact(spark, draw_tickets_df, *dimensions, fact_path, provinces="11")
    instant_df = frame(spark, schemas.INSTANT_TICKETS, rows * 2)
    for run_date in ("2020-01-01", "2020-01-02"):
        result = load_instant_fact(
            spark, instant_df, issues_df, *dimensions[1:], fact_path, run_date
        )
    assert to_multiset(
        open_table(spark, fact_path), "cs_ticket_code", "cs_ticket_price", "cs_cp_fk"
    ) == to_multiset([("1", 2, 1), ("moved on", 5, -1), ("tied", 10, -1)])
    assert to_multiset(result.rejects.read(), "reason") == {("code",): 2, ("date",): 2}
    summary = load_fact_summary(
        spark, fact_path, issues_df, stations(spark), str(tmp_path / "summary")
    )
    assert to_multiset(summary.read(), "game_name", "total_price") == to_multiset(
        [("即开票", Decimal("15.5"))]
    )


def test_late_cancellation_removes_sale_when_failed_run_is_retried(
    spark, dimensions, target, monkeypatch
):
    etl_date_by_serial = {"1": "d1", "": "d1", "2": "d2"}
    rows = [
        make_fujian_ticket(serial=serial, etl_date=day)
        for serial, day in etl_date_by_serial.items()
    ]
    rows += [
        make_fujian_ticket(serial=serial, etl_date="d3", cancel_flag="1")
        for serial in ("1", "")
    ]
    feed_df = frame(
        spark,
        schemas.FUJIAN_TICKETS,
        [*rows, make_fujian_ticket(etl_date="d3", bet_type="")],
    )

    def run_pipeline(etl_dates: str):
        inputs = None, feed_df, *dimensions
        return provincial_run.run_provincial_days(
            spark, *inputs, target, "35", etl_dates
        )

    assert run_pipeline("d1,d2").fact.rows == 3
    unaffected_files = list_data_files(f"{target}/fact/province=35/etl_date=d2")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(provincial_run, "build_fact", None)
        run_pipeline("d3")
    result = run_pipeline("d3")
    assert to_multiset(result.fact.read(), "cs_ticket_code") == to_multiset(
        [("",), ("2",)]
    )
    assert list_data_files(f"{target}/fact/province=35/etl_date=d2") == unaffected_files
    assert json.loads(result.decoding_rejects.read().first().raw)["bet_type"] == ""
    columns = (
        "etl_date",
        "raw_rows",
        "cancelled_rows",
        "withdrawn_rows",
        "tickets",
        "rejected_rows",
    )
    assert to_multiset(
        provincial_run.reconcile_row_counts(result), *columns
    ) == to_multiset(
        [("d1", 2, 0, 1, 1, 0), ("d2", 1, 0, 0, 1, 0), ("d3", 3, 2, 0, 0, 1)]
    )


def test_reconcile_loads_assigns_status_for_each_discrepancy_type(spark):
    counts_by_status = {
        "balanced": (2, 2),
        "skipped": (1, 0),
        "no_source": (0, 1),
        "doubled": (2, 4),
    }
    counts_by_status["differs"] = (2, 3)
    tickets = [
        make_decoded_ticket(dt="balanced", valid_issue="2021001"),
        make_decoded_ticket(status="1"),
    ]
    fact_lines = []
    for status, (source_count, loaded_count) in counts_by_status.items():
        tickets += [
            make_decoded_ticket(
                dt=status, serial=None, total_cost=6, **make_bet_maps(2, 4)
            )
        ] * source_count
        bet_lines = [(None, 0, 1, 2, "6.00"), (None, 1, 0, 4, "0")]
        fact_lines += [
            ("11", status, "10002", *line) for line in bet_lines
        ] * loaded_count
    result_df = reconcile_loads(
        frame(spark, schemas.DECODED_TICKETS, tickets),
        frame(spark, schemas.FEED_FACT, fact_lines),
    )
    assert to_multiset(result_df, col("etl_date") == col("status")) == {(True,): 5}
    assert to_multiset(
        result_df, "excluded_rows", "due_total", "missing_lines", "surplus_lines"
    ) == to_multiset(
        [(1, 12, 0, 0), (0, 6, 2, 0), (0, 0, 0, 2), (0, 12, 0, 4), (0, 12, 0, 2)]
    )


def test_uncovered_draw_is_reported_from_its_close_time(spark):
    fact_df = frame(spark, schemas.FACT, [make_fact_line()])
    report_df = frame(
        spark, schemas.DRAW_REPORTS, [report_row(provinceid="40", drawnumber="2020001")]
    )

    def collect_uncovered(as_of: str):
        uncovered_df = find_uncovered_draws(
            make_issues_df(spark), fact_df, stations(spark), report_df, as_of
        )
        return to_multiset(uncovered_df, "area", "issue_no", "last_covered_end")

    before_close = collect_uncovered("2020-01-01 19:59:59")
    at_close = collect_uncovered("2020-01-01 20:00:00")
    assert before_close == to_multiset([("50", "2019365", None)])
    assert at_close - before_close == to_multiset(
        [("11", "2020001", datetime(2019, 12, 31, 20))]
    )
