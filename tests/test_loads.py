"""Tests for load job output: schema, partitioning, rejects, load scope and reruns."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from drawledger import schemas
from drawledger.functions.bet_maps import bets_to_maps
from drawledger.operators.screening import RejectedTicketError
from drawledger.plans.code_migration import (
    migrate_mixed_station_codes,
    migrate_station_codes,
)
from drawledger.plans.fact_loads import load_beijing_fact, load_provincial_fact
from drawledger.plans.file_arrivals import collect_daily_files, poll_recent_files
from drawledger.plans.file_loads import decode_ticket_files, ingest_ticket_files
from drawledger.plans.national_table import load_national_tickets
from drawledger.plans.pack_load import load_instant_tickets
from drawledger.plans.provincial_loads import load_fujian_tickets
from drawledger.plans.sql_export import export_statement
from drawledger.plans.terminal_loads import (
    append_legacy_tickets,
    backfill_keno_tickets,
    load_terminal_tickets,
)
from drawledger.plans.ticket_tables import convert_maps_to_list, reload_issues
from drawledger.sources.tables import read_fact
from tests.support import (
    to_multiset,
    list_data_files,
    make_decoded_ticket,
    make_delivery,
    frame,
    make_fujian_ticket,
    make_issues_df,
    plays,
    stations,
    make_ticket,
    make_ticket_line,
)


def partitions(table_path: str) -> set[str]:
    return {str(Path(file).parent) for file in list_data_files(table_path)}


def make_terminal_df(spark, *rows):
    return frame(spark, schemas.TERMINAL_TICKETS, rows)


def make_decoded_df(spark, *rows):
    return frame(spark, schemas.DECODED_TICKETS, rows)


def make_fujian_df(spark, *rows):
    return frame(spark, schemas.FUJIAN_TICKETS, rows)


def test_multi_draw_ticket_has_one_row_per_draw_with_contiguous_map_keys(spark, target):
    ticket = make_ticket(
        ("2000", "2", "1 2 3"), None, ("2000", "03", "1 2 3 4"), draws=2, traamt=57.9
    )
    result = load_terminal_tickets(
        spark, make_terminal_df(spark, ticket, ticket), plays(spark), target, "pck3"
    )
    first, second = result.table.read().orderBy("valid_issue").collect()
    assert result.table.schema.names == schemas.DECODED_TICKETS.names
    assert (first.valid_issue, second.valid_issue, first.id) == (
        "2019365",
        "2019366",
        second.id,
    )
    assert (first.total_cost, first.order_num, first.dt) == (
        28,
        14,
        date.today().isoformat(),
    )
    assert [first[name] for name in schemas.BET_MAP_COLUMNS] == [
        {"0": "1", "1": "1"},
        {"0": "1 2 3", "1": "1 2 3 4"},
        {"0": "2", "1": "3"},
        {"0": "1", "1": "4"},
        {"0": "4", "1": "24"},
    ]


def test_rejects_preserve_raw_values_and_are_cleared_after_correction(spark, target):
    def run_load(*rows, run_date="2020-01-01"):
        return load_terminal_tickets(
            spark, make_terminal_df(spark, *rows), plays(spark), target, None, run_date
        )

    invalid_ticket = make_ticket(("2000", "1", "1 x 3"), trasn="2")
    run_load(make_ticket(trasn="0"), run_date="2019-12-31")
    for _ in range(2):
        result = run_load(make_ticket(), invalid_ticket, invalid_ticket)
        assert to_multiset(result.table.read(), "serial") == to_multiset(
            [("0",), ("1",)]
        )
        assert to_multiset(result.rejects.read(), "brd1_4", "reason") == to_multiset(
            [("1 x 3", "board")]
        )
    result = run_load(make_ticket(), make_ticket(trasn="2"))
    assert (result.table.read().count(), result.rejects.read().count()) == (3, 0)


def test_keno_backfill_stops_at_cutoff_and_uses_central_issue(spark, target):
    keno = make_ticket(
        ("10", "1", "1 2 3 4 5 6 7 8 9 10"), traprod="22", externaldraw="7", draws=5
    )
    source_df = make_terminal_df(
        spark, keno, keno | {"tratime": "2020-02-01 00:00:00"}, make_ticket()
    )
    result = backfill_keno_tickets(
        spark, source_df, plays(spark), target, "2020-02-01", "2020-03-01"
    )
    assert result.table.rows == 1
    assert partitions(target) == {"dt=2020-03-01/game_code=K880/issue=7"}


def test_legacy_tickets_are_appended(spark, target):
    board = {"brd2bettype": "101", "brd2multiple": "1", "brd2board": "1 2 3 4 5 6$7"}
    valid_ticket = {
        "tratime": datetime(2019, 3, 10, 2, 30),
        "traamt": 2.0,
        "brd1bettype": "",
        **board,
    }
    source_df = frame(
        spark, schemas.LEGACY_TICKETS, [valid_ticket, valid_ticket | {"tratime": None}]
    )
    append_legacy_tickets(spark, source_df, plays(spark), target)
    initial_files = list_data_files(target)
    result = append_legacy_tickets(spark, source_df, plays(spark), target)
    assert initial_files < list_data_files(target)
    assert to_multiset(result.table.read(), "order_datetime") == to_multiset(
        [("2019-03-10 02:30:00.0",)] * 2
    )
    assert to_multiset(result.rejects.read(), "reason") == to_multiset([("time",)] * 2)


def test_file_ingestion_is_idempotent_and_quarantines_invalid_lines(spark, target):
    body = "\n".join([make_ticket_line(), "cut,short", make_ticket_line(draws=0)])
    files_df = frame(
        spark,
        schemas.LANDED_FILES,
        [make_delivery(1, body), make_delivery(2, body, folder="/x")],
    )
    for _ in range(2):
        result = ingest_ticket_files(spark, files_df, "/in,/other", target)
        assert to_multiset(result.table.read(), "file_id", "line_no") == to_multiset(
            [(1, 1), (1, 3)]
        )
        assert to_multiset(result.rejects.read(), "line_no", "text") == to_multiset(
            [(2, "cut,short")]
        )
    result = decode_ticket_files(
        spark, files_df, "/in", plays(spark), f"{target}_decoded"
    )
    assert to_multiset(result.rejects.read(), "line_no", "reason") == to_multiset(
        [(2, "field_count"), (3, "draws")]
    )


def test_rerun_overwrites_only_requested_date(spark, target):
    def make_files_df(*rows):
        return frame(spark, schemas.LANDED_FILES, rows)

    old_file = make_delivery(1, "old")
    today_file = make_delivery(2, "today", mtime=datetime.now())
    assert (
        collect_daily_files(
            spark, make_files_df(old_file, today_file), "/in", target
        ).rows
        == 1
    )
    collect_daily_files(spark, make_files_df(old_file), "/in", target, "2020-01-01")
    table = collect_daily_files(
        spark,
        make_files_df(old_file, make_delivery(3, "new")),
        "/in",
        target,
        "2020-01-01",
    )
    assert to_multiset(table.read(), "body", "deliveries") == to_multiset(
        [("today", 1), ("new", 2)]
    )


def test_polling_window_around_run_start_has_exclusive_bounds(spark):
    mtimes = ["07:55:00.900", "07:55:01", "07:56:00", "08:00:59.900", "08:01:00"]
    rows = [
        make_delivery(1, "", mtime=datetime.fromisoformat(f"2020-01-01 {time}"))
        for time in mtimes
    ]
    files_df = frame(spark, schemas.LANDED_FILES, rows)
    polled_df = poll_recent_files(spark, files_df, "/in", "2020-01-01 08:00:00")
    expected = [(299, True), (240, False), (-59, False)]
    assert to_multiset(polled_df, "age_seconds", "taken_before") == to_multiset(
        expected
    )
    with pytest.raises(ValueError, match="five minutes"):
        poll_recent_files(spark, files_df, "/in", "2020-01-01 08:01:00")


def test_fujian_load_filters_by_date_and_game_and_repairs_bets(spark, target):
    malformed = make_fujian_ticket(
        game_code="90016", play_serial_number="6", bet_number=" 20:1:1 2^3^4"
    )
    source_df = make_fujian_df(
        spark, malformed, malformed | {"etl_date": "2020-01-02"}, make_fujian_ticket()
    )
    result = load_fujian_tickets(
        spark, source_df, plays(spark), target, "90016", "2020-01-01", trace_repair=True
    )
    (row,) = result.table.read().collect()
    assert (row.shop_serial, row.issue_serial, row.draw_time) == (
        " 20:1:1 2$3$4",
        "true",
        "6",
    )
    assert partitions(target) == {"etl_date=2020-01-01/game_code=90016/issue=2019365"}


def test_strict_mode_reports_invalid_ticket_and_writes_nothing(spark, target):
    source_df = make_fujian_df(
        spark, make_fujian_ticket(), make_fujian_ticket(serial="F2", bet_number="9:1:1")
    )
    with pytest.raises(RejectedTicketError, match="F2.*9:1:1"):
        load_fujian_tickets(spark, source_df, plays(spark), target, strict=True)
    assert not Path(target).exists()


def test_fact_load_reads_loaded_fujian_tickets(spark, target):
    sale = make_fujian_ticket(bet_number="2000:1:1 2 3^2000:5:1 2 3", bet_total="6")
    source_df = make_fujian_df(spark, sale, sale | {"cancel_flag": "1"})
    load_fujian_tickets(spark, source_df, plays(spark), target)
    dimensions = make_issues_df(spark), plays(spark), stations(spark)
    load_provincial_fact(spark, target, *dimensions, f"{target}_fact", provinces="35")
    issue_key = 1022019365
    shared_values = ("2", 10, "2020-01-01", "10002", "2019365")
    assert to_multiset(read_fact(spark, f"{target}_fact")) == to_multiset(
        [
            (
                issue_key,
                issue_key,
                20191231,
                0,
                "F1",
                1,
                2,
                "12",
                1000,
                1,
                2,
                1,
                1,
                *shared_values,
            ),
            (
                issue_key,
                issue_key,
                20191231,
                1,
                "F1",
                0,
                10,
                "0",
                1000,
                1,
                2,
                5,
                2,
                *shared_values,
            ),
        ]
    )


def test_empty_load_does_not_break_downstream_job(spark, target):
    load_fujian_tickets(spark, make_fujian_df(spark), plays(spark), target)
    dimensions = make_issues_df(spark), plays(spark), stations(spark)
    assert (
        load_provincial_fact(spark, target, *dimensions, f"{target}_fact").table.rows
        == 0
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_provincial_fact(spark, f"{target}_mistyped", *dimensions, f"{target}_fact")


@pytest.mark.parametrize(("numeric", "lines"), [(False, 2), (True, 1)])
def test_beijing_fact_filters_issue_range_as_strings_or_numbers(
    spark, target, numeric, lines
):
    source_df = make_decoded_df(
        spark,
        make_decoded_ticket(),
        make_decoded_ticket(valid_issue="20195"),
        make_decoded_ticket(times_map={}),
    )
    result = load_beijing_fact(
        spark,
        source_df,
        make_issues_df(spark),
        plays(spark),
        stations(spark),
        target,
        first_issue="2019001",
        last_issue="2020999",
        issue_label="all",
        numeric_issues=numeric,
        etl_date="2020-02-02",
    )
    assert (result.table.rows, len(result.table.schema) - 3) == (lines, 18)
    assert to_multiset(result.rejects.read(), "reason") == to_multiset([("bad_keys",)])
    assert partitions(target) == {"etl_date=2020-02-02/game_code=10002/issue=all"}


def test_packs_with_invalid_size_are_rejected(spark, target):
    catalog = [
        {"list_name": name, "traprod": product, "piecesinunit": size}
        for product, size in {"1": "2", "2": "0", "3": "ten"}.items()
        for name in ("game", "master", "size")
    ]
    packs = [
        {"batchnumber": "B", "unit": product, "product": product} for product in "1234"
    ]
    inputs = frame(spark, schemas.PACK_SALES, packs), frame(
        spark, schemas.INSTANT_GAMES, catalog
    )
    for _ in range(2):
        result = load_instant_tickets(spark, *inputs, target, "2020-01-01")
        assert to_multiset(result.table.read(), "jkp_code") == to_multiset(
            [("B_1_1",), ("B_1_2",)]
        )
        assert to_multiset(result.rejects.read(), "piecesinunit") == to_multiset(
            [("0",), ("ten",)]
        )


def test_migration_changes_only_codes_and_never_overwrites_source(spark, target):
    source_df = make_decoded_df(
        spark, make_decoded_ticket(station_id="120001", machine_id="12000101")
    )
    expected_df = make_decoded_df(
        spark, make_decoded_ticket(station_id="11120001", machine_id="11120001")
    )
    assert to_multiset(
        migrate_station_codes(spark, source_df, target).read().drop("issue")
    ) == to_multiset(expected_df)
    remigrated = migrate_mixed_station_codes(spark, target, f"{target}_again")
    assert to_multiset(remigrated.read(), *expected_df.columns) == to_multiset(
        expected_df
    )
    with pytest.raises(ValueError, match="must not be the source"):
        migrate_station_codes(spark, target, f"file:{target}/")


def test_issue_reload_preserves_files_in_other_partitions(spark, target):
    other_issue_ticket = make_decoded_ticket(valid_issue="2019364")
    reload_issues(
        spark, make_decoded_df(spark, other_issue_ticket, make_decoded_ticket()), target
    )
    unaffected_files = {file for file in list_data_files(target) if "2019364" in file}
    updated_df = make_decoded_df(
        spark, other_issue_ticket, make_decoded_ticket()
    ).withColumn("serial", lit("new"))
    result_df = reload_issues(spark, updated_df, target, first_issue="2019365").read()
    assert to_multiset(result_df, "issue", "serial") == to_multiset(
        [("2019364", "1"), ("2019365", "new")]
    )
    assert unaffected_files < list_data_files(target)


def test_bet_list_uses_numeric_key_order_and_round_trips_to_maps(spark, target):
    descending_map = {str(index): str(index) for index in reversed(range(12))}
    source_df = make_decoded_df(
        spark,
        make_decoded_ticket(**dict.fromkeys(schemas.BET_MAP_COLUMNS, descending_map)),
    )
    result_df = convert_maps_to_list(spark, source_df, target).table.read()
    assert [bet.times for bet in result_df.first().bets] == list(range(12))
    assert to_multiset(
        result_df.withColumns(bets_to_maps("bets")), *source_df.columns
    ) == to_multiset(source_df)


def test_province_reload_fully_overwrites_only_that_province(spark, target):
    initial_df = make_fujian_df(
        spark, make_fujian_ticket(), make_fujian_ticket(game_code="K880")
    )
    load_national_tickets(
        spark, target, beijing=make_terminal_df(spark, make_ticket()), fujian=initial_df
    )
    table = load_national_tickets(
        spark, target, fujian=make_fujian_df(spark, make_fujian_ticket(serial="F2"))
    )
    assert to_multiset(table.read(), "province", "serial") == to_multiset(
        [("11", "1"), ("35", "F2")]
    )


def test_sql_export_preserves_line_breaks_and_drops_temp_views(
    spark, warehouse, tmp_path
):
    sql_file = tmp_path / "plays.sql"
    sql_file.write_text(
        "SELECT '玩法' AS a, -- note\n count(*) AS a\nFROM dim_play;\n", "utf-8"
    )
    exported_df = export_statement(
        spark, str(sql_file), str(tmp_path / "out"), warehouse
    )
    assert to_multiset(exported_df) == to_multiset([("玩法", 40)])
    assert not spark.catalog.tableExists("dim_play")
