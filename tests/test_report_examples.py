"""Warehouse report tests with hand-computed results for nulls, ties and boundary values."""

from __future__ import annotations

import hashlib
import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from drawledger.audit import diagnosis
from drawledger.plans import (
    code_migration,
    fact_loads,
    play_codes,
    provincial_loads,
    terminal_loads,
)
from drawledger.quality import decoded, facts, feeds, tickets
from drawledger.quality import packs as pack_checks
from drawledger.reports import bets, packs, sales
from tests.support import (
    to_multiset,
    make_bet_maps,
    make_decoded_ticket,
    make_delivery,
    make_fact_line,
    make_fujian_ticket,
    report_row,
    make_ticket,
    write_warehouse,
    make_yunnan_ticket,
)

DAY, GAME = "2020-01-01", "10002"
FACT_FOREIGN_KEYS = {
    "cs_issue_sell_fk": 1022019365,
    "cs_cp_fk": 1,
    "cs_date_fk": 20191231,
    "cs_time_fk": 1000,
}
FACT_FOREIGN_KEYS |= {
    "cs_multiple_fk": 1,
    "cs_pl_fk": 1,
    "cs_ticket_pl_fk": "1",
    "cs_to_fk": 10,
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a report on the given tables and returns selected columns (default: all)."""

    def run_report(report, columns: str = "", **tables):
        return to_multiset(
            report(spark, write_warehouse(tmp_path, **tables)), *columns.split()
        )

    return run_report


def make_rule_deliveries(*labels: str | None) -> list[dict]:
    rules = [
        {"_c0": 10 + n, "cp_play_mode": label} for n, label in enumerate(labels, 1)
    ]
    return [make_delivery(1, json.dumps({"data": rules}), folder="/rules")]


def make_pack_movement(**overrides) -> dict:
    defaults = {
        "batchnumber": "B",
        "unit": "1",
        "product": "P",
        "wageramt": "600",
        "settletype": "1",
    }
    return defaults | {"tratime": "2020-01-01 08:00:00", "totraagt": "shop"} | overrides


def make_catalog_entry(list_name: str, product: str = "P", **overrides) -> dict:
    return {"list_name": list_name, "traprod": product} | overrides


def test_yunnan_load_reformats_timestamps_for_one_source_table_only(run):
    rows = [
        make_yunnan_ticket(ordernum="007", content=" 2000:2:1 2 3 4^2000:1:5 6 7")
    ] * 2
    rows += [
        make_yunnan_ticket(sales_time="noon", src_table=table)
        for table in ("sales_1", "sales_2")
    ]
    rows += [make_yunnan_ticket(ordernum="6.0"), make_yunnan_ticket(content=None)]
    columns = "ticket_id order_datetime total_cost bet_numbers bet_cost"
    assert run(
        provincial_loads.yunnan_ticket_load, columns, yn_tickets=rows
    ) == to_multiset(
        [("1", "2019/12/31 10:00:00", 14, "1 2 3 4^5 6 7", 18)] * 2
        + [("1", "noon", 2, "1 2 3", 2)]
    )


def test_signed_zero_amounts_share_ticket_id_in_fingerprint_and_load(run):
    rows = [
        make_ticket(traamt=0.0),
        make_ticket(traamt=-0.0),
        make_ticket(traamt=0.0, brd2_1="null"),
    ]
    fields = (
        "1,2019-12-31 10:00:00,120001,9,0,0,0,0,1,2019365,1,2000,1,null,1 2 3,"
        + "null," * 16
    )
    expected_id = hashlib.md5(f"[{fields}0.0,0,0,2019365]".encode()).hexdigest()
    actual = run(tickets.ticket_fingerprint, terminal_tickets=rows)
    assert actual == to_multiset([(expected_id, "1", 2), (expected_id, "1", 1)])
    assert run(terminal_loads.terminal_product_load, "id", terminal_tickets=rows) == {
        (expected_id,): 2
    }


def test_rule_is_shadowed_by_first_earlier_substring_match(run):
    files = make_rule_deliveries(
        "1$选1", None, "1$%", "2$选10", "3$选1", "no sign", "1$x", None
    )
    assert run(
        play_codes.play_rules_load, "rule_no shadowed_by", landed_files=files
    ) == to_multiset(enumerate([None, None, None, 1, 1, None, 6, None], 1))


def test_first_and_longest_match_can_differ(run):
    files = make_rule_deliveries("1$选1", "1$复式", "1$选10", "1$位选", "1$_")
    lines = [make_fact_line(cs_cp_fk=2)] * 2
    lines.append(make_fact_line(cs_cp_fk=4, cs_ticket_price=None))
    columns = "cp_pk first_code longest_code n_lines sales"
    assert run(
        play_codes.play_code_lookup, columns, landed_files=files, cs_fact=lines
    ) == to_multiset(
        [
            (1, None, None, 0, 0),
            (2, 11, 13, 2, 4),
            (3, None, None, 0, 0),
            (4, 12, 12, 1, 0),
        ]
    )


def test_two_way_audit_assigns_each_status(run):
    sales_by_province = {"1": [2, 2], "2": [2, 3], "3": ["2.01"], "4": [0], "5": [7]}
    report_rows = [
        report_row(amount, provinceid=province)
        for province, amounts in sales_by_province.items()
        for amount in amounts
    ]
    lines = [
        make_fact_line(cs_s_fk=n, cs_ticket_price=None if n == 4 else 2)
        for n in (1, 2, 3, 4, 6)
    ]
    station_rows = [(n, str(n), f"{n}$北京") for n in range(1, 7)]
    tables = {
        "draw_reports": report_rows,
        "cs_fact": lines,
        "dim_station": station_rows,
    }
    assert run(
        diagnosis.audit_two_way, "report_rows status difference", **tables
    ) == to_multiset(
        [(2, "match", 0), (2, "conflict", 1), (1, "mismatch", Decimal("0.01"))]
        + [(1, "mismatch", 0), (1, "only_report", 7), (0, "only_fact", -2)]
    )


def test_station_drilldown_does_not_double_count_for_multiple_mismatches(run):
    lines = [make_fact_line()] * 3 + [
        make_fact_line(cs_ticket_price=None, etl_date="2020-01-05")
    ]
    tables = {
        "cs_fact": [*lines, make_fact_line(cs_s_fk=2)],
        "draw_reports": map(report_row, (2, 4, 6)),
    }
    columns = "s_code etl_date n_lines repeated_lines unpriced_lines sales"
    assert run(diagnosis.audit_station_drilldown, columns, **tables) == to_multiset(
        [("1112000101", DAY, 3, 2, 0, 6), ("1112000101", "2020-01-05", 1, 0, 1, 0)]
    )


def test_board_decode_indexes_bets_consecutively_and_keeps_invalid_boards(run):
    boards = [
        ("2000", "999", "1 2 3 4$5 6"),
        None,
        ("2000", "1000", "1 2 3"),
        ("2000", "1", "1 2"),
    ]
    rows = [make_ticket(*boards)] * 2 + [make_ticket(traprod="7")]
    columns = "game_code slot bet_index total_num total_cost"
    assert run(bets.board_decode, columns, terminal_tickets=rows) == to_multiset(
        [(GAME, 1, 0, 8, 15984), (GAME, 3, 1, None, None), (GAME, 4, 2, None, None)]
        + [(None, 1, 0, None, None)]
    )


def test_bet_text_decode_repairs_input_and_keeps_empty_segments(run):
    yunnan_rows = [
        make_yunnan_ticket(content=text)
        for text in (" 2000:1:1 2 3^^2000:1:1 2 3:4 ", "", None)
    ]
    malformed_row = make_fujian_ticket(
        game_code="90016", play_serial_number="6", bet_number="20:3:1 2^4"
    )
    tables = {"yn_tickets": yunnan_rows, "fj_tickets": [malformed_row]}
    assert run(
        bets.bet_text_decode, "bet_index piece total_cost", **tables
    ) == to_multiset(
        [
            (0, "2000:1:1 2 3", 2),
            (1, "", None),
            (2, "2000:1:1 2 3:4", None),
            (0, "", None),
        ]
        + [(0, "20:3:1 2$4", 12)]
    )


def test_bet_maps_check_reports_first_failure_reason(run):
    cases = [
        {},
        {"play_type_map": {}},
        {"times_map": {"00": "1"}, "total_num_map": {"0": "x"}},
        {"bet_number_map": {"0": None}},
        {"total_cost_map": {"0": "4"}},
        {"total_cost": None},
    ]
    rows = [make_decoded_ticket(**overrides) for overrides in cases]
    assert run(decoded.bet_maps_check, "reason map_cost", d2_sell=rows) == to_multiset(
        [("no_bets", None), ("bad_keys", None), ("bad_value", None), ("bet_cost", 4)]
        + [("ticket_cost", 2)]
    )


def test_terminal_rejects_report_first_reason_and_invalid_board(run):
    rows = [make_ticket(traprod=None, indraw="x")] * 2 + [
        make_ticket(indraw="", traamt=None)
    ]
    rows += [
        make_ticket(traamt=1e9),
        make_ticket(draws=101),
        make_ticket(draws=100),
        make_ticket(None),
    ]
    rows.append(make_ticket(None, ("2000", "0", "1 2 3"), ("2000", "1", "1")))
    columns = "copies reason bad_slot bad_numbers"
    other_rejects = [
        (1, reason, None, None) for reason in ("issue", "amount", "draws", "no_board")
    ]
    assert run(tickets.terminal_rejects, columns, terminal_tickets=rows) == to_multiset(
        [(2, "product", None, None), *other_rejects, (1, "board", 2, "1 2 3")]
    )


def test_amount_check_requires_exact_match(run):
    rows = [
        make_ticket(draws=100, traamt=200.0),
        make_ticket(draws=101),
        make_ticket(nbrbrds=None),
    ]
    rows += [make_ticket(draws=3, traamt=6.5)] * 2 + [make_ticket(traamt=None)]
    columns = "amount expected_amount amount_ok boards_ok"
    assert run(
        tickets.ticket_amount_check, columns, terminal_tickets=rows
    ) == to_multiset(
        [(2.0, 2, True, False), (6.5, 6, False, True), (None, 2, False, True)]
    )


def test_safe_migration_preserves_already_migrated_codes(run):
    codes = [
        ("120001", "12000101"),
        ("11120001", "1112000101"),
        ("11120001", "11120001"),
    ]
    rows = [
        make_decoded_ticket(station_id=s, machine_id=m)
        for s, m in [*codes, *[(None, None)] * 2]
    ]
    rows.append(make_decoded_ticket(province="35", station_id="350001"))
    columns = "new_station new_machine n_rows changed"
    assert run(
        code_migration.station_code_safe_migration, columns, d2_sell=rows
    ) == to_multiset(
        [("11120001", "11120001", 1, changed) for changed in (True, True, False)]
        + [(None, None, 2, False)]
    )


def test_level_keys_at_boundary_values(run):
    rows = [
        make_decoded_ticket(
            **make_bet_maps(9, 10),
            total_cost=1000,
            order_datetime="2019-12-29 19:00:01",
        ),
        make_decoded_ticket(total_cost=-1, order_datetime="2019-12-31 20:00:00"),
        make_decoded_ticket(total_cost=999, order_datetime="2019/12/31 20:00:01"),
        make_decoded_ticket(
            total_cost=None, order_datetime=None, province="35", status="2"
        ),
        make_decoded_ticket(status="2"),
    ]
    columns = "cs_pl_fk cs_ticket_pl_fk cs_to_fk cs_w_fk"
    assert run(fact_loads.fact_level_keys, columns, d2_sell=rows) == to_multiset(
        [(1, 6, 48, 201952), (2, 6, 48, 201952), (1, -1, 0, 202001), (1, 5, -1, 202001)]
        + [(1, -1, -1, -1)]
    )


def test_star_join_keeps_lines_with_valid_required_keys(run):
    valid_cases = [
        {"cs_date_fk": 20200229, "cs_time_fk": 2359},
        {"cs_ticket_pl_fk": "7"},
    ]
    valid_cases.append(
        {"cs_to_fk": 999, "cs_total_price": "n/a", "cs_ticket_price": None}
    )
    invalid_cases = [
        {"cs_date_fk": 20190229},
        {"cs_time_fk": 60},
        {"cs_to_fk": 1000},
        {"cs_s_fk": None},
    ]
    lines = [
        make_fact_line(**FACT_FOREIGN_KEYS | overrides)
        for overrides in valid_cases + invalid_cases
    ]
    assert run(
        facts.star_control_totals, cs_fact=[*lines, make_fact_line(game_code="X")]
    ) == to_multiset([(DAY, GAME, 7, 3, 3, 4, 4, 1), (DAY, "X", 1, 0, 0, 0, 0, 0)])


def test_fact_line_is_counted_for_each_orphan_key(run):
    cases = [
        {},
        {"cs_s_fk": -1},
        {"cs_s_fk": -1, "cs_cp_fk": None, "cs_ticket_price": None},
    ]
    lines = [
        make_fact_line(**FACT_FOREIGN_KEYS | overrides, etl_date=str(n))
        for n, overrides in enumerate(cases)
    ]
    assert run(facts.fact_orphan_keys, cs_fact=lines) == to_multiset(
        [("cs_s_fk", -1, 2, 2, "1", "2"), ("cs_cp_fk", None, 1, 0, "2", "2")]
    )


def test_stored_keys_are_validated_only_when_inputs_are_known(run):
    cases = [
        {},
        {"cs_to_fk": 9},
        {"cs_to_fk": 8, "cs_ticket_mark": None, "cs_ticket_price": 10},
    ]
    cases.append({"cs_issue_fk": -1, "cs_ticket_price": None, "cs_total_price": "n/a"})
    lines = [
        make_fact_line(**FACT_FOREIGN_KEYS | overrides, issue="2019365")
        for overrides in cases
    ]
    columns = "key_column checked_lines differing_lines"
    assert run(facts.fact_key_agreement, columns, cs_fact=lines) == to_multiset(
        [("cs_ticket_mark", 4, 1), ("cs_pl_fk", 3, 1), ("cs_ticket_pl_fk", 3, 0)]
        + [("cs_to_fk", 3, 1), ("issue", 3, 0)]
    )


def test_feed_amounts_are_reconciled_and_rejects_summed_by_reason(run):
    rows = [make_yunnan_ticket(ordernum=stakes) for stakes in ("1", "3", "6.0")]
    rows += [make_yunnan_ticket(ordernum="5", content="")] * 2
    tables = {"yn_tickets": rows, "fj_tickets": [make_fujian_ticket(cancel_flag="N")]}
    assert run(feeds.feed_amount_balance, **tables) == to_multiset(
        [("53", DAY, GAME, 5, 3, 8, 4, 1), ("35", DAY, GAME, 1, 0, 2, 2, 0)]
    )
    assert run(
        feeds.feed_reject_summary, "province reason n_rows declared_cost", **tables
    ) == to_multiset(
        [
            ("53", "ordernum", 1, 0),
            ("53", "content", 2, 20),
            ("35", "cancel_flag", 1, 2),
        ]
    )


def test_late_load_completeness_is_cumulative(run):
    days = ["2019-12-31", DAY, DAY, "2020-01-04", "2020-02-30"]
    rows = [
        make_yunnan_ticket(etl_date=day, ordernum=n) for day, n in zip(days, "12x45")
    ]
    columns = "days_late n_rows amount complete_share"
    assert run(feeds.late_load_report, columns, yn_tickets=rows) == to_multiset(
        [(-1, 1, 2, 0.25), (0, 2, 4, 0.75), (3, 1, 8, 1.0)]
    )


def test_play_family_sales_handles_short_and_unhyphenated_labels(run):
    labels = ["1$甲-选10单式", "1$甲-选10复式-乙", "1$甲-单式", "1$甲"]
    play_rows = [(n, "G", str(n), label, 1) for n, label in enumerate(labels)] + [
        (4, "H", "4", "", 1)
    ]
    lines = [
        make_fact_line(cs_cp_fk=n, cs_ticket_price=price)
        for n, price in enumerate([2, 4, 2, None, 0])
    ]
    assert run(
        sales.play_family_sales, cs_fact=lines, dim_play=play_rows
    ) == to_multiset(
        [
            ("G", "选10", 2, 2, 6, 0.75),
            ("G", "", 1, 1, 2, 0.25),
            ("G", None, 1, 1, 0, 0.0),
        ]
        + [("H", None, 1, 1, 0, None)]
    )


def test_sales_trend_orders_by_date_and_averages_previous_five_draws(run):
    draws = [
        (n, GAME, f"I{9 - n}", "", "", "", None, datetime(2020, 1, n + 1))
        for n in range(7)
    ]
    prices = [8, 0, 4, 4, 4, 8, 2]
    lines = [
        make_fact_line(cs_issue_fk=n, cs_ticket_price=price)
        for n, price in enumerate(prices)
    ]
    columns = "issue_no previous_sales growth mean_previous_5"
    assert run(
        sales.draw_sales_trend, columns, cs_fact=lines, dim_issue=draws
    ) == to_multiset(
        [
            ("I9", None, None, None),
            ("I8", 8, -1.0, 8.0),
            ("I7", 0, None, 4.0),
            ("I6", 4, 0.0, 4.0),
        ]
        + [("I5", 4, 0.0, 4.0), ("I4", 4, 1.0, 4.0), ("I3", 8, -0.75, 4.0)]
    )


def test_cumulative_sales_share_reaches_one_at_close(run):
    lines = [make_fact_line(cs_to_fk=hours) for hours in (30, 0, 0, 0, -1, None)]
    lines.append(make_fact_line(game_code="X", cs_to_fk=1, cs_ticket_price=None))
    assert run(sales.sales_before_close, cs_fact=lines) == to_multiset(
        [(GAME, 30, 1, 1, 2, 0.25), (GAME, 0, 3, 3, 6, 1.0), ("X", 1, 1, 1, 0, None)]
    )


def test_number_popularity_deduplicates_per_zone_and_ranks_ties_equally(run):
    picks = ["07 7 1$7", "7 1 2", "1 2 x"]
    rows = [
        make_decoded_ticket(bet_number_map={"0": text}, times_map={"0": "3"})
        for text in picks
    ]
    rows += [make_decoded_ticket(status="1"), make_decoded_ticket(valid_issue="")]
    columns = "zone_no number bets multiples popularity"
    assert run(bets.number_popularity, columns, d2_sell=rows) == to_multiset(
        [(1, 7, 2, 6, 1), (1, 1, 2, 6, 1), (1, 2, 1, 3, 3), (2, 7, 1, 3, 1)]
    )


def test_pack_values_are_compared_numerically(run):
    sizes = [make_catalog_entry("size", price="10.00", piecesinunit="60")] * 2
    rows = [
        make_pack_movement(wageramt=value)
        for value in ("600", "600.00", "599.5", "6e2")
    ]
    tables = {
        "pack_sales": [*rows, make_pack_movement(product="Q")],
        "instant_games": sizes,
    }
    assert run(
        pack_checks.pack_value_check, "expected_value difference finding", **tables
    ) == to_multiset([(600, Decimal("-0.5"), "differs"), (600, None, "unreadable")])


def test_catalog_check_detects_unmatched_products_and_join_fanout(run):
    catalog = [
        make_catalog_entry(name, product)
        for name in ("game", "master", "size")
        for product in "PQQ"
    ]
    rows = [
        make_pack_movement(),
        make_pack_movement(wageramt="x"),
        make_pack_movement(product="Q"),
        make_pack_movement(product="P "),
        make_pack_movement(product=None),
    ]
    tables = {"pack_sales": rows, "instant_games": catalog}
    columns = "product pairings effect pack_value"
    assert run(pack_checks.pack_catalog_check, columns, **tables) == to_multiset(
        [("P", 2, "ok", 600), ("Q", 8, "multiplied", 600), ("P ", 0, "dropped", 600)]
        + [(None, 0, "dropped", 600)]
    )


def test_returns_can_make_net_sales_negative(run):
    rows = [
        make_pack_movement(),
        make_pack_movement(),
        make_pack_movement(settletype="2"),
        make_pack_movement(settletype="3", wageramt="700.5"),
    ]
    rows += [make_pack_movement(product=None), make_pack_movement(tratime="2020-01-01")]
    catalog = [make_catalog_entry("master", gamename=name) for name in ("b", "a", None)]
    assert run(
        packs.instant_net_sales, pack_sales=rows, instant_games=catalog
    ) == to_multiset(
        [(date(2020, 1, 1), "P", "即开型-a", 1, 1, Decimal("-100.5"))]
        + [(date(2020, 1, 1), None, None, 1, 0, 600)]
    )


def test_pack_stock_uses_latest_movement_and_breaks_ties_by_max_holder(run):
    rows = [make_pack_movement(totraagt=holder) for holder in ("depot", "shop", None)]
    rows += [
        make_pack_movement(totraagt="zoo", tratime="2019/12/31 08:00:00"),
        make_pack_movement(unit=""),
    ]
    rows.append(
        make_pack_movement(unit="2", wageramt="?", tratime="2020-01-02 08:00:00")
    )
    actual = run(packs.pack_stock_by_holder, pack_sales=rows)
    assert actual == to_multiset([("shop", "P", 2, 600, datetime(2020, 1, 1, 8))])
