"""Tests for quality checks and reports using small datasets with hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

from drawledger import schemas
from drawledger.quality.facts import find_inconsistent_tickets
from drawledger.quality.feeds import find_counter_gaps
from drawledger.quality.packs import find_custody_breaks
from drawledger.quality.tickets import (
    find_misassigned_draws,
    find_sales_outside_window,
    find_serial_conflicts,
    compute_split_remainders,
)
from drawledger.reports.bets import expand_calendar_draws, compute_winning_units
from drawledger.reports.sales import compute_advance_sales_balance, compute_sales_cube
from tests.support import (
    to_multiset,
    make_fact_line,
    frame,
    make_fujian_ticket,
    make_issues_df,
    plays,
    make_ticket,
)


def make_terminal_df(spark, *rows):
    return frame(spark, schemas.TERMINAL_TICKETS, rows)


def test_split_remainders_and_draw_assignment_for_ticket_spanning_year_end(spark):
    tickets_df = make_terminal_df(spark, make_ticket(draws=3, traamt=8.9))
    assert to_multiset(compute_split_remainders(tickets_df)) == to_multiset(
        [("2019365", 1, 3, 8, 6, 2, 1)]
    )
    draws = to_multiset(
        expand_calendar_draws(tickets_df, make_issues_df(spark)),
        "valid_issue",
        "total_cost",
    )
    assert draws == to_multiset([("2019365", 4), ("2020001", 2), (None, 2)])
    misassigned_df = find_misassigned_draws(
        tickets_df, plays(spark), make_issues_df(spark)
    )
    assert to_multiset(misassigned_df) == to_multiset(
        [
            ("2019366", "2020001", 1, 2, "misfiled"),
            ("2019367", None, 1, 2, "beyond_calendar"),
        ]
    )


def test_group_bet_wins_once_per_distinct_permutation(spark):
    plays_df = frame(
        spark, schemas.PLAYS, [(1, "10002", "2000", "", 3), (2, "10002", "2010", "", 3)]
    )
    tickets_df = make_terminal_df(
        spark, make_ticket(("2000", "2", "1 2 1"), ("2010", "5", "1 1 2"))
    )
    units = to_multiset(
        compute_winning_units(tickets_df, plays_df),
        "outcome",
        "straight_units",
        "group_units",
    )
    assert units == to_multiset([("121", 2, 5), ("112", 0, 5), ("211", 0, 5)])


def test_sale_at_close_time_belongs_to_next_draw(spark):
    sale_times = ["2019-12-30 19:59:58", "2019-12-30 20:00:00", "2019-12-31 20:00:00"]
    tickets_df = make_terminal_df(
        spark, *(make_ticket(tratime=sale_time) for sale_time in sale_times)
    )
    findings_df = find_sales_outside_window(tickets_df, make_issues_df(spark))
    expected = [("before_open", 2, None), ("after_close", 0, "2020001")]
    assert to_multiset(
        findings_df, "finding", "seconds_outside", "open_issue"
    ) == to_multiset(expected)


def test_serial_conflicts_treat_null_as_distinct_value(spark):
    overrides_by_kind = {
        "cancel": {"iscancel": None},
        "amount": {"traamt": None},
        "other": {"qp": None},
    }
    rows = [
        make_ticket(trasn=kind) | fields
        for kind, overrides in overrides_by_kind.items()
        for fields in ({}, overrides)
    ]
    conflicts_df = find_serial_conflicts(
        make_terminal_df(spark, *rows, make_ticket(), make_ticket())
    )
    assert to_multiset(conflicts_df, "trasn", "kind") == to_multiset(
        (kind, kind) for kind in overrides_by_kind
    )


def test_counter_gap_can_span_multiple_blocks(spark):
    counters = ["07", "7", "8", "9999", "10000", "500000"]
    tickets_df = frame(
        spark,
        schemas.FUJIAN_TICKETS,
        [make_fujian_ticket(serial_number=n) for n in counters],
    )
    gaps = to_multiset(find_counter_gaps(tickets_df), "gap_start", "gap_end", "missing")
    assert gaps == to_multiset([(9, 9998, 9990), (10001, 499999, 489999)])


def test_custody_check_flags_simultaneous_transfers_and_ignores_exact_duplicates(spark):
    transfer = {"batchnumber": "B", "unit": "1", "tratime": "2020-01-01 08:00:00"}
    transfer |= {"fromtratrm": "depot", "totratrm": "shop"}
    transfers_df = frame(
        spark, schemas.PACK_SALES, [transfer, transfer, transfer | {"wageramt": "600"}]
    )
    transfer_time = datetime(2020, 1, 1, 8)
    expected = [
        ("B", "1", 2, transfer_time, "depot", "shop", transfer_time, "other_sender")
    ]
    assert to_multiset(find_custody_breaks(transfers_df)) == to_multiset(expected)


def test_line_indexes_64_apart_are_not_flagged_as_duplicates(spark):
    def make_lines(ticket_code: str, indexes: list[int]) -> list[dict]:
        continuation_line = make_fact_line(
            cs_ticket_code=ticket_code, cs_ticket_mark=0, cs_total_price="0"
        )
        first_line = make_fact_line(
            cs_ticket_code=ticket_code, cs_total_price=f"{2 * len(indexes) + 2}.00"
        )
        return [
            first_line,
            *(continuation_line | {"cs_index": index} for index in indexes),
        ]

    rows = (
        make_lines("whole", [*range(1, 79)])
        + make_lines("gap", [64])
        + make_lines("double", [1, 1])
    )
    faults = to_multiset(
        find_inconsistent_tickets(frame(spark, schemas.FACT, rows)),
        "cs_ticket_code",
        "fault",
    )
    assert faults == to_multiset(
        [("gap", "missing_index"), ("double", "repeated_index")]
    )


def test_sales_cube_counts_distinct_stations_in_every_grouping_set(spark):
    station_keys = [-65, -1, 0, 63, 64, 2**40]
    stations_df = frame(
        spark, schemas.STATIONS, [(key, str(key), "11$北京") for key in station_keys]
    )
    rows = [
        make_fact_line(cs_s_fk=key, cs_pl_fk=level)
        for key in station_keys
        for level in (1, None)
    ]
    cube_rows = compute_sales_cube(
        frame(spark, schemas.FACT, rows), make_issues_df(spark), stations_df
    ).collect()
    assert {row.stations for row in cube_rows} == {len(station_keys)}
    assert {
        sum(row.sales for row in cube_rows if row.rolled_up == grouping_id)
        for grouping_id in range(16)
    } == {24}


def test_advance_sales_remain_in_balance_until_draw_date(spark):
    rows = [
        make_fact_line(cs_date_fk=20191231, cs_issue_fk=key)
        for key in (1022019365, 1022020001)
    ]
    balance_df = compute_advance_sales_balance(
        frame(spark, schemas.FACT, rows), make_issues_df(spark)
    ).drop("game_code")
    assert to_multiset(balance_df) == to_multiset(
        [(date(2019, 12, 31), 4, 2, 2), (date(2020, 1, 1), 0, 2, 0)]
    )
