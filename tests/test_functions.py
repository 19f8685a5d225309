from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql.functions import array, col

from drawledger.functions import codes, keys, labels, parsing, times
from drawledger.functions.boards import board_fields
from drawledger.functions.fingerprints import format_float, row_digest, ticket_id
from tests.support import evaluate, frame

TEXT_CASES = {
    "whole_number": (
        parsing.whole_number,
        {"007": 7, "999999999": 999999999}
        | dict.fromkeys(["1234567890", "", " 1", "1\n", "-1", "6.0", "１", None]),
    ),
    "money": (
        parsing.money,
        {"600": Decimal(600), "12.5": Decimal("12.50")}
        | dict.fromkeys(["12.", ".5", "1.234", "-1", "1e3", "n/a"]),
    ),
    "readable_time": (
        times.readable_time,
        {"2020/02/29 23:59:59": datetime(2020, 2, 29, 23, 59, 59)}
        | {"2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30)}
        | dict.fromkeys(
            ["2019-02-29 00:00:00", "2019-12/30 00:00:00", "1899-12-31 00:00:00"]
        )
        | dict.fromkeys(
            ["2019-12-30 24:00:00", "2019-12-30 1:00:00", "20191230000000"]
        ),
    ),
    "station_code": (
        codes.current_station_code,
        {
            "120001": "11120001",
            "TEST01": "11TEST01",
            "11120001": "11120001",
            "": "",
            None: None,
        },
    ),
    "machine_code": (
        lambda code: codes.normalize_machine_code(code, repeatable=False),
        {"12000101": "11120001", "1112000101": "11120001", "11120001": "11111200"}
        | {"2212000101": "22120001", "A2000101": "A2000101", "12000102": "12000102"},
    ),
    "repeatable_machine_code": (
        lambda code: codes.normalize_machine_code(code, repeatable=True),
        {"12000101": "11120001", "1112000101": "11120001", "11120001": "11120001"}
        | {"2212000101": "2212000101", None: None},
    ),
    "play_family": (
        labels.play_family,
        {
            "44$快乐8-选10复式": "选10",
            "1$甲-乙": "",
            "1$甲-丙单式-丁": "丙",
            "49$即开票": None,
        },
    ),
    "rule_phrase": (
        labels.rule_phrase,
        {"07$03$甲": "甲", "甲": "", "甲$": "", None: None},
    ),
    "game_and_draw": (
        lambda name: array(*labels.game_and_draw(name)),
        {
            "福彩3D第2019365期": ["福彩3D", "第2019365期"],
            "甲第1期第2场": ["甲", "第1期"],
            "2019年12月31日": ["即开票", "第20191231期"],
        },
    ),
    "board_fields": (
        lambda text: array(*board_fields(text)),
        {
            "bettyp:7;multiple:;system:null;board:1:2": ["7", "", None, "1:2"],
            "bettyp:7;board:1;stray;multiple:2;board:3": ["7", "2", None, "1"],
        },
    ),
    "week_key": (
        lambda text: keys.week_key(times.readable_time(text)),
        {"2019-12-29 23:59:59": 201952, "2019-12-30 00:00:00": 202001, "never": -1},
    ),
    "time_key": (
        lambda text: keys.time_key(times.readable_time(text)),
        {"2019-03-10 02:30:59": 230, None: -1},
    ),
    "period_start": (
        lambda text: times.period_start(text.cast("timestamp_ntz"), 300),
        {
            "2019-03-10 02:34:59.9": datetime(2019, 3, 10, 2, 30),
            "1960-01-01 00:05:00": datetime(1960, 1, 1, 0, 5),
        },
    ),
}


@pytest.mark.parametrize("name", TEXT_CASES)
def test_text_function(spark, name):
    function, cases = TEXT_CASES[name]
    assert evaluate(spark, function(col("x")), list(cases)) == list(cases.values())


def test_price_level_lower_bounds_are_inclusive(spark):
    cases = {-1: -1, None: -1, 0: 1, 9: 1, 10: 2, 20: 3, 50: 4, 999: 5, 1000: 6}
    assert evaluate(spark, keys.price_level("x"), list(cases), "bigint") == list(
        cases.values()
    )


def test_parse_date_key_returns_null_for_invalid_dates(spark):
    cases = {20200229: date(2020, 2, 29)} | dict.fromkeys(
        [20190229, 20191300, 1230101, -1, None]
    )
    assert evaluate(spark, keys.parse_date_key("x"), list(cases), "int") == list(
        cases.values()
    )


def test_truncate_to_yuan_returns_null_for_invalid_amounts(spark):
    cases = {12.99: 12, 0.0: 0} | dict.fromkeys(
        [-0.5, 1e9, float("nan"), float("inf"), None]
    )
    assert evaluate(spark, parsing.truncate_to_yuan("x"), list(cases), "float") == list(
        cases.values()
    )


def test_format_float_uses_shortest_representation(spark):
    cases = {6.0: "6.0", 0.1: "0.1", 1.5e7: "1.5E7", 123456789.0: "1.2345679E8"}
    cases |= {-1e-4: "-1.0E-4", 1e10: "1.0E10", float("nan"): "NaN"}
    assert evaluate(spark, format_float(col("x")), list(cases), "float") == list(
        cases.values()
    )


def test_ticket_id_is_md5_of_bracketed_row(spark):
    df = frame(spark, "a string, b int, c float", [("票", None, 6.0)])
    expected = md5("[票,null,6.0]".encode()).hexdigest()
    assert df.select(ticket_id(df.schema)).first()[0] == expected


def test_row_digest_distinguishes_similar_rows(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("null", "a"),
        ('a","', "b"),
        ("a", '","b'),
    ]
    digests_df = frame(spark, "a string, b string", rows * 2).select(
        row_digest(["a", "b"])
    )
    assert digests_df.distinct().count() == len(rows)
