"""Add corrupted copies of rows to a sample warehouse. All corruption is synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from drawledger import schemas

NUMBERS = [
    "0",
    "00",
    "007",
    "999",
    "1000",
    "999999999",
    "1234567890",
    "-1",
    "+1",
    "6.0",
    "１",
    "1\n",
]
MONEY = [*NUMBERS, "12.5", "12.50", "12.505", "12.", ".5", "1e3", "600.00"]
TIMES = [
    "2019-03-10 02:30:00",
    "2019/12/31 23:59:59",
    "2020-01-01 00:00:00",
    "2020-02-29 12:00:00",
    "2019-02-29 12:00:00",
    "2019-12/30 12:00:00",
    "2019-12-30 24:00:00",
    "2019-12-30 10:00:60",
    "1899-12-31 10:00:00",
    "2019-12-30T10:00:00",
    "2019-12-30",
    "2019-12-30 10:00:00\n",
    "2019-12-03 20:00:00",
]
STATIONS = [
    "111200",
    "11120001",
    "1112000101",
    "2212000101",
    "12000101",
    "站点站点站点",
    " 12000",
]
ISSUES = [*NUMBERS, "02019340", "2019365", "2020044", "a/b=c"]
BOARDS = [
    "1 1 1",
    "1 1 2 2",
    "01 2 3 4",
    "1 2",
    "1 2 3 ",
    "1 2 3\n",
    "1 2 300",
    "1 2 3$",
    "1;board:2",
    "1 2 3 4 5 6 7$1 2$3 4 5",
    "1 2 3 4 5 6 7$1$2$3",
    "1 2 3 4 5 6 7 8 9 10 11 12$1 1",
    " ".join(["7"] * 21),
]
BET_TEXTS = [
    "2000:1:1 2 3^",
    "^",
    " 2000:1:1 2 3 ",
    "\t2000:1:1 2 3",
    "2000:1:1 2 3:4",
    " 20:2:1 2^3^4 5",
    "20:1:1^2^3^4",
    "20:1:5",
    "^".join(["2000:1:1 2 3"] * 12),
    "2000:1000:1 2 3",
]
LOAD_DAYS = ["2019-02-30", "20191201", "2019-11-01", "2019-12-1"]
COUNTS = [0, -1, 1, 2, 100, 101, 2**31 - 1]
AMOUNTS = [
    0.0,
    -0.0,
    0.5,
    12.75,
    1e-4,
    1.5e7,
    123456789.0,
    1e9,
    -3.0,
    float("nan"),
    float("inf"),
]

CORRUPT_VALUES_BY_COLUMN = {
    **dict.fromkeys(
        ["tratime", "sales_time", "sale_time", "cancel_time", "order_datetime"], TIMES
    ),
    **dict.fromkeys(["traagt", "station_id", "machine_id", "agent_id"], STATIONS),
    **dict.fromkeys(["indraw", "externaldraw", "valid_issue", "sell_issue"], ISSUES),
    **dict.fromkeys(
        ["ordernum", "ordermethod", "bet_total", "bet_type", "cancel_flag"], NUMBERS
    ),
    **dict.fromkeys(["serial_number", "brd1_2", "brd2_2", "cs_ticket_pl_fk"], NUMBERS),
    **dict.fromkeys(["wageramt", "price", "cs_total_price"], MONEY),
    **dict.fromkeys(["brd1_4", "brd2_4"], BOARDS),
    **dict.fromkeys(["content", "bet_number"], BET_TEXTS),
    **dict.fromkeys(["etl_date", "dt", "datadate"], LOAD_DAYS),
    **dict.fromkeys(
        ["draws", "nbrbrds", "iscancel", "cs_ticket_mark", "cs_to_fk"], COUNTS
    ),
    "piecesinunit": ["0", "007", "10001", "-1", "6.0"],
    "traamt": AMOUNTS,
    "total_cost": [-1, 0, 10, 999, 1000, 10**12],
    "cs_index": [-1, 1, 63, 64, 128],
    "cs_ticket_price": [0, -2, 10**12],
    "cs_date_fk": [20190229, 20200229, 20181231, 20191300, 1230101, 20210101],
    "cs_time_fk": [0, 60, 2359, 2400],
    "status": ["1", "2", "00"],
    "gamename": ["快乐8", "快乐8(新)", "3D", ' "quoted", padded '],
    "provinceid": ["40"],
    "gameid": ["01000"],
}
NON_NULLABLE_COLUMNS = {
    "etl_date",
    "game_code",
    "src_table",
    "dt",
    "id",
    "province",
    "cs_index",
    "datadate",
    "gameid",
    "provinceid",
    "list_name",
}
COPIES_PER_TABLE = {
    "terminal_tickets": 2500,
    "yn_tickets": 400,
    "fj_tickets": 800,
    "d2_sell": 600,
    "cs_fact": 600,
    "feed_fact": 40,
    "draw_reports": 60,
    "pack_sales": 400,
    "instant_games": 25,
}


def _corrupt_map(entries: list | None, rng: random.Random) -> list | None:
    if not entries:
        return entries
    (key, value), rest = entries[0], entries[1:]
    variants = [None, [], rest, [("00", value), *rest], [*entries, ("99", value)]]
    return rng.choice(
        [
            *variants,
            *(
                [(key, corrupt_value), *rest]
                for corrupt_value in [None, "", "007", "-1", "1 1"]
            ),
        ]
    )


def _corrupt_row(table_name: str, row: dict, rng: random.Random) -> dict:
    row = dict(row)
    weights = [4 if column in CORRUPT_VALUES_BY_COLUMN else 1 for column in row]
    for column in rng.choices(list(row), weights, k=rng.choice([0, 1, 1, 1, 2])):
        if column in schemas.BET_MAP_COLUMNS:
            row[column] = _corrupt_map(row[column], rng)
            continue
        candidates = list(CORRUPT_VALUES_BY_COLUMN.get(column, []))
        if schemas.WAREHOUSE_TABLES[table_name][column].dataType == schemas.TEXT:
            candidates += ["", "null"]
        if column not in NON_NULLABLE_COLUMNS and (table_name, column) != (
            "instant_games",
            "traprod",
        ):
            candidates.append(None)
        row[column] = rng.choice(candidates)
    return row


def _make_extra_deliveries(files: list[dict], rng: random.Random) -> list[dict]:
    extra_files = []
    for file in rng.choices(
        [file for file in files if file["folder"] != "/rules"], k=80
    ):
        lines = [line.split(",") for line in file["body"].split("\n")]
        for fields in rng.choices(lines, k=3):
            field_index = rng.choice([4, 9, 10, 11, 31, 31, 33]) % len(fields)
            fields[field_index] = rng.choice([*MONEY, "", "-0", "a,b", '"', "\r", "汉"])
        body = "\n".join(map(",".join, lines)) + rng.choice(
            ["", "\r", "\r\r\n", "\n\r\n"]
        )
        seconds = rng.choice([0, 0.5, 1, 59, 59.9, 60, 299, 300])
        mtime = file["mtime"].replace(minute=0, second=0) + timedelta(seconds=seconds)
        extra_files.append({**file, "body": body, "mtime": mtime})
    labels = [
        "1$选1",
        "1$选10",
        None,
        "1$2$福彩3D",
        "1$%",
        "1$选1",
        "1$组六复式",
        "none",
        "1$七叶乐",
    ]
    rules = [
        {"_c0": code or None, "cp_play_mode": label}
        for code, label in enumerate(labels)
    ]
    rule_file = {
        "folder": "/rules",
        "file_name": "rules.json",
        "mtime": datetime(2020, 2, 1),
    }
    extra_files.append(
        {**rule_file, "body": json.dumps({"data": [*rules, {}]}, indent=1)}
    )
    return [
        {**file, "file_id": 10**6 + index} for index, file in enumerate(extra_files)
    ]


def _make_extra_stations(stations: list[dict]) -> list[dict]:
    successors = {
        1: 1,
        2: 3,
        3: 2,
        4: 3,
        5: 404,
        **{key: key + 1 for key in range(10, 29)},
    }
    successors[29] = stations[0]["s_pk"]
    return [
        {**stations[0], "s_pk": key, "s_code": f"X{key}", "s_successor_pk": successor}
        for key, successor in successors.items()
    ]


def _relabel(
    rows: list[dict], column: str, labels: list[str], rng: random.Random
) -> None:
    for row in rng.sample(rows, len(rows) // 8):
        row[column] = rng.choice(labels)


def write_dirty_warehouse(source: Path, output_dir: Path, seed: int = 7) -> None:
    """Copy a warehouse and inject dirty data, preserving only non-null and unique constraints."""
    rng = random.Random(seed)
    for name in schemas.WAREHOUSE_TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        for _ in range(COPIES_PER_TABLE.get(name, 0)):
            rows.append(_corrupt_row(name, rng.choice(rows), rng))
        if name == "landed_files":
            rows += _make_extra_deliveries(rows, rng)
        elif name == "dim_station":
            _relabel(rows, "s_province", ["", ' 9$"a,b"\n ', "#1\\"], rng)
            rows += _make_extra_stations(rows)
        elif name == "dim_issue":
            _relabel(
                rows, "issue_name", ["甲第1期第2场", "第", "2019年12月01日", ""], rng
            )
        elif name == "dim_play":
            _relabel(
                rows, "cp_play_mode", ["1$甲-乙", "1$甲-丙丁单式-戊", "-", ""], rng
            )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
