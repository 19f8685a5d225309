"""Test helpers for building small synthetic datasets and comparing results with DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from drawledger import schemas

PLAYS = [
    (1, "10002", "2000", "42$福彩3D-直选单式", 3),
    (2, "K880", "10", "44$快乐8-选10复式", 10),
    (3, "10001", "101", "41$甲-标准单式", 6),
    (4, "90016", "20", "45$乙-位选复式", 1),
]
DRAW_CLOSE_TIMES = [
    datetime(2019, 12, 30, 20),
    datetime(2019, 12, 31, 20),
    datetime(2020, 1, 1, 20),
]
ISSUES = [
    (
        int(f"102{issue}"),
        "10002",
        issue,
        f"福彩3D第{issue}期",
        day,
        "数字型-福彩3D",
        start,
        end,
    )
    for issue, day, start, end in zip(
        ["2019365", "2020001"],
        ["2019年12月31日", "2020年01月01日"],
        DRAW_CLOSE_TIMES,
        DRAW_CLOSE_TIMES[1:],
    )
]
STATIONS = [(1, "1112000101", "11$北京"), (2, "35000001", "35$福建")]


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_warehouse(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write a Parquet warehouse from the given tables and return its path.

    The play, issue and station dimensions default to sample rows; other omitted tables are empty.
    """
    tables = {"dim_play": PLAYS, "dim_issue": ISSUES, "dim_station": STATIONS, **tables}
    for name, schema in schemas.WAREHOUSE_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def evaluate(
    spark: SparkSession, expression: Column, values: list, dtype: str = "string"
) -> list:
    """Evaluate the expression for each value, supplied in a column named ``x``."""
    rows = (
        frame(spark, f"x {dtype}", [(value,) for value in values])
        .select(expression)
        .collect()
    )
    return [row[0] for row in rows]


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str | Column) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.11g}"
    return tuple(sorted(value.items())) if isinstance(value, dict) else value


def list_data_files(folder: str | Path) -> set[str]:
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def run_sql(warehouse: str, query: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in schemas.WAREHOUSE_TABLES:
        connection.read_parquet(f"{warehouse}/{name}.parquet").create_view(name)
    return connection.execute(query)


def assert_matches_sql(actual_df: DataFrame, warehouse: str, query: str) -> None:
    cursor = run_sql(warehouse, query)
    assert actual_df.columns == [column[0] for column in cursor.description]
    actual = to_multiset(actual_df)
    expected = to_multiset(cursor.fetchall())
    assert expected, "the comparison needs some rows"
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def make_ticket(*boards: tuple | None, **values) -> dict:
    """Build a valid three-digit terminal ticket. Each board is (bet type, multiplier, numbers)."""
    row = {
        **dict.fromkeys(
            ["entry", "qp", "pia", "kenomultiplier", "iscancel", "ismancan"], 0
        ),
        **{
            "trasn": "1",
            "tratime": "2019-12-31 10:00:00",
            "traagt": "120001",
            "traprod": "9",
        },
        **{
            "nbrbrds": 1,
            "indraw": "2019365",
            "externaldraw": "2019365",
            "draws": 1,
            "traamt": 2.0,
        },
    }
    for slot, board in enumerate(boards or [("2000", "1", "1 2 3")], start=1):
        bet_type, multiplier, numbers = board or ("null",) * 3
        row |= {
            f"brd{slot}_1": bet_type,
            f"brd{slot}_2": multiplier,
            f"brd{slot}_4": numbers,
        }
    return row | values


def make_ticket_line(*boards: tuple, **values) -> str:
    row = make_ticket(*boards, **values)
    return ",".join(str(row.get(name, "null")) for name in schemas.TICKET_FILE.names)


def make_delivery(file_id: int, body: str, **values) -> dict:
    row = {"folder": "/in", "file_name": "a.csv", "mtime": datetime(2020, 1, 1, 8)}
    return row | {"file_id": file_id, "body": body} | values


def make_fujian_ticket(**values) -> dict:
    return {
        **{
            "serial": "F1",
            "agent_id": "35000001",
            "sell_issue": "2019365",
            "serial_number": "1",
        },
        **{
            "valid_issue": "2019365",
            "sale_time": "2019-12-31 10:00:00",
            "cancel_flag": "0",
        },
        **{
            "bet_number": "2000:1:1 2 3",
            "bet_type": "0",
            "bet_total": "1",
            "cancel_time": "",
        },
        **{"etl_date": "2020-01-01", "game_code": "10002"},
    } | values


def make_yunnan_ticket(**values) -> dict:
    return {
        **{"stationid": "53000001", "sales_issue": "2019365", "valid_issue": "2019365"},
        **{
            "sales_time": "2019-12-31 10:00:00",
            "ordermethod": "0",
            "content": "2000:1:1 2 3",
        },
        **{
            "ordernum": "1",
            "game_code": "10002",
            "etl_date": "2020-01-01",
            "src_table": "sales_1",
        },
    } | values


def make_bet_maps(*costs: int) -> dict:
    """Build the five bet map columns for single bets with the given costs."""
    columns = zip(*(("1", "1 2 3", "1", "1", str(cost)) for cost in costs))
    keys = [str(index) for index in range(len(costs))]
    return {
        name: dict(zip(keys, values))
        for name, values in zip(schemas.BET_MAP_COLUMNS, columns)
    }


def make_decoded_ticket(**values) -> dict:
    return {
        **{
            "id": "1",
            "serial": "1",
            "province": "11",
            "station_id": "11120001",
            "status": "0",
        },
        **{
            "sell_issue": "2019365",
            "valid_issue": "2019365",
            "total_cost": 2,
            "dt": "2020-01-01",
        },
        **{"order_datetime": "2019-12-31 10:00:00", "game_code": "10002"},
        **make_bet_maps(2),
    } | values


def make_fact_line(**values) -> dict:
    return {
        **{
            "cs_issue_fk": 1022019365,
            "cs_s_fk": 1,
            "cs_index": 0,
            "cs_ticket_code": "1",
        },
        **{"cs_ticket_mark": 1, "cs_ticket_price": 2, "cs_total_price": "2"},
        **{"etl_date": "2020-01-01", "game_code": "10002"},
    } | values


def report_row(sales: int | str = 2, **values) -> dict:
    return {
        **{
            "gameid": "10002",
            "gamename": "3D",
            "drawnumber": "2019365",
            "provinceid": "11",
        },
        **{"provincename": "北京", "datadate": "2019-12-31", "sales": Decimal(sales)},
    } | values


def plays(spark: SparkSession) -> DataFrame:
    return frame(spark, schemas.PLAYS, PLAYS)


def make_issues_df(spark: SparkSession) -> DataFrame:
    return frame(spark, schemas.ISSUES, ISSUES)


def stations(spark: SparkSession) -> DataFrame:
    return frame(spark, schemas.STATIONS, STATIONS)
