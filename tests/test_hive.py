"""Test loads into Hive tables using an embedded metastore in a subprocess."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

from drawledger import schemas
from drawledger.plans.fact_loads import load_provincial_fact
from drawledger.plans.provincial_loads import load_fujian_tickets
from drawledger.session import build_session
from tests.support import (
    to_multiset,
    frame,
    make_fujian_ticket,
    make_issues_df,
    plays,
    stations,
)


def test_loads_overwrite_hive_table_partitions(tmp_path):
    paths = [str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH")]
    env = os.environ | {"PYTHONPATH": os.pathsep.join(filter(None, paths))}
    command = [sys.executable, __file__]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=600
    )
    assert result.returncode == 0, result.stderr.decode()[-3000:]


def load_hive_tables() -> None:
    spark = build_session(
        "hive", "local[2]", True, {"spark.sql.shuffle.partitions": "2"}
    )
    data_fields = [
        field
        for field in schemas.DECODED_TICKETS
        if field.name not in ("dt", "game_code")
    ]
    columns_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        for field in reversed(data_fields)
    )
    partitions_ddl = "etl_date string, game_code string, issue string"
    spark.sql(
        f"CREATE TABLE decoded ({columns_ddl}) PARTITIONED BY ({partitions_ddl}) STORED AS TEXTFILE"
    )
    initial_rows = [
        make_fujian_ticket(),
        make_fujian_ticket(valid_issue="2020001"),
        make_fujian_ticket(bet_total="x"),
    ]
    for rows in (initial_rows, [make_fujian_ticket(serial="F2")]):
        feed_df = frame(spark, schemas.FUJIAN_TICKETS, rows)
        load_fujian_tickets(spark, feed_df, plays(spark), "decoded")
    load_provincial_fact(
        spark, "decoded", make_issues_df(spark), plays(spark), stations(spark), "fact"
    )
    fact_rows = to_multiset(spark.table("fact"), "cs_ticket_code", "issue")
    assert fact_rows == to_multiset([("F2", "2019365"), ("F1", "2020001")]), fact_rows
    assert spark.table("decoded_rejects").count() == 0


if __name__ == "__main__":
    load_hive_tables()
