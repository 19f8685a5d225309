from __future__ import annotations

import os
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from drawledger import schemas
from drawledger.session import session_settings
from drawledger.sources.deliveries import (
    explode_delivery_lines,
    read_delivered_lines,
    read_deliveries,
)
from drawledger.sources.play_rules import get_latest_rules, read_rule_file
from drawledger.sources.tables import read_decoded_tickets, read_table
from drawledger.sources.ticket_files import HEADER_LINE, read_ticket_files
from tests.support import (
    to_multiset,
    make_decoded_ticket,
    make_delivery,
    frame,
    make_ticket,
    make_ticket_line,
)


def test_read_table_validates_column_names_and_types(spark):
    tickets_df = frame(spark, schemas.TERMINAL_TICKETS, [make_ticket()])
    reordered_df = tickets_df.select(
        lit(1).alias("extra"), *reversed(tickets_df.columns)
    )
    assert (
        read_table(spark, reordered_df, schemas.TERMINAL_TICKETS).collect()
        == tickets_df.collect()
    )
    invalid_df = tickets_df.drop("trasn").withColumn("draws", lit("1"))
    with pytest.raises(
        schemas.SchemaMismatchError, match="trasn is missing; draws is string, not int"
    ):
        read_table(spark, invalid_df, schemas.TERMINAL_TICKETS)


def test_read_decoded_tickets_accepts_provincial_column_names_and_numeric_maps(spark):
    tickets_df = frame(spark, schemas.DECODED_TICKETS, [make_decoded_ticket()])
    provincial_df = tickets_df.withColumnsRenamed(
        {"serial": "ticket_id", "dt": "etl_date"}
    ).withColumn("times_map", col("times_map").cast("map<string,int>"))
    assert (
        read_decoded_tickets(spark, provincial_df).first().asDict()
        == tickets_df.first().asDict()
    )


def test_explode_preserves_line_numbers_and_strips_one_carriage_return(spark):
    rows = [make_delivery(1, "a\r\n\r\nb\r\r\nc\r"), make_delivery(2, "")]
    files_df = frame(spark, schemas.LANDED_FILES, rows)
    assert to_multiset(
        explode_delivery_lines(files_df), "line_no", "text"
    ) == to_multiset([(1, "a"), (3, "b\r"), (4, "c")])


def test_read_deliveries_filters_files_by_modification_date(spark, tmp_path):
    for name, day in {"a/1.csv": 1, "a/2.csv": 2, "b/3.csv": 2, "c/4.csv": 2}.items():
        file = tmp_path / name
        file.parent.mkdir(exist_ok=True)
        file.write_text("票", encoding="utf-8")
        mtime = datetime(2020, 1, day, 17, tzinfo=timezone.utc).timestamp()
        os.utime(file, (mtime, mtime))
    files_df = read_deliveries(spark, None, f"{tmp_path}/a, {tmp_path}/b", "2020-01-02")
    expected = [(f"{tmp_path}/a", "2.csv", "票"), (f"{tmp_path}/b", "3.csv", "票")]
    assert to_multiset(files_df, "folder", "file_name", "body") == to_multiset(expected)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    folder = tmp_path / "a b+c%20"
    folder.mkdir()
    lines = [f"票{n}" * (n % 7) + "\r" * (n % 3) for n in range(20_000)]
    (folder / "large 1.csv").write_bytes(
        "\n".join([*lines, "x" * 100_000, "end"]).encode()
    )
    (folder / "small.csv").write_bytes(b"\none\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40000"}):
        lines_df = read_delivered_lines(spark, None, str(folder))
        assert len(to_multiset(lines_df, spark_partition_id())) > 8
    assert to_multiset(lines_df) == to_multiset(
        explode_delivery_lines(read_deliveries(spark, None, str(folder)))
    )


def test_ticket_files_are_parsed_from_source_directory(spark, tmp_path):
    lines = [
        HEADER_LINE,
        make_ticket_line(traamt="-2.5", draws=""),
        make_ticket_line(draws="+1"),
        "1,2",
        "",
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    parsed_df = read_ticket_files(spark, str(tmp_path), header=True)
    expected = [
        ("loaded", Decimal("-2.5")),
        ("bad_number", None),
        ("field_count", None),
    ]
    assert to_multiset(parsed_df, "outcome", "traamt") == to_multiset(expected)


def test_read_rule_file_preserves_rule_order(spark, tmp_path):
    file = tmp_path / "rules.json"
    file.write_text(
        '{"data": [\n{"_c0": 7, "cp_play_mode": "1$a"},\n{"_c0": "x"}, {"_c0": 9}]}'
    )
    expected = [(1, 7, "1$a", "a"), (2, None, None, None), (3, 9, None, None)]
    assert to_multiset(read_rule_file(spark, str(file))) == to_multiset(expected)


@pytest.mark.parametrize(
    "body", ['{"data": [{"_c0": 1}, {"_c0": 2', "", "[]", '{"data": 1}']
)
def test_malformed_latest_rule_file_yields_no_rules(spark, body):
    files = [make_delivery(1, '{"data": [{"_c0": 1}]}'), make_delivery(2, body)]
    assert get_latest_rules(frame(spark, schemas.LANDED_FILES, files)).count() == 0
