from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, lit, raise_error

from drawledger.schemas import SchemaMismatchError
from drawledger.sinks.csv_files import export_file, export_partitioned_csv, read_export
from drawledger.sinks.tables import append_rows, overwrite_partitions, replace_table
from drawledger.sinks.versioned import VersionedTable
from drawledger.sources.tables import open_table
from tests.support import to_multiset, list_data_files, frame

SCHEMA = "day string, issue string, n int"
PARTITION_COLUMNS = ["day", "issue"]


@pytest.fixture(params=["path", "catalog"])
def table(request, target):
    return target if request.param == "path" else f"table_{uuid.uuid4().hex}"


def read_stored_rows(spark, location):
    return to_multiset(open_table(spark, location), "day", "issue", "n")


def inject_failure(df):
    return df.repartition(2).withColumn("n", raise_error(col("day")).cast("int"))


def test_overwrite_replaces_only_written_partitions_and_matches_columns_by_name(
    spark, table
):
    overwrite_partitions(
        frame(spark, SCHEMA, [("d", "01", 1), ("d", "02", 2)]), table, PARTITION_COLUMNS
    )
    reordered_df = frame(
        spark, "n int, issue string, day string", [(3, "01", "d"), (4, "a/b", "e")]
    )
    write_result = overwrite_partitions(reordered_df, table, PARTITION_COLUMNS)
    assert (write_result.rows, write_result.partitions) == (
        2,
        {("d", "01"), ("e", "a/b")},
    )
    assert read_stored_rows(spark, table) == to_multiset(
        [("d", "01", 3), ("d", "02", 2), ("e", "a/b", 4)]
    )
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_overwrite_clears_in_scope_partitions_without_new_rows(spark, table):
    initial_rows = [
        ("d", "1", 1),
        ("d", "2", 2),
        ("e", "1", 3),
        ("e", None, 6),
        ("f", "1", 4),
    ]
    overwrite_partitions(frame(spark, SCHEMA, initial_rows), table, PARTITION_COLUMNS)
    overwrite_partitions(
        frame(spark, SCHEMA, [("d", "1", 5)]),
        table,
        PARTITION_COLUMNS,
        [("d",), ("e",)],
    )
    assert read_stored_rows(spark, table) == to_multiset([("d", "1", 5), ("f", "1", 4)])


def test_failed_write_preserves_existing_partition(spark, table):
    df = frame(spark, SCHEMA, [("d", "1", 1)])
    overwrite_partitions(df, table, PARTITION_COLUMNS)
    with pytest.raises(PySparkException):
        overwrite_partitions(inject_failure(df), table, PARTITION_COLUMNS)
    assert read_stored_rows(spark, table) == to_multiset(df)


def test_append_adds_rows_and_replace_overwrites_table(spark, table):
    append_rows(frame(spark, SCHEMA, [("d", "1", 1)]), table)
    new_df = frame(spark, "issue string, n int, day string", [("2", 2, "e")])
    append_rows(new_df, table)
    assert read_stored_rows(spark, table) == to_multiset([("d", "1", 1), ("e", "2", 2)])
    replace_table(new_df, table)
    assert read_stored_rows(spark, table) == to_multiset([("e", "2", 2)])


def test_partitioning_or_schema_mismatch_leaves_table_unchanged(spark, table):
    df = frame(spark, SCHEMA, [("d", "1", 1)])
    overwrite_partitions(df, table, PARTITION_COLUMNS)
    with pytest.raises(SchemaMismatchError, match="partitioned by"):
        replace_table(df, table)
    with pytest.raises(SchemaMismatchError, match="'n'"):
        overwrite_partitions(df.withColumn("n", lit("1")), table, PARTITION_COLUMNS)
    assert read_stored_rows(spark, table) == to_multiset(df)


def test_empty_initial_write_reads_back_empty(spark, table):
    assert (
        overwrite_partitions(frame(spark, SCHEMA, []), table, PARTITION_COLUMNS)
        .read()
        .count()
        == 0
    )


def test_export_writes_single_ordered_file_that_round_trips(spark, target):
    texts = [
        "汉字",
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "back\\slash",
        "#hash",
    ]
    df = (
        frame(spark, "n int, text string", enumerate(texts))
        .repartition(4)
        .orderBy(desc("n"))
    )
    export_file(df.limit(1), target)
    export_file(df, target)
    assert len(list_data_files(target)) == 1
    assert read_export(spark, target, df.schema).collect() == df.collect()


def test_single_column_export_preserves_nulls(spark, target):
    texts = [None, "汉字", "", None, " ", 'a "b"\n\n"c', "x,y", "#", "cr\r", None]
    df = frame(spark, "text string", [(text,) for text in texts])
    export_file(df, target)
    (name,) = list_data_files(target)
    assert name.endswith(".csv") and Path(target, name).read_text().startswith(
        '\n汉字\n""\n\n'
    )
    assert read_export(spark, target, df.schema).collect() == df.collect()


@pytest.mark.parametrize("kinds", [["timestamp"], ["timestamp", "timestamp_ntz"]])
def test_export_preserves_timestamp_microseconds(spark, target, kinds):
    df = spark.range(1).select(
        *(lit("2020-01-01 10:00:00.123456").cast(dtype) for dtype in kinds)
    )
    export_file(df, target)
    assert read_export(spark, target, df.schema).collect() == df.collect()


def test_path_write_does_not_use_or_change_session_overwrite_mode(
    spark, target, monkeypatch
):
    changed_keys = []
    monkeypatch.setattr(
        type(spark.conf), "set", lambda _, key, value: changed_keys.append(key)
    )
    for day in "de":
        df = frame(spark, SCHEMA, [(day, "1", 1)])
        overwrite_partitions(df, f"{target}/table", PARTITION_COLUMNS)
        export_partitioned_csv(df, f"{target}/files", "day", ["n"])
    assert (
        len(list_data_files(f"{target}/table"))
        == len(list_data_files(f"{target}/files"))
        == 2
    )
    assert not [key for key in changed_keys if "Overwrite" in key]


@pytest.mark.parametrize("overwrite", [export_file, replace_table])
def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path, overwrite):
    (tmp_path / ".profile").write_text("keep me")
    with pytest.raises(ValueError, match=".profile"):
        overwrite(frame(spark, SCHEMA, []), str(tmp_path))
    assert (tmp_path / ".profile").exists()


def test_empty_directories_from_interrupted_write_do_not_block_rerun(spark, target):
    Path(target, "day=d").mkdir(parents=True)
    assert (
        overwrite_partitions(
            frame(spark, SCHEMA, [("d", "1", 1)]), target, PARTITION_COLUMNS
        ).rows
        == 1
    )


def test_partitioned_csv_is_sorted_encoded_and_overwritten_per_partition(spark, target):
    def read_partition_bytes(day: str) -> bytes:
        (file,) = Path(target, f"day={day}").glob("*.csv")
        return file.read_bytes()

    df = frame(
        spark, SCHEMA, [(day, "期", n * 37 % 100) for day in "def" for n in range(100)]
    )
    export_partitioned_csv(df.repartition(5), target, "day", ["n"], "GBK")
    replacement_df = frame(spark, SCHEMA, [("e", "新", 1)])
    export_partitioned_csv(
        replacement_df, target, "day", ["n"], "GBK", owned=["e", "f"]
    )
    assert read_partition_bytes("d") == "".join(f"期,{n}\n" for n in range(100)).encode(
        "gbk"
    )
    assert (read_partition_bytes("e"), read_partition_bytes("f")) == (
        "新,1\n".encode("gbk"),
        b"",
    )


def test_upsert_rewrites_only_partitions_with_changed_keys(spark, target):
    table = VersionedTable(spark, target, ["day"])
    table.upsert(
        frame(spark, SCHEMA, [("d", "1", 1), ("e", "2", 2), ("f", None, 3)]), ["issue"]
    )
    unchanged_files = table.read([("d",)]).inputFiles()
    table.upsert(
        frame(spark, SCHEMA, [("g", "2", 4), ("f", None, 5)]), ["issue"], batch=7
    )
    reopened = VersionedTable(spark, target)
    assert read_stored_rows(spark, target) == to_multiset(
        [("d", "1", 1), ("g", "2", 4), ("f", None, 5)]
    )
    assert reopened.read([("d",)]).inputFiles() == unchanged_files
    assert (reopened.progress, reopened.partitions) == (
        {"batch": 7},
        {("d",), ("f",), ("g",)},
    )
    assert sorted(folder[-5:] for folder in reopened.unused_folders()) == [
        "day=e",
        "day=f",
    ]


def test_failed_replace_preserves_previous_version(spark, target):
    df = frame(spark, SCHEMA, [("d", "1", 1)])
    table = VersionedTable(spark, target, ["day"])
    table.append(df, batch=1)
    with pytest.raises(PySparkException):
        table.replace([("d",)], inject_failure(df), batch=2)
    assert read_stored_rows(spark, target) == to_multiset(df)
    assert VersionedTable(spark, target).progress == {"batch": 1}


def test_detects_concurrent_write_conflict(spark, target):
    df = frame(spark, SCHEMA, [("d", "1", 1)])
    first_writer = VersionedTable(spark, target)
    second_writer = VersionedTable(spark, target)
    first_writer.append(df)
    with pytest.raises(FileExistsError):
        second_writer.append(df)
    assert read_stored_rows(spark, target) == to_multiset(df)
