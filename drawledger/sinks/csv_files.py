"""Headerless CSV exports for consumers outside the warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    encode,
    from_csv,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructField, StructType

from drawledger.session import session_settings
from drawledger.sinks.settings import WRITE_SETTINGS, DYNAMIC_OVERWRITE_OPTIONS
from drawledger.storage import Folder

# Escape quotes by doubling them and preserve whitespace. Null is an empty field; '' is quoted.
CSV_FIELD_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
CSV_OPTIONS = {**CSV_FIELD_OPTIONS, "header": "false", "lineSep": "\n"}

# Spark reads any field matching nullValue as null, so use a sentinel to preserve empty strings.
SENTINEL_TEXT = "\uffff"

# Spark requires this setting to support encodings such as GBK.
LEGACY_CHARSET_SETTINGS = {"spark.sql.legacy.javaCharsets": "true"}


def export_file(frame: DataFrame, folder: str, encoding: str = "UTF-8") -> None:
    """Write a single CSV file to ``folder``, preserving row order and overwriting any prior export.

    Rows are computed in parallel; only the final write runs in a single task.
    A null in a single-column export is written as an empty line, which Spark's CSV writer would drop.
    """
    spark = frame.sparkSession
    Folder(spark, folder).require_only_output(".csv", ".txt")
    fields = [f"field_{index}" for index in range(len(frame.columns))]
    ordered_df = (
        frame.toDF(*fields)
        .withColumn("place", monotonically_increasing_id())
        .repartition(1)
        .sortWithinPartitions("place")
        .select(fields)
    )
    with session_settings(spark, LEGACY_CHARSET_SETTINGS):
        if len(fields) > 1:
            ordered_df.write.mode("overwrite").options(
                **CSV_OPTIONS, encoding=encoding
            ).csv(folder)
        else:
            line = when(isnull(*fields), "").otherwise(
                to_csv(struct(*fields), CSV_OPTIONS)
            )
            lines = ordered_df.select(encode(line, encoding).cast("string"))
            lines.write.mode("overwrite").text(folder, lineSep="\n")
            Folder(spark, folder).change_suffix(".txt", ".csv")


def export_partitioned_csv(
    frame: DataFrame,
    folder: str,
    partition_col: str,
    order_by: Sequence[str],
    encoding: str = "UTF-8",
    owned: Iterable[str] = (),
) -> None:
    """Write one sorted CSV file per partition, under ``<folder>/<partition_col>=<value>``.

    Existing partitions with no new rows are truncated if listed in ``owned`` and kept otherwise.
    """
    spark = frame.sparkSession
    options = {**CSV_OPTIONS, **DYNAMIC_OVERWRITE_OPTIONS, "encoding": encoding}
    ordered_df = frame.repartition(partition_col).sortWithinPartitions(
        partition_col, *order_by
    )
    with session_settings(spark, {**WRITE_SETTINGS, **LEGACY_CHARSET_SETTINGS}):
        ordered_df.write.mode("overwrite").options(**options).partitionBy(
            partition_col
        ).csv(folder)
        for subfolder in _find_stale_partition_dirs(
            frame, folder, partition_col, set(owned)
        ):
            empty_df = frame.drop(partition_col).limit(0)
            empty_df.write.mode("overwrite").options(**options).csv(
                f"{folder}/{subfolder}"
            )


def _find_stale_partition_dirs(
    frame: DataFrame, folder: str, partition_col: str, owned: set[str]
) -> list[str]:
    if not owned:
        return []
    stale_values = owned - {
        row[partition_col] for row in frame.select(partition_col).distinct().collect()
    }
    existing_partitions = Folder(frame.sparkSession, folder).partitions([partition_col])
    return [
        subfolder
        for (value,), subfolder in existing_partitions.items()
        if value in stale_values
    ]


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a UTF-8 CSV export, distinguishing nulls from empty strings."""
    fields = [
        StructField(f"field_{index}", field.dataType)
        for index, field in enumerate(schema)
    ]
    if len(fields) == 1:
        return _read_single_column(spark, folder, StructType(fields)).toDF(
            *schema.names
        )
    return (
        spark.read.schema(StructType(fields))
        .options(
            **CSV_OPTIONS, multiLine="true", mode="FAILFAST", nullValue=SENTINEL_TEXT
        )
        .csv(folder)
        .toDF(*schema.names)
    )


def _read_single_column(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a single-column CSV, preserving the empty lines that Spark's CSV reader skips.

    A line that begins inside a quoted field continues the previous row.
    """
    lines = spark.read.text(folder, lineSep="\n")
    lines = lines.withColumn("place", monotonically_increasing_id())
    line_window = Window.orderBy("place")
    quote_count = regexp_count("value", lit('"'))
    is_row_start = (F.sum(quote_count).over(line_window) - quote_count) % 2 == 0
    row_lines = sort_array(collect_list(struct("place", "value")))["value"]
    options = {**CSV_FIELD_OPTIONS, "mode": "FAILFAST", "nullValue": SENTINEL_TEXT}
    parsed = when(col("text") != "", from_csv("text", schema.toDDL(), options))
    return (
        lines.withColumn("start", when(is_row_start, col("place")))
        .withColumn("start", F.max("start").over(line_window))
        .groupBy("start")
        .agg(array_join(row_lines, "\n").alias("text"))
        .sortWithinPartitions("start")
        .select(parsed[schema.names[0]])
    )
