"""Read delivered files as one row per delivery, with folder, name, modification time and content."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    url_decode,
    xxhash64,
)

from drawledger import schemas
from drawledger.arguments import Selection, normalize_selection, selection_filter
from drawledger.functions.parsing import ColumnOrName
from drawledger.functions.times import format_date, local_timestamp_literal
from drawledger.operators.dimensions import join_dimension
from drawledger.operators.spreading import repartition_evenly
from drawledger.sources.tables import Source, read_table
from drawledger.workspace import stage_to_parquet

# Landing zone directories for released ticket files and play rules.
FEED_FOLDERS = "/feed/a,/feed/b,/feed/c"
RULES_FOLDER = "/rules"

TimeSpan = tuple[datetime, datetime]
"""A half-open time range: [start, end)."""


def read_deliveries(
    spark: SparkSession,
    source: Source | None,
    folders: Selection,
    dates: Selection = None,
) -> DataFrame:
    """Read the deliveries in ``folders``, optionally filtered by modification date.

    ``source`` is a table of deliveries. If it is None, the directories are scanned directly.
    """
    deliveries_df = read_deliveries_in_range(
        spark, source, folders, _get_time_span(dates)
    )
    return deliveries_df.filter(selection_filter(format_date("mtime"), dates))


def read_delivered_lines(
    spark: SparkSession,
    source: Source | None,
    folders: Selection,
    dates: Selection = None,
) -> DataFrame:
    """Read deliveries as :func:`explode_delivery_lines` rows, spreading large files across tasks."""
    if source is not None:
        return repartition_evenly(
            explode_delivery_lines(read_deliveries(spark, source, folders, dates))
        )
    return scan_lines(spark, folders, _get_time_span(dates)).filter(
        selection_filter(format_date("mtime"), dates)
    )


def read_deliveries_in_range(
    spark: SparkSession,
    source: Source | None,
    folders: Selection,
    time_span: TimeSpan | None,
) -> DataFrame:
    """Read the deliveries modified within ``time_span``, pruning the rest from the scan."""
    if source is None:
        deliveries_df = scan_folders(spark, folders, time_span)
    else:
        deliveries_df = read_table(spark, source, schemas.LANDED_FILES)
        deliveries_df = deliveries_df.filter(selection_filter("folder", folders))
    if time_span is None:
        return deliveries_df
    start, end = (local_timestamp_literal(bound.isoformat()) for bound in time_span)
    return deliveries_df.filter((col("mtime") >= start) & (col("mtime") < end))


def scan_folders(
    spark: SparkSession, folders: Selection, time_span: TimeSpan | None
) -> DataFrame:
    """Read the files currently in ``folders`` on a mounted or Hadoop file system as deliveries.

    Timestamps use the session time zone. A ``file_id`` is stable until the file is modified.
    """
    files_df = (
        _build_mtime_filtered_reader(spark, time_span)
        .format("binaryFile")
        .load(normalize_selection(folders))
    )
    return files_df.select(
        *_build_file_metadata_columns(), col("content").cast("string").alias("body")
    )


def scan_lines(
    spark: SparkSession, folders: Selection, time_span: TimeSpan | None
) -> DataFrame:
    """Read files as :func:`explode_delivery_lines` rows, using input splits to support any size.

    A line number is the position within the split plus the line count of the file's earlier splits.
    The lines are staged to Parquet because a second scan could use different split boundaries.
    """
    raw_df = _build_mtime_filtered_reader(spark, time_span).text(
        normalize_selection(folders), lineSep="\n"
    )
    split_start = col("_metadata.file_block_start")
    row_id = monotonically_increasing_id()
    lines_df = stage_to_parquet(
        raw_df.select(
            *_build_file_metadata_columns(),
            split_start.alias("split"),
            row_id.alias("place"),
            "value",
        ),
        "lines",
    )
    split_stats_df = lines_df.groupBy("file_id", "split").agg(
        count("*").alias("n"), F.max("place").alias("end")
    )
    cumulative_count = F.sum("n").over(Window.partitionBy("file_id").orderBy("split"))
    offsets_df = split_stats_df.select(
        "file_id", "split", (cumulative_count - col("end")).alias("shift")
    )
    return (
        join_dimension(
            lines_df,
            stage_to_parquet(offsets_df, "splits"),
            ["file_id", "split"],
            skewed=False,
        )
        .select(
            "file_id",
            "folder",
            "file_name",
            "mtime",
            (col("place") + col("shift")).cast("int").alias("line_no"),
            regexp_replace("value", r"\r\z", "").alias("text"),
        )
        .filter(col("text") != "")
    )


def _build_mtime_filtered_reader(
    spark: SparkSession, time_span: TimeSpan | None
) -> DataFrameReader:
    if time_span is None:
        return spark.read
    start = time_span[0] - timedelta(seconds=1)
    end = time_span[1] + timedelta(seconds=1)
    return spark.read.options(
        modifiedAfter=start.isoformat(timespec="seconds"),
        modifiedBefore=end.isoformat(timespec="seconds"),
    )


def _build_file_metadata_columns() -> list[Column]:
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    modified_at = col("_metadata.file_modification_time")
    return [
        xxhash64(path, modified_at, "_metadata.file_size").alias("file_id"),
        regexp_extract(path, r"\A(?:file:(?://)?)?(.*)/", 1).alias("folder"),
        substring_index(path, "/", -1).alias("file_name"),
        modified_at.cast(schemas.LOCAL_TIME).alias("mtime"),
    ]


def _get_time_span(dates: Selection) -> TimeSpan | None:
    day_starts = [
        datetime.combine(date.fromisoformat(day), time.min)
        for day in normalize_selection(dates) or ()
    ]
    return (
        (min(day_starts), max(day_starts) + timedelta(days=1)) if day_starts else None
    )


def split_lines(body: ColumnOrName) -> Column:
    """Split text on LF or CRLF into an array of lines that always ends with an empty string."""
    terminated_body = concat(body, lit("\n"))
    return split(replace(terminated_body, lit("\r\n"), lit("\n")), "\n")


def explode_delivery_lines(deliveries_df: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per non-empty line, with ``line_no`` (1-based) and ``text``."""
    passthrough_columns = [name for name in deliveries_df.columns if name != "body"]
    return (
        deliveries_df.select(
            *passthrough_columns,
            posexplode(split_lines("body")).alias("position", "text"),
        )
        .filter(col("text") != "")
        .select(*passthrough_columns, (col("position") + 1).alias("line_no"), "text")
    )
