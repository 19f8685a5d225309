"""Select delivered files for ingestion by modification date or polling window."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    explode,
    lit,
    octet_length,
    row_number,
    size,
    struct,
    xxhash64,
)

from drawledger.arguments import Selection, normalize_selection, resolve_run_date
from drawledger.functions.times import (
    format_date,
    local_timestamp_literal,
    period_start,
    add_seconds,
    seconds_between,
)
from drawledger.sinks.tables import Written, overwrite_partitions
from drawledger.sources.deliveries import (
    FEED_FOLDERS,
    read_deliveries,
    read_deliveries_in_range,
    split_lines,
)
from drawledger.sources.tables import Source, read_warehouse_table
from drawledger.workspace import make_scratch_path

TODAY = "today"
POLL_SECONDS = 300
CLOCK_TOLERANCE_SECONDS = 60


def collect_daily_files(
    spark: SparkSession,
    deliveries: Source | None,
    folders: Selection,
    target: str,
    dates: Selection = TODAY,
) -> Written:
    """Overwrite each date's partition with the files modified on that date.

    Deliveries are deduplicated to the latest per file and date. The latest version is identified
    from metadata alone, and each file body is shuffled at most once.
    """
    dates = [resolve_run_date(None)] if dates == TODAY else normalize_selection(dates)
    file_key = struct(format_date("mtime").alias("run_date"), "folder", "file_name")
    candidates = read_deliveries(spark, deliveries, folders, dates).withColumn(
        "file", file_key
    )
    version = struct("mtime", "file_id")
    latest_versions = candidates.groupBy("file").agg(
        F.max(version).alias("latest"), count(lit(1)).alias("deliveries")
    )
    tiebreak_window = Window.partitionBy("file").orderBy(xxhash64("body"))
    files = (
        candidates.join(latest_versions, "file")
        .filter(version >= col("latest"))
        .withColumn("tie", row_number().over(tiebreak_window))
        .filter(col("tie") == 1)
        .select("file.*", "mtime", "file_id", "body", "deliveries")
        .withColumns(
            {
                "n_bytes": octet_length("body").cast("bigint"),
                "n_lines": size(array_remove(split_lines("body"), "")).cast("bigint"),
            }
        )
    )
    target_partitions = [(day,) for day in dates or ()]
    return overwrite_partitions(
        files, target, ["run_date"], target_partitions, cluster=False
    )


def poll_recent_files(
    spark: SparkSession,
    deliveries: Source | None,
    folders: Selection,
    run_times: Selection = None,
) -> DataFrame:
    """List the files selected by each five-minute polling run.

    A run selects files modified less than five minutes before its start or less than a minute
    after it. The windows therefore overlap, and ``taken_before`` flags files also selected by the
    previous run. If ``run_times`` is omitted, all scheduled runs are included.
    """
    start_times = (
        None
        if run_times is None
        else [_scheduled_start(run_time) for run_time in normalize_selection(run_times)]
    )
    poll_interval = timedelta(seconds=POLL_SECONDS)
    time_range = (
        (min(start_times) - poll_interval, max(start_times) + poll_interval)
        if start_times
        else None
    )
    files = read_deliveries_in_range(spark, deliveries, folders, time_range)

    last_run = period_start("mtime", POLL_SECONDS)
    nearest_runs = array(last_run, add_seconds(last_run, POLL_SECONDS))
    age = seconds_between(period_start("mtime", 1), "run_time").cast("int")
    selected_files = (
        files.withColumn("run_time", explode(nearest_runs))
        .filter((age > -CLOCK_TOLERANCE_SECONDS) & (age < POLL_SECONDS))
        .select(
            "run_time",
            "file_id",
            "folder",
            "file_name",
            age.alias("age_seconds"),
            (age - POLL_SECONDS > -CLOCK_TOLERANCE_SECONDS).alias("taken_before"),
        )
    )
    if start_times is None:
        return selected_files
    return selected_files.filter(
        col("run_time").isin(
            [local_timestamp_literal(str(start)) for start in start_times]
        )
    )


def _scheduled_start(run_time: str) -> datetime:
    start = datetime.fromisoformat(run_time)
    if (start - datetime.min) % timedelta(seconds=POLL_SECONDS):
        raise ValueError(f"runs start at multiples of five minutes, not at {run_time}")
    return start


def files_arrived_by_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """Collect every day's feed files into a scratch table and list them for loading."""
    write_result = collect_daily_files(
        spark,
        read_warehouse_table(spark, warehouse, "landed_files"),
        FEED_FOLDERS,
        make_scratch_path(spark, "daily_files"),
        dates=None,
    )
    return write_result.read().select(
        col("run_date").cast("date"),
        "folder",
        "file_name",
        "file_id",
        "mtime",
        "n_bytes",
        "n_lines",
        "deliveries",
    )


def files_arrived_recently(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the feed files selected by each polling run, flagging those selected twice."""
    return poll_recent_files(
        spark, read_warehouse_table(spark, warehouse, "landed_files"), FEED_FOLDERS
    )
