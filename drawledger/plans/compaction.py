"""Append loads to a ticket table and compact the resulting small files."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, pmod, xxhash64

from drawledger.arguments import Selection, normalize_selection, selection_filter
from drawledger.functions.arithmetic import sum_or_zero
from drawledger.functions.bet_maps import bet_count
from drawledger.operators.dimensions import join_dimension
from drawledger.sinks.tables import (
    Written,
    overwrite_partitions,
    require_distinct_locations,
)
from drawledger.sinks.versioned import VersionedTable
from drawledger.sources.tables import Source, open_table, read_decoded_tickets
from drawledger.storage import Partition
from drawledger.workspace import checkpoint_dataframe

TICKET_PARTITIONS = ["province", "game_code"]
TARGET_FILE_BYTES = 128 * 1024 * 1024


def append_decoded_tickets(
    spark: SparkSession, source: Source, target: str, load_days: Selection = None
) -> VersionedTable:
    """Add some load days to a versioned ticket table partitioned by province and game."""
    table = VersionedTable(spark, target, TICKET_PARTITIONS)
    table.append(
        read_decoded_tickets(spark, source).filter(selection_filter("dt", load_days))
    )
    return table


def compact_table(
    spark: SparkSession, location: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the partitions of a versioned table that have more files than their size requires.

    Compacted files replace the small ones in one atomic commit, so an interruption cannot lose
    or duplicate rows. Returns each partition's ``files_before`` and ``files_after``.
    """
    table = VersionedTable(spark, location)
    stats_before = checkpoint_dataframe(_file_totals(table.read(), table.partition_by))
    target_file_counts = {
        tuple(row["partition"]): ceil(row["bytes"] / file_bytes)
        for row in stats_before.filter(
            col("files") > F.ceil(col("bytes") / file_bytes)
        ).collect()
    }
    if target_file_counts:
        compacted = _repartition_by_file_count(
            table.read(target_file_counts), table.partition_by, target_file_counts
        )
        table.replace(target_file_counts, compacted, cluster=False)
    stats_after = _file_totals(table.read(), table.partition_by)
    return (
        stats_before.select("partition", col("files").alias("files_before"))
        .join(
            stats_after.select("partition", col("files").alias("files_after")),
            "partition",
        )
        .select(
            *(
                get("partition", i).alias(name)
                for i, name in enumerate(table.partition_by)
            ),
            "files_before",
            "files_after",
        )
    )


def unused_folders(
    spark: SparkSession, location: str, keep_versions: int = 1
) -> DataFrame:
    """List the folders of a versioned table that its latest versions no longer reference.

    Nothing is deleted. Call this only when no job is writing to the table.
    """
    folders = VersionedTable(spark, location).unused_folders(keep_versions)
    return spark.createDataFrame(pa.table({"folder": pa.array(folders, pa.string())}))


def copy_compacted(
    spark: SparkSession,
    source: str,
    target: str,
    partition_by: Selection,
    file_bytes: int = TARGET_FILE_BYTES,
) -> Written:
    """Copy an unversioned partitioned table, compacting it into files of about ``file_bytes``.

    Readers rely on directory listings, so the files cannot be safely replaced in place.
    """
    require_distinct_locations(spark, source, target)
    df = open_table(spark, source)
    partition_columns = normalize_selection(partition_by)
    file_stats = _file_totals(df, partition_columns).collect()
    target_file_counts = {
        tuple(row["partition"]): ceil(row["bytes"] / file_bytes) for row in file_stats
    }
    compacted = (
        _repartition_by_file_count(df, partition_columns, target_file_counts)
        if target_file_counts
        else df
    )
    return overwrite_partitions(compacted, target, partition_columns, cluster=False)


def compaction_report(
    spark: SparkSession, location: str, file_counts: DataFrame
) -> DataFrame:
    """Return control totals and file counts for each partition of a compacted ticket table."""
    tickets = open_table(spark, location).fillna("", TICKET_PARTITIONS)
    totals = tickets.groupBy(TICKET_PARTITIONS).agg(
        count(lit(1)).alias("n_rows"),
        sum_or_zero("total_cost").alias("total_cost"),
        sum_or_zero(bet_count()).alias("n_bets"),
    )
    return totals.join(file_counts.fillna("", TICKET_PARTITIONS), TICKET_PARTITIONS)


def _file_totals(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    partition = array(*partition_by).cast("array<string>").alias("partition")
    return (
        df.select(partition, "_metadata.file_path", "_metadata.file_size")
        .distinct()
        .groupBy("partition")
        .agg(count(lit(1)).alias("files"), F.sum("file_size").alias("bytes"))
    )


def _repartition_by_file_count(
    df: DataFrame, partition_by: Sequence[str], target_file_counts: dict[Partition, int]
) -> DataFrame:
    """Repartition rows so each table partition has one task per target output file.

    Rows are hashed by file path and row index, which is deterministic and also spreads duplicates.
    """
    task_offsets = list(accumulate(target_file_counts.values(), initial=0))
    task_ranges = pa.table(
        {
            "partition": pa.array(
                [list(values) for values in target_file_counts], pa.list_(pa.string())
            ),
            "first_task": task_offsets[:-1],
            "tasks": list(target_file_counts.values()),
        }
    )
    hashed = df.select(
        "*",
        array(*partition_by).cast("array<string>").alias("partition"),
        xxhash64("_metadata.file_path", "_metadata.row_index").alias("lot"),
    )
    task_id = (col("first_task") + pmod("lot", "tasks")).cast("int")
    joined = join_dimension(
        hashed, df.sparkSession.createDataFrame(task_ranges), "partition"
    )
    return joined.repartitionById(task_offsets[-1], task_id).select(df.columns)
