"""Writers for Parquet directories and catalog tables. Columns are always matched by name.

A target containing a slash is a path; otherwise it is a catalog table, created on first write.
Partition columns are strings.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    collect_set,
    concat,
    count,
    lit,
    octet_length,
    raise_error,
    regexp_count,
    struct,
    when,
)
from pyspark.sql.types import StructType

from drawledger.schemas import SchemaMismatchError
from drawledger.session import session_settings
from drawledger.sinks.settings import (
    INSERT_SETTINGS,
    WRITE_SETTINGS,
    DYNAMIC_OVERWRITE_OPTIONS,
)
from drawledger.storage import (
    Folder,
    Partition,
    folder_values,
    is_path,
    matches_partition_prefix,
    parse_partition_values,
)

log = logging.getLogger(__name__)

# Maximum directory name length, and the characters Spark percent-encodes as three bytes each.
MAX_NAME_BYTES = 255
ESCAPED_CHARACTERS = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


@dataclass(frozen=True)
class Written:
    """Metadata and metrics for a single table write."""

    location: str
    rows: int
    spark: SparkSession = field(repr=False)
    schema: StructType = field(repr=False)
    partition_by: Sequence[str] = field(repr=False)
    partitions: frozenset[Partition] = field(repr=False)

    def read(self) -> DataFrame:
        """Read the table's current contents, including rows from earlier writes.

        Partition paths do not distinguish '' from null. If this write had '' but no nulls in a
        partition column, nulls in that column are read as ''.
        """
        if is_path(self.location):
            table = self.spark.read.schema(self.schema).parquet(self.location)
        else:
            table = self.spark.table(self.location)
        column_values = zip(self.partition_by, zip(*self.partitions))
        fill_columns = [
            name
            for name, values in column_values
            if "" in values and None not in values
        ]
        return (table.fillna("", fill_columns) if fill_columns else table).select(
            self.schema.names
        )


def overwrite_partitions(
    frame: DataFrame,
    target: str,
    partition_by: Sequence[str],
    owned: Iterable[Partition] = (),
    cluster: bool = True,
) -> Written:
    """Overwrite only the partitions present in ``frame``.

    New files are staged and committed at the end, so a failed job leaves existing files intact.

    ``owned`` lists the partition prefixes this run is responsible for; matching partitions that
    receive no rows are truncated. ``cluster`` rebalances by the partition columns so that few
    tasks write each partition, while AQE splits large partitions across many tasks.
    Disable it when every task already writes to the same few partitions.
    """
    frame = _align_to_target_schema(frame, target, partition_by)
    if cluster:
        frame = frame.hint("rebalance", *partition_by)
    result = _write(frame, target, partition_by, "overwrite")
    clear_stale_partitions(result, owned)
    return result


def replace_table(frame: DataFrame, target: str) -> Written:
    """Overwrite an unpartitioned table."""
    frame = _align_to_target_schema(frame, target, ())
    if is_path(target):
        Folder(frame.sparkSession, target).require_only_output(".parquet")
    return _write(frame, target, (), "overwrite")


def append_rows(
    frame: DataFrame, target: str, partition_by: Sequence[str] = ()
) -> Written:
    """Append rows to a table without modifying existing files."""
    return _write(
        _align_to_target_schema(frame, target, partition_by),
        target,
        partition_by,
        "append",
    )


def clear_stale_partitions(written: Written, owned: Iterable[Partition]) -> None:
    """Truncate existing partitions that match an ``owned`` prefix but were not part of the write."""
    spark, target = written.spark, written.location
    owned = set(map(folder_values, owned))
    if not owned:
        return
    written_partitions = set(map(folder_values, written.partitions))
    for values, folder in list_partitions(written, owned).items():
        if values in written_partitions:
            continue
        empty_df = (
            spark.createDataFrame([], written.schema)
            .drop(*written.partition_by)
            .limit(0)
        )
        if is_path(target):
            empty_df.write.mode("overwrite").parquet(f"{target}/{folder}")
        else:
            params = dict(zip(written.partition_by, values))
            spec = ", ".join(f"{name} = :{name}" for name in params)
            statement = (
                f"INSERT OVERWRITE TABLE {target} PARTITION ({spec}) TABLE {{nothing}}"
            )
            spark.sql(statement, params, nothing=empty_df)


def list_partitions(
    table: Written, under: Collection[Partition]
) -> dict[Partition, str]:
    """Map partition values to directories for the partitions matching a prefix in ``under``."""
    spark, location = table.spark, table.location
    if is_path(location):
        return Folder(spark, location).partitions(table.partition_by, under=under)
    rows = spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", {"name": location}).collect()
    partitions = {
        parse_partition_values(row["partition"]): row["partition"] for row in rows
    }
    return {
        values: folder
        for values, folder in partitions.items()
        if matches_partition_prefix(values, under)
    }


def validate_partition_value_length(partition_col: str, value: Column) -> Column:
    """Return ``value``, or fail the job and report it if it is too long for a partition directory name."""
    escaped_bytes = octet_length(value) + 2 * regexp_count(
        value, lit(ESCAPED_CHARACTERS)
    )
    message = concat(
        lit(f"this {partition_col} is too long to name a partition: "), value
    )
    return when(
        escaped_bytes > MAX_NAME_BYTES - len(partition_col) - 1, raise_error(message)
    ).otherwise(value)


def table_exists(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a non-empty directory or an existing catalog table."""
    if is_path(location):
        return not Folder(spark, location).is_empty()
    return spark.catalog.tableExists(location)


def require_distinct_locations(
    spark: SparkSession, source: object, target: str
) -> None:
    """Raise ``ValueError`` if the source and target refer to the same location."""
    if not isinstance(source, str):
        return
    if is_path(source) and is_path(target):
        source = Folder(spark, source).uri()
        target = Folder(spark, target).uri()
    if source.lower() == target.lower():
        raise ValueError(f"the target must not be the source: {target}")


def _write(
    frame: DataFrame, target: str, partition_by: Sequence[str], mode: str
) -> Written:
    spark = frame.sparkSession
    observation = Observation()
    metrics = [count(lit(1)).alias("rows")]
    if partition_by:
        metrics.append(collect_set(struct(*partition_by)).alias("partitions"))
    with session_settings(spark, WRITE_SETTINGS):
        _save(
            spark,
            frame.observe(observation, *metrics).write.mode(mode),
            target,
            partition_by,
        )
    observed = observation.get
    partitions = frozenset(tuple(values) for values in observed.get("partitions", ()))
    log.info(
        "wrote %d rows in %d partitions to %s",
        observed["rows"],
        len(partitions),
        target,
    )
    return Written(
        target, observed["rows"], spark, frame.schema, tuple(partition_by), partitions
    )


def _save(
    spark: SparkSession,
    writer: DataFrameWriter,
    target: str,
    partition_by: Sequence[str],
) -> None:
    writer = writer.options(**DYNAMIC_OVERWRITE_OPTIONS)
    if is_path(target):
        writer.partitionBy(*partition_by).parquet(target)
    elif spark.catalog.tableExists(target):
        with session_settings(spark, INSERT_SETTINGS):
            writer.insertInto(target)
    else:
        writer.partitionBy(*partition_by).format("parquet").saveAsTable(target)


def _align_to_target_schema(
    frame: DataFrame, target: str, partition_by: Sequence[str]
) -> DataFrame:
    """Reorder columns to match the target table; raise if its schema or partitioning differs."""
    layout = _get_table_layout(frame.sparkSession, target)
    if layout is None:
        return frame
    target_dtypes, target_partition_by = layout
    if target_partition_by != list(partition_by):
        raise SchemaMismatchError(
            f"{target} is partitioned by {target_partition_by}, not by {list(partition_by)}"
        )
    mismatched_columns = sorted(
        {name for name, _ in set(target_dtypes) ^ set(frame.dtypes)}
    )
    if mismatched_columns:
        raise SchemaMismatchError(
            f"{target} differs from the new rows in columns {mismatched_columns}"
        )
    return frame.select([name for name, _ in target_dtypes])


def _get_table_layout(
    spark: SparkSession, target: str
) -> tuple[list, list[str]] | None:
    """Return the target's dtypes and partition columns, or None if it has not been written yet."""
    if not is_path(target):
        if not spark.catalog.tableExists(target):
            return None
        columns = spark.catalog.listColumns(target)
        return spark.table(target).dtypes, [
            column.name for column in columns if column.isPartition
        ]
    sample_dir = next(Folder(spark, target).data_folders(), None)
    if sample_dir is None:
        return None
    partition_by = [
        segment.split("=")[0] for segment in sample_dir.split("/") if segment
    ]
    file_dtypes = spark.read.parquet(f"{target}/{sample_dir}").dtypes
    return file_dtypes + [(name, "string") for name in partition_by], partition_by
