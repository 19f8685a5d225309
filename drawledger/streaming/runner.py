"""Shared streaming utilities: the file source, state store settings and checkpointing.

Tickets can arrive days late and must not be dropped, so no job sets a watermark. State therefore
grows with the feed, so state rows are kept small and stored on disk in RocksDB, not on the heap.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from drawledger.session import run_concurrently, session_settings
from drawledger.sinks.tables import Written, overwrite_partitions
from drawledger.sources.tables import Source, read_table

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available data and stops, which suits scheduled runs. Set
    ``poll_seconds`` to keep it running. ``files_per_batch`` limits the size of each micro-batch.
    """

    files_per_batch: int = 1000
    poll_seconds: int | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, source: Source, schema: StructType, trigger: Pace
) -> DataFrame:
    """Read the schema's columns from a streaming DataFrame or a Parquet landing directory."""
    if isinstance(source, DataFrame):
        return read_table(spark, source, schema)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", trigger.files_per_batch
    )
    return reader.parquet(source)


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    target: str,
    output_mode: str,
    trigger: Pace,
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint under ``target``.

    After a restart, Spark may replay the last batch with the same rows and batch ID, so
    ``write_batch`` must be idempotent. The batch is cached and can be read multiple times.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Force full evaluation: state is committed only for fully consumed partitions.
            batch_df.count()
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{target}/_progress")
    )
    if trigger.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    with session_settings(stream_df.sparkSession, STATE_SETTINGS):
        return writer.start()


def write_batch_partitions(target: str, batch_id: int, **tables: DataFrame) -> None:
    """Write a batch partition to each named table under ``target``, overwriting it on replay."""

    def write_partition(table_name: str, df: DataFrame) -> Written:
        output_df = df.hint("rebalance").withColumn("batch", lit(str(batch_id)))
        return overwrite_partitions(
            output_df, f"{target}/{table_name}", ["batch"], cluster=False
        )

    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *(
            partial(write_partition, table_name, df)
            for table_name, df in tables.items()
        ),
    )
