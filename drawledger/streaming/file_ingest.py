"""Ingest ticket files as they arrive, deduplicating lines across redeliveries of the same file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_prepend, col, count_if, lit, posexplode
from pyspark.sql.streaming import StreamingQuery

from drawledger import schemas
from drawledger.arguments import Selection, selection_filter
from drawledger.functions.arithmetic import sum_money
from drawledger.functions.fingerprints import row_digest
from drawledger.operators.repeats import first_seen
from drawledger.sources.deliveries import split_lines
from drawledger.sources.tables import Source
from drawledger.sources.ticket_files import LOADED, parse_ticket_lines
from drawledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    start_stream,
    write_batch_partitions,
)

FILE_KEY = ["folder", "file_name"]
RECEIPT_LINE_NO = 0


def deduplicate_lines(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate lines by file, line number and text, and add a receipt row for each delivery.

    The receipt is line 0 and ensures that empty and fully duplicate deliveries are still recorded.
    """
    lines = array_prepend(split_lines("body"), col("file_id").cast("string"))
    numbered_lines_df = (
        deliveries_df.select(
            *FILE_KEY, "file_id", posexplode(lines).alias("line_no", "text")
        )
        .filter(col("text") != "")
        .withColumn("digest", row_digest([*FILE_KEY, "line_no", "text"]))
    )
    return first_seen(numbered_lines_df).drop("digest")


def start_file_ingest(
    spark: SparkSession,
    source: Source,
    folders: Selection,
    target: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that writes ``raw_tickets``, ``quarantine`` and ``receipts`` under ``target``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lineage_columns = [*FILE_KEY, "file_id", "line_no"]
        is_receipt = col("line_no") == RECEIPT_LINE_NO
        is_valid = col("outcome") == LOADED
        parsed_df = parse_ticket_lines(batch_df.filter(~is_receipt))
        write_batch_partitions(
            target,
            batch_id,
            raw_tickets=parsed_df.filter(is_valid).select(
                *schemas.TICKET_FILE.names, *lineage_columns
            ),
            quarantine=parsed_df.filter(~is_valid).selectExpr(
                *lineage_columns, "text", "outcome AS reason"
            ),
            receipts=batch_df.filter(is_receipt).select(*FILE_KEY, "file_id"),
        )

    deliveries_df = read_stream(spark, source, schemas.LANDED_FILES, pace)
    lines_df = deduplicate_lines(
        deliveries_df.filter(selection_filter("folder", folders))
    )
    return start_stream(lines_df, write_batch, target, "append", pace)


def ingested_files(spark: SparkSession, target: str) -> DataFrame:
    """Return each file's delivery count, loaded line count and amount, and quarantined line count."""

    def read_output_table(table_name: str) -> DataFrame:
        reader = spark.read.schema(
            "folder string, file_name string, traamt decimal(18,2)"
        )
        df = reader.parquet(f"{target}/{table_name}")
        return df.select(*FILE_KEY, "traamt", lit(table_name).alias("table"))

    source_table = col("table")
    return (
        read_output_table("receipts")
        .unionByName(read_output_table("raw_tickets"))
        .unionByName(read_output_table("quarantine"))
        .groupBy(FILE_KEY)
        .agg(
            count_if(source_table == "receipts").alias("deliveries"),
            count_if(source_table == "raw_tickets").alias("stored_lines"),
            sum_money("traamt").alias("amount"),
            count_if(source_table == "quarantine").alias("bad_lines"),
        )
    )
