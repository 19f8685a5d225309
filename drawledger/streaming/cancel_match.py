"""Match each cancellation in the Fujian feed to its sale, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from drawledger import schemas
from drawledger.functions.fujian import SLOW_CANCEL_SECONDS, is_cancellation
from drawledger.functions.parsing import is_non_empty
from drawledger.functions.times import readable_time, seconds_between
from drawledger.operators.screening import first_failure
from drawledger.sources.tables import Source, read_table
from drawledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_stream,
    start_stream,
    write_batch_partitions,
)

TICKET_KEY = ["game_code", "serial"]
FINDINGS_SCHEMA = schemas.build_schema(
    "game_code serial sold_at cancelled_at delay_seconds finding batch",
    sold_at=schemas.LOCAL_TIME,
    cancelled_at=schemas.LOCAL_TIME,
    delay_seconds=schemas.LONG,
)


def match_cancellations(fujian_df: DataFrame) -> DataFrame:
    """Return one finding per cancelled ticket from a batch or streaming DataFrame.

    Each ticket is aggregated into two timestamps and two flags. Unlike joining sales to
    cancellations, this needs no time bound between them and doesn't fan out on duplicate rows.
    """
    is_cancel = col("cancels")
    delay = col("delay_seconds")
    tickets_df = (
        fujian_df.withColumn("cancels", is_cancellation())
        .filter(is_non_empty("serial") & is_cancel.isNotNull())
        .groupBy(TICKET_KEY)
        .agg(
            F.min(when(~is_cancel, readable_time("sale_time"))).alias("sold_at"),
            F.min(when(is_cancel, readable_time("cancel_time"))).alias("cancelled_at"),
            bool_or(~is_cancel).alias("is_sold"),
            bool_or(is_cancel).alias("is_cancelled"),
        )
    )
    failure_reason = first_failure(
        {
            "no_sale": col("is_sold"),
            "bad_time": delay >= 0,
            "slow": delay <= SLOW_CANCEL_SECONDS,
        }
    )
    return (
        tickets_df.filter("is_cancelled")
        .withColumn("delay_seconds", seconds_between("sold_at", "cancelled_at"))
        .withColumn("finding", coalesce(failure_reason, lit("ok")))
        .drop("is_sold", "is_cancelled")
    )


def start_cancel_match(
    spark: SparkSession, source: Source, target: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that appends new and updated findings to the ``<target>/findings`` changelog.

    Each batch writes only its own updates and never reads the existing output.
    """

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        write_batch_partitions(target, batch_id, findings=updates_df)

    fujian_df = read_stream(spark, source, schemas.FUJIAN_TICKETS, pace)
    return start_stream(
        match_cancellations(fujian_df), write_batch, target, "update", pace
    )


def stored_findings(spark: SparkSession, target: str) -> DataFrame:
    """Return the latest finding for each cancelled ticket."""
    changelog_df = read_table(spark, f"{target}/findings", FINDINGS_SCHEMA)
    finding_struct = struct(*changelog_df.drop(*TICKET_KEY, "batch").columns)
    latest_finding = max_by(finding_struct, col("batch").cast("bigint")).alias("latest")
    return (
        changelog_df.groupBy(TICKET_KEY)
        .agg(latest_finding)
        .select(*TICKET_KEY, "latest.*")
    )
