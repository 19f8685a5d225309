"""Import decoded ticket tables with different schemas into one table with the standard schema."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from drawledger import schemas
from drawledger.functions.times import parse_iso_date, format_month
from drawledger.sinks.tables import (
    Written,
    overwrite_partitions,
    require_distinct_locations,
)
from drawledger.sources.tables import Layout, read_decoded_tickets


def import_decoded_tickets(
    spark: SparkSession, sources: Mapping[str, Layout], target: str
) -> Written:
    """Read each source table with its schema mapping and union all rows into one table.

    All sources are validated before anything is written. The target is partitioned by
    ``source_table`` and ``load_month``, so reimporting a source overwrites only its own rows.
    """
    if not sources:
        raise ValueError("name at least one source table")
    source_dfs = []
    for source, mapping in sources.items():
        require_distinct_locations(spark, source, target)
        tickets = read_decoded_tickets(spark, source, mapping).select(
            schemas.DECODED_TICKETS.names
        )
        source_dfs.append(tickets.withColumn("source_table", lit(source)))
    combined = functools.reduce(DataFrame.union, source_dfs)
    return overwrite_partitions(
        combined.withColumn("load_month", format_month(parse_iso_date("dt"))),
        target,
        ["source_table", "load_month"],
        owned=[(source,) for source in sources],
    )
