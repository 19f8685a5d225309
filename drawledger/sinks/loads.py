"""Writers for the accepted and rejected rows of a load."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame

from drawledger.session import run_concurrently, session_settings, cap_size_settings
from drawledger.sinks.settings import CACHE_SETTINGS, CACHED_SCAN_BYTES
from drawledger.sinks.tables import (
    Written,
    clear_stale_partitions,
    overwrite_partitions,
    table_exists,
)


class LoadResult(NamedTuple):
    """Write results for a load's target table and rejects table."""

    table: Written
    rejects: Written


def get_rejects_location(target: str) -> str:
    """Return the location of the target's rejects table, ``<target>_rejects``."""
    return f"{target.rstrip('/')}_rejects"


@contextmanager
def screened_once(*frames: DataFrame) -> Iterator[None]:
    """Cache validated DataFrames while their accepted and rejected rows are written.

    This avoids decoding once per output. Partitions cached on a lost executor are recomputed.
    """
    try:
        for frame in frames:
            spark = frame.sparkSession
            with session_settings(
                spark, CACHE_SETTINGS | cap_size_settings(spark, CACHED_SCAN_BYTES)
            ):
                frame.persist().count()
        yield
    finally:
        for frame in frames:
            frame.unpersist()


def write_load(
    accepted_df: DataFrame,
    rejected_df: DataFrame,
    target: str,
    load_keys: Sequence[str],
    subdivide_by: Sequence[str] = (),
    cluster: bool = True,
) -> LoadResult:
    """Overwrite the affected partitions of the target table and its rejects table.

    Both tables are partitioned by ``load_keys``, the target also by ``subdivide_by``. Reloading a
    corrected source clears stale rejects.
    """
    spark = accepted_df.sparkSession
    rejects_location = get_rejects_location(target)
    is_rerun = table_exists(spark, rejects_location)
    partition_by = [*load_keys, *subdivide_by]
    result = LoadResult(
        *run_concurrently(
            spark,
            lambda: overwrite_partitions(
                accepted_df, target, partition_by, cluster=cluster
            ),
            lambda: overwrite_partitions(rejected_df, rejects_location, load_keys),
        )
    )
    if is_rerun:
        reloaded_partitions = {
            values[: len(load_keys)] for values in result.table.partitions
        }
        clear_stale_partitions(result.rejects, reloaded_partitions)
    return result
