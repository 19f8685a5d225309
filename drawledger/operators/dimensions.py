"""Join a large, skewed table to a dimension of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 1_000_000
SKIP_COUNT_THRESHOLD_BYTES = 256 * 1024
HASH_BUCKETS_PER_TASK = 64
STREAM_SALT_BUCKETS = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which is based on file sizes and very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(dimension: DataFrame) -> bool:
    """Return whether the dimension is small enough to broadcast.

    Keys compress very well, so the row count is checked in addition to the estimated size.
    """
    size_bytes = estimate_size_bytes(dimension)
    if size_bytes > BROADCAST_LIMIT_BYTES:
        return False
    return (
        size_bytes <= SKIP_COUNT_THRESHOLD_BYTES
        or dimension.count() <= BROADCAST_LIMIT_ROWS
    )


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed: bool = True,
) -> DataFrame:
    """Join a dimension on shared column names, using an inner, left, semi or anti join.

    A small dimension is broadcast to avoid shuffling ``df``. A larger one uses a salted shuffle
    join: each hot key gets salt values in proportion to its row count, and its dimension rows are
    replicated for each salt. Detecting hot keys takes an extra pass over ``df``; set
    ``skewed=False`` to skip it. The salt is a hash of the row, so it is deterministic across task
    retries. Adaptive query execution handles any remaining skew.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return df.join(broadcast(dimension), join_keys, how)
    salt_count = _salt_count_per_key(df, dimension, join_keys) if skewed else None
    if salt_count is None:
        return df.join(dimension, join_keys, how)
    hashable_columns = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salt = when(
        salt_count > 1, pmod(xxhash64(*hashable_columns), salt_count).cast("int")
    ).otherwise(0)
    salted_dimension = dimension.withColumn(
        "salt", explode(sequence(lit(0), salt_count - 1))
    )
    return (
        df.withColumn("salt", salt)
        .join(salted_dimension, [*join_keys, "salt"], how)
        .drop("salt")
    )


def _salt_count_per_key(
    df: DataFrame, dimension: DataFrame, join_keys: list[str]
) -> Column | None:
    """Return the salt count per key for both sides of the join, or ``None`` if no key is hot.

    Rows are counted by hash bucket rather than by key to bound each task's output. A bucket is
    hot if it exceeds the average row count per task. There are therefore fewer hot buckets than
    tasks, and replication adds at most about 3% to a dimension with unique keys. A stream cannot
    be counted in advance, so all its keys are treated as hot.
    """
    if df.isStreaming:
        return lit(STREAM_SALT_BUCKETS)
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    # Cast keys to a common type, because equal numbers of different types hash differently.
    key_schema = df.select(join_keys).union(dimension.select(join_keys)).schema
    cast_keys = (col(field.name).cast(field.dataType) for field in key_schema)
    bucket = pmod(xxhash64(*cast_keys), HASH_BUCKETS_PER_TASK * num_tasks)
    counts = dict(df.groupBy(bucket).count().collect())
    rows_per_task = sum(counts.values()) / num_tasks
    hot_buckets = {
        bucket_id: math.ceil(count / rows_per_task)
        for bucket_id, count in counts.items()
        if count > rows_per_task
    }
    if not hot_buckets:
        return None
    salt_counts = map_from_arrays(
        lit(list(hot_buckets)).cast("array<bigint>"), lit(list(hot_buckets.values()))
    )
    return coalesce(try_element_at(salt_counts, bucket), lit(1))


def deduplicate_issues(issues: DataFrame) -> DataFrame:
    """Return one draw per game and issue number, keeping the lowest ``issue_pk``."""
    draw = F.min(struct("issue_pk", "sale_start", "sale_end")).alias("draw")
    keys = ["game_code", "issue_no"]
    return issues.groupBy(*keys).agg(draw).select(*keys, "draw.*")


def deduplicate_plays(plays: DataFrame) -> DataFrame:
    """Return one ``play`` per game and bet type, keeping the lowest ``cp_pk``."""
    return plays.groupBy("game_code", "bettype").agg(
        F.min(struct("cp_pk", "pick")).alias("play")
    )


def with_plays(tickets: DataFrame, plays: DataFrame) -> DataFrame:
    """Add ``plays``, a map from each bet type of the ticket's game to its ``cp_pk`` and ``pick``.

    A single join covers all bets on a ticket, which avoids exploding and regrouping them.
    """
    entries = collect_list(struct("bettype", "play"))
    by_game = deduplicate_plays(plays.repartition("game_code")).groupBy("game_code")
    play_lookup = by_game.agg(map_from_entries(entries).alias("plays"))
    return join_dimension(tickets, play_lookup, "game_code", "left")
