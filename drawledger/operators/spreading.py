"""Repartition rows evenly before an expensive or high-fan-out transformation."""

from __future__ import annotations

from pyspark.sql import DataFrame


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin to the greater of the shuffle partitions and default parallelism.

    Adaptive query execution sizes tasks by input bytes, which yields too few tasks when each row
    expands into dozens, so the partition count is set explicitly. Spark sorts before round-robin
    partitioning, which keeps the result deterministic across task retries.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
