"""Writer options and Spark settings for writes."""

# Overwrite only the partitions being written, regardless of the session's overwrite mode.
DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}

# insertInto ignores writer options, so catalog tables need dynamic overwrite set on the session.
INSERT_SETTINGS = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "hive.exec.dynamic.partition.mode": "nonstrict",
}

# A small load can still touch hundreds of partitions. File-open overhead then dominates, so spread
# the write across all cores even if the data would fit in one task. This does not affect results.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"}

# DataFrames cached before a write use the same partition sizing as the write.
CACHE_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Validated rows are several times larger than in Parquet, and AQE cannot split a cached partition
# or a single shuffle block, so use smaller input splits than Spark's default.
# Scale the file-open cost down to match, so each task still reads the same number of small files.
CACHED_SCAN_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024,
    "spark.sql.files.openCostInBytes": 512 * 1024,
}
