"""Versioned Parquet tables with atomic commits.

An in-place partition overwrite can fail partway. A reload recovers from that, but a running total
would be corrupted. Instead, each commit writes new directories and then publishes a small numbered
manifest that lists the active directories and the job's progress. Readers use the latest manifest.
Committed files are never modified or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StructType

from drawledger.schemas import SchemaMismatchError
from drawledger.session import session_settings
from drawledger.sinks.settings import WRITE_SETTINGS
from drawledger.storage import Folder, Partition, folder_values, parse_partition_values

log = logging.getLogger(__name__)

# Plain Parquet readers ignore both directories, so they can't accidentally read all versions at once.
VERSIONS_DIR = "_versions"
DATA_DIR = "_data"
WRITE_ID = "write_id"


class VersionedTable:
    """A table at a path, optionally partitioned by text columns."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._data = Folder(spark, f"{self._folder.path}/{DATA_DIR}")
        versions = self._folder.names(VERSIONS_DIR)
        initial_state = {
            "version": 0,
            "partition_by": list(partition_by),
            "folders": [],
            "progress": {},
        }
        self._state = (
            self._folder.read_record(f"{VERSIONS_DIR}/{versions[-1]}")
            if versions
            else initial_state
        )

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._state["version"]

    @property
    def partition_by(self) -> list[str]:
        """The partition columns, fixed by the first commit."""
        return self._state["partition_by"]

    @property
    def partitions(self) -> set[Partition]:
        """The partitions of the current version."""
        return {parse_partition_values(path)[1:] for path in self._state["folders"]}

    @property
    def progress(self) -> dict[str, Any]:
        """Progress metadata committed by the writer, such as the load dates already applied."""
        return self._state["progress"]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        if not self.version:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        schema = StructType.fromJson(self._state["schema"])
        folders = (
            self._state["folders"]
            if partitions is None
            else self._folders_of(partitions)
        )
        base_path = self._data.path
        reader = self._spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            schema.names
        )

    def append(self, rows: DataFrame, **progress: Any) -> None:
        """Append rows in a single commit."""
        self.replace((), rows, **progress)

    def replace(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        cluster: bool = True,
        **progress: Any,
    ) -> None:
        """Drop the given partitions and insert ``rows`` in a single commit.

        If ``cluster`` is false, the rows are written without a rebalance shuffle.
        """
        schema = self._checked_schema(rows)
        write_dir = f"{WRITE_ID}=w{uuid.uuid4().hex}"
        if cluster:
            rows = rows.hint("rebalance", *self.partition_by)
        with session_settings(rows.sparkSession, WRITE_SETTINGS):
            writer = rows.select(schema.names).write.partitionBy(*self.partition_by)
            writer.parquet(f"{self._data.path}/{write_dir}")
        new_folders = self._data.partitions(self.partition_by, write_dir).values()
        retained_folders = set(self._state["folders"]) - set(
            self._folders_of(partitions)
        )
        state = {
            "version": self.version + 1,
            "partition_by": self.partition_by,
            "schema": schema.jsonValue(),
            "folders": sorted([*retained_folders, *new_folders]),
            "progress": {**self.progress, **progress},
        }
        self._folder.publish_record(
            f"{VERSIONS_DIR}/{state['version']:012d}.json", state
        )
        self._state = state
        log.info("%s is at version %d", self._folder.path, self.version)

    def merge(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **progress: Any,
    ) -> None:
        """Rewrite only the partitions with updated keys, using ``merge_fn(existing_df, updates_df)``.

        ``updates_df`` is evaluated more than once, so it should be cached or checkpointed.
        """
        if not self.version:
            self.append(updates_df, **progress)
            return
        affected_partitions = self._partitions_holding(updates_df, keys)
        self.replace(
            affected_partitions,
            merge_fn(self.read(affected_partitions), updates_df),
            **progress,
        )

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], **progress: Any
    ) -> None:
        """Insert new rows and overwrite existing ones, matching keys with null-safe equality."""

        def apply_upsert(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return _join_on_keys(
                existing_df, incoming_df, keys, "left_anti"
            ).unionByName(incoming_df)

        self.merge(updates_df, keys, apply_upsert, **progress)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data directories not referenced by the latest versions, for an external retention job.

        Call this only when no writer is active, since an uncommitted write also appears unused.
        """
        manifest_names = self._folder.names(VERSIONS_DIR)[-keep_versions:]
        states = (
            self._folder.read_record(f"{VERSIONS_DIR}/{name}")
            for name in manifest_names
        )
        referenced_folders = {folder for state in states for folder in state["folders"]}
        all_folders = self._data.partitions([WRITE_ID, *self.partition_by]).values()
        return [
            f"{self._data.path}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _partitions_holding(
        self, updates_df: DataFrame, keys: Sequence[str]
    ) -> set[Partition]:
        """Find the partitions that contain the updated keys.

        Unless the keys include all partition columns, this scans the table's key columns. Serials
        increase over time, so filtering on the updated key range skips most files.
        """
        if not self.partition_by:
            return {()}
        affected_df = updates_df
        if not set(self.partition_by) <= set(keys):
            candidates_df = self.read().filter(
                _build_key_range_filter(updates_df, keys)
            )
            affected_df = _join_on_keys(candidates_df, updates_df, keys, "left_semi")
        return {
            tuple(row)
            for row in affected_df.select(self.partition_by).distinct().collect()
        }

    def _folders_of(self, partitions: Collection[Partition]) -> list[str]:
        requested_partitions = set(map(folder_values, partitions))
        return [
            path
            for path in self._state["folders"]
            if parse_partition_values(path)[1:] in requested_partitions
        ]

    def _checked_schema(self, rows: DataFrame) -> StructType:
        if not self.version:
            return rows.schema
        schema = StructType.fromJson(self._state["schema"])
        expected_dtypes = {
            (field.name, field.dataType.simpleString()) for field in schema
        }
        mismatched_columns = sorted(
            {name for name, _ in expected_dtypes ^ set(rows.dtypes)}
        )
        if mismatched_columns:
            raise SchemaMismatchError(
                f"{self._folder.path} differs in columns {mismatched_columns}"
            )
        return schema


def _build_key_range_filter(rows: DataFrame, keys: Sequence[str]) -> Column:
    bounds = rows.agg(*(array(F.min(name), F.max(name)) for name in keys)).first()
    predicate = lit(True)
    for name, (low, high) in zip(keys, bounds, strict=True):
        if isinstance(low, str | int):
            predicate &= col(name).between(low, high) | col(name).isNull()
    return predicate


def _join_on_keys(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.select(*(col(name).alias(f"other_{name}") for name in keys))
    return rows.join(
        keys_df, [col(name).eqNullSafe(col(f"other_{name}")) for name in keys], how
    )
