"""Stage-level checkpointing that lets an interrupted run resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from drawledger.sinks.loads import LoadResult
from drawledger.sinks.tables import Written
from drawledger.storage import Folder

log = logging.getLogger(__name__)

STAGE_RECORDS_DIR = "_stages"
SETTINGS_FILE = "_settings.json"


class StagedRun:
    """A resumable run that stores each stage's output table and checkpoint in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def pin(self, settings: Mapping[str, Any]) -> dict[str, Any]:
        """Persist and return a new run's settings, or return a resumed run's original settings."""
        if not self._folder.exists(SETTINGS_FILE):
            self._folder.publish_record(SETTINGS_FILE, dict(settings))
        return self._folder.read_record(SETTINGS_FILE)

    def stage(
        self,
        name: str,
        source: DataFrame,
        job: Callable[[DataFrame, str], LoadResult | Written],
    ) -> DataFrame:
        """Run ``job(source, target)`` unless the stage is already complete, and return its output.

        The checkpoint is written only after the job has committed all its output. The job must
        overwrite its target, because a failed attempt may have left partial output.
        """
        target = f"{self._folder.path}/{name}"
        checkpoint_path = f"{STAGE_RECORDS_DIR}/{name}.json"
        if self._folder.exists(checkpoint_path):
            log.info("stage %s has finished before and is skipped", name)
        else:
            result = job(source, target)
            table, rejects = (
                result if isinstance(result, LoadResult) else (result, None)
            )
            counts = {
                "read": source.count(),
                "written": table.rows,
                "rejected": rejects.rows if rejects else 0,
            }
            checkpoint = {"rows": counts, "schema": table.schema.jsonValue()}
            self._folder.publish_record(checkpoint_path, checkpoint)
        schema = StructType.fromJson(
            self._folder.read_record(checkpoint_path)["schema"]
        )
        return self._spark.read.schema(schema).parquet(target)

    def row_counts(self) -> dict[str, dict[str, int]]:
        """Return the read, written and rejected row counts for each completed stage."""
        return {
            name.removesuffix(".json"): self._folder.read_record(
                f"{STAGE_RECORDS_DIR}/{name}"
            )["rows"]
            for name in self._folder.names(STAGE_RECORDS_DIR)
        }
