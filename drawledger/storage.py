"""Directory listing and small JSON file I/O on any file system that Spark is configured for."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

Partition = tuple[str | None, ...]

# The placeholder that Spark uses in directory names for a null or empty partition value.
MISSING_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Folder:
    """A Hadoop FileSystem wrapper for a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._resolve().getFileSystem(hadoop_conf)

    def _resolve(self, name: str = "") -> Any:
        return self._path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, normalized so that equivalent paths compare equal."""
        return self._files.makeQualified(self._resolve()).toString()

    def encoded_uri(self) -> str:
        """Return the fully qualified, percent-encoded URI for non-Spark clients."""
        return self._files.makeQualified(self._resolve()).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Check whether the directory, or the named file or subdirectory in it, exists."""
        return self._files.exists(self._resolve(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List entry names in sorted order, skipping hidden entries as Spark's readers do."""
        return sorted(self._visible(subfolder))

    def is_empty(self) -> bool:
        """Check whether the directory is missing or has no visible entries."""
        return next(self._visible(""), None) is None

    def require_only_output(self, *suffixes: str) -> None:
        """Raise if any entry, including hidden files, is not part of a previous Spark output.

        An overwrite deletes the whole directory, so a mistyped target must be caught first.
        """
        suffix_pattern = "|".join(map(re.escape, suffixes))
        output_pattern = re.compile(
            rf"_SUCCESS|_temporary|part-.*(?:{suffix_pattern})|\..*\.crc"
        )
        for name in self._entries(""):
            if not output_pattern.fullmatch(name):
                raise ValueError(
                    f"{self.path} holds more than an earlier output, such as {name}"
                )

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Rename newly written files so that their suffix matches their format."""
        for name in self.names():
            new_path = self._resolve(name.removesuffix(old_suffix) + new_suffix)
            if name.endswith(old_suffix) and not self._files.rename(
                self._resolve(name), new_path
            ):
                raise OSError(f"could not rename {self.path}/{name}")

    def _entries(self, subfolder: str) -> Iterator[str]:
        statuses = (
            self._files.listStatus(self._resolve(subfolder))
            if self.exists(subfolder)
            else ()
        )
        return (status.getPath().getName() for status in statuses)

    def _visible(self, subfolder: str) -> Iterator[str]:
        return (
            name for name in self._entries(subfolder) if not name.startswith(("_", "."))
        )

    def data_folders(self, subfolder: str = "") -> Iterator[str]:
        """Lazily yield the relative paths of non-empty leaf partitions."""
        for name in self._visible(subfolder):
            if "=" not in name:
                yield subfolder
                return
            yield from self.data_folders(f"{subfolder}/{name}")

    def partitions(
        self,
        columns: Sequence[str],
        subfolder: str = "",
        under: Collection[Partition] = ((),),
    ) -> dict[Partition, str]:
        """Map partition values for ``columns`` to their relative ``column=value`` paths.

        Only directories that match one of the partition prefixes in ``under`` are listed.
        """
        ancestor_prefixes = {
            values[:length] for values in under for length in range(len(values))
        }
        partition_paths: dict[Partition, str] = {(): subfolder}
        for column in columns:
            children = (
                (values + parse_partition_values(name), f"{parent}/{name}".lstrip("/"))
                for values, parent in partition_paths.items()
                for name in self.names(parent)
                if name.startswith(f"{column}=")
            )
            partition_paths = {
                key: path
                for key, path in children
                if key in ancestor_prefixes or matches_partition_prefix(key, under)
            }
        return partition_paths

    def read_record(self, name: str) -> Any:
        """Read a JSON record written by :meth:`publish_record`."""
        stream = self._files.open(self._resolve(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_record(self, name: str, record: Any) -> None:
        """Atomically write a record to a new JSON file."""
        self.publish_file(name, json.dumps(record).encode())

    def publish_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        final_path = self._resolve(name)
        temp_path = self._path_class(
            final_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"another run has already written {self.path}/{name}")


def parse_partition_values(path: str) -> Partition:
    """Parse the partition values from a path like ``dt=2020-01-01/game_code=K880``."""
    values = (segment.split("=", 1)[1] for segment in path.split("/") if "=" in segment)
    return tuple(
        None if value == MISSING_PARTITION_VALUE else unquote(value) for value in values
    )


def matches_partition_prefix(
    values: Partition, prefixes: Collection[Partition]
) -> bool:
    """Check whether a partition's values start with any of the given prefixes."""
    return any(values[:length] in prefixes for length in range(len(values) + 1))


def folder_values(values: Partition) -> Partition:
    """Normalize empty partition values to None, matching how directory names store them."""
    return tuple(value or None for value in values)


def is_path(location: str) -> bool:
    """Check whether a location is a path (contains a slash) rather than a catalog table name."""
    return "/" in location
