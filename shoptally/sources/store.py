"""A versioned output directory with atomic multi-table commits.

    <root>/ordenes/v000002-3f9c1a7e/part-*.parquet     plain Parquet, immutable
    <root>/_versions/000002.json                       manifest of the directories in version 2

A job writes only to new directories and then publishes a small manifest that lists them. Until
then, readers see the complete previous version, so a job can fail at any point and safely be
rerun. Nothing is overwritten or deleted. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shoptally.session import run_concurrently
from shoptally.sources.files import Files


class Store:
    """One version of an output directory (the latest by default), plus any unpublished writes.

    `notes` holds lightweight metadata published with the tables, such as a report's grain.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.files = Files(spark, root)
        self.version = self._latest_version() if version is None else version
        manifest = self._content(self.version) if self.version else {}
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for tools that read the files directly."""
        relative_paths = self._tables[name]["folders"] if name in self else []
        return [self.files.location(path) for path in relative_paths]

    def read(self, name: str, or_empty: str | None = None) -> DataFrame:
        """Read a table. If missing, read it as empty with schema `or_empty`, or raise if unset."""
        if name not in self and or_empty is None:
            raise KeyError(
                f"no table {self.files.location(name)} in version {self.version}"
            )
        return self._read(name, self.folders(name), or_empty)

    def parts(self, name: str) -> dict[int, str]:
        """Map partition IDs to directories for a table written by `replace_parts`."""
        return {int(path.rpartition("=")[2]): path for path in self.folders(name)}

    def read_parts(
        self, name: str, partition_ids: Collection[int], or_empty: str
    ) -> DataFrame:
        """Read only the given partitions, skipping any that do not exist."""
        paths = self.parts(name)
        return self._read(
            name,
            [paths[part_id] for part_id in partition_ids if part_id in paths],
            or_empty,
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace a table's contents with `df` and return the table, read back from storage."""
        path = self._write(name, df, partition_by)
        partition_spec = {"partitioned_by": list(partition_by)} if partition_by else {}
        self._tables[name] = {
            "schema": df.schema.toDDL(),
            **partition_spec,
            "folders": [path],
        }
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run `replace` on several tables concurrently."""
        writes = (partial(self.replace, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        partition_ids: Collection[int],
    ) -> None:
        """Replace the given partitions of a table with `df`, partitioned by `partition_col`."""
        output_dir = self._write(name, df, [partition_col])
        partition_dirs = {f"{partition_col}={part_id}" for part_id in partition_ids}
        existing_paths = self._tables.get(name, {}).get("folders", [])
        retained_paths = [
            path
            for path in existing_paths
            if path.rpartition("/")[2] not in partition_dirs
        ]
        new_paths = filter(
            self.files.exists,
            (f"{output_dir}/{subdir}" for subdir in sorted(partition_dirs)),
        )
        self._tables[name] = {
            "schema": df.drop(partition_col).schema.toDDL(),
            "folders": [*retained_paths, *new_paths],
        }

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to an unpartitioned table, then read back and return only the new rows."""
        if "partitioned_by" in self._tables.get(name, {}):
            raise ValueError(f"{name} is partitioned, so it can only be replaced")
        path = self._write(name, df, ())
        table = self._tables.setdefault(
            name, {"schema": df.schema.toDDL(), "folders": []}
        )
        table["folders"].append(path)
        return self.spark.read.schema(table["schema"]).parquet(
            self.files.location(path)
        )

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Run `append` on several tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.append, *table) for table in tables.items())
        )

    def merge_last_parts(self, name: str, count: int) -> None:
        """Compact a table's last `count` appends into one to avoid accumulating small files."""
        table = self._tables[name]
        df = self.spark.read.schema(table["schema"]).parquet(
            *self.folders(name)[-count:]
        )
        table["folders"][-count:] = [self._write(name, df, ())]

    def forget(self, *names: str) -> None:
        """Drop tables and their notes from the next version. Earlier versions are unaffected."""
        for name in names:
            self._tables.pop(name, None)
            self.notes.pop(name, None)

    def publish(self) -> None:
        """Commit all writes atomically. Fails if another writer has published in the meantime."""
        manifest_json = json.dumps(
            {"tables": self._tables, "notes": self.notes}, indent=2
        )
        self.files.create_text(_version_file(self.version + 1), manifest_json)
        self.version += 1

    def new_folder(self, name: str) -> str:
        """Return a unique directory path for a table in the next version, relative to the root."""
        return f"{name}/v{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """Return directories referenced only by expired versions, for a retention job to delete."""
        expired_paths, retained_paths = set(), set()
        for version in range(1, self.version + 1):
            paths = (
                retained_paths
                if version > self.version - keep_versions
                else expired_paths
            )
            for table in self._content(version)["tables"].values():
                paths.update(table["folders"])
        return sorted(map(self.files.location, expired_paths - retained_paths))

    def _latest_version(self) -> int:
        """Find the latest version by binary search, relying on consecutive version numbers."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(_version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _read(self, name: str, paths: Sequence[str], or_empty: str | None) -> DataFrame:
        schema = self._tables[name]["schema"] if name in self else or_empty
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> str:
        path = self.new_folder(name)
        df.write.parquet(
            self.files.location(path), partitionBy=list(partition_by) or None
        )
        return path

    def _content(self, version: int) -> dict[str, Any]:
        return json.loads(self.files.read_text(_version_file(version)))


def _version_file(version: int) -> str:
    return f"_versions/{version:06d}.json"
