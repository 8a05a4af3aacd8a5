"""Atomic commits across multiple Parquet tables.

Plain Parquet has no multi-table transactions, and a load must never expose facts without their
dimension rows. Rows are therefore always written to new folders, and a small manifest listing
each table's folders is committed last, with a single rename::

    LOCATION/_versions/0000000002.json
    LOCATION/fato_transacao/batch-1f0c.../part-....parquet

Output from a failed job is not in any manifest, so readers never see it. Data is never modified in
place or deleted, which also keeps readers of older versions safe. Only one writer is supported at a
time; a concurrent writer that started from the same version fails on commit.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faturix.operators.joins import skew_aware_join
from faturix.runtime import files
from faturix.runtime.frames import create_local_df, union_all

_VERSIONS = "_versions"
_RECENT_VERSION = "recent"

# Compact small batches and update the version hint every N versions, so that table reads and the
# latest-manifest lookup stay fast for long-running streams.
COMPACTION_INTERVAL = 16
_SMALL_BATCH_BYTES = 64 * 1024 * 1024


class TableSet:
    """The latest committed snapshot of the tables at ``location``, plus this instance's uncommitted changes.

    ``notes`` holds small JSON metadata values, such as stream progress, that are committed with the data.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._fs = files.FileSystem(spark, location)
        self.location = self._fs.qualified(location)
        self.version = self._latest_version()
        manifest = (
            json.loads(self._fs.read(self._index_path(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def _index_path(self, version: int) -> str:
        return files.join(self.location, _VERSIONS, f"{version:010d}.json")

    def _latest_version(self) -> int:
        version_hint_path = files.join(self.location, _VERSIONS, _RECENT_VERSION)
        version = (
            int(self._fs.read(version_hint_path))
            if self._fs.exists(version_hint_path)
            else 0
        )
        while self._fs.exists(self._index_path(version + 1)):
            version += 1
        return version

    def _drafted(self, content: str) -> str:
        temp_path = files.join(self.location, _VERSIONS, files.unique_name("draft"))
        self._fs.write(temp_path, content.encode())
        return temp_path

    def _layout(self, table: str) -> StructType:
        if table not in self:
            raise FileNotFoundError(
                f"No table {table} has been published at {self.location}"
            )
        return StructType.fromJson(self._tables[table]["layout"])

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self._layout(table))
        return self.spark.read.schema(self._layout(table)).parquet(
            *map(files.literal, paths)
        )

    def _set_paths(self, table: str, paths: list[str]) -> None:
        """Set the table's paths. Paths under ``location`` are stored as relative so the table set can be moved."""
        prefix = f"{self.location}/"
        self._tables[table]["paths"] = [
            f"./{path.removeprefix(prefix)}" if path.startswith(prefix) else path
            for path in paths
        ]

    def paths(self, table: str) -> list[str]:
        """Return the Parquet paths that make up ``table``, including attached external data."""
        stored_paths = self._tables[table]["paths"] if table in self else []
        return [
            files.join(self.location, path[2:]) if path.startswith("./") else path
            for path in stored_paths
        ]

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of the table. Later changes don't affect the returned DataFrame."""
        return self._scan(table, self.paths(table))

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty ``table``, replacing any existing one."""
        self._tables[table] = {"layout": schema.jsonValue(), "paths": []}

    def attach(self, table: str, path: str) -> None:
        """Add external Parquet data to ``table`` by reference. The data is never copied or modified."""
        self._set_paths(
            table,
            [*self.paths(table), files.FileSystem(self.spark, path).qualified(path)],
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to ``table`` and return only the new rows, read back from storage."""
        if table not in self:
            self.create(table, df.schema)
        folder = files.join(self.location, table, files.unique_name("batch"))
        df.select(*self._layout(table).names).write.parquet(folder)
        self._set_paths(table, [*self.paths(table), folder])
        return self._scan(table, [folder])

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the rows, read back from storage."""
        self.create(table, df.schema)
        return self.append(table, df)

    def rewrite_without(self, table: str, keys_df: DataFrame) -> None:
        """Delete rows matching ``keys_df`` from ``table``, rewriting only the affected folders."""
        paths = self.paths(table)
        if not paths:
            return
        key_paths_df = union_all(
            self._scan(table, [path]).select(
                *keys_df.columns, F.lit(path).alias("path")
            )
            for path in paths
        )
        matched_paths_df = (
            skew_aware_join(key_paths_df, keys_df, keys_df.columns, "left_semi")
            .select("path")
            .distinct()
        )
        if affected_paths := sorted(row.path for row in matched_paths_df.collect()):
            self._set_paths(
                table, [path for path in paths if path not in affected_paths]
            )
            self.append(
                table,
                skew_aware_join(
                    self._scan(table, affected_paths),
                    keys_df,
                    keys_df.columns,
                    "left_anti",
                ),
            )

    def _merge_small_batches(self, table: str) -> None:
        paths = self.paths(table)
        small_batches = [
            path
            for path in paths[-4 * COMPACTION_INTERVAL :]
            if self._fs.size(path) < _SMALL_BATCH_BYTES
        ]
        if len(small_batches) > COMPACTION_INTERVAL // 2:
            self._set_paths(
                table, [path for path in paths if path not in small_batches]
            )
            self.append(table, self._scan(table, small_batches).hint("rebalance"))

    def publish(self) -> None:
        """Atomically commit all pending changes as a new version."""
        version = self.version + 1
        if version % COMPACTION_INTERVAL == 0:
            for table in self._tables:
                self._merge_small_batches(table)
            version_hint_path = files.join(self.location, _VERSIONS, _RECENT_VERSION)
            self._fs.replace_file(self._drafted(str(self.version)), version_hint_path)
        manifest_json = json.dumps(
            {"tables": self._tables, "notes": self.notes}, indent=1
        )
        self._fs.rename(self._drafted(manifest_json), self._index_path(version))
        self.version = version

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from failed jobs and older versions, for the storage retention policy to expire."""
        referenced_paths = {
            path for table in self._tables for path in self.paths(table)
        }
        all_folders = (
            files.join(self.location, table, name)
            for table in self._tables
            for name in self._fs.names(files.join(self.location, table))
        )
        return [folder for folder in all_folders if folder not in referenced_paths]


def publish_table(df: DataFrame, location: str, table: str) -> DataFrame:
    """Atomically overwrite one table at ``location`` and return it, read back from storage."""
    tables = TableSet(df.sparkSession, location)
    written_df = tables.replace(table, df)
    tables.publish()
    return written_df
