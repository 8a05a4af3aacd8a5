"""Warehouse storage: the five star schema tables, the names of loaded files and the unallocated ID ranges."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faturix.operators.joins import find_missing_rows
from faturix.operators.keys import IdRange, free_ranges, unpivot_ids
from faturix.operators.star import StarSchema
from faturix.runtime.concurrency import run_concurrently
from faturix.schema import (
    DIMENSIONS,
    FACTS,
    TABLE_SCHEMAS,
    LOADED_FILES,
    STAR_ID_COLUMNS,
)
from faturix.sources.table_set import TableSet
from faturix.sources.tables import table_path

_FREE_IDS = "free_ids"


class Warehouse(TableSet):
    """The warehouse at ``location``. Changes are not visible to other readers until :meth:`publish`.

    If no version has been committed yet, the five ``NAME.parquet`` tables in that folder are used. Their
    files are never modified; loads write new files alongside them.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if not self.version and self._fs.exists(table_path(self.location, FACTS)):
            self._attach_tables(self.location)

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open the warehouse at ``location``, raising ``FileNotFoundError`` if it doesn't exist."""
        warehouse = cls(spark, location)
        if FACTS not in warehouse:
            raise FileNotFoundError(f"There is no warehouse at {location}")
        return warehouse

    @classmethod
    def open_or_start(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open the warehouse at ``location``, or initialize an empty one if it doesn't exist."""
        warehouse = cls(spark, location)
        if FACTS not in warehouse:
            warehouse.clear()
        return warehouse

    @classmethod
    def clone(cls, spark: SparkSession, data_dir: str, location: str) -> Warehouse:
        """Commit a copy-on-write clone of the five tables in ``data_dir`` to ``location``, preserving their IDs."""
        warehouse = cls(spark, location)
        warehouse._attach_tables(data_dir)
        warehouse.adopt()
        warehouse.publish()
        return warehouse

    def _attach_tables(self, data_dir: str) -> None:
        self.clear()
        del self.notes[_FREE_IDS]
        for table in STAR_ID_COLUMNS:
            self.attach(table, table_path(data_dir, table))

    def _files_of_facts(self) -> DataFrame:
        return self.read(FACTS).select("arquivo_origem").dropna().distinct()

    def adopt(self) -> None:
        """Record the loaded files and unallocated ID ranges of externally populated tables before their first change.

        New IDs also skip dangling foreign keys, so that an orphaned fact never joins to an unrelated dimension row.
        """
        if _FREE_IDS in self.notes:
            return
        star = self.star()
        dimension_id_dfs = [
            unpivot_ids(star.members(dimension), {dimension.table: dimension.id})
            for dimension in DIMENSIONS
        ]
        free_id_ranges, _ = run_concurrently(
            self.spark,
            [
                partial(
                    free_ranges,
                    unpivot_ids(star.facts, STAR_ID_COLUMNS),
                    *dimension_id_dfs,
                ),
                partial(self.append, LOADED_FILES, self._files_of_facts()),
            ],
        )
        self.notes[_FREE_IDS] = {
            table: free_id_ranges[table] for table in STAR_ID_COLUMNS
        }

    def clear(self) -> None:
        """Recreate every table as empty and reset the ID ranges."""
        for table in (*STAR_ID_COLUMNS, LOADED_FILES):
            self.create(table, TABLE_SCHEMAS[table])
        self.notes[_FREE_IDS] = dict.fromkeys(STAR_ID_COLUMNS, IdRange())

    def star(self) -> StarSchema:
        """Return a snapshot of the five star schema tables."""
        paths = {table: self.paths(table) for table in STAR_ID_COLUMNS}
        return StarSchema(self.spark, lambda table: self._scan(table, paths[table]))

    def free_ids(self, table: str) -> IdRange:
        return IdRange(*self.notes[_FREE_IDS][table])

    def take_ids(self, table: str, last_id: int) -> None:
        """Mark the table's IDs up to and including ``last_id`` as allocated."""
        self.notes[_FREE_IDS][table] = self.free_ids(table)._replace(first=last_id + 1)

    def not_loaded(self, filenames_df: DataFrame) -> DataFrame:
        """Return the filenames that have not been loaded yet. ``filenames_df`` must already be deduplicated."""
        return find_missing_rows(
            (
                self.read(LOADED_FILES)
                if _FREE_IDS in self.notes
                else self._files_of_facts()
            ),
            filenames_df,
        )

    def remember_files(self, df: DataFrame) -> None:
        """Record each ``arquivo_origem`` in ``df`` as loaded, even if the file produced no facts."""
        self.append(
            LOADED_FILES,
            self.not_loaded(df.select("arquivo_origem").dropna().distinct()),
        )
