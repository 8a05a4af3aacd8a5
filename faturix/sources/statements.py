"""Read statement files, each with its own encoding and header, from a folder or an archive table."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faturix.functions.statement_format import FILENAME_GLOB, is_statement_filename
from faturix.operators.statement_files import MALFORMED_ERROR_PREFIX, parse_statements
from faturix.runtime import files
from faturix.runtime.scratch import materialize
from faturix.sources import folders
from faturix.sources.large_statements import parse_in_splits

# Files up to this size are parsed by a single task; larger files are parsed in splits of this size.
WHOLE_FILE_BYTES = 16 * 1024 * 1024

Conversion = Callable[[DataFrame], DataFrame]


class NoStatementsError(FileNotFoundError):
    """No file matches the statement filename pattern."""


class MalformedStatementError(ValueError):
    """A statement has an unclosed quote, or a record with more fields than its header."""


@contextmanager
def reading_errors() -> Iterator[None]:
    """Re-raise Spark job failures caused by malformed statements as :class:`MalformedStatementError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = re.search(
            rf"\[USER_RAISED_EXCEPTION\] ({MALFORMED_ERROR_PREFIX} .*?)(?: SQLSTATE|$)",
            str(error),
            re.MULTILINE,
        )
        if not match:
            raise
        raise MalformedStatementError(match[1]) from error


class StatementSource(Protocol):
    """Interface for listing and parsing the statement files to load."""

    spark: SparkSession

    def names(self) -> DataFrame:
        """Return the ``arquivo_origem`` of every statement, including empty files. Raises if there are none."""

    def parse(self, filenames_df: DataFrame | None = None) -> DataFrame:
        """Lazily parse statements into raw lines, optionally limited to the :meth:`names` in ``filenames_df``."""

    def read(
        self, filenames_df: DataFrame | None = None, convert: Conversion | None = None
    ) -> DataFrame:
        """Run :meth:`parse`, apply ``convert`` if given, and materialize the result.

        Raises :class:`MalformedStatementError` if any file is malformed, regardless of its size.
        """
        with reading_errors():
            lines_df = self.parse(filenames_df)
            return materialize(convert(lines_df) if convert else lines_df)


class StatementFolder(StatementSource):
    """The files named ``Fatura_*.csv`` directly inside ``path``.

    The folder is listed once, into a table, so a file that arrives during a load is neither read nor
    recorded. With a ``listing`` of ``arquivo_origem`` and ``size``, such as a stream's batch or a store's
    inventory, it is not listed at all.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
        listing: DataFrame | None = None,
    ):
        self.spark = spark
        self.whole_file_bytes = whole_file_bytes
        self._given_listing = listing
        fs = files.FileSystem(spark, path)
        self.path = fs.qualified(path)
        if not fs.is_folder(self.path):
            raise NoStatementsError(f"{path} is not a folder")

    @cached_property
    def _listing(self) -> DataFrame:
        is_statement = is_statement_filename(F.col("arquivo_origem"))
        if self._given_listing is not None:
            return self._given_listing.where(is_statement)
        listing_df = materialize(
            folders.list_files(self.spark, self.path).where(is_statement), lasting=True
        )
        if listing_df.isEmpty():
            raise NoStatementsError(f"No file named {FILENAME_GLOB} in {self.path}")
        return listing_df

    def names(self) -> DataFrame:
        return self._listing.select("arquivo_origem")

    def arrivals(self) -> DataFrame:
        """Stream the listing, emitting each statement once when first seen non-empty. There is no maximum file age.

        Spark's file source would list the folder and track every seen filename on the driver.
        Here seen filenames are kept in streaming state, which is distributed across executors and checkpointed.
        """
        listing_df = folders.poll_files(self.spark, self.path).where("size > 0")
        return listing_df.where(
            is_statement_filename(F.col("arquivo_origem"))
        ).dropDuplicates(["arquivo_origem"])

    def parse(self, filenames_df: DataFrame | None = None) -> DataFrame:
        selected_df = (
            self._listing
            if filenames_df is None
            else self._listing.join(filenames_df, "arquivo_origem", "left_semi")
        )
        is_large = F.col("size") > self.whole_file_bytes
        lines_df = parse_statements(
            folders.read_files(selected_df.where(~is_large), self.path)
        )
        if selected_df.where(is_large).isEmpty():
            return lines_df
        splits_df = folders.read_lines_in_splits(
            selected_df.where(is_large), self.path, self.whole_file_bytes
        )
        return lines_df.unionByName(parse_in_splits(splits_df))


class StatementArchive(StatementSource):
    """Statement source for an archive table with one ``arquivo_origem`` and ``conteudo`` row per file.

    A folder is listed by a single task, which limits it to a few million files. An archive
    table has no such limit.
    """

    def __init__(self, archive_df: DataFrame):
        self.spark = archive_df.sparkSession
        self._statements = archive_df.where(
            is_statement_filename(F.col("arquivo_origem"))
        )
        if self._statements.isEmpty():
            raise NoStatementsError(f"No file named {FILENAME_GLOB} in the archive")

    def names(self) -> DataFrame:
        return self._statements.select("arquivo_origem")

    def parse(self, filenames_df: DataFrame | None = None) -> DataFrame:
        selected_df = (
            self._statements
            if filenames_df is None
            else self._statements.join(filenames_df, "arquivo_origem", "left_semi")
        )
        return parse_statements(selected_df)


def read_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Read all statements in a folder as a single batch of raw lines."""
    return StatementFolder(spark, folder).read()
