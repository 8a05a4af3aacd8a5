"""Working space in the shared folder named by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet tables. Unlike cached blocks they survive the loss
of any executor, and their true size is known to the joins that read them.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from faturix.runtime import files

log = logging.getLogger(__name__)

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, by default under ``spark.sql.warehouse.dir``."""
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return configured_dir or files.join(
        spark.conf.get("spark.sql.warehouse.dir"), "faturix-scratch"
    )


def new_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a job's output. It is not cleaned up automatically."""
    location = files.join(get_shared_dir(spark), files.unique_name(prefix))
    log.info("New output location: %s", location)
    return location


@contextmanager
def workspace(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary directory for DataFrames materialized in this context, and delete it on exit."""
    shared_dir = get_shared_dir(spark)
    with files.FileSystem(spark, shared_dir).temporary_folder(
        shared_dir, prefix
    ) as directory:
        token = _workspace.set(directory)
        try:
            yield directory
        finally:
            _workspace.reset(token)


def _new_table_path(spark: SparkSession, lasting: bool = False) -> str:
    directory = _workspace.get()
    if directory is None or lasting:
        shared_dir = get_shared_dir(spark)
        directory = files.FileSystem(spark, shared_dir).session_folder(
            shared_dir, "step"
        )
    return files.join(directory, files.unique_name("rows"))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.literal(path))


def materialize(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Write ``df`` to Parquet and read it back, avoiding recomputation and truncating its lineage.

    The table is deleted when the enclosing :func:`workspace` exits. If there is no workspace, or if
    ``lasting`` is true, it is deleted when the application exits.
    """
    return _write_and_read_back(df, _new_table_path(df.sparkSession, lasting))


def materialize_result(
    spark: SparkSession, prefix: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate tables."""
    path = _new_table_path(spark)
    with workspace(spark, prefix):
        return _write_and_read_back(job(), path)
