"""Read tables from a data folder containing one ``NAME.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from faturix.operators.star import StarSchema
from faturix.runtime import files
from faturix.schema import TABLE_SCHEMAS, STATEMENT_LINES


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, using an explicit schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        files.literal(table_path(data_dir, name))
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batch of raw statement lines from ``data_dir``."""
    return read_table(spark, data_dir, STATEMENT_LINES)


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the five star schema tables from ``data_dir``."""
    return StarSchema(spark, lambda name: read_table(spark, data_dir, name))
