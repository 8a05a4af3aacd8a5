"""DataFrame utilities for creation, size estimation, filtering, unions and unpivoting."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so it has a known size and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, derived from its source file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_in(expression: str, literals: Sequence[str]) -> Column:
    """Build an ``IN`` predicate from SQL literals. ``Column.isin`` would make one JVM call per value."""
    return F.expr(f"{expression} IN ({', '.join(literals)})" if literals else "false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_as_strings(
    df: DataFrame, name_col: str, value_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot all columns not in ``keep`` into name/value rows, casting the values to strings."""
    string_cols = [
        F.expr(f"string(`{column}`) AS `{column}`")
        for column in df.columns
        if column not in keep
    ]
    return df.unpivot(list(keep), string_cols, name_col, value_col)
