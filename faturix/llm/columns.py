"""Native column expressions shared by the text operators."""

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def evaluate_once(**columns: Column) -> Column:
    """Wrap named ``columns`` for a ``select`` so that each is evaluated exactly once per row.

    Spark may inline a plain projection into a downstream lambda, filter or exploded row, re-evaluating it
    for every word of a text. A generator acts as an optimization barrier.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame from literal ``records``, entirely within the JVM."""
    rows = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
