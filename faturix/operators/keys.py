"""Surrogate key generation and foreign key lookup, without a database sequence or a global sort.

Hashing natural keys would be simpler, but 64-bit hashes do collide across billions of rows, and they
could conflict with ids in a warehouse populated by other means. Instead, each table has a range of ids
known to be free, and tasks allocate interleaved ids from it without coordination.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faturix.functions.dates import calendar_columns
from faturix.operators.joins import JoinKeySource, find_missing_rows, skew_aware_join
from faturix.operators.star import StarSchema
from faturix.runtime.frames import union_all
from faturix.runtime.session import get_shuffle_partitions
from faturix.schema import (
    CARD,
    CATEGORY,
    DATE,
    DIMENSIONS,
    TABLE_SCHEMAS,
    MERCHANT,
    Dimension,
)

MAX_ID = 2**63 - 1

# Maps columns of cleaned lines to their warehouse names, where the two differ.
WAREHOUSE_COLUMN_MAPPING = {
    "data_compra": "data",
    "categoria": "nome_categoria",
    "descricao": "nome_estabelecimento",
    "parcela": "parcela_texto",
}

# Used ids are summarized in 2,048 equal-sized blocks, regardless of how many ids there are.
_BLOCK_BITS = 52


class IdRange(NamedTuple):
    """An inclusive range of consecutive ids."""

    first: int = 1
    last: int = MAX_ID


def unpivot_ids(df: DataFrame, id_columns: Mapping[str, str]) -> DataFrame:
    """Unpivot ids into ``(table, id)`` rows. ``id_columns`` maps each table to the column holding its ids."""
    stack_args = ", ".join(
        f"'{table}', {column}" for table, column in id_columns.items()
    )
    return df.selectExpr(f"stack({len(id_columns)}, {stack_args}) AS (table, id)")


def free_ranges(*used: DataFrame) -> dict[str, IdRange]:
    """Find a large range of unused positive ids for each table, given the ``used`` ids from :func:`unpivot_ids`.

    The range normally starts just above the maximum id, and only falls between existing ids if they extend
    far into the 64-bit space. A table with no positive ids gets the full range.
    """
    block = F.shiftright("id", _BLOCK_BITS)
    block_bounds = (
        union_all(used)
        .where("id > 0")
        .groupBy("table", block)
        .agg(F.min("id"), F.max("id"))
    )
    used_by_table = defaultdict(list)
    for table, _, low, high in sorted(block_bounds.collect()):
        used_by_table[table].append((low, high))

    free_by_table = defaultdict(IdRange)
    for table, blocks in used_by_table.items():
        gap_starts = [1, *(high + 1 for _, high in blocks)]
        gap_ends = [*(low - 1 for low, _ in blocks), MAX_ID]
        free_by_table[table] = max(
            map(IdRange, gap_starts, gap_ends), key=lambda gap: gap.last - gap.first
        )
    return free_by_table


def _bucketed_row_number(members: DataFrame) -> Column:
    """Return a unique non-negative number per distinct row by interleaving row numbers across hash buckets."""
    num_buckets = get_shuffle_partitions(members.sparkSession)
    bucket = F.pmod(F.xxhash64(*members.columns), F.lit(num_buckets))
    rank = F.row_number().over(Window.partitionBy(bucket).orderBy(*members.columns))
    return (rank.cast("long") - 1) * num_buckets + bucket


def extract_natural_keys(transactions: DataFrame, dimension: Dimension) -> DataFrame:
    """Extract a dimension's distinct natural keys from cleaned transactions."""
    return (
        transactions.withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING)
        .select(*dimension.natural_key)
        .distinct()
    )


def build_new_members(
    members: DataFrame,
    existing_members: DataFrame,
    dimension: Dimension,
    id_range: IdRange,
) -> DataFrame:
    """Build dimension rows for the distinct ``members`` not in ``existing_members``, with ids from ``id_range``.

    Id assignment is deterministic. Each date has a fixed position in the range, yyyymmdd, so date ids
    sort chronologically and any period maps to an id range.
    """
    new_members = find_missing_rows(existing_members, members)
    if dimension == DATE:
        new_members = new_members.withColumns(calendar_columns(F.col("data")))
        offset = F.expr("10000L * ano + 100 * mes + dia - 1")
    else:
        offset = _bucketed_row_number(new_members)
    members_with_ids = assign_ids(
        new_members.withColumn("number", offset), "number", dimension.id, id_range
    )
    return members_with_ids.select(*TABLE_SCHEMAS[dimension.table].names)


def assign_ids(
    df: DataFrame, offset_col: str, id_col: str, id_range: IdRange
) -> DataFrame:
    """Convert unique zero-based offsets to ids in ``id_col``. The job fails if ``id_range`` is exhausted."""
    in_range = F.col(offset_col) <= id_range.last - id_range.first
    exhausted_error = F.raise_error(f"No free values are left for {id_col}")
    return df.withColumn(
        id_col,
        F.when(in_range, F.col(offset_col) + min(id_range.first, MAX_ID)).otherwise(
            exhausted_error
        ),
    )


def resolve_surrogate_keys(
    transactions: DataFrame, star: StarSchema, made_from: DataFrame | None = None
) -> DataFrame:
    """Replace the four natural keys of cleaned transactions with surrogate keys, or null if unmatched.

    The card dimension is joined last so that, after a shuffle, a statement's lines are colocated in few files.
    If the transactions are a subset of stored lines, pass those as ``made_from`` for hot key detection.
    """
    df = transactions.withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING)
    source_df = (
        df
        if made_from is None
        else made_from.withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING)
    )
    source = JoinKeySource(
        source_df, *(dimension.natural_key for dimension in DIMENSIONS)
    )
    for dimension in (DATE, CATEGORY, MERCHANT, CARD):
        natural_key = dimension.natural_key
        lookup_df = star.members(dimension).select(dimension.id, *natural_key)
        df = skew_aware_join(df, lookup_df, natural_key, "left", source=source).drop(
            *natural_key
        )
    return df
