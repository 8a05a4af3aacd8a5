"""Skew-aware lookup joins, for data in which a single key may account for a large share of the rows."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faturix.runtime.frames import estimate_size_bytes, is_in
from faturix.runtime.scratch import materialize
from faturix.runtime.session import get_shuffle_partitions

# Keys with at least this share of the rows are salted across several tasks.
HOT_KEY_THRESHOLD = 0.002
SALTS_PER_PARTITION = 8

# Enough counters to keep the error of an estimated share below half of HOT_KEY_THRESHOLD.
_FREQUENT_ITEM_COUNTERS = 2000

# A stream's hot keys cannot be known in advance, so every key is salted, but with fewer salts.
STREAM_SALTS = 16

# Number of 64-bit rows in the broadcast bitmap that filters out most unmatched rows before a join.
_BITMAP_ROWS = 1 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``table`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def ensure_size_estimate(df: DataFrame) -> DataFrame:
    """Return a derived ``df`` with a size estimate reliable enough for the broadcast check.

    Spark estimates a filtered or aggregated DataFrame to be about as large as its input. If that estimate
    fails the check, ``df`` is materialized, which costs far less than needlessly shuffling the other side.
    """
    return df if fits_broadcast(df) else materialize(df)


class JoinKeySource:
    """The input ``rows`` of a chain of lookup joins, and the ``key_sets`` they are joined on.

    Join keys are read and counted from this input to avoid recomputing earlier joins in the chain. Hot keys
    are detected lazily for all key sets, in a single pass with a fixed number of counters.
    At most ``1 / HOT_KEY_THRESHOLD`` hashes are collected per key set.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]):
        self.rows = rows
        self._hashes = [_key_hash(keys) for keys in key_sets]

    @cached_property
    def _hot_shares(self) -> dict[str, dict[int, float]]:
        return dict(zip(self._hashes, hot_shares(self.rows, self._hashes)))

    def salts(self, keys: Sequence[str]) -> Column:
        """Return the number of salts for each row's key: proportional to its share if it is hot, otherwise 1."""
        key_hash = _key_hash(keys)
        total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(
            self.rows.sparkSession
        )
        salt_counts = {
            f"{value}L": math.ceil(share * total_salts)
            for value, share in self._hot_shares[key_hash].items()
        }
        salt_counts = {value: n for value, n in salt_counts.items() if n > 1}
        if not salt_counts:
            return F.lit(1)
        map_entries = ", ".join(f"{value}, {n}" for value, n in salt_counts.items())
        return F.when(
            is_in(key_hash, list(salt_counts)),
            F.expr(f"map({map_entries})[{key_hash}]"),
        ).otherwise(1)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def hot_shares(rows: DataFrame, expressions: Sequence[str]) -> list[dict[int, float]]:
    """For each SQL expression, map the values that reach :data:`HOT_KEY_THRESHOLD` to their approximate share of ``rows``."""
    sketches = (
        f"approx_top_k({expression}, {round(1 / HOT_KEY_THRESHOLD)}, {_FREQUENT_ITEM_COUNTERS})"
        for expression in expressions
    )
    total, *frequent_items = rows.selectExpr("count(*)", *sketches).first()
    return [
        {value: n / total for value, n in items if n >= HOT_KEY_THRESHOLD * total}
        for items in frequent_items
    ]


def _prune_lookup_table(
    lookup_df: DataFrame, rows: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Filter ``lookup_df`` to the keys in ``rows`` without shuffling it, or return None if ``rows`` can't be broadcast."""
    if rows.isStreaming or not fits_broadcast(rows):
        return None
    return lookup_df.join(F.broadcast(rows.select(*keys).distinct()), keys, "left_semi")


def find_missing_rows(existing_df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return those of the distinct ``candidates`` that are not in ``existing_df``. A small batch never shuffles a large table."""
    keys = candidates.columns
    existing_df = existing_df.select(*keys)
    pruned_df = (
        None
        if fits_broadcast(existing_df)
        else _prune_lookup_table(existing_df, candidates, keys)
    )
    return candidates.join(
        existing_df if pruned_df is None else pruned_df, keys, "left_anti"
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the ``rows`` whose ``keys`` are in ``keys_df``, without shuffling them. A few false positives may remain."""
    slot = F.pmod(F.xxhash64(*keys), F.lit(_BITMAP_ROWS))
    bit_mask = F.expr(f"shiftleft(1L, pmod(hash({', '.join(keys)}), 64))")
    bitmap = keys_df.groupBy(slot.alias("slot")).agg(F.bit_or(bit_mask).alias("bits"))
    return rows.join(
        F.broadcast(bitmap),
        (slot == F.col("slot")) & (bit_mask.bitwiseAND(F.col("bits")) != 0),
        "left_semi",
    )


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    source: JoinKeySource | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has few rows per key, without letting skew overload a task.

    The lookup table is broadcast if it is small enough. Failing that, if ``rows`` is small enough, its keys
    are used to prune the lookup table first. Otherwise both sides are shuffled: rows with a hot key,
    including null, are salted, and the matching lookup rows are replicated once per salt. The salt comes
    from the input partition id, so it separates even identical rows and is stable across task retries.

    ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is the result of earlier
    lookup joins, pass their original input as ``source``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup keeps or drops rows of its left side; {how!r} does not"
        )
    keys = list(keys)
    source = source or JoinKeySource(rows, keys)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys, how)
    if (pruned_df := _prune_lookup_table(lookup_df, source.rows, keys)) is not None:
        return rows.join(pruned_df, keys, how)

    num_salts = F.lit(STREAM_SALTS) if rows.isStreaming else source.salts(keys)
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
