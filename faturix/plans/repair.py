"""Warehouse repair: move invalid facts and unreferenced dimension members to quarantine tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faturix.operators.joins import JoinKeySource, skew_aware_join
from faturix.operators.star import StarSchema
from faturix.plans.validation import Validation, validate
from faturix.runtime.concurrency import run_concurrently
from faturix.runtime.frames import union_all
from faturix.runtime.scratch import materialize, workspace
from faturix.schema import DIMENSIONS, EXPECTED_YEARS, FACTS, STAR_ID_COLUMNS, Dimension
from faturix.sources.warehouse import Warehouse

# Maps each warehouse table to the quarantine table that stores its removed rows and their ``reason``.
QUARANTINE_TABLES: Mapping[str, str] = {
    table: f"quarentena_{table}" for table in STAR_ID_COLUMNS
}

ORPHAN = "orphan"
OUT_OF_RANGE = "out_of_range"
REPEAT = "repeat"
UNUSED = "unused"
KEPT = "kept"


@dataclass(frozen=True)
class RepairResult:
    """The repaired warehouse and its post-repair quality check results."""

    warehouse: Warehouse
    validation: Validation

    def outcomes(self) -> DataFrame:
        """Return ``table_name``, ``row_id`` and ``outcome`` for every row in the warehouse and quarantine tables."""
        return union_all(
            self.warehouse.read(source_table).select(
                F.lit(table).alias("table_name"),
                F.col(id_col).alias("row_id"),
                outcome.alias("outcome"),
            )
            for table, id_col in STAR_ID_COLUMNS.items()
            for source_table, outcome in (
                (table, F.lit(KEPT)),
                (QUARANTINE_TABLES[table], F.col("reason")),
            )
        )


def flag_invalid_facts(
    star: StarSchema, years: tuple[int, int] = EXPECTED_YEARS
) -> DataFrame:
    """Return all facts with a ``reason`` column naming the first failed rule, or null for valid facts.

    An orphan has a foreign key with no matching dimension row. A duplicate (``repeat``) matches a fact with a
    lower id on all other columns, so different installments or lines from different files are not duplicates.
    """
    dedup_key = F.struct(
        *(name for name in star.facts.columns if name != "id_transacao")
    ).alias("content")
    key_counts_df = star.facts.groupBy(dedup_key).agg(
        F.min("id_transacao").alias("first_id"), F.count("*").alias("facts")
    )
    enriched_df = star.facts_with(*DIMENSIONS, how="left").select("*", dedup_key)
    reason = (
        F.when(
            F.expr(" OR ".join(f"{dim.natural_key[0]} IS NULL" for dim in DIMENSIONS)),
            ORPHAN,
        )
        .when(~F.col("ano").between(*years), OUT_OF_RANGE)
        .when(F.col("id_transacao") > F.col("first_id"), REPEAT)
    )
    key_source = JoinKeySource(star.facts.select(dedup_key), ["content"])
    joined_df = skew_aware_join(
        enriched_df,
        materialize(key_counts_df.where("facts > 1")),
        ["content"],
        "left",
        source=key_source,
    )
    return joined_df.select(*star.facts.columns, reason.alias("reason"))


def _flag_unused_members(
    star: StarSchema, dimension: Dimension, valid_facts_df: DataFrame
) -> DataFrame:
    members_df = star.members(dimension)
    ref_counts_df = members_df.join(
        valid_facts_df.groupBy(dimension.id).count(), dimension.id, "left"
    )
    return ref_counts_df.select(
        *members_df.columns, F.when(F.col("count").isNull(), UNUSED).alias("reason")
    )


def _quarantine_flagged_rows(
    warehouse: Warehouse, table: str, flagged_df: DataFrame
) -> None:
    warehouse.append(QUARANTINE_TABLES[table], flagged_df.where("reason IS NOT NULL"))
    warehouse.replace(table, flagged_df.where("reason IS NULL").drop("reason"))


def repair_warehouse(
    spark: SparkSession, location: str, years: tuple[int, int] = EXPECTED_YEARS
) -> RepairResult:
    """Quarantine orphan facts, facts outside ``years`` and exact duplicates, then any unreferenced dimension members.

    Ids and values are never modified. The five tables and their quarantine tables are published atomically,
    so an interrupted repair is safe to rerun. The repair is idempotent.
    """
    warehouse = Warehouse.existing(spark, location)
    warehouse.adopt()
    star = warehouse.star()
    with workspace(spark, "repair"):
        facts_df = materialize(flag_invalid_facts(star, years))
        valid_facts_df = facts_df.where("reason IS NULL")
        flagged_dfs = {
            FACTS: facts_df,
            **{
                dim.table: _flag_unused_members(star, dim, valid_facts_df)
                for dim in DIMENSIONS
            },
        }
        run_concurrently(
            spark,
            [
                partial(_quarantine_flagged_rows, warehouse, *item)
                for item in flagged_dfs.items()
            ],
        )
    warehouse.publish()
    return RepairResult(warehouse, validate(warehouse.star(), years=years))
