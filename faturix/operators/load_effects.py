"""Reports on the changes that a load made, or would make, to the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faturix.operators import cleansing
from faturix.operators.joins import skew_aware_join, ensure_size_estimate
from faturix.operators.keys import WAREHOUSE_COLUMN_MAPPING, IdRange
from faturix.operators.star import NATURAL_KEYS, StarSchema
from faturix.schema import CARD, FACT_VALUE_COLUMNS, FACTS, MERCHANT

_SOURCE_FILE_COLUMN = "arquivo_origem"


def get_inserted_facts(star: StarSchema, free_ids_before: IdRange) -> DataFrame:
    """Return the facts whose ids were still free before the load, with dimension attributes in place of ids."""
    return (
        star.where(F.col("id_transacao").between(*free_ids_before))
        .described_facts()
        .drop("id_transacao")
    )


def get_file_statuses(
    input_files: DataFrame, before: StarSchema, after: StarSchema
) -> DataFrame:
    """Return each file's status and warehouse totals after an incremental load of ``input_files``.

    ``status`` is ``loaded`` for a new file, ``skipped`` for one that was already loaded, and
    ``stored`` for one that exists only in the warehouse.
    """
    existing_files = (
        before.facts.select(_SOURCE_FILE_COLUMN)
        .dropna()
        .distinct()
        .withColumn("known", F.lit(True))
    )
    status = F.expr(
        "CASE WHEN offered AND known THEN 'skipped' WHEN offered THEN 'loaded' ELSE 'stored' END"
    )
    file_stats = after.facts.groupBy(_SOURCE_FILE_COLUMN).agg(
        F.count("*").alias("facts"),
        F.sum("valor_brl").alias("net_brl"),
        F.count_distinct(CARD.id).alias("cards"),
        F.count_distinct(MERCHANT.id).alias("merchants"),
    )
    return (
        input_files.withColumn("offered", F.lit(True))
        .join(existing_files, _SOURCE_FILE_COLUMN, "full")
        .select(_SOURCE_FILE_COLUMN, status.alias("status"))
        .join(file_stats, _SOURCE_FILE_COLUMN, "left")
        .fillna(0)
    )


def summarize_replaced_files(
    raw_df: DataFrame, before: StarSchema, after: StarSchema
) -> DataFrame:
    """Return the fact count and net amount of each file in a raw batch, before and after the merge."""
    files = raw_df.select(_SOURCE_FILE_COLUMN).distinct()
    for suffix, star in (("before", before), ("after", after)):
        aggs = [
            F.count("*").alias(f"facts_{suffix}"),
            F.sum("valor_brl").alias(f"net_{suffix}"),
        ]
        files = files.join(
            star.facts.groupBy(_SOURCE_FILE_COLUMN).agg(*aggs),
            _SOURCE_FILE_COLUMN,
            "left",
        )
    action = F.expr("if(facts_before > 0, 'replaced', 'inserted') AS action")
    return files.fillna(0).select(_SOURCE_FILE_COLUMN, action, *files.columns[1:])


def diff_reissued_files(raw_df: DataFrame, star: StarSchema) -> DataFrame:
    """Return the lines that differ between a raw batch's reissued files and their stored facts.

    Each distinct line is returned with its ``stored`` and ``reissued`` occurrence counts.
    """
    compare_cols = [*NATURAL_KEYS, *FACT_VALUE_COLUMNS]
    facts = ensure_size_estimate(
        skew_aware_join(
            star.facts,
            ensure_size_estimate(raw_df.select(_SOURCE_FILE_COLUMN).distinct()),
            [_SOURCE_FILE_COLUMN],
            "left_semi",
        )
    )
    stored_df = star.replacing({FACTS: facts}).described_facts()
    # Only the reissued lines are fully parsed, but FX fee detection depends on the whole batch.
    usd_purchase_groups = ensure_size_estimate(
        cleansing.get_usd_purchase_groups(cleansing.parse_and_validate_lines(raw_df))
    )
    parsed_df = cleansing.parse_and_validate_lines(
        skew_aware_join(
            raw_df,
            facts.select(_SOURCE_FILE_COLUMN).distinct(),
            [_SOURCE_FILE_COLUMN],
            "left_semi",
        )
    )
    reissued_df = cleansing.get_valid_lines(
        cleansing.flag_fx_fees(parsed_df, usd_purchase_groups)
    ).withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING)
    return (
        stored_df.selectExpr(*compare_cols, "true AS is_stored")
        .union(reissued_df.selectExpr(*compare_cols, "false"))
        .groupBy(*compare_cols)
        .agg(
            F.expr("count_if(is_stored) AS stored"),
            F.expr("count_if(NOT is_stored) AS reissued"),
        )
        .where("stored <> reissued")
    )
