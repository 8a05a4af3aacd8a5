"""Warehouse data quality: the standard checks, and drill-down queries for the rows they flag."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faturix.functions import money
from faturix.functions.dates import month_index, month_start
from faturix.functions.statement_format import parse_statement_date
from faturix.operators.star import StarSchema
from faturix.runtime.frames import unpivot_as_strings, union_all
from faturix.schema import (
    CARD,
    CATEGORY,
    DATE,
    DIMENSIONS,
    EXPECTED_YEARS,
    MERCHANT,
    DEFAULT_CATEGORY,
    Dimension,
)

# Facts that match on these columns count as duplicates, including equal installments of the same purchase.
DUPLICATE_KEY = (DATE.id, CARD.id, MERCHANT.id, "valor_brl")


@dataclass(frozen=True)
class QualityCheck:
    """A single warehouse metric: the aggregate ``measure`` evaluated over the DataFrame ``rows(star)``.

    Checks with the same ``rows`` function run in one pass. A check without ``expected`` is informational.
    """

    name: str
    rows: Callable[[StarSchema], DataFrame]
    measure: Column
    expected: Any = None


def all_facts(star: StarSchema) -> DataFrame:
    """Return the fact table, for use as a check's ``rows`` function."""
    return star.facts


def _count_facts_per_member(dimension: Dimension, star: StarSchema) -> DataFrame:
    """Count facts per foreign key value and add the dimension's columns, which are null for unmatched keys."""
    return (
        star.facts.groupBy(dimension.id)
        .count()
        .join(star.members(dimension), dimension.id, "left")
    )


def _is_unresolved(dimension: Dimension) -> Column:
    return F.col(dimension.natural_key[0]).isNull()


def _is_zero_amount() -> Column:
    return F.expr("coalesce(valor_brl, 0) = 0")


def build_standard_checks(
    years: tuple[int, int] = EXPECTED_YEARS,
    duplicate_key: Sequence[str] = DUPLICATE_KEY,
) -> list[QualityCheck]:
    """Build the ten checks of a validation run.

    Parquet doesn't enforce foreign keys, so both null keys and keys missing from their dimension count as orphans.
    """
    count_fns = {
        dimension: partial(_count_facts_per_member, dimension)
        for dimension in DIMENSIONS
    }

    def count_facts_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return [
        *(
            QualityCheck(
                f"Fato sem {dimension.id} (FK órfã)",
                count_fn,
                count_facts_where(_is_unresolved(dimension)),
                expected=0,
            )
            for dimension, count_fn in count_fns.items()
        ),
        QualityCheck(
            f"Categoria '{DEFAULT_CATEGORY}' presente",
            count_fns[CATEGORY],
            count_facts_where(F.col("nome_categoria") == DEFAULT_CATEGORY),
        ),
        QualityCheck(
            "Transações com valor_brl zerado ou nulo",
            all_facts,
            F.count_if(_is_zero_amount()),
        ),
        QualityCheck(
            f"Datas fora do intervalo esperado ({years[0]}-{years[1]})",
            lambda star: star.members(DATE),
            F.count_if(~F.col("ano").between(*years)),
            expected=0,
        ),
        QualityCheck(
            "Duplicatas exatas na fato (mesma data+titular+estabelec+valor)",
            lambda star: star.facts.groupBy(*duplicate_key).count(),
            F.count_if(F.col("count") > 1),
            expected=0,
        ),
        QualityCheck(
            "Arquivos CSV carregados (distintos)",
            all_facts,
            F.count_distinct("arquivo_origem"),
        ),
        QualityCheck(
            "Menor valor_brl em transações positivas (sanidade)",
            all_facts,
            F.min(money.purchase_amount()),
        ),
    ]


def compute_load_summary(star: StarSchema) -> DataFrame:
    """Compute eleven post-load metrics, returned as rows of ``metric`` and ``valor`` strings."""

    def aggregate_dimension(dimension: Dimension, measure: Column) -> Column:
        return star.members(dimension).agg(measure).scalar()

    metrics = {
        "Total de transações": F.count("*"),
        "Total de datas": aggregate_dimension(DATE, F.count("*")),
        "Total de titulares": aggregate_dimension(CARD, F.count("*")),
        "Total de categorias": aggregate_dimension(CATEGORY, F.count("*")),
        "Total de estabelecimentos": aggregate_dimension(MERCHANT, F.count("*")),
        "Soma valor_brl (R$)": F.sum(money.purchase_amount()),
        "Total de estornos (R$)": -F.sum(money.refund_amount()),
        "Período (min data)": aggregate_dimension(DATE, F.min("data")),
        "Período (max data)": aggregate_dimension(DATE, F.max("data")),
        "Transações sem id_data": F.count_if(F.col(DATE.id).isNull()),
        "Transações sem id_titular": F.count_if(F.col(CARD.id).isNull()),
    }
    wide_df = star.facts.agg(*[value.alias(label) for label, value in metrics.items()])
    return unpivot_as_strings(wide_df, "metric", "valor")


def find_orphan_facts(star: StarSchema) -> DataFrame:
    """Return one row per fact and foreign key that is either ``null`` or ``missing`` from its dimension."""
    stack_args = [
        f"'{dimension.id}', {dimension.id}, {dimension.natural_key[0]} IS NULL"
        for dimension in DIMENSIONS
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (key_column, key_value, orphan)"
    return (
        star.facts_with(*DIMENSIONS, how="left")
        .selectExpr("id_transacao", "arquivo_origem", stack_expr)
        .where("orphan")
        .selectExpr(
            "id_transacao",
            "key_column",
            "key_value",
            "if(key_value IS NULL, 'null', 'missing') AS problem",
            "arquivo_origem",
        )
    )


def find_duplicate_groups(
    facts: DataFrame, duplicate_key: Sequence[str] = DUPLICATE_KEY
) -> DataFrame:
    """Find groups of duplicate facts. A group with as many ``installments`` as ``facts`` is an installment purchase."""
    return (
        facts.groupBy(*duplicate_key)
        .agg(
            F.min("id_transacao").alias("first_id"),
            F.count("*").alias("facts"),
            F.count_distinct("num_parcela").alias("installments"),
            F.count_distinct("arquivo_origem").alias("files"),
        )
        .where("facts > 1")
        .select("first_id", *duplicate_key, "facts", "installments", "files")
    )


def summarize_quality_by_file(
    star: StarSchema, years: tuple[int, int] = EXPECTED_YEARS
) -> DataFrame:
    """Summarize quality metrics by source file to show which statements need attention."""
    return (
        star.facts_with(DATE, CATEGORY, how="left")
        .groupBy("arquivo_origem")
        .agg(
            F.count("*").alias("facts"),
            F.count_if(F.col("nome_categoria") == DEFAULT_CATEGORY).alias(
                "uncategorized"
            ),
            F.count_if(_is_zero_amount()).alias("zero_amounts"),
            F.count_if(~F.col("ano").between(*years)).alias("out_of_range"),
            F.count_if(F.col("total_parcelas").isNull()).alias("unread_installments"),
            F.min(money.purchase_amount()).alias("smallest_purchase"),
        )
    )


def check_dimension_integrity(star: StarSchema) -> DataFrame:
    """Count each dimension's not-null and uniqueness violations, and the members that no fact references.

    Every report assumes that ``incomplete``, ``repeated_ids`` and ``repeated_keys`` are 0, but Parquet
    enforces none of these constraints.
    """

    def check_dimension(dimension: Dimension) -> DataFrame:
        members = star.members(dimension)
        referenced_ids = (
            star.facts.select(dimension.id).distinct().withColumn("used", F.lit(True))
        )
        any_null_expr = " OR ".join(f"{column} IS NULL" for column in members.columns)
        return members.join(referenced_ids, dimension.id, "left").selectExpr(
            f"'{dimension.table}' AS dimension",
            "count(*) AS members",
            f"count_if({any_null_expr}) AS incomplete",
            f"count({dimension.id}) - count(DISTINCT {dimension.id}) AS repeated_ids",
            f"count(*) - count(DISTINCT struct({', '.join(dimension.natural_key)})) AS repeated_keys",
            "count_if(used IS NULL) AS unused",
        )

    return union_all(map(check_dimension, DIMENSIONS))


def find_missing_statements(star: StarSchema) -> DataFrame:
    """Find gaps in each card's monthly statements, based on the dates in the loaded file names.

    A gap means either a missing statement or a month in which the card wasn't used. If ``installments_due``
    is true, the statement is definitely missing: the previous one still had installments left to bill.
    """
    statement_months = (
        star.facts.withColumn(
            "month", month_index(parse_statement_date(F.col("arquivo_origem")))
        )
        .groupBy(CARD.id, "month")
        .agg(
            F.expr(
                "count_if(valor_brl > 0 AND num_parcela < total_parcelas) > 0 AS installments_due"
            )
        )
    )
    next_statement_month = F.lead("month").over(
        Window.partitionBy(CARD.id).orderBy("month")
    )
    return (
        statement_months.withColumn("months", next_statement_month - F.col("month") - 1)
        .where("months > 0")
        .join(star.members(CARD), CARD.id)
        .select(
            *CARD.natural_key,
            month_start(F.col("month") + 1).alias("first_month"),
            "months",
            "installments_due",
        )
    )


def find_category_conflicts(star: StarSchema) -> DataFrame:
    """Find merchants that issuers assign to multiple categories, which distorts every report by category."""
    category_counts = (
        star.facts_with(CATEGORY)
        .where(F.col("nome_categoria") != DEFAULT_CATEGORY)
        .groupBy(MERCHANT.id, "nome_categoria")
        .count()
    )
    merchant_stats = category_counts.groupBy(MERCHANT.id).agg(
        F.expr("count(*) AS categories"),
        F.expr(
            "min_by(nome_categoria, struct(-count, nome_categoria)) AS usual_category"
        ),
        F.expr("sum(count) AS facts"),
        F.expr("sum(count) - max(count) AS facts_elsewhere"),
    )
    return (
        star.members(MERCHANT)
        .join(merchant_stats.where("categories > 1"), MERCHANT.id)
        .drop(MERCHANT.id)
    )
