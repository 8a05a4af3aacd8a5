"""Recurring monthly spend: installment plans and subscriptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faturix.functions import money
from faturix.functions.dates import month_index, month_start
from faturix.operators.star import StarSchema
from faturix.schema import CARD, DATE, MERCHANT, TOTAL

# Installment counts above this are treated as data errors.
MAX_INSTALLMENTS = 99

PLAN_KEY = (CARD.id, MERCHANT.id, "data", "total_parcelas")


def _get_keyed_purchases(star: StarSchema, condition: str) -> DataFrame:
    """Return the dated purchases that match ``condition`` and have non-null card and merchant keys."""
    predicate = F.expr(
        f"{condition} AND {CARD.id} IS NOT NULL AND {MERCHANT.id} IS NOT NULL"
    )
    return star.purchases.where(predicate).facts_with(DATE)


def build_installment_plans(star: StarSchema) -> DataFrame:
    """Reconstruct installment plans from their lines across statements.

    A plan is keyed by card, merchant, purchase date and number of installments. Installments are
    deduplicated by keeping the largest amount, and remaining ones are priced at the last billed amount.
    """
    lines = _get_keyed_purchases(
        star,
        f"total_parcelas BETWEEN 2 AND {MAX_INSTALLMENTS} AND num_parcela BETWEEN 1 AND total_parcelas",
    )
    billed_installments = lines.groupBy(*PLAN_KEY, "num_parcela").agg(
        F.max("valor_brl").alias("amount"), F.count("*").alias("lines")
    )
    last_installment = F.max("num_parcela")
    billed_count = F.count("*")
    return billed_installments.groupBy(*PLAN_KEY).agg(
        last_installment.alias("last_installment"),
        (last_installment - billed_count).cast("int").alias("missing_installments"),
        (F.sum("lines") - billed_count).alias("repeated_lines"),
        F.sum("amount").cast(TOTAL).alias("billed_brl"),
        (
            F.max_by("amount", "num_parcela")
            * (F.col("total_parcelas") - last_installment)
        )
        .cast(TOTAL)
        .alias("remaining_brl"),
    )


def compute_installment_commitments(star: StarSchema) -> DataFrame:
    """Aggregate unbilled installments per holder and month. Installment k is due k - 1 months after purchase."""
    remaining_count = F.col("total_parcelas") - F.col("last_installment")
    purchase_month = month_index(F.col("data"))
    months_due = F.sequence(
        purchase_month + F.col("last_installment"),
        purchase_month + F.col("total_parcelas") - 1,
    )
    schedule = (
        build_installment_plans(star)
        .where(remaining_count > 0)
        .withColumn("valor_brl", (F.col("remaining_brl") / remaining_count).cast(TOTAL))
        .withColumn("month", F.explode(months_due))
    )
    monthly_totals = star.holder_totals(
        schedule, month_start(F.col("month")).alias("periodo")
    )
    return monthly_totals.withColumnsRenamed(
        {"total_transacoes": "installments", "gasto_total_brl": "due_brl"}
    )


def find_recurring_charges(star: StarSchema, min_months: int = 3) -> DataFrame:
    """Find subscriptions: runs of consecutive months in which a merchant charged a card the same price.

    USD prices are compared in USD, since their BRL value varies with the exchange rate.
    """
    series_keys = [CARD.id, MERCHANT.id, "currency", "price"]
    is_usd = money.is_international()
    monthly_charges = (
        _get_keyed_purchases(star, "total_parcelas = 1")
        .groupBy(
            CARD.id,
            MERCHANT.id,
            F.when(is_usd, "USD").otherwise("BRL").alias("currency"),
            F.when(is_usd, F.col("valor_usd"))
            .otherwise(F.col("valor_brl"))
            .alias("price"),
            month_index(F.col("data")).alias("month"),
        )
        .agg(F.count("*").alias("charges"), F.sum("valor_brl").alias("total_brl"))
    )
    # Gaps and islands: month minus row number is constant within a run. A series has at most one row per month.
    run_id = F.col("month") - F.row_number().over(
        Window.partitionBy(*series_keys).orderBy("month")
    )
    return (
        monthly_charges.withColumn("run", run_id)
        .groupBy(*series_keys, "run")
        .agg(
            month_start(F.min("month")).alias("first_month"),
            month_start(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.sum("charges").alias("charges"),
            F.sum("total_brl").cast(TOTAL).alias("total_brl"),
        )
        .where(F.col("months") >= min_months)
        .drop("run")
    )
