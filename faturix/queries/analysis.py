"""Analytical warehouse queries beyond the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from faturix.operators import (
    affinity,
    commitments,
    linking,
    refund_matching,
    sketches,
    spending,
)
from faturix.runtime.scratch import new_location
from faturix.sources.table_set import publish_table
from faturix.sources.tables import read_star


def installment_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each installment purchase with its billed amount, missing installments and remaining balance."""
    return commitments.build_installment_plans(read_star(spark, data_dir))


def installment_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outstanding installment amounts by cardholder and month."""
    return commitments.compute_installment_commitments(read_star(spark, data_dir))


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions: charges with the same card, merchant and price in at least three consecutive months."""
    return commitments.find_recurring_charges(read_star(spark, data_dir))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its most likely original purchase, if any."""
    return refund_matching.match_refunds(read_star(spark, data_dir))


def exchange_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find USD purchases whose exchange rate is missing or deviates from the daily median by more than 5%."""
    return spending.find_exchange_rate_outliers(read_star(spark, data_dir))


def spend_rollup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish spend by period and category, with subtotals, so dashboards can avoid scanning the fact table."""
    rollup_df = spending.spend_rollup(read_star(spark, data_dir))
    return publish_table(
        rollup_df, location or new_location(spark, "rollup"), "resumo_de_gastos"
    )


def holder_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly spend per cardholder, with month-over-month change and year-to-date total."""
    return spending.holder_monthly_change(read_star(spark, data_dir))


def top_merchants_per_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by spend for each cardholder."""
    return spending.top_merchants_per_holder(read_star(spark, data_dir))


def merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all merchants by spend, with cumulative shares to measure spend concentration."""
    return spending.merchant_concentration(read_star(spark, data_dir))


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish monthly sketches and use them to estimate the distinct active cards and merchants per period."""
    sketches_df = sketches.build_monthly_sketches(read_star(spark, data_dir))
    published_df = publish_table(
        sketches_df, location or new_location(spark, "sketches"), "atividade_mensal"
    )
    return sketches.estimate_distinct_counts(published_df)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of purchase amounts per category."""
    return sketches.estimate_purchase_quantiles(read_star(spark, data_dir))


def approx_frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that account for at least 0.5% of all purchases, with approximate counts."""
    return sketches.find_frequent_merchants(read_star(spark, data_dir))


def merchant_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant with its cluster of spelling variants and the cluster's total spend."""
    return linking.cluster_merchant_names(read_star(spark, data_dir))


def linked_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card with its household or company account, inferred from shared statements, and its spend."""
    return linking.group_linked_cards(read_star(spark, data_dir))


def merchant_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant pairs that share at least five cards, with their lift."""
    return affinity.merchant_affinity(read_star(spark, data_dir))


def spend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each purchase month's spend as later statements add installments, refunds and late-arriving lines."""
    return spending.spend_restatements(read_star(spark, data_dir))
