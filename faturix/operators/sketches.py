"""Approximate aggregations using bounded-size sketches, for when exact results would shuffle too much data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faturix.functions import dates
from faturix.operators.spending import ALL_TIME
from faturix.operators.star import StarSchema
from faturix.schema import CARD, CATEGORY, DATE, MERCHANT

# 2^15 registers take 16 kB and give a standard error of 0.6%.
HLL_REGISTER_BITS = 15

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_monthly_sketches(star: StarSchema) -> DataFrame:
    """Return the fact count and HyperLogLog sketches of cards and merchants for each month."""
    return (
        star.facts_with(DATE)
        .groupBy(F.trunc("data", "month").alias("periodo"))
        .agg(
            F.count("*").alias("total_transacoes"),
            F.hll_sketch_agg(CARD.id, HLL_REGISTER_BITS).alias("cards"),
            F.hll_sketch_agg(MERCHANT.id, HLL_REGISTER_BITS).alias("merchants"),
        )
    )


def estimate_distinct_counts(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate active cards and merchants per month, year and overall from :func:`build_monthly_sketches`."""
    month = F.col("periodo")
    periods = F.array(
        dates.month_label(month), dates.year_label(month), F.lit(ALL_TIME)
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("total_transacoes").alias("total_transacoes"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("cards", "merchants")
            ],
        )
    )


def estimate_purchase_quantiles(star: StarSchema) -> DataFrame:
    """Return the exact min and max and the approximate p50, p90 and p99 purchase amounts per category."""
    return (
        star.purchases.facts.groupBy(CATEGORY.id)
        .agg(
            F.count("*").alias("total_transacoes"),
            F.min("valor_brl").alias("menor_compra"),
            F.percentile_approx("valor_brl", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max("valor_brl").alias("maior_compra"),
        )
        .join(star.members(CATEGORY), CATEGORY.id)
        .selectExpr(
            "nome_categoria",
            "total_transacoes",
            "menor_compra",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
            "maior_compra",
        )
    )


def find_frequent_merchants(star: StarSchema, min_share: float = 0.005) -> DataFrame:
    """Return the merchants with at least ``min_share`` of all purchases, with their purchase counts.

    The counts are exact: partial aggregation by id shuffles less data than joining the merchant name
    to every purchase to build a sketch.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"A share lies above 0 and up to 1, unlike {min_share}")
    # The rollup's grand total sorts first, and at most 1 / min_share merchants can meet the threshold.
    top_with_total = (
        star.purchases.facts.groupBy(MERCHANT.id)
        .count()
        .join(star.members(MERCHANT), MERCHANT.id)
        .rollup("nome_estabelecimento")
        .agg(F.sum("count").alias("purchases"))
        .orderBy(F.desc("purchases"), "nome_estabelecimento")
        .limit(math.ceil(1 / min_share) + 1)
    )
    return (
        top_with_total.agg(
            F.collect_list(F.struct("*")).alias("rows"),
            F.max("purchases").alias("all_purchases"),
        )
        .select(F.inline("rows"), "all_purchases")
        .where(
            F.col("nome_estabelecimento").isNotNull()
            & (F.col("purchases") / F.col("all_purchases") >= min_share)
        )
    )
