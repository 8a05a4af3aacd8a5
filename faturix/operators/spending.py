"""Detailed spend analysis by period, holder, merchant and exchange rate."""

from decimal import Decimal
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faturix.functions import dates, money
from faturix.functions.statement_format import parse_statement_date
from faturix.operators.joins import skew_aware_join
from faturix.operators.ranking import exact_median, with_running_total, top_k_per_group
from faturix.operators.star import StarSchema
from faturix.runtime.scratch import materialize
from faturix.schema import CARD, CATEGORY, DATE, EXPECTED_YEARS, MERCHANT, RATE, TOTAL

# Period label for the all-time total.
ALL_TIME = "total"


def spend_rollup(star: StarSchema) -> DataFrame:
    """Roll up spend by category per month, quarter, year and overall. A null category means all categories.

    A card is counted only on its first row in a period, i.e. when it has no previous row or that row
    predates the period. This makes the distinct count additive, so card ids are aggregated away before
    rows are expanded into the eight rollup levels.
    """
    measures = ("total_transacoes", "receita_bruta", "total_estornos")
    per_card = (
        star.facts_with(DATE, CATEGORY)
        .groupBy(CARD.id, F.trunc("data", "month").alias("month"), "nome_categoria")
        .agg(*money.additive_measures())
        .withColumn(
            "before_in_any",
            F.lag("month").over(Window.partitionBy(CARD.id).orderBy("month")),
        )
        .withColumn(
            "before",
            F.lag("month").over(
                Window.partitionBy(CARD.id, "nome_categoria").orderBy("month")
            ),
        )
    )
    monthly_totals = per_card.groupBy(
        "month", "nome_categoria", "before", "before_in_any"
    ).agg(
        F.count(CARD.id).alias("cards"),
        *[F.sum(measure).alias(measure) for measure in measures]
    )

    month = F.col("month")
    labels_and_starts = [
        (dates.month_label(month), month),
        (dates.quarter_label(month), F.trunc(month, "quarter")),
        (dates.year_label(month), F.trunc(month, "year")),
        (F.lit(ALL_TIME), F.lit(None)),
    ]
    period_levels = F.stack(F.lit(len(labels_and_starts)), *chain(*labels_and_starts))
    category_levels = F.expr(
        "stack(2, nome_categoria, before, NULL, before_in_any) AS (category, last_seen)"
    )
    purchase_total = money.sum_or_zero("receita_bruta")
    refund_total = money.sum_or_zero("total_estornos")
    return (
        monthly_totals.select("*", period_levels.alias("period", "begins"))
        .select("*", category_levels)
        .groupBy("period", F.col("category").alias("nome_categoria"))
        .agg(
            F.sum("total_transacoes").alias("total_transacoes"),
            purchase_total.alias("compras"),
            refund_total.alias("estornos"),
            (purchase_total - refund_total).cast(TOTAL).alias("saldo_liquido"),
            F.expr(
                "sum(if(last_seen IS NULL OR last_seen < begins, cards, 0)) AS cards"
            ),
        )
    )


def holder_monthly_change(
    star: StarSchema, years: tuple[int, int] = EXPECTED_YEARS
) -> DataFrame:
    """Return monthly spend, month-over-month change and year-to-date spend per holder.

    Missing months between a holder's first and last purchase are filled with zero. Purchases outside
    ``years`` are excluded because a mistyped year would add decades of empty months.
    """
    purchases = star.within_years(years).purchases.facts_with(DATE)
    monthly_spend = star.holder_totals(
        purchases, dates.month_index(F.col("data")).alias("active")
    )
    # There is now one row per holder and month, so window partitions are small regardless of purchase volume.
    holder_window = Window.partitionBy("nome_titular")
    fill_end_month = F.coalesce(
        F.lead("active").over(holder_window.orderBy("active")) - 1, "active"
    )
    gap_filled = (
        monthly_spend.withColumn("until", fill_end_month)
        .withColumn("month", F.explode(F.sequence("active", "until")))
        .select(
            "nome_titular",
            dates.month_start(F.col("month")).alias("periodo"),
            money.zero_if_null(
                F.when(F.col("month") == F.col("active"), F.col("gasto_total_brl"))
            ).alias("gasto_brl"),
        )
    )
    previous_spend = F.lag("gasto_brl").over(holder_window.orderBy("periodo"))
    change = (F.col("gasto_brl") - previous_spend).cast(TOTAL)
    ytd_window = Window.partitionBy("nome_titular", F.year("periodo")).orderBy(
        "periodo"
    )
    return gap_filled.withColumns(
        {
            "change_brl": change,
            "change_pct": money.unrounded_percentage(change, previous_spend),
            "year_to_date_brl": F.sum("gasto_brl").over(ytd_window).cast(TOTAL),
        }
    )


def top_merchants_per_holder(star: StarSchema, k: int = 10) -> DataFrame:
    """Return each holder's top ``k`` merchants by spend, with their share of the holder's total."""
    group_cols = ["nome_titular", "nome_estabelecimento"]
    totals = (
        star.purchases.facts_with(MERCHANT, CARD)
        .groupingSets([group_cols, ["nome_titular"]], *group_cols)
        .agg(
            F.count("*").alias("total_transacoes"),
            F.sum("valor_brl").alias("gasto_total"),
        )
    )
    # The holder's subtotal row (null merchant) ranks first, so it is retained along with the top k merchants.
    order_cols = [F.desc("gasto_total"), "nome_estabelecimento"]
    holder_total = F.first("gasto_total").over(
        Window.partitionBy("nome_titular").orderBy(*order_cols)
    )
    return (
        top_k_per_group(totals, ["nome_titular"], order_cols, k + 1)
        .withColumn("overall", holder_total)
        .where("position > 1")
        .select(
            "nome_titular",
            (F.col("position") - 1).alias("position"),
            "nome_estabelecimento",
            "total_transacoes",
            "gasto_total",
            money.percentage(F.col("gasto_total"), F.col("overall")).alias(
                "pct_holder"
            ),
        )
    )


def merchant_concentration(star: StarSchema) -> DataFrame:
    """Rank all merchants by spend, with cumulative spend and cumulative share of the total."""
    merchant_spend = (
        star.purchases.facts.groupBy(MERCHANT.id)
        .agg(F.sum("valor_brl").alias("gasto_total_brl"))
        .join(star.members(MERCHANT), MERCHANT.id)
        .drop(MERCHANT.id)
    )
    ranked = with_running_total(
        merchant_spend,
        [F.desc("gasto_total_brl"), "nome_estabelecimento"],
        "gasto_total_brl",
    )
    running_total = F.col("running").cast(TOTAL)
    grand_total = F.col("overall").cast(TOTAL)
    return ranked.select(
        "position",
        "nome_estabelecimento",
        "gasto_total_brl",
        running_total.alias("cumulative_brl"),
        money.unrounded_percentage(running_total, grand_total).alias("cumulative_pct"),
    )


def find_exchange_rate_outliers(
    star: StarSchema, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Return USD facts whose rate is missing or outside a relative ``tolerance`` of the daily median."""
    foreign_facts = star.where(money.is_international()).facts_with(DATE)
    daily_medians = materialize(
        exact_median(foreign_facts.where("cotacao > 0"), ["data"], "cotacao")
    )
    rate = F.col("cotacao")
    twice_median = F.col("middle_sum")
    within_tolerance = (rate > 0) & (
        F.abs(rate * 2 - twice_median) <= twice_median * F.lit(tolerance)
    )
    return (
        skew_aware_join(foreign_facts, daily_medians, ["data"], "left")
        .where(~F.coalesce(within_tolerance, F.lit(False)))
        .select(
            "id_transacao",
            "data",
            "valor_usd",
            "cotacao",
            money.divide_as_double(twice_median, F.lit(2), RATE.scale).alias(
                "median_rate"
            ),
        )
    )


def spend_restatements(star: StarSchema) -> DataFrame:
    """Return billed and cumulative net spend for each purchase month, by statement month.

    Facts whose source filename has no date are excluded.
    """
    statement_date = parse_statement_date(F.col("arquivo_origem"))
    month_cols = F.trunc("data", "month").alias("purchase_month"), F.trunc(
        statement_date, "month"
    ).alias("statement_month")
    lag_months = dates.month_index(F.col("statement_month")) - dates.month_index(
        F.col("purchase_month")
    )
    monthly_totals = (
        star.facts_with(DATE)
        .groupBy(*month_cols)
        .agg(
            F.count("*").alias("facts"),
            money.sum_or_zero("valor_brl").alias("billed_brl"),
        )
    )
    purchase_month_window = Window.partitionBy("purchase_month")
    running_total = (
        F.sum("billed_brl")
        .over(purchase_month_window.orderBy("statement_month"))
        .cast(TOTAL)
    )
    return monthly_totals.where("statement_month IS NOT NULL").select(
        "purchase_month",
        "statement_month",
        lag_months.alias("lag_months"),
        "facts",
        "billed_brl",
        running_total.alias("cumulative_brl"),
        money.unrounded_percentage(
            running_total, F.sum("billed_brl").over(purchase_month_window).cast(TOTAL)
        ).alias("pct_of_latest"),
    )
