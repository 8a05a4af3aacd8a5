"""Anomaly scoring of each purchase against the spending history of its card.

The score is the sum of four components, each a negative log probability or a similar measure:

amount
    How far the amount exceeds the card's typical spend in that category, on a log scale.
merchant
    For a merchant that the card used on only one day, how rare such purchases are for the card.
category, timing
    How rare the category and the weekday are among the card's other purchases.

An installment purchase counts once, at its full price, and all of its lines get the same score.
Each purchase is excluded from its card's baseline (leave-one-out), and baselines are smoothed towards a
prior shared by all cards, so a short history is not anomalous in itself. Card statistics are aggregated
and joined back, so a high-volume corporate card's purchases are never shuffled to a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faturix.operators.commitments import MAX_INSTALLMENTS
from faturix.operators.joins import JoinKeySource, skew_aware_join, ensure_size_estimate
from faturix.operators.star import NATURAL_KEYS, StarSchema
from faturix.runtime.scratch import materialize
from faturix.schema import CARD, CATEGORY, DATE, DIMENSIONS, FACTS, MERCHANT

# Weight of the prior when smoothing a card's statistics, as a pseudo-count of purchases.
PRIOR_PURCHASES = 5

# Floor on the standard deviation of log amounts, so that a fixed price doesn't make every change an outlier.
MIN_SPREAD = 0.25

# Purchases scoring at or above this threshold are flagged for review.
REVIEW_THRESHOLD = 10.0

SCORE_COMPONENTS = ("amount", "merchant", "category", "timing")


def _rarity_score(match_count: Column, expected_share: float) -> Column:
    """Return the log ratio of ``expected_share`` to a value's smoothed share of the card's other purchases."""
    share = (match_count - 1 + PRIOR_PURCHASES * expected_share) / (
        F.col("card_purchases") - 1 + PRIOR_PURCHASES
    )
    return F.log(expected_share / share)


def _merchant_anomaly_score() -> Column:
    """Score merchants used on only one day. Cards that often use new merchants, such as fleet cards, score low."""
    merchant_purchases = F.col("merchant_purchases")
    share = (F.col("one_day_purchases") - merchant_purchases + PRIOR_PURCHASES / 2) / (
        F.col("card_purchases") - merchant_purchases + PRIOR_PURCHASES
    )
    return F.when(F.col("one_day"), -F.log(2 * share))


def _amount_anomaly_score() -> Column:
    log_amount = F.col("size").cast("double")
    other_count = F.col("category_purchases") - 1
    smoothed_mean = (
        F.col("category_sizes") - log_amount + PRIOR_PURCHASES * F.col("typical_size")
    ) / (other_count + PRIOR_PURCHASES)
    z_score = F.greatest(log_amount - smoothed_mean, F.lit(0.0)) / F.greatest(
        "spread", F.lit(MIN_SPREAD)
    )
    return z_score * z_score / 2


def _with_purchase_size(lines: DataFrame) -> DataFrame:
    """Add ``size``, the log of the full purchase amount, and ``counts``, which flags one line per purchase."""
    is_installment = F.expr(
        f"coalesce(total_parcelas BETWEEN 2 AND {MAX_INSTALLMENTS}, false)"
    )
    single_payments = lines.where(~is_installment).withColumns(
        {"whole": F.col("valor_brl"), "first_id": F.col("id_transacao")}
    )
    installments = lines.where(is_installment).withColumn(
        "plan", F.struct(*(dim.id for dim in DIMENSIONS), "total_parcelas")
    )
    plans = installments.groupBy("plan").agg(
        F.expr("max(valor_brl * total_parcelas) AS whole"),
        F.min("id_transacao").alias("first_id"),
    )
    return single_payments.unionByName(
        skew_aware_join(installments, plans, ["plan"]).drop("plan")
    ).selectExpr(
        "id_transacao",
        *(dim.id for dim in DIMENSIONS),
        "valor_brl",
        # Cast to decimal so that sums don't depend on aggregation order.
        "CAST(ln(whole) AS decimal(8, 6)) AS size",
        "id_transacao = first_id AS counts",
    )


def _with_card_stats(star: StarSchema) -> DataFrame:
    """Enrich each line with its dimension attributes and the aggregate statistics of its card."""
    sized_star = star.replacing({FACTS: materialize(_with_purchase_size(star.facts))})
    purchases = sized_star.where(F.col("counts"))
    category_stats = purchases.facts.groupBy(CATEGORY.id).agg(
        F.expr("double(avg(size)) AS typical_size"),
        F.expr(
            "sqrt(greatest(double(avg(size * size)) - power(avg(size), 2), 0)) AS spread"
        ),
    )
    card_merchant_stats = purchases.facts.groupBy(CARD.id, MERCHANT.id).agg(
        F.count("*").alias("merchant_purchases"),
        (F.min(DATE.id) == F.max(DATE.id)).alias("one_day"),
    )
    one_day_counts = card_merchant_stats.groupBy(CARD.id).agg(
        F.expr("sum(if(one_day, merchant_purchases, 0)) AS one_day_purchases")
    )
    weekday_counts = F.array(
        *[F.expr(f"count_if(weekday(data) = {day})") for day in range(7)]
    )
    card_stats = (
        purchases.facts_with(DATE, how="left")
        .groupBy(CARD.id)
        .agg(F.count("*").alias("card_purchases"), weekday_counts.alias("by_weekday"))
        .join(one_day_counts, CARD.id)
        .join(star.members(CARD), CARD.id, "left")
    )
    card_category_stats = purchases.facts.groupBy(CARD.id, CATEGORY.id).agg(
        F.count("*").alias("category_purchases"), F.sum("size").alias("category_sizes")
    )

    lookups = [
        *((star.members(dim), [dim.id]) for dim in (DATE, CATEGORY, MERCHANT)),
        (ensure_size_estimate(category_stats), [CATEGORY.id]),
        (card_merchant_stats, [CARD.id, MERCHANT.id]),
        (card_category_stats, [CARD.id, CATEGORY.id]),
        (ensure_size_estimate(card_stats), [CARD.id]),
    ]
    enriched = sized_star.facts
    key_source = JoinKeySource(
        sized_star.facts, *(join_keys for _, join_keys in lookups)
    )
    for lookup, join_keys in lookups:
        enriched = skew_aware_join(
            enriched, lookup, join_keys, "left", source=key_source
        )
    return enriched


def score_purchase_anomalies(
    star: StarSchema, review_score: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return each purchase with its four component scores, total ``score``, top component and review flag.

    A component scores zero if the fact is missing its input, such as the merchant or even the card.
    """
    raw_scores = {
        "amount": _amount_anomaly_score(),
        "merchant": _merchant_anomaly_score(),
        "category": _rarity_score(F.col("category_purchases"), 0.2),
        "timing": _rarity_score(F.get("by_weekday", F.weekday("data")), 1 / 7),
    }
    score_columns = [
        F.round(F.greatest(raw_scores[component], F.lit(0.0)), 4).alias(
            f"{component}_surprise"
        )
        for component in SCORE_COMPONENTS
    ]
    scored = _with_card_stats(star.purchases).select(
        "id_transacao", *NATURAL_KEYS, "valor_brl", *score_columns
    )

    score = F.round(
        F.expr(" + ".join(f"{component}_surprise" for component in SCORE_COMPONENTS)), 4
    )
    top_component = F.greatest(
        *[
            F.expr(f"struct({component}_surprise AS size, '{component}' AS aspect)")
            for component in SCORE_COMPONENTS
        ]
    )
    return scored.withColumns(
        {
            "score": score,
            "main_reason": F.when(score > 0, top_component["aspect"]),
            "needs_review": score >= review_score,
        }
    )
