"""Match each refund to the purchase it most likely reverses.

The match is the cheapest purchase with the same card and merchant that is at least the refund
amount and dated no later than the refund. A direct inequality join is quadratic for hot keys, such
as a fleet card at its fuel station, so amounts are bucketed by binary prefix instead.

Of two different numbers, the larger has a 1 at the highest bit where they differ. Each purchase is
therefore assigned to one *bucket* per 1 bit of its amount in cents, and each refund probes one
bucket per 0 bit of its amount in cents minus one. A bucket is keyed by the bit position and the
higher-order bits. A purchase and a refund share a bucket if and only if the purchase is large
enough. Within a bucket only the date condition remains, which is handled by a running minimum over
one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faturix.functions import money
from faturix.operators.joins import JoinKeySource, skew_aware_join, ensure_size_estimate
from faturix.operators.star import StarSchema
from faturix.schema import CARD, DATE, MERCHANT

_CARD_MERCHANT_KEY = [CARD.id, MERCHANT.id]
_BUCKET_KEY = [*_CARD_MERCHANT_KEY, "place", "above"]
_REFUND_KEY = [*_CARD_MERCHANT_KEY, "data", "refund_brl"]


def _explode_bit_buckets(
    df: DataFrame, cents_expr: str, bit_value: int, num_bits: int
) -> DataFrame:
    """Emit each row once for each of the lowest ``num_bits`` bits of ``cents_expr`` equal to ``bit_value``."""
    return (
        df.withColumn("cents", F.expr(f"bigint({cents_expr})"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(num_bits - 1))))
        .where(F.getbit("cents", "place") == bit_value)
        .withColumn("above", F.expr("shiftright(cents, place + 1)"))
    )


def match_refunds(star: StarSchema) -> DataFrame:
    """Return each refund with its matched purchase and the days between them, or nulls if unmatched.

    Ties on amount are broken by latest date, then smallest id. Refunds are matched
    independently, so one purchase may match several refunds.
    """
    refund_star = star.where(money.is_refund())
    refunds = refund_star.facts_with(DATE, how="left").withColumn(
        "refund_brl", F.abs("valor_brl")
    )
    card_merchant_keys = ensure_size_estimate(
        refund_star.facts.select(*_CARD_MERCHANT_KEY).distinct()
    )
    purchases = skew_aware_join(
        star.purchases.facts_with(DATE),
        card_merchant_keys,
        _CARD_MERCHANT_KEY,
        "left_semi",
        source=JoinKeySource(star.facts, _CARD_MERCHANT_KEY),
    )

    max_amount = star.purchases.facts.agg(F.max("valor_brl")).first()[0]
    num_bits = int((max_amount or 1) * 100).bit_length()
    purchase_buckets = _explode_bit_buckets(
        purchases, "valor_brl * 100", 1, num_bits
    ).select(
        *_BUCKET_KEY,
        "data",
        F.expr("struct(valor_brl, -unix_date(data) AS age, id_transacao) AS best"),
    )
    refund_buckets = _explode_bit_buckets(
        refunds.select(*_REFUND_KEY).dropna().distinct(),
        "refund_brl * 100 - 1",
        0,
        num_bits,
    )

    combined_buckets = purchase_buckets.unionByName(
        refund_buckets.select(*_BUCKET_KEY, "data"), allowMissingColumns=True
    )
    best_candidates = (
        combined_buckets.groupBy(*_BUCKET_KEY, "data")
        .agg(F.min("best").alias("best"))
        .withColumn(
            "best", F.min("best").over(Window.partitionBy(*_BUCKET_KEY).orderBy("data"))
        )
        .where(F.col("best").isNotNull())
    )
    matches = (
        refund_buckets.join(best_candidates, [*_BUCKET_KEY, "data"])
        .groupBy(*_REFUND_KEY)
        .agg(F.min("best").alias("best"))
    )
    return skew_aware_join(refunds, matches, _REFUND_KEY, "left").selectExpr(
        "id_transacao",
        "refund_brl",
        "best.id_transacao AS purchase_id",
        "best.valor_brl AS purchase_brl",
        "unix_date(data) + best.age AS days_after",
    )
