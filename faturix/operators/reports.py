"""The twelve standard warehouse reports.

A *purchase* has a positive ``valor_brl`` and a *refund* a negative one. A *card* is identified by
holder name and last digits, and a *holder* by name only. Each installment is a separate transaction
with the original purchase date. Each report excludes facts with no match in the dimensions it
uses. Facts are not deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from faturix.functions import money
from faturix.functions.dates import weekday_number
from faturix.functions.installments import bucket_label, bucket_index
from faturix.functions.text import alphabetical_sort_keys
from faturix.operators.joins import skew_aware_join
from faturix.operators.ranking import exact_median
from faturix.operators.star import StarSchema
from faturix.runtime.frames import unpivot_as_strings
from faturix.runtime.scratch import materialize
from faturix.schema import CARD, CATEGORY, DATE, MERCHANT, RATE, TOTAL

# Report labels for the installment buckets, in ascending order starting from a single payment.
BAND_LABELS = (
    "À Vista",
    "Parcelado 2-3x",
    "Parcelado 4-6x",
    "Parcelado 7-12x",
    "Parcelado 13x+",
)


def _count(alias: str = "total_transacoes") -> Column:
    return F.expr(f"count(*) AS {alias}")


def _total_spend(alias: str = "gasto_total_brl") -> Column:
    return F.expr(f"sum(valor_brl) AS {alias}")


def _avg_purchase(
    alias: str = "ticket_medio", count: str = "total_transacoes"
) -> Column:
    """Compute the average purchase amount from pre-aggregated spend and count columns."""
    return money.divide_as_double(F.col("gasto_total_brl"), F.col(count)).alias(alias)


def _with_global_aggregate(small_df: DataFrame, agg_expr: Column) -> DataFrame:
    """Add ``agg_expr``, computed over all rows, as ``overall``. Only suitable for small results."""
    packed = small_df.agg(
        F.collect_list(F.struct("*")).alias("rows"), agg_expr.alias("overall")
    )
    return packed.select(F.inline("rows"), "overall")


def spend_by_card(star: StarSchema) -> DataFrame:
    """Return purchase count, total, average, and first and last date per card, by descending total."""
    totals = (
        star.purchases.facts_with(DATE)
        .groupBy(CARD.id)
        .agg(
            _count(),
            _total_spend(),
            F.min("data").alias("primeira_compra"),
            F.max("data").alias("ultima_compra"),
        )
    )
    return (
        totals.join(star.members(CARD), CARD.id)
        .select(
            *CARD.natural_key,
            "total_transacoes",
            "gasto_total_brl",
            _avg_purchase("ticket_medio_brl"),
            "primeira_compra",
            "ultima_compra",
        )
        .orderBy(F.desc("gasto_total_brl"), *CARD.natural_key)
    )


def spend_by_holder_month(star: StarSchema) -> DataFrame:
    """Aggregate purchases by holder and calendar month across all cards. Empty months are omitted."""
    return (
        star.holder_totals(star.purchases.facts_with(DATE), "ano", "mes", "nome_mes")
        .withColumnRenamed("gasto_total_brl", "gasto_brl")
        .orderBy(*alphabetical_sort_keys("nome_titular"), "ano", "mes")
    )


def top_categories(star: StarSchema, k: int = 10) -> DataFrame:
    """Return the top ``k`` categories by spend, each with its share of spend across all categories."""
    order_cols = [F.desc("gasto_total_brl"), "nome_categoria"]
    # The rollup's grand total sorts first, so a single pass returns it along with the top k rows.
    top_with_total = (
        star.purchases.facts.groupBy(CATEGORY.id)
        .agg(_count(), _total_spend())
        .join(star.members(CATEGORY), CATEGORY.id)
        .rollup("nome_categoria")
        .agg(
            F.sum("total_transacoes").alias("total_transacoes"),
            F.sum("gasto_total_brl").cast(TOTAL).alias("gasto_total_brl"),
        )
        .orderBy(*order_cols)
        .limit(k + 1)
    )
    return (
        _with_global_aggregate(top_with_total, F.max("gasto_total_brl"))
        .where(F.col("nome_categoria").isNotNull())
        .select(
            "nome_categoria",
            "total_transacoes",
            "gasto_total_brl",
            money.percentage(F.col("gasto_total_brl"), F.col("overall")).alias(
                "pct_total"
            ),
            _avg_purchase(),
        )
        .orderBy(*order_cols)
    )


def categories_by_holder(star: StarSchema) -> DataFrame:
    """Aggregate purchases by holder and category, sorted by descending spend within each holder."""
    totals = star.holder_totals(star.purchases.facts_with(CATEGORY), "nome_categoria")
    return totals.orderBy(
        *alphabetical_sort_keys("nome_titular"),
        F.desc("gasto_total_brl"),
        "nome_categoria",
    )


def aggregate_monthly_totals(dated_facts: DataFrame) -> DataFrame:
    """Compute unsorted :func:`monthly_trend` rows from batch or streaming facts joined to their dates."""
    return dated_facts.groupBy("ano", "mes", "nome_mes").agg(
        F.make_date("ano", "mes", F.lit(1)).alias("periodo"),
        _count(),
        _total_spend(),
        money.mean("valor_brl").alias("ticket_medio"),
        money.sum_or_zero(money.refund_amount()).alias("total_estornos_brl"),
    )


def monthly_trend(star: StarSchema) -> DataFrame:
    """Return monthly net spend, average amount and refunds. Spend and average include facts of any sign."""
    return aggregate_monthly_totals(star.facts_with(DATE)).orderBy("ano", "mes")


def holder_comparison(star: StarSchema) -> DataFrame:
    """Return spend, average, exact median, min, max and distinct counts per holder, by descending spend.

    ``meses_ativos`` counts distinct months of the year, so January of two different years counts once.
    """
    per_card = (
        star.purchases.facts_with(DATE, CATEGORY, MERCHANT)
        .groupBy(CARD.id, CATEGORY.id, MERCHANT.id, "valor_brl")
        .agg(_count("times"), F.expr("bit_or(shiftleft(1, mes)) AS months"))
    )
    with_holders = skew_aware_join(
        per_card, star.members(CARD), [CARD.id], source=star.purchases.keys
    )
    # Materialize so the metrics and the median don't each recompute the joins.
    purchases = materialize(with_holders.drop(CARD.id, "final_cartao"))
    metrics = purchases.groupBy("nome_titular").agg(
        F.sum("times").alias("qtd_transacoes"),
        F.expr("sum(valor_brl * times)").cast(TOTAL).alias("gasto_total_brl"),
        F.max("valor_brl").alias("maior_compra"),
        F.min("valor_brl").alias("menor_compra"),
        F.expr("bigint(bit_count(bit_or(months))) AS meses_ativos"),
        F.count_distinct(CATEGORY.id).alias("categorias_distintas"),
        F.count_distinct(MERCHANT.id).alias("estabelecimentos_distintos"),
    )
    return (
        metrics.join(
            exact_median(purchases, ["nome_titular"], "valor_brl", "times"),
            "nome_titular",
        )
        .select(
            "nome_titular",
            "qtd_transacoes",
            "gasto_total_brl",
            _avg_purchase(count="qtd_transacoes"),
            money.divide_as_double(F.col("middle_sum"), F.lit(2)).alias("mediana_brl"),
            "maior_compra",
            "menor_compra",
            "meses_ativos",
            "categorias_distintas",
            "estabelecimentos_distintos",
        )
        .orderBy(F.desc("gasto_total_brl"), "nome_titular")
    )


def top_merchants(star: StarSchema, k: int = 15) -> DataFrame:
    """Return the top ``k`` merchants by spend, each with its distinct card count."""
    return (
        star.purchases.facts.groupBy(MERCHANT.id)
        .agg(
            _count(),
            _total_spend(),
            F.count_distinct(CARD.id).alias("titulares_distintos"),
        )
        .join(star.members(MERCHANT), MERCHANT.id)
        .select(
            "nome_estabelecimento",
            "total_transacoes",
            "gasto_total_brl",
            _avg_purchase(),
            "titulares_distintos",
        )
        .orderBy(F.desc("gasto_total_brl"), "nome_estabelecimento")
        .limit(k)
    )


def installment_mix(star: StarSchema) -> DataFrame:
    """Compare single-payment and installment purchases, with each bucket's share of the purchase count."""
    bucket_totals = (
        star.purchases.facts.where(F.col("total_parcelas").isNotNull())
        .groupBy(bucket_index(F.col("total_parcelas")).alias("band"))
        .agg(_count(), _total_spend())
    )
    return (
        _with_global_aggregate(bucket_totals, F.sum("total_transacoes"))
        .orderBy("band")
        .select(
            bucket_label(F.col("band"), BAND_LABELS).alias("faixa_parcelamento"),
            "total_transacoes",
            "gasto_total_brl",
            _avg_purchase(),
            money.percentage(F.col("total_transacoes"), F.col("overall")).alias(
                "pct_transacoes"
            ),
        )
    )


def weekday_profile(star: StarSchema) -> DataFrame:
    """Return purchase count, total and average per day of the week, starting on Monday."""
    return (
        star.purchases.facts_with(DATE)
        .groupBy("dia_semana")
        .agg(_count(), _total_spend())
        .select("*", _avg_purchase())
        .orderBy(weekday_number(F.col("dia_semana")))
    )


def refunds(star: StarSchema) -> DataFrame:
    """Return refunds and credits per holder and category as positive totals, in descending order."""
    return (
        star.where(money.is_refund())
        .facts_with(DATE, CATEGORY, CARD)
        .groupBy("nome_titular", "nome_categoria")
        .agg(
            _count("qtd_estornos"),
            F.sum(F.abs("valor_brl")).alias("total_estornado_brl"),
            F.min("data").alias("primeiro_estorno"),
            F.max("data").alias("ultimo_estorno"),
        )
        .orderBy(F.desc("total_estornado_brl"), "nome_titular", "nome_categoria")
    )


def international_spend(star: StarSchema) -> DataFrame:
    """Total USD purchases per holder and category in both currencies, with the unweighted average rate."""
    return (
        star.where(money.is_international())
        .facts_with(CATEGORY, CARD)
        .groupBy("nome_titular", "nome_categoria")
        .agg(
            _count("qtd_transacoes"),
            F.sum("valor_usd").alias("total_usd"),
            _total_spend("total_brl"),
            money.mean("cotacao", RATE.scale).alias("cotacao_media"),
        )
        .orderBy(F.desc_nulls_first("total_brl"), "nome_titular", "nome_categoria")
    )


def compute_kpis(star: StarSchema) -> DataFrame:
    """Compute twelve KPIs over all dated facts, unpivoted into string columns ``kpi`` and ``valor``."""
    dated_facts = star.facts_with(DATE)
    # Four distinct counts in one aggregation would expand every fact into five rows. Dates and categories have
    # low cardinality, so count them on pre-aggregated totals; cards and merchants each use a column-pruned scan.
    totals = dated_facts.groupBy("data", CATEGORY.id).agg(*money.additive_measures())

    def count_distinct_keys(key: str) -> Column:
        return dated_facts.agg(F.count_distinct(key)).scalar()

    gross_spend = F.sum("receita_bruta")
    metrics = totals.agg(
        F.coalesce(F.sum("total_transacoes"), F.lit(0)).alias("total_transacoes"),
        count_distinct_keys(CARD.id).alias("total_titulares"),
        F.count_distinct(CATEGORY.id).alias("total_categorias"),
        count_distinct_keys(MERCHANT.id).alias("total_estabelecimentos"),
        F.count_distinct("data").alias("dias_com_transacao"),
        gross_spend.alias("receita_bruta_brl"),
        F.sum("total_estornos").alias("total_estornos_brl"),
        F.sum("saldo_liquido").alias("saldo_liquido_brl"),
        money.rounded_ratio(
            gross_spend, F.sum("total_compras"), DecimalType(19, 6)
        ).alias("ticket_medio_brl"),
        F.max("maior_compra").alias("maior_compra_brl"),
        F.min("data").alias("inicio_periodo"),
        F.max("data").alias("fim_periodo"),
    )
    return unpivot_as_strings(metrics, "kpi", "valor")
