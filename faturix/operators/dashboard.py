"""Dashboard data: the slice for each filter selection, seven panels built on it, and display formatting.

Selections are represented as rows, so a single pass over the facts serves any number of them. The panels
are not just filtered versions of the standard reports: their names, labels and null handling differ.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faturix.functions import money
from faturix.functions.dates import weekday_number
from faturix.functions.installments import bucket_label, bucket_index
from faturix.functions.text import alphabetical_sort_keys
from faturix.operators.joins import JoinKeySource, skew_aware_join, ensure_size_estimate
from faturix.operators.ranking import top_k_per_group
from faturix.operators.star import StarSchema
from faturix.runtime.concurrency import run_concurrently
from faturix.runtime.frames import unpivot_as_strings, create_local_df, union_all
from faturix.schema import (
    CARD,
    CATEGORY,
    DATE,
    TABLE_SCHEMAS,
    MERCHANT,
    SELECTIONS,
    TOTAL,
    Dimension,
)

# Dashboard labels for the installment bands, in ascending order starting with single payments.
BAND_LABELS = ("1x (À Vista)", "2-3x", "4-6x", "7-12x", "13x+")

# KPI cards in display order: (label, measure, formatter).
KPI_CARDS = (
    ("Total de Transações", "total_transacoes", money.format_count),
    ("Receita Bruta", "receita_bruta", money.format_money),
    ("Ticket Médio", "ticket_medio", money.format_money),
    ("Total de Estornos", "total_estornos", money.format_money),
    ("Titulares Ativos", "total_titulares", money.format_count),
    ("Categorias Ativas", "categorias_ativas", money.format_count),
    ("Maior Compra", "maior_compra", money.format_money),
    ("Saldo Líquido", "saldo_liquido", money.format_money),
)

# Extra grouping columns to pass to ``aggregate_slices`` for the monthly, weekday and installment panels.
BY_MONTH = ("mes", "nome_mes")
BY_WEEKDAY = ("dia_semana",)
BY_INSTALLMENTS = ("total_parcelas",)

# Number of categories shown in the bar chart and the pie chart.
BAR_CATEGORIES = 10
PIE_CATEGORIES = 8


@dataclass(frozen=True)
class Selection:
    """A user's dashboard filters. Empty ``holders`` or ``categories`` selects all; the year range is inclusive."""

    holders: Sequence[str] = ()
    categories: Sequence[str] = ()
    first_year: int = 1
    last_year: int = 9999
    top_n: int = 10


def create_selections_df(spark: SparkSession, *selections: Selection) -> DataFrame:
    """Create a DataFrame with one row per selection, numbered from 1 in ``id_filtro``."""
    rows = [
        (
            filter_id,
            list(selection.holders),
            list(selection.categories),
            selection.first_year,
            selection.last_year,
            selection.top_n,
        )
        for filter_id, selection in enumerate(selections, start=1)
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS[SELECTIONS])


def _join_selections(
    df: DataFrame, selections: DataFrame, cards: DataFrame | None = None
) -> DataFrame:
    """Join each row to every selection that matches its holder, category and year, adding ``id_filtro``.

    Each selection is keyed by the holders it lists, or by the wildcard ``*`` if it lists none, and each
    row probes with both its holder and ``*``. This keeps it an equi-join, so rows are never compared with
    other holders' selections. If each card has few rows, pass ``cards`` to detect hot holders there instead of in ``df``.
    """
    holder_keys_expr = "transform(array_distinct(titulares), name -> concat('=', name))"
    keyed_selections = selections.selectExpr(
        f"explode(if(size(titulares) > 0, {holder_keys_expr}, array('*'))) AS listed_under",
        "id_filtro",
        "categorias",
        "ano_inicio",
        "ano_fim",
    )
    probe_expr = "stack(2, '*', concat('=', nome_titular)) AS listed_under"
    source = JoinKeySource(
        (df if cards is None else cards).selectExpr(probe_expr), ["listed_under"]
    )
    return (
        skew_aware_join(
            df.selectExpr("*", probe_expr),
            keyed_selections,
            ["listed_under"],
            source=source,
        )
        .where("ano BETWEEN ano_inicio AND ano_fim")
        .where(
            "if(size(categorias) > 0, array_contains(categorias, nome_categoria), true)"
        )
        .drop("listed_under", "categorias", "ano_inicio", "ano_fim")
    )


def _filter_by_members(
    star: StarSchema,
    dimension: Dimension,
    members: DataFrame,
    ids: Sequence[int | None],
) -> StarSchema:
    """Restrict a dimension to ``members``. Filtering on the range of ``ids`` lets the fact scan skip row groups."""
    non_null_ids = set(ids) - {None}
    in_range = F.col(dimension.id).between(
        min(non_null_ids, default=None), max(non_null_ids, default=None)
    )
    return star.where(in_range).replacing({dimension.table: members})


def filter_star(star: StarSchema, selections: DataFrame) -> StarSchema:
    """Prune data that matches none of ``selections``, so that selective filters are cheap to evaluate.

    The selected cards are materialized separately so that they pass the broadcast check and no facts are shuffled.
    """
    filter_dimensions = {"categorias": CATEGORY, "titulares": CARD}
    always_filtered_exprs = (
        f"bool_and(coalesce(size({column}), 0) > 0)" for column in filter_dimensions
    )
    filter_summary = selections.selectExpr(
        "coalesce(min(ano_inicio), 1)",
        "coalesce(max(ano_fim), 0)",
        *always_filtered_exprs,
    )
    # The date dimension's size is bounded by the calendar, so one task can aggregate it without a shuffle.
    date_id_bounds = (
        star.members(DATE)
        .coalesce(1)
        .groupBy("ano")
        .agg(F.min(DATE.id), F.max(DATE.id))
    )
    (first_year, last_year, *always_filtered), year_bounds = run_concurrently(
        star.spark, [filter_summary.first, date_id_bounds.collect]
    )

    date_ids = [
        date_id
        for year, *bounds in year_bounds
        if first_year <= year <= last_year
        for date_id in bounds
    ]
    star = _filter_by_members(
        star, DATE, star.within_years((first_year, last_year)).members(DATE), date_ids
    )
    for column, dimension in compress(filter_dimensions.items(), always_filtered):
        selected_keys = selections.select(
            F.explode(column).alias(dimension.natural_key[0])
        )
        members = ensure_size_estimate(
            star.members(dimension).join(
                selected_keys, selected_keys.columns, "left_semi"
            )
        )
        star = _filter_by_members(
            star,
            dimension,
            members,
            members.agg(F.min(dimension.id), F.max(dimension.id)).first(),
        )
    return star


def slice_facts(star: StarSchema, selections: DataFrame) -> DataFrame:
    """Return one row per selection and matching fact, with the fact's date, card and category attributes."""
    return _join_selections(star.facts_with(DATE, CATEGORY, CARD), selections)


def aggregate_slices(
    star: StarSchema, selections: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate each slice's additive measures by card, category, year and ``group_cols``, as input to the panels.

    Facts are pre-aggregated before being joined to the card names and replicated per selection. This
    doesn't help when grouping by merchant, where :func:`facts_to_totals` saves a shuffle.
    """
    totals = (
        star.facts_with(DATE)
        .groupBy(CARD.id, CATEGORY.id, "ano", *group_cols)
        .agg(*money.additive_measures())
    )
    totals = skew_aware_join(
        totals, star.members(CATEGORY), [CATEGORY.id], source=star.keys
    )
    # Each card has at most a few thousand aggregated rows, so no card is a hot key.
    return _join_selections(
        totals.join(star.members(CARD), CARD.id), selections, star.members(CARD)
    )


def facts_to_totals(sliced_facts: DataFrame) -> DataFrame:
    """Convert :func:`slice_facts` output to the :func:`aggregate_slices` format, treating each fact as its own group."""
    return sliced_facts.withColumns(
        {
            "total_transacoes": F.lit(1),
            "total_compras": F.when(money.is_purchase(), 1).otherwise(0),
            "receita_bruta": money.purchase_amount(),
            "total_estornos": money.refund_amount(),
            "saldo_liquido": F.col("valor_brl"),
            "maior_compra": F.col("valor_brl"),
        }
    )


def _sum_measure(measure: str) -> Column:
    return F.sum(measure).cast(TOTAL)


def _aggregate_purchases_by(
    slice_totals: DataFrame, key: Column | str, *extra_aggs: Column
) -> DataFrame:
    aggs = [
        F.sum("total_compras").alias("total_transacoes"),
        _sum_measure("receita_bruta").alias("gasto_total"),
    ]
    return (
        slice_totals.where("total_compras > 0")
        .groupBy("id_filtro", key)
        .agg(*aggs, *extra_aggs)
    )


def combine_kpis(
    partial_totals: DataFrame,
    selections: DataFrame,
    card_count: Column,
    category_count: Column,
) -> DataFrame:
    """Roll up additive measures into each selection's KPIs and ``total_compras``.

    ``card_count`` and ``category_count`` are aggregate expressions. A selection with no rows gets
    zero counts and null amounts.
    """
    gross = _sum_measure("receita_bruta")
    kpis = (
        partial_totals.unionByName(
            selections.select("id_filtro"), allowMissingColumns=True
        )
        .groupBy("id_filtro")
        .agg(
            F.sum("total_transacoes").alias("total_transacoes"),
            card_count.alias("total_titulares"),
            gross.alias("receita_bruta"),
            _sum_measure("total_estornos").alias("total_estornos"),
            _sum_measure("saldo_liquido").alias("saldo_liquido"),
            money.divide_as_double(gross, F.sum("total_compras")).alias("ticket_medio"),
            F.max("maior_compra").alias("maior_compra"),
            category_count.alias("categorias_ativas"),
            F.sum("total_compras").alias("total_compras"),
        )
    )
    return kpis.fillna(0, ["total_transacoes", "total_titulares", "categorias_ativas"])


def compute_kpis(slice_totals: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the eight KPIs for each selection. Note that ``total_titulares`` counts cards."""
    counts = F.count_distinct(CARD.id), F.count_distinct(CATEGORY.id)
    return combine_kpis(slice_totals, selections, *counts).drop("total_compras")


def monthly_trend(slice_totals: DataFrame) -> DataFrame:
    """Compute monthly net spend, purchases, refunds and average purchase, with the chart's label and series."""
    monthly_totals = slice_totals.groupBy("id_filtro", "ano", "mes", "nome_mes").agg(
        F.sum("total_transacoes").alias("total_transacoes"),
        _sum_measure("saldo_liquido").alias("gasto_total"),
        _sum_measure("receita_bruta").alias("compras"),
        _sum_measure("total_estornos").alias("estornos"),
        money.divide_as_double(
            _sum_measure("receita_bruta"), F.sum("total_compras")
        ).alias("ticket_medio"),
    )
    return monthly_totals.select(
        "id_filtro",
        F.make_date("ano", "mes", F.lit(1)).alias("periodo"),
        *monthly_totals.columns[1:],
        F.expr(
            "concat(left(nome_mes, 3), '/', lpad(string(ano % 100), 2, '0')) AS label_mes"
        ),
        money.zero_if_null(-F.col("estornos")).alias("refund_series"),
    ).orderBy("id_filtro", "periodo")


def categories(slice_totals: DataFrame) -> DataFrame:
    """Aggregate purchases by category, sorted by spend descending."""
    return _aggregate_purchases_by(slice_totals, "nome_categoria").orderBy(
        "id_filtro", F.desc("gasto_total"), "nome_categoria"
    )


def holders(slice_totals: DataFrame) -> DataFrame:
    """Aggregate purchases by holder across all their cards, sorted by spend descending."""
    return (
        _aggregate_purchases_by(slice_totals, "nome_titular")
        .withColumn(
            "ticket_medio",
            money.divide_as_double(F.col("gasto_total"), F.col("total_transacoes")),
        )
        .orderBy("id_filtro", F.desc("gasto_total"), "nome_titular")
    )


def purchases_by_weekday(slice_totals: DataFrame) -> DataFrame:
    """Aggregate purchases by day of the week, starting with Monday."""
    return _aggregate_purchases_by(slice_totals, "dia_semana").orderBy(
        "id_filtro", weekday_number(F.col("dia_semana"))
    )


def purchases_by_installment_band(slice_totals: DataFrame) -> DataFrame:
    """Aggregate purchases by installment band, sorted by the lowest installment count found in each."""
    installment_count = F.col("total_parcelas")
    return (
        _aggregate_purchases_by(
            slice_totals.where(installment_count.isNotNull()),
            bucket_index(installment_count).alias("band"),
            F.min(installment_count).alias("least"),
        )
        .orderBy("id_filtro", "least")
        .select(
            "id_filtro",
            bucket_label(F.col("band"), BAND_LABELS).alias("faixa"),
            "total_transacoes",
            "gasto_total",
        )
    )


def top_merchants(
    slice_totals: DataFrame, selections: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return each selection's ``top_n`` merchants by spend."""
    max_top_n_row = selections.select("top_n").orderBy(F.desc("top_n")).first()
    merchant_totals = _aggregate_purchases_by(slice_totals, MERCHANT.id).join(
        merchants, MERCHANT.id
    )
    order_by = [F.desc("gasto_total"), "nome_estabelecimento"]
    return (
        top_k_per_group(
            merchant_totals,
            ["id_filtro"],
            order_by,
            max_top_n_row.top_n if max_top_n_row else 0,
        )
        .join(selections.select("id_filtro", "top_n"), "id_filtro")
        .where("position <= top_n")
        .orderBy("id_filtro", "position")
        .select("id_filtro", "nome_estabelecimento", "total_transacoes", "gasto_total")
    )


def get_filter_options(star: StarSchema) -> DataFrame:
    """Return the distinct holders, categories and years available as filters, in display order."""
    options = union_all(
        star.members(dimension).selectExpr(
            f"'{filter_name}' AS filter_name", f"string({column}) AS valor"
        )
        for filter_name, dimension, column in (
            ("titular", CARD, "nome_titular"),
            ("categoria", CATEGORY, "nome_categoria"),
            ("ano", DATE, "ano"),
        )
    )
    year = F.when(F.col("filter_name") == "ano", F.col("valor").try_cast("int"))
    return options.distinct().orderBy(
        F.desc("filter_name"), year, *alphabetical_sort_keys("valor")
    )


def category_distribution(category_panel: DataFrame) -> DataFrame:
    """Return the top categories for the bar chart, with pie shares computed over the pie's categories only."""
    order_by = [F.desc("gasto_total"), "nome_categoria"]
    pie_spend = F.when(F.col("position") <= PIE_CATEGORIES, F.col("gasto_total"))
    share = money.unrounded_percentage(
        pie_spend, F.sum(pie_spend).over(Window.partitionBy("id_filtro"))
    )
    return top_k_per_group(
        category_panel, ["id_filtro"], order_by, BAR_CATEGORIES
    ).select(
        "id_filtro",
        "position",
        "nome_categoria",
        "gasto_total",
        share.alias("pct_top8"),
    )


def format_kpi_cards(kpi_panel: DataFrame) -> DataFrame:
    """Unpivot the KPIs into ``label`` and ``valor`` rows, using Brazilian number formatting."""
    formatted_cols = [
        formatter(F.col(measure)).alias(label)
        for label, measure, formatter in KPI_CARDS
    ]
    return unpivot_as_strings(
        kpi_panel.select("id_filtro", *formatted_cols),
        "label",
        "valor",
        keep=["id_filtro"],
    )


def format_holder_table(holder_panel: DataFrame) -> DataFrame:
    """Apply display headers and Brazilian number formatting to the holders panel."""
    return holder_panel.select(
        "id_filtro",
        F.col("nome_titular").alias("Titular"),
        F.col("total_transacoes").alias("Qtd Transações"),
        money.format_money(F.col("gasto_total")).alias("Gasto Total"),
        money.format_money(F.col("ticket_medio")).alias("Ticket Médio"),
    )


def format_category_table(category_panel: DataFrame) -> DataFrame:
    """Apply display headers and Brazilian number formatting to the categories panel."""
    return category_panel.select(
        "id_filtro",
        F.col("nome_categoria").alias("Categoria"),
        F.col("total_transacoes").alias("Qtd Transações"),
        money.format_money(F.col("gasto_total")).alias("Gasto Total"),
    )


def format_detail_tables(
    holder_panel: DataFrame, category_panel: DataFrame
) -> DataFrame:
    """Union the output of :func:`format_holder_table` and :func:`format_category_table`, tagged by ``tab``."""
    columns = ["id_filtro", "label", "total_transacoes", "gasto_total", "ticket_medio"]
    by_holder = (
        format_holder_table(holder_panel)
        .toDF(*columns)
        .withColumn("tab", F.lit("Por Titular"))
    )
    by_category = (
        format_category_table(category_panel)
        .toDF(*columns[:-1])
        .withColumn("tab", F.lit("Por Categoria"))
    )
    return by_holder.unionByName(by_category, allowMissingColumns=True).select(
        "id_filtro", "tab", *columns[1:]
    )
