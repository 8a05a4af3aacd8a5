"""Dashboard refresh: build the filter options and all seven panels for one or more filter selections."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faturix.functions import money
from faturix.functions.dates import month_label
from faturix.operators import dashboard
from faturix.operators.dashboard import Selection
from faturix.operators.star import StarSchema
from faturix.runtime.concurrency import run_concurrently
from faturix.runtime.frames import union_all
from faturix.runtime.scratch import materialize, workspace
from faturix.schema import CARD, CATEGORY, MERCHANT
from faturix.sources.table_set import TableSet

FILTER_LISTS = "filtros"

# The aggregation levels that the panels need for each filter selection.
_BY_CARD = (CARD.id, "nome_titular")
_BY_CATEGORY_AND_MONTH = (CATEGORY.id, "nome_categoria", "ano", *dashboard.BY_MONTH)
_BY_WEEKDAY_AND_INSTALLMENTS = (*dashboard.BY_WEEKDAY, *dashboard.BY_INSTALLMENTS)
_BY_MERCHANT = (MERCHANT.id,)
_GROUPING_SETS = (
    _BY_CARD,
    _BY_CATEGORY_AND_MONTH,
    _BY_WEEKDAY_AND_INSTALLMENTS,
    _BY_MERCHANT,
)


@dataclass(frozen=True)
class Dashboard:
    """Filter options and panel data for a front end. Each panel has ``id_filtro`` plus its own columns."""

    filter_lists: DataFrame
    panels: dict[str, DataFrame]

    def publish(self, location: str) -> "Dashboard":
        """Write the filter options and panels as tables, atomically replacing the previous versions."""
        tables = TableSet(self.filter_lists.sparkSession, location)
        dfs_by_table = {**self.panels, FILTER_LISTS: self.filter_lists}
        *panels, filter_lists = run_concurrently(
            tables.spark,
            [partial(tables.replace, *item) for item in dfs_by_table.items()],
        )
        tables.publish()
        return Dashboard(filter_lists, dict(zip(self.panels, panels, strict=True)))

    def overview(self) -> DataFrame:
        """Union all panels, projecting each row to a label, a transaction count and an amount."""
        labels = {
            "kpis": F.lit("total"),
            "evolucao_mensal": month_label(F.col("periodo")),
            "categorias": F.col("nome_categoria"),
            "titulares": F.col("nome_titular"),
            "dia_semana": F.col("dia_semana"),
            "parcelamento": F.col("faixa"),
            "top_estabelecimentos": F.col("nome_estabelecimento"),
        }
        return union_all(
            panel_df.select(
                "id_filtro",
                F.lit(name).alias("panel"),
                labels[name].alias("label"),
                "total_transacoes",
                F.col("saldo_liquido" if name == "kpis" else "gasto_total").alias(
                    "amount"
                ),
            )
            for name, panel_df in self.panels.items()
        )


def _aggregate_totals(star: StarSchema, selections_df: DataFrame) -> DataFrame:
    filtered_df = dashboard.slice_facts(
        dashboard.filter_star(star, selections_df), selections_df
    )
    grouped = filtered_df.groupingSets(
        [["id_filtro", *cols] for cols in _GROUPING_SETS],
        "id_filtro",
        *chain(*_GROUPING_SETS)
    )
    return grouped.agg(*money.additive_measures())


def _build_panels(
    totals_df: DataFrame, star: StarSchema, selections_df: DataFrame
) -> dict[str, DataFrame]:
    by_card, by_month, by_weekday, by_merchant = (
        totals_df.where(F.col(cols[0]).isNotNull()) for cols in _GROUPING_SETS
    )
    kpi_input_df = by_card.unionByName(
        by_month.select("id_filtro", CATEGORY.id), allowMissingColumns=True
    )
    return {
        "kpis": dashboard.compute_kpis(kpi_input_df, selections_df),
        "evolucao_mensal": dashboard.monthly_trend(by_month),
        "categorias": dashboard.categories(by_month),
        "titulares": dashboard.holders(by_card),
        "dia_semana": dashboard.purchases_by_weekday(by_weekday),
        "parcelamento": dashboard.purchases_by_installment_band(by_weekday),
        "top_estabelecimentos": dashboard.top_merchants(
            by_merchant, selections_df, star.members(MERCHANT)
        ),
    }


def refresh_all(
    star: StarSchema, selections_df: DataFrame, location: str | None = None
) -> Dashboard:
    """Build the dashboard for every row of ``selections_df``. The result is lazy unless published to ``location``.

    Publishing scans and joins the facts once. Only their aggregates are materialized, and these are cleaned up afterwards.
    """
    filter_lists = dashboard.get_filter_options(star)
    if location is None:
        return Dashboard(
            filter_lists,
            _build_panels(_aggregate_totals(star, selections_df), star, selections_df),
        )
    with workspace(star.spark, "dashboard"):
        totals_df = materialize(_aggregate_totals(star, selections_df))
        return Dashboard(
            filter_lists, _build_panels(totals_df, star, selections_df)
        ).publish(location)


def refresh(
    star: StarSchema,
    holders: Sequence[str] = (),
    categories: Sequence[str] = (),
    first_year: int = Selection.first_year,
    last_year: int = Selection.last_year,
    top_n: int = Selection.top_n,
    location: str | None = None,
) -> Dashboard:
    """Run :func:`refresh_all` for a single selection. An empty ``holders`` or ``categories`` disables that filter."""
    selection = Selection(holders, categories, first_year, last_year, top_n)
    return refresh_all(
        star, dashboard.create_selections_df(star.spark, selection), location
    )
