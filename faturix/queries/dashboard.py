"""Dashboard panel queries, computed for every filter selection in ``dashboard_filters``."""

from pyspark.sql import DataFrame, SparkSession

from faturix.operators import dashboard
from faturix.operators.star import StarSchema
from faturix.plans.dashboard import refresh_all
from faturix.runtime.scratch import new_location
from faturix.schema import MERCHANT, SELECTIONS
from faturix.sources.tables import read_star, read_table


def _read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SELECTIONS)


def _read_filtered_star(
    spark: SparkSession, data_dir: str, only_purchases: bool = False
) -> tuple[StarSchema, DataFrame]:
    star = read_star(spark, data_dir)
    selections = _read_selections(spark, data_dir)
    return (
        dashboard.filter_star(star.purchases if only_purchases else star, selections),
        selections,
    )


def _compute_slice_totals(
    spark: SparkSession, data_dir: str, group_columns: tuple[str, ...] = ()
) -> DataFrame:
    return dashboard.aggregate_slices(
        *_read_filtered_star(spark, data_dir), *group_columns
    )


def _compute_purchase_slice_totals(
    spark: SparkSession, data_dir: str, group_columns: tuple[str, ...] = ()
) -> DataFrame:
    return dashboard.aggregate_slices(
        *_read_filtered_star(spark, data_dir, only_purchases=True), *group_columns
    )


def refresh_dashboard(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the filter options and all seven panels; return each panel row's label, count and amount."""
    location = location or new_location(spark, "dashboard")
    return refresh_all(
        read_star(spark, data_dir), _read_selections(spark, data_dir), location
    ).overview()


def slice_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions matching each selection's cardholder, category and year filters."""
    return dashboard.slice_facts(*_read_filtered_star(spark, data_dir)).select(
        "id_filtro",
        "id_transacao",
        "data",
        "nome_titular",
        "final_cartao",
        "nome_categoria",
        "valor_brl",
    )


def slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight KPIs for each selection, including selections with no matching transactions."""
    return dashboard.compute_kpis(
        _compute_slice_totals(spark, data_dir), _read_selections(spark, data_dir)
    )


def slice_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly chart data per selection: purchases, refunds (below the axis), average ticket and labels."""
    return dashboard.monthly_trend(
        _compute_slice_totals(spark, data_dir, dashboard.BY_MONTH)
    )


def slice_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by category for each selection."""
    return dashboard.categories(_compute_purchase_slice_totals(spark, data_dir))


def slice_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase totals and average ticket by cardholder for each selection."""
    return dashboard.holders(_compute_purchase_slice_totals(spark, data_dir))


def slice_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by day of the week for each selection."""
    return dashboard.purchases_by_weekday(
        _compute_purchase_slice_totals(spark, data_dir, dashboard.BY_WEEKDAY)
    )


def slice_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's top merchants by spend, limited to its ``top_n``."""
    star, selections = _read_filtered_star(spark, data_dir, only_purchases=True)
    slice_totals = dashboard.facts_to_totals(dashboard.slice_facts(star, selections))
    return dashboard.top_merchants(slice_totals, selections, star.members(MERCHANT))


def slice_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by installment band for each selection."""
    return dashboard.purchases_by_installment_band(
        _compute_purchase_slice_totals(spark, data_dir, dashboard.BY_INSTALLMENTS)
    )


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardholders, categories and years available as filter options."""
    return dashboard.get_filter_options(read_star(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's top ten categories by spend, with pie chart percentages for the top eight."""
    return dashboard.category_distribution(slice_categories(spark, data_dir))


def formatted_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's KPIs formatted for display, e.g. 'R$ 1.234,56'."""
    return dashboard.format_kpi_cards(slice_kpis(spark, data_dir))


def formatted_detail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's cardholder and category tables, with amounts formatted for display."""
    slice_totals = _compute_purchase_slice_totals(spark, data_dir)
    return dashboard.format_detail_tables(
        dashboard.holders(slice_totals), dashboard.categories(slice_totals)
    )
