"""Compare the columns, types, rows and ordering of every SQL-expressible query against DuckDB."""

import pytest

from faturix.queries import (
    analysis,
    analysis_sql,
    cleansing,
    cleansing_sql,
    dashboard,
    dashboard_sql,
    loading,
    loading_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streaming,
    streaming_sql,
)
from faturix.runtime.session import session_settings
from tests.support.compare import assert_matches_sql

ORDERED_QUERIES = {
    reports.spend_by_card: reports_sql.SPEND_BY_CARD,
    reports.top_categories: reports_sql.TOP_CATEGORIES,
    reports.monthly_trend: reports_sql.MONTHLY_TREND,
    reports.holder_comparison: reports_sql.HOLDER_COMPARISON,
    reports.top_merchants: reports_sql.TOP_MERCHANTS,
    reports.installment_mix: reports_sql.INSTALLMENT_MIX,
    reports.weekday_profile: reports_sql.WEEKDAY_PROFILE,
    reports.refunds: reports_sql.REFUNDS,
    reports.international_spend: reports_sql.INTERNATIONAL_SPEND,
    reports.kpis: reports_sql.KPIS,
    dashboard.slice_monthly_trend: dashboard_sql.SLICE_MONTHLY_TREND,
    dashboard.slice_categories: dashboard_sql.SLICE_CATEGORIES,
    dashboard.slice_holders: dashboard_sql.SLICE_HOLDERS,
    dashboard.slice_weekdays: dashboard_sql.SLICE_WEEKDAYS,
    dashboard.slice_top_merchants: dashboard_sql.SLICE_TOP_MERCHANTS,
    dashboard.slice_installments: dashboard_sql.SLICE_INSTALLMENTS,
    streaming.stream_monthly_trend: reports_sql.MONTHLY_TREND,
}

UNORDERED_QUERIES = {
    cleansing.clean_transactions: cleansing_sql.CLEAN_TRANSACTIONS,
    cleansing.drop_fx_fees_per_card: cleansing_sql.DROP_FX_FEES_PER_CARD,
    cleansing.drop_blank_rows: cleansing_sql.DROP_BLANK_ROWS,
    cleansing.drop_bill_payments: cleansing_sql.DROP_BILL_PAYMENTS,
    cleansing.parse_purchase_dates: cleansing_sql.PARSE_PURCHASE_DATES,
    cleansing.normalize_text_fields: cleansing_sql.NORMALIZE_TEXT_FIELDS,
    cleansing.normalize_amounts: cleansing_sql.NORMALIZE_AMOUNTS,
    cleansing.split_installments: cleansing_sql.SPLIT_INSTALLMENTS,
    cleansing.rejected_lines: cleansing_sql.REJECTED_LINES,
    cleansing.cleansing_audit: cleansing_sql.CLEANSING_AUDIT,
    cleansing.statement_totals: cleansing_sql.STATEMENT_TOTALS,
    cleansing.carry_statement_balances: cleansing_sql.CARRIED_BALANCES,
    cleansing.fee_drift_between_loads: cleansing_sql.FEE_DRIFT_BETWEEN_LOADS,
    cleansing.foreign_purchase_costs: cleansing_sql.FOREIGN_PURCHASE_COSTS,
    cleansing.unreadable_values: cleansing_sql.UNREADABLE_VALUES,
    loading.plan_incremental_load: loading_sql.PLAN_INCREMENTAL_LOAD,
    loading.resolve_fact_keys: loading_sql.RESOLVE_FACT_KEYS,
    loading.load_batch_into_warehouse: loading_sql.SUMMARY_AFTER_BATCH,
    loading.replace_reissued_statements: loading_sql.REPLACE_REISSUED_STATEMENTS,
    loading.reissued_statement_changes: loading_sql.REISSUED_STATEMENT_CHANGES,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.load_summary: quality_sql.LOAD_SUMMARY,
    quality.repair_warehouse: quality_sql.REPAIR_OUTCOMES,
    quality.orphan_facts: quality_sql.ORPHAN_FACTS,
    quality.duplicate_fact_groups: quality_sql.DUPLICATE_FACT_GROUPS,
    quality.quality_by_file: quality_sql.QUALITY_BY_FILE,
    quality.dimension_integrity: quality_sql.DIMENSION_INTEGRITY,
    quality.missing_statements: quality_sql.MISSING_STATEMENTS,
    quality.merchant_category_conflicts: quality_sql.MERCHANT_CATEGORY_CONFLICTS,
    reports.spend_by_holder_month: reports_sql.SPEND_BY_HOLDER_MONTH,
    reports.categories_by_holder: reports_sql.CATEGORIES_BY_HOLDER,
    reports.export_report_csv: reports_sql.CATEGORIES_BY_HOLDER,
    reports.warehouse_sql: reports_sql.QUARTERLY_ACTIVITY,
    reports.warehouse_database_copy: reports_sql.DESCRIBED_FACTS,
    dashboard.refresh_dashboard: dashboard_sql.DASHBOARD_OVERVIEW,
    dashboard.slice_transactions: dashboard_sql.SLICE_TRANSACTIONS,
    dashboard.slice_kpis: dashboard_sql.SLICE_KPIS,
    dashboard.filter_domains: dashboard_sql.FILTER_DOMAINS,
    dashboard.category_distribution: dashboard_sql.CATEGORY_DISTRIBUTION,
    dashboard.formatted_kpi_cards: dashboard_sql.FORMATTED_KPI_CARDS,
    dashboard.formatted_detail_tables: dashboard_sql.FORMATTED_DETAIL_TABLES,
    analysis.installment_plans: analysis_sql.INSTALLMENT_PLANS,
    analysis.installment_commitments: analysis_sql.INSTALLMENT_COMMITMENTS,
    analysis.recurring_charges: analysis_sql.RECURRING_CHARGES,
    analysis.match_refunds: analysis_sql.MATCH_REFUNDS,
    analysis.exchange_rate_outliers: analysis_sql.EXCHANGE_RATE_OUTLIERS,
    analysis.spend_rollup: analysis_sql.SPEND_ROLLUP,
    analysis.holder_monthly_change: analysis_sql.HOLDER_MONTHLY_CHANGE,
    analysis.top_merchants_per_holder: analysis_sql.TOP_MERCHANTS_PER_HOLDER,
    analysis.merchant_concentration: analysis_sql.MERCHANT_CONCENTRATION,
    analysis.merchant_affinity: analysis_sql.MERCHANT_AFFINITY,
    analysis.spend_restatements: analysis_sql.SPEND_RESTATEMENTS,
    models.forecast_category_spend: models_sql.FORECAST_CATEGORY_SPEND,
    streaming.stream_clean_transactions: cleansing_sql.CLEAN_TRANSACTIONS,
    streaming.stream_slice_kpis: dashboard_sql.SLICE_KPIS,
    streaming.stream_duplicate_alerts: streaming_sql.DUPLICATE_ALERTS,
    streaming.stream_arrival_monitor: streaming_sql.DAILY_ARRIVALS,
}

SQL_BY_QUERY = {**ORDERED_QUERIES, **UNORDERED_QUERIES}
parametrize_all_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(autouse=True)
def no_outside_database(monkeypatch):
    for name in ("DB_URL", "DB_HOST"):
        monkeypatch.delenv(name, raising=False)


@parametrize_all_queries
def test_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir),
        sample_dir,
        SQL_BY_QUERY[query],
        ordered=query in ORDERED_QUERIES,
    )


@parametrize_all_queries
def test_matches_sql_on_edge_cases_with_shuffle_joins_and_non_default_time_zone(
    spark, odd_dir, no_broadcast, query
):
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert_matches_sql(
            query(spark, odd_dir),
            odd_dir,
            SQL_BY_QUERY[query],
            ordered=query in ORDERED_QUERIES,
        )
