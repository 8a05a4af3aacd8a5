"""Tests for the physical plan properties that keep queries fast on a large cluster."""

import re
from unittest.mock import patch

import pytest

from faturix.operators import joins
from faturix.operators.dashboard import (
    Selection,
    filter_star,
    create_selections_df,
    aggregate_slices,
)
from faturix.queries import analysis, cleansing, dashboard, loading, reports
from faturix.runtime.session import session_settings
from faturix.sources.tables import read_star

LAZY_QUERIES = [
    loading.profile_statement_files,
    loading.resolve_fact_keys,
    cleansing.drop_fx_fees_per_card,
    cleansing.statement_totals,
    cleansing.fee_drift_between_loads,
    cleansing.foreign_purchase_costs,
    cleansing.unreadable_values,
    reports.holder_comparison,
    reports.kpis,
    dashboard.slice_kpis,
    dashboard.slice_top_merchants,
    analysis.match_refunds,
    analysis.installment_commitments,
]
parametrize_lazy_queries = pytest.mark.parametrize(
    "query", LAZY_QUERIES, ids=lambda query: query.__name__
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query, mode="formatted"):
        query(spark, sample_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@parametrize_lazy_queries
def test_plan_has_no_python_udfs_cartesian_products_or_nested_loop_joins(
    plan_of, query
):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan_of(query)
    )


@parametrize_lazy_queries
def test_codegen_methods_stay_under_jit_size_limit(spark, plan_of, query):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(query, "codegen"))
    assert max(map(int, method_sizes)) < 8_000


@pytest.mark.parametrize(
    "query",
    [
        reports.holder_comparison,
        dashboard.slice_transactions,
        loading.resolve_fact_keys,
    ],
)
def test_tables_above_size_threshold_are_not_broadcast(plan_of, no_broadcast, query):
    assert "Broadcast" not in plan_of(query)


def test_scan_pushes_down_amount_filter_and_prunes_columns(plan_of):
    plan = plan_of(reports.top_categories)
    assert "GreaterThan(valor_brl,0.00)" in plan
    assert "ReadSchema: struct<id_categoria:bigint,valor_brl:decimal(15,2)>" in plan
    assert plan.count("fato_transacao.parquet") == 1


@pytest.mark.parametrize(
    ("query", "searches", "fact_scans"),
    [
        (reports.holder_comparison, 1, 0),
        (analysis.approx_frequent_merchants, 0, 1),
        (dashboard.slice_kpis, 1, 1),
    ],
)
def test_large_dimension_joins_scan_facts_for_hot_keys_at_most_once(
    plan_of, no_broadcast, query, searches, fact_scans
):
    with patch.object(joins, "hot_shares", wraps=joins.hot_shares) as hot_shares_spy:
        plan = plan_of(query)
    fact_table_calls = [
        call
        for call in hot_shares_spy.call_args_list
        if "fato_transacao" in str(call.args[0].inputFiles())
    ]
    assert (len(fact_table_calls), plan.count("fato_transacao.parquet")) == (
        searches,
        fact_scans,
    )


def test_selective_filters_are_pushed_down_to_fact_scan(plan_of):
    def aggregate_filtered_slices(spark, data_dir):
        star = read_star(spark, data_dir)
        names = [row.nome_categoria for row in star.table("dim_categoria").take(2)]
        selections_df = create_selections_df(
            spark, *(Selection(categories=[name], first_year=2026) for name in names)
        )
        return aggregate_slices(filter_star(star, selections_df), selections_df)

    plan = plan_of(aggregate_filtered_slices)
    assert (
        "GreaterThanOrEqual(id_data," in plan
        and "LessThanOrEqual(id_categoria," in plan
    )
    assert "GreaterThan(valor_brl,0.00)" in plan_of(dashboard.slice_top_merchants)


def test_usd_group_detection_reads_only_three_columns(plan_of):
    plan = plan_of(cleansing.statement_totals)
    assert (
        "ReadSchema: struct<data_compra:string,descricao:string,valor_usd:string>"
        in plan
    )
    assert "Window" not in plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(reports.top_merchants)
    for query in (
        analysis.top_merchants_per_holder,
        dashboard.slice_top_merchants,
        dashboard.category_distribution,
    ):
        assert re.search(r"WindowGroupLimit .*Partial", plan_of(query, "simple"))
