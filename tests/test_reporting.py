"""Tests for validation runs, report runs, CSV exports, SQL queries and the database copy."""

import csv
import io
from itertools import count

import pytest
from pyspark.sql import functions as F

from faturix.operators import dashboard, reports
from faturix.operators.quality import check_dimension_integrity
from faturix.plans.reporting import REPORTS, export_report, run_reports
from faturix.queries import reports as report_queries
from faturix.runtime.files import FileSystem
from faturix.runtime.frames import create_local_df
from faturix.sources.tables import read_star
from tests.support.build import fact, make_star
from tests.support.compare import assert_rows, collect_rows


@pytest.fixture
def star(spark):
    return make_star(
        spark,
        [fact("10.00", holder=name) for name in ("Zeca", "bia", "Ágata", "Bia", "ana")],
    )


def get_check_statuses(validation):
    return {finding.check_name: finding.status for finding in validation.findings}


def test_counts_dimension_constraint_violations_that_parquet_allows(spark, star):
    invalid_rows = [
        (1, "Mercado"),
        (1, "Casa"),
        (2, "Casa"),
        (3, None),
        (None, "Lazer"),
    ]
    star = star.replacing(
        {
            "dim_categoria": create_local_df(
                spark, invalid_rows, "id_categoria long, nome_categoria string"
            )
        }
    )
    findings = {
        row.dimension: row[1:] for row in check_dimension_integrity(star).collect()
    }
    assert findings["dim_categoria"] == (5, 2, 1, 1, 3)
    assert findings["dim_titular"] == (5, 0, 0, 0, 0)


def test_names_are_in_alphabetical_order(star):
    expected = ["Ágata", "ana", "bia", "Bia", "Zeca"]
    for report in (reports.spend_by_holder_month, reports.categories_by_holder):
        assert [row.nome_titular for row in report(star).collect()] == expected
    assert [row.valor for row in dashboard.get_filter_options(star).collect()][
        :5
    ] == expected


def test_single_category_accounts_for_all_spend(star):
    assert_rows(reports.top_categories(star), [("Mercado", 5, 50, 100, 10.0)])


def test_report_failure_is_isolated_and_preserves_previous_export(
    spark, star, tmp_path
):
    (tmp_path / "broken.csv").write_text("earlier")
    custom_reports = {
        "broken": lambda star: star.facts.select(
            F.raise_error("on purpose").cast("int").alias("n")
        ),
        "cards": lambda star: star.table("dim_titular").select("final_cartao"),
    }
    run = run_reports(
        star,
        ["broken", "cards", "estornos"],
        str(tmp_path),
        extra_reports=custom_reports,
    )
    outcomes_df = run.to_frame(spark).select("report", "row_count", "status")
    assert_rows(
        outcomes_df,
        [("broken", None, "ERRO"), ("cards", 5, "OK"), ("estornos", 0, "OK")],
        ordered=True,
    )
    assert (tmp_path / "broken.csv").read_text() == "earlier"
    assert {path.name for path in tmp_path.iterdir()} == {
        "broken.csv",
        "cards.csv",
        "estornos.csv",
    }


@pytest.mark.parametrize("preview_rows", [0, 1])
def test_error_in_last_row_fails_report_without_export(spark, star, preview_rows):
    custom_reports = {
        "late": lambda star: spark.range(80).selectExpr(
            "if(id < 79, id, raise_error('on purpose')) AS id"
        )
    }
    run = run_reports(
        star,
        ["late", "estornos"],
        preview_rows=preview_rows,
        extra_reports=custom_reports,
    )
    assert [outcome.status for outcome in run.outcomes.values()] == ["ERRO", "OK"]
    assert "on purpose" in run.outcomes["late"].error


def test_empty_warehouse_exports_headers_for_all_reports(spark, empty_dir):
    outcomes = report_queries.run_reports(spark, empty_dir).collect()
    assert [(row.report, row.row_count, row.status) for row in outcomes] == [
        (name, 12 if name == "kpis" else 0, "OK") for name in REPORTS
    ]
    assert all(";" in row.header for row in outcomes)


def test_export_rejects_unknown_report(star, tmp_path):
    with pytest.raises(ValueError, match="Unknown report vendas"):
        export_report(star, "vendas", str(tmp_path))


def test_parameter_binding_prevents_sql_injection(star):
    sql = "SELECT count(*) FROM fato_transacao JOIN dim_titular USING (id_titular) WHERE nome_titular = :name"
    assert collect_rows(star.sql(sql, {"name": "Bia"})) == [(1,)]
    # Simulate a SQL injection attempt.
    assert collect_rows(star.sql(sql, {"name": "' OR '' = '"})) == [(0,)]
