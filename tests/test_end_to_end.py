"""End-to-end tests from two synthetic statement files to exports and the dashboard, with hand-computed expected values."""

import shutil
from datetime import date
from decimal import Decimal as D

import pytest

from faturix import cli
from faturix.operators import dashboard, reports
from faturix.plans.dashboard import refresh
from faturix.plans.loading import load_statements
from faturix.plans.reporting import REPORTS, run_reports
from faturix.queries import loading
from faturix.runtime.scratch import get_shared_dir
from faturix.schema import STAR_ID_COLUMNS
from faturix.sources.table_set import TableSet
from faturix.sources.tables import read_star
from faturix.sources.warehouse import Warehouse
from tests.support import plain
from tests.support.build import (
    read_archive,
    make_statement,
    list_stored_files,
    write_folder,
)
from tests.support.compare import assert_rows, collect_rows

FEBRUARY_STATEMENT = make_statement(
    "06/01/2025;ANA LIMA;0123;Mercado;Mercado Sol;Única;0;0;100,00",
    "06/01/2025;ANA LIMA;0123;Mercado;Mercado Sol;Única;0;0;100,00",
    "07/01/2025;ANA LIMA;4567;Casa;Loja Azul;1/10;0;0;1.234,56",
    "11/01/2025;RUI D'AVILA;8901;Serviços;Cloud Box;Única;10.00;6.1000;61.00",
    "11/01/2025;RUI D'AVILA;8901;Serviços;Cloud Box;Única;0;0;2.14",
    "11/01/2025;ANA LIMA;0123;Serviços;cloud box;Única;;;30,00",
    "12/01/2025;ANA LIMA;0123;-;Inclusao de Pagamento;Única;0;0;-500,00",
    "31/02/2025;ANA LIMA;0123;Mercado;Mercado Sol;Única;0;0;9,99",
    ";;;;;;;;",
)
MARCH_STATEMENT = make_statement(
    "07/01/2025;ANA LIMA;4567;Casa;Loja Azul;2/10;0;0;1.234,56",
    "03/02/2025;ANA LIMA;0123;Mercado;Mercado Sol;Única;0;0;-40,00",
    "09/02/2025;RUI D'AVILA;8901;-;-;;0;0;R$ 25,50",
    "09/02/2025;RUI D'AVILA;8901;Casa;Loja Azul;1/3;0;0;abc",
    "05/01/2026;RUI D'AVILA;8901;Casa;Loja Azul;1/18;0;0;300,00",
    encoding="latin-1",
)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("household")
    input_dir = write_folder(
        base_dir / "in",
        {
            "Fatura_2025-02-10.csv": FEBRUARY_STATEMENT,
            "Fatura_2025-03-10.csv": MARCH_STATEMENT,
        },
    )
    return load_statements(spark, input_dir, str(base_dir / "warehouse"))


@pytest.fixture
def star(loaded):
    return loaded.warehouse.star()


def test_load_audit_accounts_for_every_line(loaded):
    assert loaded.audit == {
        "rows_read": 14,
        "blank_rows": 1,
        "bad_dates": 1,
        "bill_payments": 1,
        "fx_fees": 2,
        "rows_kept": 9,
    }
    expected_summary = [
        "9",
        "6",
        "3",
        "4",
        "4",
        "3055.62",
        "-40.00",
        "2025-01-06",
        "2026-01-05",
        "0",
        "0",
    ]
    assert list(loaded.summary.values()) == expected_summary


def test_active_month_count_ignores_year(star):
    comparison_df = reports.holder_comparison(star).select(
        "nome_titular", "mediana_brl", "meses_ativos"
    )
    assert_rows(
        comparison_df, [("ANA LIMA", 667.28, 1), ("RUI D'AVILA", 61.0, 2)], ordered=True
    )


def test_all_reports_are_exported(spark, star, tmp_path):
    run = run_reports(star, export_to=str(tmp_path / "new folder"))
    part_files = list((tmp_path / "new folder").glob("*.csv/*.csv"))
    assert len(part_files) == len(REPORTS)
    exports = {
        part_file.parent.stem: part_file.read_text("utf-8-sig").splitlines()
        for part_file in part_files
    }
    expected = [
        (name, index + 1, exports[name][0], len(exports[name]) - 1, "OK")
        for index, name in enumerate(REPORTS)
    ]
    assert_rows(run.to_frame(spark), expected, ordered=True)

    assert exports["top_categorias"] == [
        "nome_categoria;total_transacoes;gasto_total_brl;pct_total;ticket_medio",
        "Casa;3;2769.12;90.62;923.04",
        "Mercado;2;200.00;6.55;100.0",
        "Serviços;1;61.00;2.00;61.0",
        "Não Categorizado;1;25.50;0.83;25.5",
    ]
    assert exports["evolucao_mensal"][1:] == [
        "2025;1;Janeiro;2025-01-01;5;2730.12;546.024;0.00",
        "2025;2;Fevereiro;2025-02-01;3;-14.50;-7.25;40.00",
        "2026;1;Janeiro;2026-01-01;1;300.00;300.0;0.00",
    ]
    assert exports["parcelamento"][1:] == [
        "À Vista;4;286.50;71.625;57.14",
        "Parcelado 7-12x;2;2469.12;1234.56;28.57",
        "Parcelado 13x+;1;300.00;300.0;14.29",
    ]
    assert exports["estornos"][1:] == ["ANA LIMA;Mercado;1;40.00;2025-02-03;2025-02-03"]
    assert exports["internacionais"][1:] == ["RUI D'AVILA;Serviços;1;10.00;61.00;6.1"]
    assert {
        "KPI;Valor",
        "ticket_medio_brl;436.517143",
        "saldo_liquido_brl;3015.62",
    } <= set(exports["kpis"])


def test_dashboard_refresh_applies_filters(star):
    refreshed = refresh(
        star, holders=["RUI D'AVILA"], first_year=2025, last_year=2025, top_n=1
    )
    kpi_cards = {
        row.label: row.valor
        for row in dashboard.format_kpi_cards(refreshed.panels["kpis"]).collect()
    }
    assert kpi_cards["Total de Transações"] == "3"
    assert (kpi_cards["Ticket Médio"], kpi_cards["Total de Estornos"]) == (
        "R$ 43,25",
        "R$ —",
    )
    assert_rows(
        refreshed.panels["top_estabelecimentos"], [(1, "CLOUD BOX", 1, D("61.00"))]
    )
    assert_rows(
        refreshed.panels["evolucao_mensal"].select(
            "periodo", "label_mes", "refund_series"
        ),
        [(date(2025, 1, 1), "Jan/25", 0), (date(2025, 2, 1), "Fev/25", 0)],
    )
    expected_options = [
        "ANA LIMA",
        "RUI D'AVILA",
        "Casa",
        "Mercado",
        "Não Categorizado",
        "Serviços",
        "2025",
        "2026",
    ]
    assert [row.valor for row in refreshed.filter_lists.collect()] == expected_options

    headers = ["Qtd Transações", "Gasto Total"]
    assert dashboard.format_holder_table(refreshed.panels["titulares"]).columns[1:] == [
        "Titular",
        *headers,
        "Ticket Médio",
    ]
    assert dashboard.format_category_table(refreshed.panels["categorias"]).columns[
        1:
    ] == ["Categoria", *headers]


def test_dashboard_refresh_cleans_up_scratch_tables(spark, star, tmp_path):
    files_before = list_stored_files(get_shared_dir(spark))
    for location in (None, str(tmp_path)):
        assert (
            refresh(star, categories=["Casa"], location=location)
            .panels["titulares"]
            .count()
            == 2
        )
    assert list_stored_files(get_shared_dir(spark)) == files_before


def test_incremental_load_appends_to_plain_parquet_tables(
    spark, sample_dir, tmp_path, capsys
):
    location = write_folder(tmp_path / "tables", {})
    for table in STAR_ID_COLUMNS:
        shutil.copy(f"{sample_dir}/{table}.parquet", location)
    star_before = read_star(spark, sample_dir)
    files_before = list_stored_files(location)
    input_dir = write_folder(
        tmp_path / "in",
        {star_before.facts.dropna().first().arquivo_origem: MARCH_STATEMENT},
    )
    assert cli.main(["load", input_dir, location, "--incremental"]) == 0
    assert list_stored_files(location) == files_before

    write_folder(
        tmp_path / "in",
        {
            "Fatura_new.csv": make_statement(
                "06/01/2025;ANA;0123;Casa;Loja;1/2;0;0;7,00"
            )
        },
    )
    assert cli.main(["load", input_dir, location, "--incremental"]) == 0
    assert (
        cli.main(
            ["sql", location, "SELECT concat('facts=', count(*)) FROM fato_transacao"]
        )
        == 0
    )
    assert f"facts={star_before.facts.count() + 1}" in capsys.readouterr().out
    for table in STAR_ID_COLUMNS:
        rows_after = collect_rows(Warehouse(spark, location).read(table))
        assert set(collect_rows(star_before.table(table))) <= set(rows_after) and len(
            {row[0] for row in rows_after}
        ) == len(rows_after)


def test_loads_and_reports_archive_in_one_run(spark, sample_dir):
    archive = read_archive(sample_dir)
    purchases = [
        (row[3], row[5])
        for row in plain.expected_facts(plain.read_folder(archive))
        if row[5] and row[5] > 0
    ]
    spend_by_category = {
        name: sum(amount for category, amount in purchases if category == name)
        for name, _ in purchases
    }
    expected = sorted(spend_by_category.items(), key=lambda item: (-item[1], item[0]))[
        :10
    ]
    top_categories_df = loading.load_and_report(spark, sample_dir)
    assert_rows(
        top_categories_df.select("nome_categoria", "gasto_total_brl"),
        expected,
        ordered=True,
    )


def test_cli_commands(spark, loaded, tmp_path, capsys):
    def run_cli(*args):
        return cli.main([str(arg) for arg in args]), capsys.readouterr().out

    warehouse = tmp_path / "warehouse"
    input_dir = write_folder(
        tmp_path / "in", {"Fatura_2025-03-10.csv": MARCH_STATEMENT}
    )
    assert run_cli("validate", warehouse)[0] == 2
    assert run_cli("load", tmp_path / "absent", warehouse)[0] == 2
    assert "rows_kept: 5" in run_cli("load", input_dir, warehouse)[1]
    assert "unchanged" in run_cli("load", input_dir, warehouse, "--incremental")[1]
    assert run_cli("validate", warehouse)[0] == 0
    assert run_cli("validate", loaded.warehouse.location)[0] == 1

    exit_code, stdout = run_cli(
        "report", warehouse, "--name", "estornos", "--export", tmp_path / "out"
    )
    assert (
        exit_code == 0
        and "40.00" in stdout
        and (tmp_path / "out" / "estornos.csv").is_dir()
    )
    assert reports.refunds.__doc__.splitlines()[0] in stdout
    assert (
        "R$ 1.534,56"
        in run_cli(
            "dashboard",
            warehouse,
            "--category",
            "Casa",
            "--publish",
            tmp_path / "panels",
        )[1]
    )
    assert TableSet(spark, str(tmp_path / "panels")).read("titulares").count() == 2
    query = "SELECT final_cartao FROM dim_titular WHERE nome_titular = :name"
    assert (
        "8901" in run_cli("sql", warehouse, query, "--param", "name", "RUI D'AVILA")[1]
    )
