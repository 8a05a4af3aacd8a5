"""Tests for full and incremental loads: stored output, preservation of existing rows, and failure recovery."""

import pytest

from faturix import cli
from faturix.operators import keys
from faturix.operators.dashboard import Selection, filter_star, create_selections_df
from faturix.plans.loading import (
    INCREMENTAL_MODE,
    LOAD_STEPS,
    load_lines,
    load_source,
    load_statements,
)
from faturix.plans.repair import QUARANTINE_TABLES, repair_warehouse
from faturix.queries import loading, streaming
from faturix.runtime.frames import create_local_df
from faturix.schema import (
    CARD,
    CATEGORY,
    DATE,
    DIMENSIONS,
    FACTS,
    MERCHANT,
    STAR_ID_COLUMNS,
)
from faturix.sources.statements import (
    MalformedStatementError,
    NoStatementsError,
    StatementArchive,
)
from faturix.sources.tables import read_lines, read_star, read_table
from faturix.sources.warehouse import Warehouse
from tests.support import plain
from tests.support.build import (
    read_archive,
    fact,
    make_line,
    make_lines_df,
    make_star_tables,
    make_statement,
    list_stored_files,
    read_table_rows,
    write_folder,
    write_tables,
)
from tests.support.compare import assert_rows, collect_rows

USD_PURCHASE = "11/01/2025;RUI;8901;Serviços;Cloud Box;Única;10.00;6.1;61.00"
FX_FEE = "11/01/2025;RUI;8901;Serviços;Cloud Box;Única;0;0;2.14"
PAYMENT = "12/01/2025;RUI;8901;-;Inclusao de Pagamento;Única;0;0;-500,00"
GROCERIES = "06/01/2025;ANA;0123;Mercado;Mercado Sol;Única;0;0;100,00"


def read_stored_facts(spark, location):
    return Warehouse(spark, location).star().described_facts().drop("id_transacao")


def get_added_facts(before, after):
    return (
        after.described_facts()
        .join(before.facts, "id_transacao", "left_anti")
        .drop("id_transacao")
    )


def read_archived_lines(data_dir, only_new=False):
    loaded_files = (
        {row["arquivo_origem"] for row in read_table_rows(data_dir, FACTS)}
        if only_new
        else ()
    )
    return plain.read_folder(
        {
            name: content
            for name, content in read_archive(data_dir).items()
            if name not in loaded_files
        }
    )


def assert_incremental_load_integrity(before, after):
    """Assert that existing rows are unchanged, no row is duplicated, and new IDs reuse no primary or foreign key."""
    old_facts = before.facts.collect()
    for table, id_column in STAR_ID_COLUMNS.items():
        old_rows, new_rows = collect_rows(before.table(table)), collect_rows(
            after.table(table)
        )
        assert set(old_rows) <= set(new_rows)
        assert len({row[0] for row in new_rows}) == len(new_rows)
        assert table == FACTS or len({row[1:] for row in new_rows}) == len(new_rows)
        assert {row[0] for row in set(new_rows) - set(old_rows)}.isdisjoint(
            row[id_column] for row in old_facts
        )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_full_load_stores_cleaned_transactions(spark, data_dir):
    assert_rows(
        loading.load_statements_full(spark, data_dir),
        plain.expected_facts(read_archived_lines(data_dir)),
    )


def test_loads_directly_from_archive_table(spark, odd_dir, tmp_path):
    assert_rows(
        loading.load_statement_archive(spark, odd_dir),
        plain.expected_facts(read_archived_lines(odd_dir)),
    )

    archive = StatementArchive(read_table(spark, odd_dir, "statement_files"))
    location = Warehouse.clone(spark, odd_dir, str(tmp_path)).location
    star = load_source(
        archive, location, INCREMENTAL_MODE, skip_summary=True
    ).warehouse.star()
    expected = plain.expected_facts(read_archived_lines(odd_dir, only_new=True))
    assert_rows(get_added_facts(read_star(spark, odd_dir), star), expected)
    assert not load_source(archive, location, INCREMENTAL_MODE).changed


def test_restarted_load_ingests_new_files_exactly_once(spark, odd_dir):
    assert_rows(
        loading.load_statements_restart(spark, odd_dir),
        plain.expected_facts(read_archived_lines(odd_dir, only_new=True)),
    )


def test_streaming_load_processes_one_file_per_batch(spark, odd_dir):
    expected = plain.expected_facts(
        read_archived_lines(odd_dir, only_new=True), per_file=True
    )
    assert_rows(streaming.stream_load_statements(spark, odd_dir), expected)


def test_incremental_load_reports_status_and_totals_per_file(spark, data_dir):
    source_files = set(filter(plain.is_statement, read_archive(data_dir)))
    existing_facts = [
        (
            row["arquivo_origem"],
            row["valor_brl"],
            row["id_titular"],
            row["id_estabelecimento"],
        )
        for row in read_table_rows(data_dir, FACTS)
        if row["arquivo_origem"] is not None
    ]
    new_facts = [
        (row[-1], row[5], row[1:3], row[4])
        for row in plain.expected_facts(read_archived_lines(data_dir, only_new=True))
    ]
    loaded_files = {row[0] for row in existing_facts}

    expected = []
    for name in source_files | loaded_files:
        facts = [row for row in existing_facts + new_facts if row[0] == name]
        status = (
            "loaded"
            if name not in loaded_files
            else "skipped" if name in source_files else "stored"
        )
        distinct_counts = (
            len({row[index] for row in facts} - {None}) for index in (2, 3)
        )
        expected.append(
            (
                name,
                status,
                len(facts),
                sum(row[1] or 0 for row in facts),
                *distinct_counts,
            )
        )
    assert_rows(loading.load_statements_incremental(spark, data_dir), expected)


def test_batch_load_preserves_existing_rows_and_assigns_unused_ids(
    spark, odd_dir, tmp_path, no_broadcast
):
    location = Warehouse.clone(spark, odd_dir, str(tmp_path)).location
    before = read_star(spark, odd_dir)
    after = load_lines(read_lines(spark, odd_dir), location).warehouse.star()
    assert_incremental_load_integrity(before, after)
    lines = [tuple(row.values()) for row in read_table_rows(odd_dir, "statement_lines")]
    assert_rows(get_added_facts(before, after), plain.expected_facts(lines))


@pytest.mark.parametrize("step", LOAD_STEPS)
def test_load_recovers_from_interruption_after_any_step(spark, tmp_path, step):
    tables = make_star_tables([fact("5.00", file="Fatura_old.csv")])
    tables[FACTS].append((2, 2, 2, 2, 2, *tables[FACTS][0][5:]))
    data_dir = write_tables(tmp_path / "data", tables)
    before = read_star(spark, data_dir)
    new_files = {"Fatura_new.csv": make_statement(USD_PURCHASE, GROCERIES, GROCERIES)}
    folder = write_folder(
        tmp_path / "in", {**new_files, "Fatura_old.csv": make_statement(GROCERIES)}
    )
    location = Warehouse.clone(spark, data_dir, str(tmp_path / "warehouse")).location

    def interrupt_after_step(completed_step):
        if completed_step == step:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_statements(
            spark, folder, location, INCREMENTAL_MODE, progress=interrupt_after_step
        )
    if step != "published":
        for table in STAR_ID_COLUMNS:
            assert_rows(Warehouse(spark, location).read(table), tables[table])

    after = load_statements(
        spark, folder, location, INCREMENTAL_MODE, skip_summary=True
    ).warehouse.star()
    assert_incremental_load_integrity(before, after)
    assert_rows(
        get_added_facts(before, after),
        plain.expected_facts(plain.read_folder(new_files)),
    )


def test_incremental_load_skips_loaded_files_and_full_reload_reconciles_fx_fees(
    spark, tmp_path
):
    location = str(tmp_path / "ware house [1]")
    initial_files = {
        "Fatura_1.csv": make_statement(USD_PURCHASE),
        "Fatura_paid.csv": make_statement(PAYMENT),
        "Fatura_empty.csv": b"",
    }
    folder = write_folder(tmp_path / "in", initial_files)
    result = load_statements(spark, folder, location, INCREMENTAL_MODE)
    assert (
        result.audit["rows_read"],
        result.audit["bill_payments"],
        result.audit["rows_kept"],
    ) == (2, 1, 1)
    assert len(result.summary) == 11

    # Previously loaded files are not read again, even if they produced no fact rows.
    write_folder(tmp_path / "in", dict.fromkeys(initial_files, b'"broken on purpose'))
    stored_files = list_stored_files(location)
    assert not load_statements(spark, folder, location, INCREMENTAL_MODE).changed
    assert list_stored_files(location) == stored_files

    before = Warehouse(spark, location).star()
    write_folder(
        tmp_path / "in",
        {**initial_files, "Fatura_2.csv": make_statement(FX_FEE, GROCERIES)},
    )
    result = load_statements(
        spark, folder, location, INCREMENTAL_MODE, skip_summary=True
    )
    assert result.summary is None
    assert read_stored_facts(spark, location).count() == 3
    assert_incremental_load_integrity(before, result.warehouse.star())

    assert load_statements(spark, folder, location).audit["fx_fees"] == 1
    assert read_stored_facts(spark, location).count() == 2


def test_full_load_overwrites_atomically(spark, tmp_path):
    location = str(tmp_path / "warehouse")
    load_statements(
        spark,
        write_folder(
            tmp_path / "first", {"Fatura_1.csv": make_statement(USD_PURCHASE)}
        ),
        location,
    )
    stored_files = list_stored_files(location)

    with pytest.raises(NoStatementsError):
        load_statements(spark, write_folder(tmp_path / "none", {}), location)
    with pytest.raises(MalformedStatementError):
        load_statements(
            spark,
            write_folder(
                tmp_path / "bad", {"Fatura_2.csv": make_statement(f"{GROCERIES};x")}
            ),
            location,
        )
    assert not load_statements(
        spark,
        write_folder(tmp_path / "bare", {"Fatura_2.csv": make_statement()}),
        location,
    ).changed
    with pytest.raises(ValueError, match="load mode"):
        load_statements(spark, str(tmp_path / "first"), location, "append")
    assert list_stored_files(location) == stored_files

    new_files = {"Fatura_2.csv": make_statement(GROCERIES)}
    star = load_statements(
        spark, write_folder(tmp_path / "second", new_files), location
    ).warehouse.star()
    assert_rows(
        read_stored_facts(spark, location),
        plain.expected_facts(plain.read_folder(new_files)),
    )
    assert [star.members(dimension).count() for dimension in DIMENSIONS] == [1, 1, 1, 1]


def test_reissued_statements_replace_only_their_own_facts_idempotently(spark, tmp_path):
    files = ["Fatura_reissued.csv", "Fatura_emptied.csv", "Fatura_other.csv", None]
    tables = make_star_tables([fact("5.00", file=name) for name in files])
    data_dir = write_tables(tmp_path / "data", tables)
    location = Warehouse.clone(spark, data_dir, str(tmp_path / "warehouse")).location
    lines = [make_line(arquivo_origem=files[0])] * 2 + [
        make_line(arquivo_origem=files[1], data_compra=None)
    ]

    for _ in range(2):
        star = load_lines(
            make_lines_df(spark, lines), location, replace_reissued=True
        ).warehouse.star()
        assert_rows(star.facts.where("id_transacao <= 4"), tables[FACTS][2:])
        assert_rows(
            get_added_facts(read_star(spark, data_dir), star),
            plain.expected_facts(lines),
        )
    assert_rows(read_star(spark, data_dir).facts, tables[FACTS])


@pytest.mark.parametrize(
    ("query", "dimension", "member_of"),
    [
        (
            loading.upsert_dim_date,
            DATE,
            lambda row: (row[0], *plain.get_date_attributes(row[0])),
        ),
        (loading.upsert_dim_cardholder, CARD, lambda row: row[1:3]),
        (loading.upsert_dim_category, CATEGORY, lambda row: row[3:4]),
        (loading.upsert_dim_merchant, MERCHANT, lambda row: row[4:5]),
    ],
    ids=["date", "card", "category", "merchant"],
)
def test_dimension_upsert_inserts_only_new_members(
    spark, data_dir, query, dimension, member_of
):
    existing_ids = {
        tuple(row.values())[1:]: row[dimension.id]
        for row in read_table_rows(data_dir, dimension.table)
    }
    lines = [
        tuple(row.values()) for row in read_table_rows(data_dir, "statement_lines")
    ]
    members = {*existing_ids, *map(member_of, plain.expected_facts(lines))}

    merged = collect_rows(query(spark, data_dir))
    assert_rows(
        [row[1:] for row in merged],
        [(existing_ids.get(member), *member) for member in members],
    )
    assert all(
        previous_id in (None, current_id) for current_id, previous_id, *_ in merged
    )
    assert len({row[0] for row in merged} - {None}) == len(merged)


def test_date_ids_stay_chronological_for_year_filter_pushdown(spark, tmp_path, capsys):
    for days in (["05/01/2026"], ["31/12/2025", "01/03/2026"]):
        star = load_lines(
            make_lines_df(spark, [make_line(data_compra=day) for day in days]),
            str(tmp_path),
        ).warehouse.star()
    assert_rows(star.facts.select(DATE.id), [(20251231,), (20260105,), (20260301,)])

    filter_star(
        star, create_selections_df(spark, Selection(first_year=2026))
    ).facts.explain("formatted")
    assert (
        "GreaterThanOrEqual(id_data,20260105), LessThanOrEqual(id_data,20260301)"
        in capsys.readouterr().out
    )
    assert filter_star(
        star, create_selections_df(spark, Selection(first_year=2026, last_year=2025))
    ).facts.isEmpty()


def test_repair_quarantines_each_invalid_row_once(spark, tmp_path):
    installments = [fact("5.00", installment=(number, 2)) for number in (1, 2, 2)]
    tables = make_star_tables(
        [*installments, fact("6.00", day="1999-01-01", merchant="ANTIGA")]
    )
    tables[FACTS].append((5, None, *tables[FACTS][0][2:]))
    location = write_tables(tmp_path, tables)

    assert cli.main(["repair", location]) == 0
    result = repair_warehouse(spark, location)
    assert_rows(result.warehouse.read(FACTS), tables[FACTS][:2])
    quarantined_rows = [
        (*row, reason)
        for row, reason in zip(tables[FACTS][2:], ("repeat", "out_of_range", "orphan"))
    ]
    assert_rows(result.warehouse.read(QUARANTINE_TABLES[FACTS]), quarantined_rows)
    assert_rows(
        result.warehouse.read(QUARANTINE_TABLES[MERCHANT.table]),
        [(2, "ANTIGA", "unused")],
    )
    assert [
        finding.check_name.split()[0] for finding in result.validation.problems
    ] == ["Duplicatas"]


def test_free_id_range_starts_after_max_id_or_uses_largest_gap(spark):
    used_ids = [
        ("low", 7),
        ("low", None),
        ("low", 3),
        ("negative", -1),
        ("high", 5),
        ("high", keys.MAX_ID),
    ]
    free_ranges = keys.free_ranges(
        create_local_df(spark, used_ids, "table string, id long")
    )
    assert free_ranges["low"] == (8, keys.MAX_ID)
    assert free_ranges["negative"] == (1, keys.MAX_ID)
    assert free_ranges["high"] == (6, keys.MAX_ID - 1)


def test_assign_ids_raises_when_range_is_exhausted(spark):
    assert_rows(
        keys.assign_ids(spark.range(2), "id", "id", keys.IdRange(5, 6)), [(5,), (6,)]
    )
    with pytest.raises(Exception, match="No free values"):
        keys.assign_ids(spark.range(3), "id", "id", keys.IdRange(5, 6)).collect()
