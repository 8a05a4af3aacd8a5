"""Tests for stream restarts: tables are up to date after each micro-batch, and replays are idempotent."""

from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from faturix.schema import FACTS, TABLE_SCHEMAS, STATEMENT_LINES
from faturix.sources.statements import StatementFolder
from faturix.sources.table_set import TableSet
from faturix.sources.warehouse import Warehouse
from faturix.streaming import ingestion, monitors, sink
from tests.support.build import (
    fact,
    make_line,
    make_lines_df,
    make_star,
    make_statement,
    list_stored_files,
    write_folder,
)
from tests.support.compare import assert_rows


@pytest.fixture(params=["before publishing", "after publishing", "after compacting"])
def run_with_a_crash(request, monkeypatch):
    """Return a runner that crashes a query at publish time, then restarts it so Spark replays the batch."""
    original_publish = TableSet.publish
    if request.param == "after compacting":
        monkeypatch.setattr(sink, "FIRST_COMPACTION", 1)

    def fail_on_publish(tables):
        if request.param == "after publishing":
            original_publish(tables)
        raise InterruptedError("on purpose")

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            patch.setattr(TableSet, "publish", fail_on_publish)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def read_table_stream(spark, folder, table):
    folder.mkdir()
    return spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(str(folder))


def test_retracts_stored_fee_when_matching_purchase_arrives(
    spark, tmp_path, run_with_a_crash
):
    input_dir = tmp_path / "in"
    location = str(tmp_path / "out")
    stream_df = read_table_stream(spark, input_dir, STATEMENT_LINES)

    def start_query():
        return ingestion.keep_transactions_clean(stream_df, location)

    def read_stored_amounts():
        return ingestion.read_current_transactions(TableSet(spark, location)).select(
            "valor_brl"
        )

    initial_lines = [
        make_line(valor_brl="2"),
        make_line(valor_brl="-3", valor_usd="-1"),
        make_line(valor_brl="4", descricao="Outra"),
    ]
    make_lines_df(spark, initial_lines).write.mode("append").parquet(str(input_dir))
    start_query().awaitTermination()
    assert_rows(read_stored_amounts(), [(2,), (-3,), (4,)])

    late_lines = [make_line(valor_brl="60", valor_usd="10"), make_line(valor_brl="5")]
    make_lines_df(spark, late_lines).write.mode("append").parquet(str(input_dir))
    run_with_a_crash(start_query)
    assert_rows(read_stored_amounts(), [(60,), (-3,), (4,)])


def test_updates_alert_when_more_duplicates_arrive(spark, tmp_path, run_with_a_crash):
    input_dir = tmp_path / "in"
    location = str(tmp_path / "out")
    stream_df = read_table_stream(spark, input_dir, FACTS)
    facts_df = make_star(
        spark,
        [fact(None), fact("1.00"), fact(None), fact(None), fact("2.00"), fact("2.00")],
    ).facts

    def start_query():
        return monitors.alert_on_duplicates(stream_df, location)

    def read_alerts():
        return monitors.read_current_alerts(TableSet(spark, location)).select(
            "first_id", "last_id", "facts"
        )

    facts_df.where("id_transacao > 2").write.mode("append").parquet(str(input_dir))
    start_query().awaitTermination()
    assert_rows(read_alerts(), [(3, 4, 2), (5, 6, 2)])

    facts_df.where("id_transacao <= 2").write.mode("append").parquet(str(input_dir))
    run_with_a_crash(start_query)
    assert_rows(read_alerts(), [(1, 4, 3), (5, 6, 2)])


@pytest.mark.parametrize("table", [STATEMENT_LINES, FACTS])
def test_bytes_written_stay_stable_when_each_batch_updates_all_previous_batches(
    spark, tmp_path, table
):
    input_dir = tmp_path / "in"
    location = str(tmp_path / "out")
    stream_df = read_table_stream(spark, input_dir, table)
    stored_bytes = [0]
    for batch_id in range(10):
        new_keys = [f"{batch_id}.{index:02d}" for index in range(100)]
        updated_keys = [
            f"{previous_batch_id}.{batch_id:02d}"
            for previous_batch_id in range(batch_id)
        ]
        if table == FACTS:
            start_query = monitors.alert_on_duplicates
            batch_df = make_star(
                spark, list(map(fact, new_keys * 2 + updated_keys))
            ).facts
        else:
            lines = [make_line(descricao=key) for key in new_keys] + [
                make_line(descricao=key, valor_usd="1") for key in updated_keys
            ]
            start_query = ingestion.keep_transactions_clean
            batch_df = make_lines_df(spark, lines)
        batch_df.coalesce(1).write.mode("append").parquet(str(input_dir))
        start_query(stream_df, location).awaitTermination()
        stored_bytes.append(
            sum(
                path.stat().st_size
                for path in list_stored_files(location)
                if path.suffix == ".parquet"
            )
        )

    bytes_written = [after - before for before, after in pairwise(stored_bytes)]
    assert max(bytes_written) < 1.2 * min(bytes_written)


def test_watched_file_is_loaded_exactly_once(spark, tmp_path, run_with_a_crash):
    folder = write_folder(
        tmp_path / "in",
        {
            "Fatura_a b.csv": make_statement(
                "06/01/2025;ANA;0123;Casa;Loja;1/2;0;0;7,00"
            )
        },
    )
    write_folder(tmp_path / "in" / "old", {"Fatura_elsewhere.csv": make_statement()})
    location = str(tmp_path / "warehouse")
    run_with_a_crash(lambda: ingestion.watch_statements(spark, folder, location))

    warehouse = Warehouse(spark, location)
    assert_rows(
        warehouse.star().facts.select("arquivo_origem", "valor_brl"),
        [("Fatura_a b.csv", 7)],
    )
    assert_rows(warehouse.read("arquivos_carregados"), [("Fatura_a b.csv",)])


def test_state_store_deduplicates_file_arrivals_across_restarts(spark, tmp_path):
    def write_and_discover_files(contents):
        file_names = []
        arrivals_df = StatementFolder(
            spark, write_folder(tmp_path / "in", contents)
        ).arrivals()
        writer = arrivals_df.writeStream.foreachBatch(
            lambda batch_df, _: file_names.extend(row[0] for row in batch_df.collect())
        )
        query = sink.start(writer, str(tmp_path / "out"), None)
        query.awaitTermination()
        return sorted(file_names), [
            state.numRowsTotal for state in query.lastProgress.stateOperators
        ]

    initial_files = {
        "Fatura_1.csv": make_statement(),
        "Fatura_2.csv": b"",
        "notes.csv": make_statement(),
    }
    assert write_and_discover_files(initial_files) == (["Fatura_1.csv"], [1])
    assert write_and_discover_files({}) == ([], [1])
    late_file_names = ["Fatura_2.csv", "Fatura_3 10:15.csv"]
    assert write_and_discover_files(
        dict.fromkeys(late_file_names, make_statement())
    ) == (late_file_names, [3])


def test_watched_files_are_published_in_batches_limited_by_max_files(spark, tmp_path):
    file_names = [f"Fatura_{index}.csv" for index in range(3)]
    folder = write_folder(
        tmp_path / "in",
        dict.fromkeys(
            file_names, make_statement("06/01/2025;ANA;0123;Casa;Loja;1/2;0;0;7")
        ),
    )
    location = str(tmp_path / "warehouse")
    ingestion.watch_statements(spark, folder, location, max_files=2).awaitTermination()

    warehouse = Warehouse(spark, location)
    assert warehouse.version == 2
    assert_rows(
        warehouse.star().facts.select("arquivo_origem"),
        [(name,) for name in file_names],
    )
