"""Queries that read statement files and load them, or raw lines, into a copy of the warehouse."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faturix.operators import (
    cleansing,
    keys,
    load_effects,
    quality,
    reports,
    statement_files,
)
from faturix.plans import loading, reporting
from faturix.runtime.concurrency import run_concurrently
from faturix.runtime.scratch import new_location
from faturix.schema import (
    CARD,
    CATEGORY,
    DATE,
    DIMENSIONS,
    FACT_VALUE_COLUMNS,
    FACTS,
    TABLE_SCHEMAS,
    MERCHANT,
    STATEMENT_FILES,
    Dimension,
)
from faturix.sources.folders import unpack_archive
from faturix.sources.statements import (
    StatementArchive,
    StatementFolder,
    read_statements,
)
from faturix.sources.table_set import TableSet
from faturix.sources.tables import read_lines, read_star, read_table, table_path
from faturix.sources.warehouse import Warehouse


def statement_folder(spark: SparkSession, data_dir: str) -> str:
    """Extract the ``statement_files`` archive byte for byte into a new folder and return its path."""
    folder = new_location(spark, "statements")
    unpack_archive(read_table(spark, data_dir, STATEMENT_FILES), folder)
    return folder


def warehouse_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Clone the five warehouse tables. The returned object is a snapshot and does not reflect later loads."""
    return Warehouse.clone(spark, data_dir, new_location(spark, "warehouse"))


def _prepare_folder_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[str, Warehouse]:
    folder, warehouse = run_concurrently(
        spark,
        [partial(step, spark, data_dir) for step in (statement_folder, warehouse_copy)],
    )
    return folder, warehouse


def read_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all statements into one raw batch with source file names, handling mixed encodings and headers."""
    return read_statements(spark, statement_folder(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each statement's header fields with their canonical column names, including unmapped fields."""
    return statement_files.describe_headers(
        read_table(spark, data_dir, STATEMENT_FILES)
    )


def profile_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file before loading: encoding, missing columns and records with the wrong field count."""
    return statement_files.profile_files(read_table(spark, data_dir, STATEMENT_FILES))


def plan_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an incremental load; return each file's action (load, skip or ignore) and any file it duplicates."""
    return statement_files.plan_load(
        read_table(spark, data_dir, STATEMENT_FILES), read_table(spark, data_dir, FACTS)
    )


def load_statements_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole folder into a new warehouse and return its facts with their dimension attributes."""
    result = loading.load_statements(
        spark, statement_folder(spark, data_dir), new_location(spark, "warehouse")
    )
    return result.warehouse.star().described_facts().drop("id_transacao")


def load_statement_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load directly from the archive table, for inputs with too many files for a directory listing."""
    archive = StatementArchive(read_table(spark, data_dir, STATEMENT_FILES))
    result = loading.load_source(archive, new_location(spark, "warehouse"))
    return result.warehouse.star().described_facts().drop("id_transacao")


def load_statements_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new files; return each file's status and a summary of its stored facts."""
    path, warehouse = _prepare_folder_and_warehouse(spark, data_dir)
    folder = StatementFolder(spark, path)
    result = loading.load_source(folder, warehouse.location, loading.INCREMENTAL_MODE)
    return load_effects.get_file_statuses(
        folder.names(), warehouse.star(), result.warehouse.star()
    )


class _SimulatedFailure(Exception):
    """Raised to interrupt a load deliberately when testing recovery."""


def _stop_after_dimensions(step: str) -> None:
    if step == "dimensions":
        raise _SimulatedFailure


def load_statements_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery and idempotency: fail an incremental load after a partial write, retry it, then rerun it.

    Returns the inserted facts, which match those of a single uninterrupted load.
    """
    folder, warehouse = _prepare_folder_and_warehouse(spark, data_dir)
    run_load = partial(
        loading.load_statements,
        spark,
        folder,
        warehouse.location,
        loading.INCREMENTAL_MODE,
    )
    with suppress(_SimulatedFailure):
        run_load(progress=_stop_after_dimensions)
    run_load()
    return load_effects.get_inserted_facts(
        run_load().warehouse.star(), warehouse.free_ids(FACTS)
    )


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder, validate the warehouse and export all reports; return the top categories."""
    result = loading.load_statements(
        spark, statement_folder(spark, data_dir), new_location(spark, "warehouse")
    )
    star = result.warehouse.star()
    reporting.run_reports(star, export_to=new_location(spark, "reports"))
    return reports.top_categories(star)


def load_batch_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw batch, merge it into the warehouse as one load, and return the load summary."""
    result = loading.load_lines(
        read_lines(spark, data_dir), warehouse_copy(spark, data_dir).location
    )
    return quality.compute_load_summary(result.warehouse.star())


def replace_reissued_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw batch, replacing earlier versions of its files; return per-file totals before and after."""
    raw_lines = read_lines(spark, data_dir)
    result = loading.load_lines(
        raw_lines, warehouse_copy(spark, data_dir).location, replace_reissued=True
    )
    return load_effects.summarize_replaced_files(
        raw_lines, read_star(spark, data_dir), result.warehouse.star()
    )


def reissued_statement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge of reissued statements; return the lines each would insert or delete."""
    return load_effects.diff_reissued_files(
        read_lines(spark, data_dir), read_star(spark, data_dir)
    )


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned batch as fact rows with surrogate keys from the stored dimensions, null if unmatched."""
    transactions = cleansing.clean_transactions(read_lines(spark, data_dir))
    resolved = keys.resolve_surrogate_keys(transactions, read_star(spark, data_dir))
    return resolved.select(
        *[dimension.id for dimension in DIMENSIONS], *FACT_VALUE_COLUMNS
    )


def _merged(spark: SparkSession, data_dir: str, dimension: Dimension) -> DataFrame:
    tables = TableSet(spark, new_location(spark, dimension.table))
    tables.create(dimension.table, TABLE_SCHEMAS[dimension.table])
    tables.attach(dimension.table, table_path(data_dir, dimension.table))
    return loading.merge_dimension(
        tables, dimension, cleansing.clean_transactions(read_lines(spark, data_dir))
    )


def upsert_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after inserting the batch's new purchase dates. Existing IDs are preserved."""
    return _merged(spark, data_dir, DATE)


def upsert_dim_cardholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardholder dimension after inserting the batch's new cards. Existing IDs are preserved."""
    return _merged(spark, data_dir, CARD)


def upsert_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category dimension after inserting the batch's new categories. Existing IDs are preserved."""
    return _merged(spark, data_dir, CATEGORY)


def upsert_dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant dimension after inserting the batch's new descriptions. Existing IDs are preserved."""
    return _merged(spark, data_dir, MERCHANT)
