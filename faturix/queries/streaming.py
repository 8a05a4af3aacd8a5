"""Queries that replay a table through a streaming job, with restarts, and return the job's output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faturix.operators.load_effects import get_inserted_facts
from faturix.queries.loading import warehouse_copy
from faturix.runtime.scratch import new_location
from faturix.schema import DATE, FACTS, SELECTIONS, STATEMENT_FILES, STATEMENT_LINES
from faturix.sources.table_set import TableSet
from faturix.sources.tables import read_star, read_table
from faturix.sources.warehouse import Warehouse
from faturix.streaming import ingestion, monitors
from faturix.streaming.replay import replay_archive, replay_rows


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[..., StreamingQuery],
    **static_inputs
) -> TableSet:
    """Replay ``table`` through ``job`` with ``static_inputs`` and return the job's output tables."""
    location = new_location(spark, "stream")
    replay_rows(
        read_table(spark, data_dir, table),
        partial(job, location=location, **static_inputs),
    )
    return TableSet(spark, location)


def stream_load_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived files into a watched directory, loading each once; return the inserted facts."""
    landing_dir = new_location(spark, "statements")
    warehouse = warehouse_copy(spark, data_dir)
    archive_df = read_table(spark, data_dir, STATEMENT_FILES)
    replay_archive(
        archive_df,
        landing_dir,
        lambda: ingestion.watch_statements(spark, landing_dir, warehouse.location),
    )
    return get_inserted_facts(
        Warehouse(spark, warehouse.location).star(), warehouse.free_ids(FACTS)
    )


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transactions table from a stream of raw lines, where fees may arrive before their purchase."""
    tables = _replay_stream(
        spark, data_dir, STATEMENT_LINES, ingestion.keep_transactions_clean
    )
    return ingestion.read_current_transactions(tables)


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend from a stream of facts."""
    dates_df = read_table(spark, data_dir, DATE.table)
    tables = _replay_stream(
        spark, data_dir, FACTS, monitors.keep_monthly_trend, dates=dates_df
    )
    return tables.read(monitors.MONTHLY_TREND).orderBy("ano", "mes")


def stream_slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each dashboard selection from a stream of facts."""
    star = read_star(spark, data_dir)
    selections_df = read_table(spark, data_dir, SELECTIONS)
    tables = _replay_stream(
        spark,
        data_dir,
        FACTS,
        monitors.keep_dashboard_kpis,
        star=star,
        selections=selections_df,
    )
    return tables.read(monitors.KPIS).drop("total_compras")


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per group of duplicates in a stream of facts."""
    alerts_df = monitors.read_current_alerts(
        _replay_stream(spark, data_dir, FACTS, monitors.alert_on_duplicates)
    )
    return alerts_df.select("first_id", "last_id", "grupo.*", "facts")


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival metrics from a stream of statement files."""
    return _replay_stream(
        spark, data_dir, STATEMENT_FILES, monitors.monitor_arrivals
    ).read(monitors.ARRIVALS)
