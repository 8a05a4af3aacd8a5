"""Streaming reports and data quality checks, updated as facts and files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faturix.functions.dates import to_utc_date
from faturix.functions.statement_format import (
    is_statement_filename,
    parse_statement_date,
)
from faturix.operators import dashboard
from faturix.operators.joins import find_missing_rows, skew_aware_join
from faturix.operators.quality import DUPLICATE_KEY
from faturix.operators.reports import aggregate_monthly_totals
from faturix.operators.star import StarSchema
from faturix.runtime.scratch import materialize
from faturix.schema import CARD, CATEGORY, DATE, FACTS
from faturix.sources.table_set import TableSet
from faturix.streaming.sink import maintain_tables

MONTHLY_TREND = "evolucao_mensal"
ARRIVALS = "chegadas"
KPIS = "kpis"
_ALERTS = "duplicatas"
_COUNTED_MEMBERS = "membros_contados"

# Each shuffle partition gets its own state store and files, so use few when state is one row per day or month.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}

# Use RocksDB, since state with one row per distinct fact won't fit on the JVM heap.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _maintain_calendar_table(
    totals_df: DataFrame, table: str, location: str, every: str | None
) -> StreamingQuery:
    return maintain_tables(
        totals_df,
        location,
        lambda df, tables: tables.replace(table, df),
        "complete",
        every,
        _SMALL_STATE_CONF,
    )


def keep_monthly_trend(
    facts: DataFrame, dates: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly totals in :data:`MONTHLY_TREND`. State is one row per month, which late-arriving facts update."""
    return _maintain_calendar_table(
        aggregate_monthly_totals(skew_aware_join(facts, dates, [DATE.id])),
        MONTHLY_TREND,
        location,
        every,
    )


def monitor_arrivals(
    files: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain :data:`ARRIVALS` with the file count, total bytes, ignored file count and maximum delay per UTC day."""
    filename = F.col("arquivo_origem")
    arrival_day = to_utc_date(F.col("recebido_em"))
    daily_stats_df = files.groupBy(arrival_day.alias("arrival_day")).agg(
        F.count("*").alias("files"),
        F.sum(F.length("conteudo")).alias("size_bytes"),
        F.count_if(~is_statement_filename(filename)).alias("ignored_files"),
        F.max(
            F.when(
                is_statement_filename(filename),
                F.datediff(arrival_day, parse_statement_date(filename)),
            )
        ).alias("max_delay_days"),
    )
    return _maintain_calendar_table(daily_stats_df, ARRIVALS, location, every)


def read_current_alerts(tables: TableSet) -> DataFrame:
    """Return the latest :func:`alert_on_duplicates` row per group. Groups only grow, so min/max give the latest values."""
    agg_exprs = [
        F.min("first_id").alias("first_id"),
        *(F.max(name).alias(name) for name in ("last_id", "facts")),
    ]
    return tables.read(_ALERTS).groupBy("grupo").agg(*agg_exprs)


def alert_on_duplicates(
    facts: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Detect duplicate facts, however far apart they arrive. :func:`read_current_alerts` returns one row per group.

    Each micro-batch appends the groups it updated.
    The ``grupo`` column holds the duplicate key as a struct, which makes comparisons null-safe.
    """
    groups_df = facts.groupBy(F.struct(*DUPLICATE_KEY).alias("grupo")).agg(
        F.min("id_transacao").alias("first_id"),
        F.max("id_transacao").alias("last_id"),
        F.count("*").alias("facts"),
    )
    return maintain_tables(
        groups_df.where("facts > 1"),
        location,
        lambda updates_df, tables: tables.append(_ALERTS, updates_df),
        "update",
        every,
        _LARGE_STATE_CONF,
        compact=lambda tables: tables.replace(_ALERTS, read_current_alerts(tables)),
    )


def _count_new_members(slices_df: DataFrame, tables: TableSet) -> DataFrame:
    """Record the cards and categories that are new to each selection and return a count of one for each."""
    unpivot_expr = f"stack(2, true, {CARD.id}, false, {CATEGORY.id}) AS (is_card, id)"
    members_df = slices_df.selectExpr("id_filtro", unpivot_expr).distinct()
    if _COUNTED_MEMBERS in tables:
        members_df = find_missing_rows(tables.read(_COUNTED_MEMBERS), members_df)
    return tables.append(_COUNTED_MEMBERS, members_df).selectExpr(
        "id_filtro",
        "bigint(is_card) AS total_titulares",
        "bigint(NOT is_card) AS categorias_ativas",
    )


def _update_kpis(slices_df: DataFrame, selections: DataFrame, tables: TableSet) -> None:
    materialized_df = materialize(slices_df)
    partial_aggs_df = materialized_df.unionByName(
        _count_new_members(materialized_df, tables), allowMissingColumns=True
    )
    if KPIS in tables:
        partial_aggs_df = partial_aggs_df.unionByName(
            tables.read(KPIS), allowMissingColumns=True
        )
    distinct_counts = F.sum("total_titulares"), F.sum("categorias_ativas")
    tables.replace(
        KPIS, dashboard.combine_kpis(partial_aggs_df, selections, *distinct_counts)
    )


def keep_dashboard_kpis(
    facts: DataFrame,
    star: StarSchema,
    selections: DataFrame,
    location: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update :data:`KPIS` for each filter selection, using the dimensions of ``star``.

    Each micro-batch's sums are added to the stored totals, so earlier facts are never rescanned. Distinct
    counts stay exact because a separate table tracks the cards and categories already counted per selection.
    """

    def apply_batch(batch_df: DataFrame, tables: TableSet) -> None:
        _update_kpis(
            dashboard.aggregate_slices(star.replacing({FACTS: batch_df}), selections),
            selections,
            tables,
        )

    return maintain_tables(facts, location, apply_batch, every=every)
