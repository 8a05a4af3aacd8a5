"""Streaming ingestion and cleansing of incoming statements."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faturix.operators import cleansing
from faturix.operators.ranking import with_running_total
from faturix.plans.loading import load_new_files
from faturix.runtime import files
from faturix.runtime.scratch import materialize, workspace
from faturix.sources.statements import StatementFolder
from faturix.sources.table_set import TableSet
from faturix.streaming import sink

_LINES = "transacoes"
_USD_GROUPS = "grupos_em_dolar"
_WATCH_PROGRESS = "_arrivals"


def _split_into_batches(
    listing_df: DataFrame, max_files: int | None
) -> Iterator[DataFrame]:
    """Yield the listing in batches of at most ``max_files`` files. An empty listing yields no batches."""
    n_files = listing_df.count()
    if max_files and n_files > max_files:
        numbered_df = materialize(
            with_running_total(listing_df, ["arquivo_origem"], "size")
        )
        for offset in range(0, n_files, max_files):
            yield numbered_df.where(
                numbered_df["position"].between(offset + 1, offset + max_files)
            ).select(*listing_df.columns)
    elif n_files:
        yield listing_df


def watch_statements(
    spark: SparkSession,
    folder: str,
    location: str,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Load each new statement in ``folder`` into the warehouse at ``location`` exactly once.

    A file's facts are committed together with its name, so replaying a micro-batch is idempotent.
    FX fees are matched within each file, so results don't depend on which files arrive together.
    ``max_files`` limits the number of files loaded per commit.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with workspace(spark, "arrivals") as scratch_dir:
            path = files.join(scratch_dir, "listing")
            batch_df.write.parquet(path)
            # Read back with the caller's session, since AQE is disabled in a stateful stream's session.
            listing_df = spark.read.schema(batch_df.schema).parquet(files.literal(path))
            for chunk_df in _split_into_batches(listing_df, max_files):
                source = StatementFolder(spark, folder, listing=chunk_df)
                load_new_files(
                    source, location, fee_group=cleansing.FEE_GROUP_KEYS_PER_FILE
                )

    arrivals_df = StatementFolder(spark, folder).arrivals()
    return sink.start(
        arrivals_df.writeStream.foreachBatch(process_batch),
        files.join(location, _WATCH_PROGRESS),
        every,
    )


def _append_lines(raw_df: DataFrame, tables: TableSet) -> None:
    lines_df = materialize(cleansing.parse_and_validate_lines(raw_df).drop("original"))
    usd_groups_df = tables.append(
        _USD_GROUPS, cleansing.get_usd_purchase_groups(lines_df)
    )
    tables.append(
        _LINES,
        cleansing.flag_fx_fees(lines_df, usd_groups_df).where(
            cleansing.is_valid_line()
        ),
    )


def _read_lines_with_fee_flags(tables: TableSet) -> DataFrame:
    return cleansing.flag_fx_fees(
        tables.read(_LINES), tables.read(_USD_GROUPS).distinct()
    )


def _drop_fees(tables: TableSet) -> None:
    tables.replace(_USD_GROUPS, tables.read(_USD_GROUPS).distinct())
    tables.replace(
        _LINES, _read_lines_with_fee_flags(tables).where(cleansing.is_valid_line())
    )


def keep_transactions_clean(
    lines: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally clean raw ``lines`` so :func:`read_current_transactions` matches a batch run over all input so far.

    Each micro-batch appends its valid lines and USD purchase groups without reading existing data. An FX fee whose
    purchase arrived in another micro-batch is filtered out on read and removed from the table at the next compaction.
    """
    return sink.maintain_tables(
        lines, location, _append_lines, every=every, compact=_drop_fees
    )


def read_current_transactions(tables: TableSet) -> DataFrame:
    """Read the valid transactions from the tables maintained by :func:`keep_transactions_clean`."""
    return cleansing.get_valid_lines(_read_lines_with_fee_flags(tables))
