"""Full and incremental loads of statements into the warehouse.

A load parses its lines once into a staging table, inserts new members into the four dimensions,
writes the facts and then publishes all tables atomically. The warehouse is unchanged until then,
so a load that fails or is interrupted at any point is safe to rerun.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faturix.operators import cleansing, keys
from faturix.operators.joins import ensure_size_estimate
from faturix.operators.quality import compute_load_summary
from faturix.operators.star import NATURAL_KEYS
from faturix.runtime import scratch
from faturix.runtime.concurrency import run_concurrently
from faturix.schema import CATEGORY, DATE, DIMENSIONS, FACTS, Dimension
from faturix.sources.statements import StatementFolder, StatementSource
from faturix.sources.table_set import TableSet
from faturix.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FULL_MODE = "full"
INCREMENTAL_MODE = "incremental"

# Step names passed to the ``progress`` callback as each step completes, in order.
LOAD_STEPS = ("cleaned", "dimensions", "facts", "published")

ProgressCallback = Callable[[str], None]


def _log_step(step: str) -> None:
    log.debug("Load step done: %s", step)


@dataclass(frozen=True)
class LoadResult:
    """Result of a warehouse load.

    ``audit`` counts the rows read, dropped by each rule and kept; it is None if there were no new files.
    ``summary`` holds the post-load warehouse metrics; it is None if skipped or if nothing changed.
    """

    warehouse: Warehouse
    changed: bool
    audit: dict[str, int] | None = None
    summary: dict[str, str | None] | None = None


@dataclass(frozen=True)
class _CleanBatch:
    """A cleansed batch: the ``staged`` lines, the valid ``transactions`` and their distinct dimension ``members``.

    Each transaction has a unique ``number`` in the range ``[0, numbers)``.
    """

    staged: DataFrame
    transactions: DataFrame
    members: dict[Dimension, DataFrame]
    numbers: int
    audit: dict[str, int]


def _prepare_for_staging(raw_df: DataFrame) -> DataFrame:
    """Parse raw lines and add their partition id and row index. Staging these keeps fact ids stable across retries."""
    position_cols = {
        "task": F.spark_partition_id(),
        "row": F.monotonically_increasing_id() % 2**33,
    }
    return (
        cleansing.parse_and_validate_lines(raw_df)
        .drop("original")
        .withColumns(position_cols)
    )


def _clean_staged_lines(staged_df: DataFrame, fee_group: Sequence[str]) -> _CleanBatch:
    """Cleanse the staged lines, computing the audit counts and the members of all four dimensions in one pass."""
    classified_df = cleansing.flag_fx_fees(
        staged_df,
        ensure_size_estimate(cleansing.get_usd_purchase_groups(staged_df, fee_group)),
    )
    grouping_sets = [["reason", *dim.natural_key] for dim in DIMENSIONS]
    summary_df = scratch.materialize(
        classified_df.withColumnsRenamed(keys.WAREHOUSE_COLUMN_MAPPING)
        .groupingSets(grouping_sets, "reason", *NATURAL_KEYS)
        .agg(
            F.count("*").alias("lines"),
            F.max("task").alias("task"),
            F.max("row").alias("row"),
        )
    )
    # Every line has a category, so this grouping set counts each line exactly once.
    by_category = summary_df.where(F.col(CATEGORY.natural_key[0]).isNotNull())
    upper_bounds = [
        F.expr(f"coalesce(max({name}) + 1, 0) AS {name}s") for name in ("task", "row")
    ]
    audit = (
        by_category.agg(
            *cleansing.build_audit_aggregates(F.col("lines")), *upper_bounds
        )
        .first()
        .asDict()
    )
    num_partitions = audit.pop("tasks")
    max_partition_rows = audit.pop("rows")
    log.info("Cleansing: %s", audit)

    members = {
        dim: summary_df.where(cleansing.is_valid_line())
        .select(*dim.natural_key)
        .dropna()
        for dim in DIMENSIONS
    }
    valid_df = classified_df.where(cleansing.is_valid_line()).withColumn(
        "number", F.col("row") * num_partitions + F.col("task")
    )
    return _CleanBatch(
        staged_df, valid_df, members, num_partitions * max_partition_rows, audit
    )


def _insert_new_members(
    warehouse: Warehouse, dimension: Dimension, members_df: DataFrame
) -> None:
    table = dimension.table
    new_members_df = keys.build_new_members(
        members_df, warehouse.read(table), dimension, warehouse.free_ids(table)
    )
    inserted_ids_df = warehouse.append(table, new_members_df).select(dimension.id)
    # Each date maps to a fixed id within the range, so the date dimension's range never needs to advance.
    if dimension != DATE and (
        max_id_row := inserted_ids_df.orderBy(F.desc(dimension.id)).first()
    ):
        warehouse.take_ids(table, max_id_row[0])


def _publish_batch(
    warehouse: Warehouse,
    batch: _CleanBatch,
    source_files_df: DataFrame,
    progress: ProgressCallback,
) -> LoadResult:
    """Write and publish a cleansed batch, marking the files in ``source_files_df`` as loaded."""
    progress("cleaned")
    warehouse.adopt()
    insert_tasks = [
        partial(_insert_new_members, warehouse, *item) for item in batch.members.items()
    ]
    run_concurrently(
        warehouse.spark,
        [*insert_tasks, partial(warehouse.remember_files, source_files_df)],
    )
    progress("dimensions")

    id_range = warehouse.free_ids(FACTS)
    facts_df = keys.resolve_surrogate_keys(
        batch.transactions, warehouse.star(), made_from=batch.staged
    )
    # Sort each file by date to enable data skipping for scans that filter by year.
    warehouse.append(
        FACTS,
        keys.assign_ids(
            facts_df, "number", "id_transacao", id_range
        ).sortWithinPartitions(DATE.id),
    )
    warehouse.take_ids(FACTS, id_range.first + batch.numbers - 1)
    progress("facts")

    warehouse.publish()
    progress("published")
    return LoadResult(warehouse, changed=True, audit=batch.audit)


def _with_summary(result: LoadResult) -> LoadResult:
    summary = dict(compute_load_summary(result.warehouse.star()).collect())
    log.info("Warehouse after the load: %s", summary)
    return replace(result, summary=summary)


def load_lines(
    raw_df: DataFrame,
    location: str,
    *,
    replace_reissued: bool = False,
    fee_group: Sequence[str] = cleansing.FEE_GROUP_KEYS,
    progress: ProgressCallback = _log_step,
) -> LoadResult:
    """Cleanse a batch of raw lines and atomically append it to the warehouse at ``location``.

    No files are skipped and no rows are deduplicated. With ``replace_reissued``, the existing facts of
    each source file in the batch are replaced by its new lines, which makes the load idempotent.
    """
    spark = raw_df.sparkSession
    warehouse = Warehouse.open_or_start(spark, location)
    with scratch.workspace(spark, "load"):
        batch = _clean_staged_lines(
            scratch.materialize(_prepare_for_staging(raw_df)), fee_group
        )
        if replace_reissued:
            warehouse.adopt()
            warehouse.rewrite_without(
                FACTS,
                ensure_size_estimate(batch.staged.select("arquivo_origem").distinct()),
            )
        return _publish_batch(warehouse, batch, batch.staged, progress)


def load_new_files(
    source: StatementSource,
    location: str,
    *,
    fee_group: Sequence[str] = cleansing.FEE_GROUP_KEYS,
    progress: ProgressCallback = _log_step,
) -> LoadResult:
    """Load the source files that are not yet in the warehouse. Previously loaded files are not opened."""
    warehouse = Warehouse.open_or_start(source.spark, location)
    with scratch.workspace(source.spark, "load"):
        new_files = ensure_size_estimate(warehouse.not_loaded(source.names()))
        if new_files.isEmpty():
            log.info("No statement is new")
            return LoadResult(warehouse, changed=False)
        return _publish_batch(
            warehouse,
            _clean_staged_lines(
                source.read(new_files, _prepare_for_staging), fee_group
            ),
            new_files,
            progress,
        )


def _run_full_load(
    source: StatementSource,
    location: str,
    fee_group: Sequence[str],
    progress: ProgressCallback,
) -> LoadResult:
    warehouse = Warehouse.open_or_start(source.spark, location)
    with scratch.workspace(source.spark, "load"):
        batch = _clean_staged_lines(
            source.read(convert=_prepare_for_staging), fee_group
        )
        if not batch.audit["rows_read"]:
            log.warning("The statements hold no line; the warehouse stays as it is")
            return LoadResult(warehouse, changed=False, audit=batch.audit)
        warehouse.clear()
        return _publish_batch(warehouse, batch, source.names(), progress)


def load_source(
    source: StatementSource,
    location: str,
    mode: str = FULL_MODE,
    *,
    skip_summary: bool = False,
    fee_group: Sequence[str] = cleansing.FEE_GROUP_KEYS,
    progress: ProgressCallback = _log_step,
) -> LoadResult:
    """Load statements from a folder or an archive table into the warehouse at ``location``.

    ``full`` mode overwrites the warehouse. ``incremental`` mode preserves existing rows and ids and appends
    new files. Files are tracked by name, so a modified file with a previously loaded name is skipped. All
    files read are cleansed as one batch. If the source has no statements or contains a malformed one, the
    load raises and leaves the warehouse unchanged.
    """
    if mode == FULL_MODE:
        result = _run_full_load(source, location, fee_group, progress)
    elif mode == INCREMENTAL_MODE:
        result = load_new_files(
            source, location, fee_group=fee_group, progress=progress
        )
    else:
        raise ValueError(
            f"The load mode is {FULL_MODE!r} or {INCREMENTAL_MODE!r}, not {mode!r}"
        )
    return _with_summary(result) if result.changed and not skip_summary else result


def load_statements(
    spark: SparkSession, folder: str, location: str, mode: str = FULL_MODE, **options
) -> LoadResult:
    """Load the ``Fatura_*.csv`` files of ``folder``, with the mode and options of :func:`load_source`."""
    return load_source(StatementFolder(spark, folder), location, mode, **options)


def merge_dimension(
    tables: TableSet, dimension: Dimension, transactions_df: DataFrame
) -> DataFrame:
    """Insert new members from ``transactions_df`` into a standalone dimension table, stored without facts.

    Returns the published dimension, with a null ``previous_id`` for the inserted rows.
    """
    existing_df = tables.read(dimension.table)
    id_range = keys.free_ranges(
        keys.unpivot_ids(existing_df, {dimension.table: dimension.id})
    )[dimension.table]
    members_df = keys.extract_natural_keys(transactions_df, dimension)
    tables.append(
        dimension.table,
        keys.build_new_members(members_df, existing_df, dimension, id_range),
    )
    tables.publish()
    member_id = F.col(dimension.id)
    previous_id = F.when(~member_id.between(*id_range), member_id).alias("previous_id")
    return tables.read(dimension.table).select(
        dimension.id, previous_id, *existing_df.columns[1:]
    )
