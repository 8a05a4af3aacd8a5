"""Load credit-card statements into a warehouse, validate the data and run reports."""

import argparse
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from faturix.operators import cleansing, dashboard
from faturix.operators.star import StarSchema
from faturix.plans import loading, reporting
from faturix.plans.dashboard import refresh
from faturix.plans.repair import repair_warehouse
from faturix.plans.validation import validate
from faturix.runtime.session import build_session
from faturix.schema import EXPECTED_YEARS
from faturix.sources.database import Database
from faturix.sources.statements import MalformedStatementError
from faturix.sources.warehouse import Warehouse
from faturix.streaming.ingestion import watch_statements

FEE_GROUPS = {
    "batch": cleansing.FEE_GROUP_KEYS,
    "file": cleansing.FEE_GROUP_KEYS_PER_FILE,
    "card": cleansing.FEE_GROUP_KEYS_PER_CARD,
}


def _get_database(url: str | None = None) -> Database:
    database = Database.from_environment(
        {**os.environ, "DB_URL": url} if url else os.environ
    )
    if database is None:
        raise FileNotFoundError("Set DB_URL or DB_HOST to name the database.")
    return database


def _open_star_schema(spark: SparkSession, args: argparse.Namespace) -> StarSchema:
    """Open the star schema for a read-only command, from either a database or a warehouse."""
    if args.warehouse is None:
        return _get_database(args.database).read_star(spark)
    return Warehouse.existing(spark, args.warehouse).star()


def _show(title: str, df: DataFrame, max_rows: int) -> None:
    print(f"\n{title}")
    df.show(max_rows, truncate=False)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a full or incremental load of a folder of statements into the warehouse."""
    result = loading.load_statements(
        spark,
        args.folder,
        args.warehouse,
        loading.INCREMENTAL_MODE if args.incremental else loading.FULL_MODE,
        skip_summary=args.skip_summary,
        fee_group=FEE_GROUPS[args.fees_per],
    )
    if not result.changed:
        print("Nothing to load; the warehouse is unchanged.")
    for label, value in {**(result.audit or {}), **(result.summary or {})}.items():
        print(f"{label}: {value}")
    return 0


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Watch a folder and ingest each statement exactly once."""
    watch_statements(spark, args.folder, args.warehouse, args.every).awaitTermination()
    return 0


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the quality checks. The exit code is 1 if any fails or cannot run."""
    validation = validate(_open_star_schema(spark, args), years=tuple(args.years))
    _show("Quality checks", validation.to_frame(spark), len(validation.findings))
    print("Passed" if validation.passed else "Failed")
    return 0 if validation.passed else 1


def _run_report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the quality checks, then the selected reports. The exit code is 1 if a report cannot run."""
    run = reporting.run_reports(
        _open_star_schema(spark, args),
        args.name,
        args.export,
        preview_rows=args.max_rows,
    )
    _show(
        "Quality checks", run.validation.to_frame(spark), len(run.validation.findings)
    )
    succeeded = [
        outcome for outcome in run.outcomes.values() if outcome.rows is not None
    ]
    for outcome in succeeded:
        if outcome.preview is not None:
            _show(
                f"{outcome.name}: {outcome.description}", outcome.preview, args.max_rows
            )
    _show(
        "Reports",
        run.to_log(spark).where("kind = 'report'").drop("kind", "expected"),
        len(run.outcomes),
    )
    return 0 if len(succeeded) == len(run.outcomes) else 1


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compute the dashboard panels for the selected filters."""
    refreshed = refresh(
        _open_star_schema(spark, args),
        args.holder,
        args.category,
        *args.years,
        args.top,
        args.publish,
    )
    _show(
        "kpis",
        dashboard.format_kpi_cards(refreshed.panels["kpis"]).drop("id_filtro"),
        len(dashboard.KPI_CARDS),
    )
    for name, panel_df in refreshed.panels.items():
        if name != "kpis":
            _show(name, panel_df.drop("id_filtro"), args.max_rows)
    return 0


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a SQL query against the five star schema tables."""
    _show(
        "Result",
        _open_star_schema(spark, args).sql(args.text, dict(args.param)),
        args.max_rows,
    )
    return 0


def _run_copy(spark: SparkSession, args: argparse.Namespace) -> int:
    """Copy the five star schema tables to the database configured by DB_URL, or by DB_HOST, DB_PORT and DB_NAME."""
    _get_database().write_star(Warehouse.existing(spark, args.warehouse).star())
    return 0


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> int:
    """Quarantine orphaned facts, facts outside the expected years, exact duplicates and unused dimension members."""
    repair = repair_warehouse(spark, args.warehouse, tuple(args.years))
    _show(
        "Rows",
        repair.outcomes()
        .groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome"),
        20,
    )
    _show(
        "Quality checks",
        repair.validation.to_frame(spark),
        len(repair.validation.findings),
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faturix", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler,
        *,
        reads_folder: bool = False,
        read_only: bool = False,
        shows_rows: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if reads_folder:
            subparser.add_argument("folder", help="where the Fatura_*.csv files are")
        if read_only:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "warehouse", nargs="?", help="where the warehouse is"
            )
            source_group.add_argument(
                "--database",
                nargs="?",
                const="",
                metavar="JDBC_URL",
                help="read this database, or the environment's",
            )
        else:
            subparser.add_argument("warehouse", help="where the warehouse is")
        if shows_rows:
            subparser.add_argument(
                "--max-rows", type=int, default=20, help="rows to print of each result"
            )
        return subparser

    years_kwargs = {"nargs": 2, "type": int, "metavar": ("FIRST", "LAST")}

    subparser = add_command("load", _run_load, reads_folder=True)
    subparser.add_argument(
        "--incremental", action="store_true", help="add only the files not loaded yet"
    )
    subparser.add_argument(
        "--skip-summary",
        action="store_true",
        help="don't summarise the warehouse afterwards",
    )
    subparser.add_argument(
        "--fees-per",
        choices=FEE_GROUPS,
        default="batch",
        help="how far a dollar line makes fees",
    )

    subparser = add_command("watch", _run_watch, reads_folder=True)
    subparser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; by default, catch up and end",
    )

    for subparser in (
        add_command("validate", _run_validate, read_only=True),
        add_command("repair", _run_repair),
    ):
        subparser.add_argument(
            "--years",
            default=EXPECTED_YEARS,
            help="in which purchases are expected",
            **years_kwargs,
        )

    subparser = add_command("report", _run_report, read_only=True, shows_rows=True)
    subparser.add_argument(
        "--name",
        action="append",
        choices=reporting.REPORTS,
        help="a report to run; by default all",
    )
    subparser.add_argument(
        "--export", metavar="FOLDER", help="write each report there as CSV"
    )

    subparser = add_command(
        "dashboard", _run_dashboard, read_only=True, shows_rows=True
    )
    default_filters = dashboard.Selection()
    subparser.add_argument(
        "--holder",
        action="append",
        default=[],
        help="a holder to include; by default all",
    )
    subparser.add_argument(
        "--category",
        action="append",
        default=[],
        help="a category to include; by default all",
    )
    subparser.add_argument(
        "--years",
        default=(default_filters.first_year, default_filters.last_year),
        **years_kwargs,
    )
    subparser.add_argument(
        "--top",
        type=int,
        default=default_filters.top_n,
        help="how many merchants to list",
    )
    subparser.add_argument(
        "--publish", metavar="LOCATION", help="store the panels and filter lists there"
    )

    subparser = add_command("sql", _run_sql, read_only=True, shows_rows=True)
    subparser.add_argument("text", help="the query; :name stands for a parameter")
    subparser.add_argument(
        "--param", action="append", nargs=2, default=[], metavar=("NAME", "VALUE")
    )

    add_command("copy", _run_copy)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 2 if the input is missing or malformed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        return args.run(build_session(), args)
    except (AnalysisException, FileNotFoundError, MalformedStatementError) as error:
        print(error, file=sys.stderr)
        return 2
