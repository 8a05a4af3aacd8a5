"""Reporting pipeline: validate the warehouse, compute reports and export them as CSV."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faturix.operators import reports
from faturix.operators.quality import QualityCheck
from faturix.operators.star import StarSchema
from faturix.plans.validation import ERROR, OK, Validation, cause_of, validate
from faturix.runtime.concurrency import run_concurrently
from faturix.runtime.frames import create_local_df
from faturix.sources.csv_export import export_csv, read_export, read_header

log = logging.getLogger(__name__)

Report = Callable[[StarSchema], DataFrame]


def _labelled_kpis(star: StarSchema) -> DataFrame:
    """The warehouse's twelve headline figures."""
    return reports.compute_kpis(star).toDF("KPI", "Valor")


# Standard reports, keyed by the name used to select a report and to name its export.
REPORTS: dict[str, Report] = {
    "gasto_titular": reports.spend_by_card,
    "gasto_titular_mensal": reports.spend_by_holder_month,
    "top_categorias": reports.top_categories,
    "categorias_por_titular": reports.categories_by_holder,
    "evolucao_mensal": reports.monthly_trend,
    "comparativo_titulares": reports.holder_comparison,
    "top_estabelecimentos": reports.top_merchants,
    "parcelamento": reports.installment_mix,
    "dia_semana": reports.weekday_profile,
    "estornos": reports.refunds,
    "internacionais": reports.international_spend,
    "kpis": _labelled_kpis,
}


@dataclass(frozen=True)
class ReportOutcome:
    """Result of one report, with its preview and export metadata. ``rows`` is the full lazy result, or None on failure."""

    name: str
    description: str
    rows: DataFrame | None = None
    preview: DataFrame | None = None
    path: str | None = None
    header: str | None = None
    row_count: int | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        return ERROR if self.rows is None else OK


@dataclass(frozen=True)
class ReportRun:
    validation: Validation
    outcomes: dict[str, ReportOutcome]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per report with its 1-based position, export metadata and status."""
        rows = [
            (outcome.name, position, outcome.header, outcome.row_count, outcome.status)
            for position, outcome in enumerate(self.outcomes.values(), start=1)
        ]
        return create_local_df(
            spark,
            rows,
            "report string, position int, header string, row_count long, status string",
        )

    def to_log(self, spark: SparkSession) -> DataFrame:
        """Return one row per check and report, with the check result or exported row count and any error."""
        check_rows = [
            ("check", name, None, actual, expected, status, error)
            for name, actual, status, expected, error in self.validation.findings
        ]
        report_rows = [
            (
                "report",
                outcome.name,
                outcome.description,
                outcome.path and str(outcome.row_count),
                None,
                outcome.status,
                outcome.error,
            )
            for outcome in self.outcomes.values()
        ]
        columns = (
            "kind",
            "name",
            "description",
            "resultado",
            "expected",
            "status",
            "error",
        )
        return create_local_df(
            spark,
            check_rows + report_rows,
            ", ".join(f"{name} string" for name in columns),
        )


def _select_reports(
    names: Sequence[str] | None, extra_reports: Mapping[str, Report] | None
) -> dict[str, Report]:
    available = {**REPORTS, **(extra_reports or {})}
    unknown = [name for name in names or () if name not in available]
    if unknown:
        raise ValueError(
            f"Unknown report {', '.join(unknown)}; choose from {', '.join(available)}"
        )
    return {name: available[name] for name in names or available}


def export_report(star: StarSchema, name: str, folder: str) -> DataFrame:
    """Export the standard report ``name`` to ``folder`` and read the export back as a DataFrame."""
    report_df = _select_reports([name], None)[name](star)
    return read_export(
        star.spark, export_csv(report_df, folder, name), report_df.schema
    )


def _get_description(name: str, report: Report) -> str:
    """Return the first line of the report's docstring, falling back to its name."""
    return (report.__doc__ or name).splitlines()[0]


def _export_and_preview(
    name: str,
    description: str,
    report_df: DataFrame,
    export_to: str | None,
    preview_rows: int,
) -> ReportOutcome:
    spark = report_df.sparkSession
    preview_df = (
        create_local_df(spark, report_df.take(preview_rows), report_df.schema)
        if preview_rows
        else None
    )
    if export_to is None:
        # Force full evaluation with a noop write so the status covers all rows, not just the preview.
        report_df.write.format("noop").mode("append").save()
        return ReportOutcome(name, description, report_df, preview_df)
    path = export_csv(report_df, export_to, name)
    row_count = read_export(spark, path, report_df.schema).count()
    log.info("Exported %d rows to %s", row_count, path)
    return ReportOutcome(
        name,
        description,
        report_df,
        preview_df,
        path,
        read_header(spark, path),
        row_count,
    )


def run_reports(
    star: StarSchema,
    names: Sequence[str] | None = None,
    export_to: str | None = None,
    *,
    preview_rows: int = 0,
    extra_reports: Mapping[str, Report] | None = None,
    extra_checks: Sequence[QualityCheck] = (),
) -> ReportRun:
    """Validate the warehouse, then run the reports in ``names`` (default: all), optionally exporting or previewing them.

    Failed checks only produce warnings, and a failing report does not stop the others.
    """

    def try_run_report(name: str, report: Report) -> ReportOutcome:
        try:
            return _export_and_preview(
                name,
                _get_description(name, report),
                report(star),
                export_to,
                preview_rows,
            )
        except Exception as error:
            log.exception("The report %s could not run", name)
            return ReportOutcome(
                name, _get_description(name, report), error=cause_of(error)
            )

    selected_reports = _select_reports(names, extra_reports)
    validation = validate(star, extra_checks)
    outcomes = run_concurrently(
        star.spark,
        [partial(try_run_report, *item) for item in selected_reports.items()],
    )
    return ReportRun(validation, {outcome.name: outcome for outcome in outcomes})
