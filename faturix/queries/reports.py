"""The twelve standard reports, plus CSV export, ad hoc SQL and database export for the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faturix.operators import reports
from faturix.operators.quality import QualityCheck
from faturix.operators.star import StarSchema
from faturix.plans import reporting
from faturix.runtime.scratch import new_location
from faturix.sources.database import Database
from faturix.sources.tables import read_star

# Query for ``StarSchema.sql``: quarterly activity in a date range, excluding one category. It pre-aggregates
# the facts before joining the two growing dimensions, and salts hot merchant keys by card to reduce skew.
QUARTERLY_ACTIVITY = """
WITH busiest AS (
    SELECT id_estabelecimento, 256 AS salts FROM fato_transacao
    GROUP BY id_estabelecimento ORDER BY count(*) DESC, id_estabelecimento LIMIT 100
), totals AS (
    SELECT ano, trimestre, id_titular, id_estabelecimento, pmod(hash(id_titular), coalesce(salts, 1)) AS salt,
           count(*) AS facts, sum(valor_brl) AS net
    FROM fato_transacao JOIN dim_data USING (id_data) JOIN dim_categoria USING (id_categoria)
    LEFT JOIN busiest USING (id_estabelecimento)
    WHERE data BETWEEN :inicio AND :fim AND nome_categoria <> :excluida
    GROUP BY ano, trimestre, id_titular, id_estabelecimento, salts
), merchants AS (
    SELECT id_estabelecimento, nome_estabelecimento, explode(sequence(0, coalesce(salts, 1) - 1)) AS salt
    FROM dim_estabelecimento LEFT JOIN busiest USING (id_estabelecimento)
)
SELECT ano, trimestre, sum(facts) AS total_transacoes, count(DISTINCT nome_titular) AS holders,
       count(DISTINCT nome_estabelecimento) AS merchants, CAST(sum(net) AS DECIMAL(25, 2)) AS net_brl
FROM totals JOIN dim_titular USING (id_titular) JOIN merchants USING (id_estabelecimento, salt)
GROUP BY ano, trimestre
"""


def spend_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend, average purchase amount, and first and last purchase dates per card."""
    return reports.spend_by_card(read_star(spark, data_dir))


def spend_by_holder_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per cardholder, across all their cards."""
    return reports.spend_by_holder_month(read_star(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by spend and their share of total spend."""
    return reports.top_categories(read_star(spark, data_dir))


def categories_by_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by cardholder and category."""
    return reports.categories_by_holder(read_star(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net spend, average amount and refunds by month."""
    return reports.monthly_trend(read_star(spark, data_dir))


def holder_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cardholders by purchase amounts and distinct category and merchant counts."""
    return reports.holder_comparison(read_star(spark, data_dir))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 merchants by spend, with the distinct card count for each."""
    return reports.top_merchants(read_star(spark, data_dir))


def installment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of purchases across single-payment and installment bands."""
    return reports.installment_mix(read_star(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of purchases by day of week."""
    return reports.weekday_profile(read_star(spark, data_dir))


def refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund totals and first and last refund dates by cardholder and category."""
    return reports.refunds(read_star(spark, data_dir))


def international_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD spend and average exchange rate by cardholder and category."""
    return reports.international_spend(read_star(spark, data_dir))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's twelve KPIs."""
    return reports.compute_kpis(read_star(spark, data_dir))


def run_reports(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate the warehouse and export all twelve reports; return each one's header, size and status."""
    run = reporting.run_reports(
        read_star(spark, data_dir), export_to=location or new_location(spark, "reports")
    )
    return run.to_frame(spark)


def export_report_csv(
    spark: SparkSession,
    data_dir: str,
    name: str = "categorias_por_titular",
    location: str | None = None,
) -> DataFrame:
    """Export one report as a spreadsheet-compatible CSV and return the rows read back from it."""
    return reporting.export_report(
        read_star(spark, data_dir), name, location or new_location(spark, "reports")
    )


def warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    text: str | None = None,
    parameters: dict | None = None,
) -> DataFrame:
    """Run SQL with named parameters on the five warehouse tables; defaults to :data:`QUARTERLY_ACTIVITY`."""
    if text is None:
        defaults = {
            "inicio": date(2025, 1, 1),
            "fim": date(2026, 12, 31),
            "excluida": "Gás e Galão d'Água",
        }
        text = QUARTERLY_ACTIVITY
        parameters = {**defaults, **(parameters or {})}
    return read_star(spark, data_dir).sql(text, parameters)


def _round_trip_database(
    spark: SparkSession, data_dir: str, database: Database | None
) -> StarSchema:
    database = database or Database.from_environment() or Database.embedded(spark)
    database.write_star(read_star(spark, data_dir))
    return database.read_star(spark)


def warehouse_database_copy(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Copy the star schema to a relational database and read back all facts joined to their dimensions.

    Uses ``database`` if given, then the one configured in the environment, then an embedded database.
    """
    return _round_trip_database(spark, data_dir, database).described_facts()


def report_from_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    location: str | None = None,
) -> DataFrame:
    """Copy the star schema to a database, validate the copy and export all reports from it; return the run log.

    An extra quality check expects ``tabela_ausente`` to be empty. If the table is missing, the log reports it.
    """
    star = _round_trip_database(spark, data_dir, database)
    missing_table_check = QualityCheck(
        "Tabela ausente",
        lambda tables: tables.table("tabela_ausente"),
        F.count("*"),
        expected=0,
    )
    run = reporting.run_reports(
        star,
        export_to=location or new_location(spark, "reports"),
        extra_checks=[missing_table_check],
    )
    return run.to_log(spark)
