"""Queries over the raw ``statement_lines`` batch: individual cleansing steps, the full pipeline and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from faturix.operators import balances, cleansing, reconciliation
from faturix.runtime.scratch import new_location
from faturix.sources.table_set import TableSet, publish_table
from faturix.sources.tables import read_lines

JUDGED_LINES = "linhas_julgadas"
AUDIT = "auditoria"


def clean_transactions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return typed transactions, excluding blank rows, invalid dates, bill payments and FX fees.

    The batch is classified once and published with an :data:`AUDIT` table that counts the rows read, dropped and kept.
    """
    tables = TableSet(spark, location or new_location(spark, "cleansing"))
    classified_df = tables.replace(
        JUDGED_LINES,
        cleansing.classify_lines(read_lines(spark, data_dir)).drop("original"),
    )
    tables.replace(AUDIT, cleansing.audit(classified_df))
    tables.publish()
    return cleansing.get_valid_lines(classified_df)


def drop_fx_fees_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed transactions, detecting FX fees per card so a USD purchase never flags another cardholder's lines."""
    return cleansing.clean_transactions(
        read_lines(spark, data_dir), cleansing.FEE_GROUP_KEYS_PER_CARD
    )


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines, excluding those that contained only delimiters."""
    return cleansing.drop_blank_rows(read_lines(spark, data_dir))


def drop_bill_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines, excluding payments of previous bills."""
    return cleansing.drop_bill_payments(read_lines(spark, data_dir))


def parse_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid purchase date with its raw string and its calendar attributes in Portuguese."""
    dates_df = read_lines(spark, data_dir).selectExpr(
        "arquivo_origem", "data_compra AS raw_date", "data_compra"
    )
    return cleansing.parse_purchase_dates(dates_df)


def normalize_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the five text fields of each line, fill in default labels and uppercase merchant names."""
    return cleansing.normalize_text_fields(read_lines(spark, data_dir)).select(
        "arquivo_origem",
        "nome_titular",
        "final_cartao",
        "categoria",
        "descricao",
        "parcela",
    )


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's amounts and exchange rate as both raw strings and exact decimals."""
    raw_exprs = ("valor_brl AS raw_brl", "valor_usd AS raw_usd", "cotacao AS raw_rate")
    amounts_df = read_lines(spark, data_dir).selectExpr(
        "arquivo_origem", *raw_exprs, "valor_brl", "valor_usd", "cotacao"
    )
    return cleansing.normalize_amounts(amounts_df)


def split_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's installment text with the parsed installment number and installment count."""
    lines_df = cleansing.normalize_text_fields(read_lines(spark, data_dir))
    return cleansing.split_installments(lines_df.select("arquivo_origem", "parcela"))


def rejected_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the rejected lines, with their raw values and rejection reason, to a quarantine table and return it."""
    rejected_df = cleansing.get_rejected_lines(
        cleansing.classify_lines(read_lines(spark, data_dir))
    )
    return publish_table(
        rejected_df, location or new_location(spark, "quarantine"), "linhas_rejeitadas"
    )


def cleansing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with counts of the lines read, dropped by each rule and kept."""
    return cleansing.audit(cleansing.classify_lines(read_lines(spark, data_dir)))


def statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount loaded into the warehouse and the amount dropped by each rule, per statement."""
    return reconciliation.compute_statement_totals(read_lines(spark, data_dir))


def carry_statement_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement with its previous statement, payments, charges and running balance."""
    return balances.compute_running_balances(read_lines(spark, data_dir))


def fee_drift_between_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each statement's FX fee detection when loaded alone and when loaded with all other statements."""
    return reconciliation.compute_fee_drift(read_lines(spark, data_dir))


def foreign_purchase_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign purchase costs including FX fees, with the effective exchange rate."""
    return reconciliation.compute_foreign_purchase_costs(read_lines(spark, data_dir))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile unparseable dates, amounts and installments by format pattern and frequency."""
    return reconciliation.profile_unparseable_values(read_lines(spark, data_dir))
