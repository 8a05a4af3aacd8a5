"""Parse and cleanse raw string-typed statement lines into typed transactions.

Every line is parsed and then validated against four rules; ``reason`` names the first that rejects it:

``blank``
    All nine statement fields are null.
``bad_date``
    There is no valid purchase date, as on subtotals and repeated headers.
``bill_payment``
    The line pays an earlier bill, so counting it would offset real spending.
``fx_fee``
    The line has no USD amount, but another line in its *fee group* does. Issuers print the tax on a
    foreign purchase as a second line with the same date and merchant.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faturix.functions import money, text
from faturix.functions.dates import calendar_columns, purchase_date
from faturix.functions.installments import installment_columns
from faturix.operators.joins import skew_aware_join, ensure_size_estimate
from faturix.schema import RATE, STATEMENT_FIELDS

BLANK = "blank"
BAD_DATE = "bad_date"
BILL_PAYMENT = "bill_payment"
FX_FEE = "fx_fee"

# Audit column name for each rejection reason.
AUDIT_COLUMNS = {
    BLANK: "blank_rows",
    BAD_DATE: "bad_dates",
    BILL_PAYMENT: "bill_payments",
    FX_FEE: "fx_fees",
}

# The default keys suit a single household's statements. In a batch with many holders they also drop
# other holders' purchases with the same merchant and date; the per-card and per-file keys prevent this.
FEE_GROUP_KEYS = ("data_compra", "descricao")
FEE_GROUP_KEYS_PER_CARD = (*FEE_GROUP_KEYS, "nome_titular", "final_cartao")
FEE_GROUP_KEYS_PER_FILE = (*FEE_GROUP_KEYS, "arquivo_origem")

RAW_COLUMNS = ("arquivo_origem", *STATEMENT_FIELDS)
TYPED_COLUMNS = (*STATEMENT_FIELDS, "arquivo_origem", "num_parcela", "total_parcelas")


@cache
def _text_columns() -> dict[str, Column]:
    return {
        "nome_titular": text.strip_or_empty(F.col("nome_titular")),
        "final_cartao": text.strip_or_empty(F.col("final_cartao")),
        "categoria": text.category_name(F.col("categoria")),
        "descricao": text.merchant_name(F.col("descricao")),
        "parcela": text.strip_or_empty(F.col("parcela")),
    }


@cache
def _amount_columns() -> dict[str, Column]:
    return {
        "valor_brl": money.parse_amount(F.col("valor_brl")),
        "valor_usd": money.parse_amount(F.col("valor_usd")),
        "cotacao": money.parse_amount(F.col("cotacao"), RATE),
    }


@cache
def _installment_columns() -> dict[str, Column]:
    return installment_columns(F.col("parcela"))


@cache
def _purchase_date_column() -> Column:
    return purchase_date(F.col("data_compra"))


def _is_blank() -> Column:
    return F.expr(f"coalesce({', '.join(STATEMENT_FIELDS)}) IS NULL")


@cache
def _initial_drop_reason() -> Column:
    return (
        F.when(F.col("blank"), BLANK)
        .when(F.col("data_compra").isNull(), BAD_DATE)
        .when(text.is_bill_payment(F.col("descricao")), BILL_PAYMENT)
        .alias("reason")
    )


def drop_blank_rows(raw: DataFrame) -> DataFrame:
    """Drop raw lines whose statement fields are all null."""
    return raw.where(~_is_blank())


def drop_bill_payments(raw: DataFrame) -> DataFrame:
    """Drop raw lines that are bill payments."""
    return raw.where(~text.is_bill_payment(text.merchant_name(F.col("descricao"))))


def normalize_text_fields(raw: DataFrame) -> DataFrame:
    """Trim the five text fields, fill missing categories and merchants with defaults, and upper-case merchants."""
    return raw.withColumns(_text_columns())


def normalize_amounts(raw: DataFrame) -> DataFrame:
    """Parse the two amounts and the exchange rate as decimals; unparseable values become null."""
    return raw.withColumns(_amount_columns())


def split_installments(lines: DataFrame) -> DataFrame:
    """Add the installment number and count. Expects normalized text fields."""
    return lines.withColumns(_installment_columns())


def derive_calendar(lines: DataFrame) -> DataFrame:
    """Add day, month, quarter, year, weekday name and month name. Expects a parsed purchase date."""
    return lines.withColumns(calendar_columns(F.col("data_compra")))


def parse_purchase_dates(raw: DataFrame) -> DataFrame:
    """Parse the purchase date, drop lines without a valid one, and add calendar attributes."""
    parsed = raw.withColumn("data_compra", _purchase_date_column())
    return derive_calendar(parsed.where(F.col("data_compra").isNotNull()))


def parse_and_validate_lines(raw: DataFrame) -> DataFrame:
    """Parse every line and apply the three row-level validation rules.

    The ``original`` struct preserves the raw line; Spark prunes it where it isn't used.
    """
    parsed = raw.withColumns(
        {
            "original": F.struct(*RAW_COLUMNS),
            "blank": _is_blank(),
            "data_compra": _purchase_date_column(),
            **_text_columns(),
            **_amount_columns(),
        }
    )
    return split_installments(parsed).select(
        *TYPED_COLUMNS, "original", _initial_drop_reason()
    )


def is_valid_line() -> Column:
    """Return a predicate that is true for lines with no rejection reason."""
    return F.col("reason").isNull()


def get_usd_purchase_groups(
    parsed: DataFrame, fee_group: Sequence[str] = FEE_GROUP_KEYS
) -> DataFrame:
    """Return the distinct fee groups that contain a valid USD purchase."""
    # Repeat the conditions here, since filtering on ``reason`` would make this scan read all nine fields.
    is_valid = F.col("data_compra").isNotNull() & ~text.is_bill_payment(
        F.col("descricao")
    )
    return (
        parsed.where(money.is_international() & is_valid).select(*fee_group).distinct()
    )


def flag_fx_fees(
    parsed: DataFrame, usd_groups: DataFrame, output_column: str = "reason"
) -> DataFrame:
    """Write each line's reason to ``output_column``, flagging valid non-USD lines in ``usd_groups`` as FX fees.

    This joins to the distinct groups instead of using a window, so a large merchant's lines for a day
    never have to be shuffled to a single task.
    """
    joined = skew_aware_join(
        parsed,
        usd_groups.withColumn("_dollars", F.lit(True)),
        usd_groups.columns,
        "left",
    )
    fee_reason = F.when(F.col("_dollars") & money.has_no_usd_amount(), FX_FEE)
    return joined.withColumn(output_column, F.coalesce("reason", fee_reason)).drop(
        "_dollars"
    )


def classify_lines(
    raw: DataFrame, fee_group: Sequence[str] = FEE_GROUP_KEYS
) -> DataFrame:
    """Parse every line and add its rejection ``reason``, which is null for valid lines."""
    usd_groups = ensure_size_estimate(
        get_usd_purchase_groups(parse_and_validate_lines(raw), fee_group)
    )
    return flag_fx_fees(parse_and_validate_lines(raw), usd_groups)


def get_valid_lines(classified: DataFrame) -> DataFrame:
    """Return the valid lines as transactions. Duplicates are kept, as they may be repeat purchases."""
    return derive_calendar(classified.where(is_valid_line()).select(*TYPED_COLUMNS))


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw values and rejection reason."""
    return classified.where(~is_valid_line()).select("original.*", "reason")


def build_audit_aggregates(line_count: Column) -> list[Column]:
    """Build aggregates counting lines read, rejected per rule and kept, weighting each row by ``line_count``."""
    conditions = {
        "rows_read": F.lit(True),
        **{name: F.col("reason") == reason for reason, name in AUDIT_COLUMNS.items()},
        "rows_kept": is_valid_line(),
    }
    return [
        F.coalesce(F.sum(F.when(condition, line_count)), F.lit(0)).alias(name)
        for name, condition in conditions.items()
    ]


def audit(classified: DataFrame) -> DataFrame:
    """Return a single row with the counts from :func:`build_audit_aggregates`."""
    return classified.agg(*build_audit_aggregates(F.lit(1)))


def clean_transactions(
    raw: DataFrame, fee_group: Sequence[str] = FEE_GROUP_KEYS
) -> DataFrame:
    """Return the valid, typed transactions in a raw batch."""
    return get_valid_lines(classify_lines(raw, fee_group))
