"""Parsing, aggregation, division and formatting of monetary amounts. Values stay decimal until division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from faturix.schema import AMOUNT, TOTAL

# Displayed in place of a null value.
NULL_PLACEHOLDER = "—"

# Matches non-numeric characters and thousands separators (dots before a decimal comma, commas before a decimal point).
_AMOUNT_CLEANUP_PATTERN = r"[^0-9.,-]+|\.(?=[^,]*+,[^.,]*+\z)|,(?=[^.]*+\.[^.,]*+\z)"

# Fast path: domestic transactions use one of these for the USD amount and the exchange rate.
_ZERO_STRINGS = ("0", "0,00", "0.00")

_MAX_EXACT_DOUBLE_INT = 2**53


def parse_amount(text: Column, kind: DecimalType = AMOUNT) -> Column:
    """Parse a number in Brazilian ('1.234,56') or US ('1,234.56') format as a decimal.

    The last separator is the decimal mark; currency symbols and other non-numeric characters are ignored.
    The result is rounded half away from zero, and is null if the input is unparseable or overflows ``kind``.
    """
    normalized = F.replace(
        F.regexp_replace(text, _AMOUNT_CLEANUP_PATTERN, ""), F.lit(","), F.lit(".")
    )
    return F.when(text.isin(*_ZERO_STRINGS), F.lit(0).cast(kind)).otherwise(
        normalized.try_cast(kind)
    )


def is_purchase() -> Column:
    """Return whether a transaction is a purchase (positive BRL amount)."""
    return F.expr("valor_brl > 0")


def is_refund() -> Column:
    """Return whether a transaction is a refund (negative BRL amount)."""
    return F.expr("valor_brl < 0")


def is_international() -> Column:
    """Return whether a transaction is an international purchase (positive USD amount)."""
    return F.expr("valor_usd > 0")


def has_no_usd_amount() -> Column:
    """Return whether the USD amount is zero or null. This is false for USD refunds."""
    return F.expr("coalesce(valor_usd, 0) = 0")


def purchase_amount() -> Column:
    """Return the amount for purchases, or null for other rows."""
    return F.expr("CASE WHEN valor_brl > 0 THEN valor_brl END")


def refund_amount() -> Column:
    """Return the absolute amount for refunds, or null for other rows."""
    return F.expr("CASE WHEN valor_brl < 0 THEN -valor_brl END")


def additive_measures() -> list[Column]:
    """Return aggregates that can be rolled up to compute the KPIs for any union of groups."""
    return [
        F.expr("count(*) AS total_transacoes"),
        F.expr("count_if(valor_brl > 0) AS total_compras"),
        F.expr("sum(valor_brl) FILTER (WHERE valor_brl > 0) AS receita_bruta"),
        F.expr("-sum(valor_brl) FILTER (WHERE valor_brl < 0) AS total_estornos"),
        F.expr("sum(valor_brl) AS saldo_liquido"),
        F.expr("max(valor_brl) AS maior_compra"),
    ]


def zero_if_null(total: Column | str) -> Column:
    """Coalesce a null total to zero."""
    return F.coalesce(total, F.lit(0)).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def divide_as_double(total: Column, count: Column, scale: int = AMOUNT.scale) -> Column:
    """Return the double nearest to ``total / count``, where ``total`` has ``scale`` decimal places.

    Dividing two integers rounds only once. Casting the total to double first would round twice and
    could shift a mean such as 2.675 to the adjacent cent. The result is null if ``count`` is 0.
    """
    scale_factor = 10**scale
    scaled_total = total * scale_factor
    quotient = F.try_divide(scaled_total.cast("double"), count * scale_factor)
    return F.when(F.abs(scaled_total) < _MAX_EXACT_DOUBLE_INT, quotient).otherwise(
        F.try_divide(total, count).cast("double")
    )


def mean(amount: Column | str, scale: int = AMOUNT.scale) -> Column:
    """Compute the unrounded mean of a decimal column. Spark's ``avg`` keeps only four extra decimal places."""
    return divide_as_double(F.sum(amount), F.count(amount), scale)


def rounded_ratio(numerator: Column, denominator: Column, kind: DecimalType) -> Column:
    """Divide two non-negative numbers, rounding half up exactly once to the scale of ``kind``."""
    scale_factor = 10**kind.scale
    divisor = denominator.cast(TOTAL) * 2
    dividend = numerator.cast(TOTAL) * (2 * scale_factor) + denominator
    scaled_ratio = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return (scaled_ratio.cast(DecimalType(kind.precision, 0)) / scale_factor).cast(kind)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimal places."""
    return rounded_ratio(part * 100, total, DecimalType(5, 2))


def ratio(amount: Column, denominator: Column) -> Column:
    """Divide two amounts in whole cents, returning a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        (amount * 100).cast("double"), (denominator * 100).cast("double")
    )


def unrounded_percentage(part: Column, total: Column) -> Column:
    """Return the amount ``part`` as a percentage of the amount ``total``, or null if ``total`` is 0."""
    return ratio(part * 100, total)


def _format_pt_br(number: Column, scale: int) -> Column:
    return F.coalesce(
        F.translate(F.format_number(number, scale), ",.", ".,"), F.lit(NULL_PLACEHOLDER)
    )


def format_money(amount: Column) -> Column:
    """Format an amount as BRL, e.g. 'R$ 1.234,56'. It is rounded as a double, so 2.675 gives 'R$ 2,67'."""
    return F.concat(F.lit("R$ "), _format_pt_br(amount.cast("double"), 2))


def format_count(count: Column) -> Column:
    """Format a count with Brazilian thousands separators, e.g. '1.234'."""
    return _format_pt_br(count, 0)
