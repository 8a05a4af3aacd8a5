"""Expressions for normalizing statement text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faturix.schema import DEFAULT_CATEGORY, DEFAULT_MERCHANT

# The code points with Unicode's White_Space property.
WHITESPACE = "".join(
    chr(code)
    for code in (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B))
    + (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)
_FIRST_BYTES, _LAST_BYTES = (
    bytes({char.encode()[index] for char in WHITESPACE}) for index in (0, -1)
)

# Placeholders that issuers use for a missing category or merchant.
PLACEHOLDERS = ("", "-")

# Merchant text that identifies the payment of an earlier bill.
BILL_PAYMENT_TEXT = "INCLUSAO DE PAGAMENTO"


def strip(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's default ``trim`` leaves tabs and non-breaking spaces."""
    # Trimming a character set is slow, and checking the first and last byte lets almost every value skip it.
    first_byte, last_byte = (
        F.substring(text.cast("binary"), pos, 1) for pos in (1, -1)
    )
    may_be_padded = F.contains(F.lit(_FIRST_BYTES), first_byte) | F.contains(
        F.lit(_LAST_BYTES), last_byte
    )
    return F.when(may_be_padded, F.btrim(text, F.lit(WHITESPACE))).otherwise(text)


def strip_or_empty(text: Column) -> Column:
    """Strip whitespace and coalesce null to an empty string."""
    return F.coalesce(strip(text), F.lit(""))


def _or_default(text: Column, default: str) -> Column:
    value = strip(text)
    for placeholder in PLACEHOLDERS:
        value = F.nullif(value, F.lit(placeholder))
    return F.coalesce(value, F.lit(default))


def category_name(text: Column) -> Column:
    """Return the stripped category name, or the default label if it is missing."""
    return _or_default(text, DEFAULT_CATEGORY)


def merchant_name(text: Column) -> Column:
    """Return the uppercased merchant name, using the default label if it is missing."""
    return F.upper(_or_default(text, DEFAULT_MERCHANT))


def is_bill_payment(merchant: Column) -> Column:
    """Return whether a :func:`merchant_name` value identifies a bill payment rather than a purchase."""
    return merchant.contains(BILL_PAYMENT_TEXT)


def alphabetical_sort_keys(column_name: str) -> list[Column]:
    """Return Unicode collation sort keys ('Ágata' before 'Bia'), breaking ties by code point."""
    return [F.collate(column_name, "UNICODE"), F.col(column_name)]


def extract_normalized_words(name: Column, digits: bool = False) -> Column:
    """Extract uppercase words with Portuguese accents removed. Words are alphabetic, or alphanumeric with ``digits``."""
    normalized = F.translate(
        F.regexp_replace(F.upper(name), r"\p{M}+", ""), "ÁÀÂÃÉÊÍÓÔÕÚÜÇ", "AAAAEEIOOOUUC"
    )
    return F.regexp_extract_all(
        normalized, F.lit(r"[\p{L}0-9]+" if digits else r"\p{L}+"), 0
    )
