"""Expressions for parsing the installment field and bucketing installment counts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase values that denote a single-installment purchase.
SINGLE_INSTALLMENT_VALUES = ("única", "unica", "1", "")

# Inclusive upper bounds of the buckets between the single-installment bucket and the open-ended last one.
BUCKET_UPPER_BOUNDS = (3, 6, 12)

# Fast path: 75% of rows have this value, and an equality check is much cheaper than lowercasing accented text.
_SINGLE_INSTALLMENT_LABEL = "Única"
_INSTALLMENT_PATTERN = r"(?U)^([0-9]+)\s*/\s*([0-9]+)"


def installment_columns(text: Column) -> dict[str, Column]:
    """Parse cleaned installment text into ``num_parcela`` and ``total_parcelas``, or null if unparseable.

    The numbers are not validated, so values such as '5/3' and '0/0' still reach the quality checks.
    """
    is_single_installment = (text == _SINGLE_INSTALLMENT_LABEL) | F.lower(text).isin(
        *SINGLE_INSTALLMENT_VALUES
    )

    def extract_number(group: int) -> Column:
        digits = F.regexp_extract(text, _INSTALLMENT_PATTERN, group)
        return F.when(text.contains("/"), digits.try_cast("int")).when(
            is_single_installment, 1
        )

    return {"num_parcela": extract_number(1), "total_parcelas": extract_number(2)}


def bucket_index(installment_count: Column) -> Column:
    """Return 0 for a single installment, otherwise 1 to 4 per :data:`BUCKET_UPPER_BOUNDS`. Counts below 1 map to 1."""
    bucket = F.when(installment_count == 1, 0)
    for index, upper_bound in enumerate(BUCKET_UPPER_BOUNDS, start=1):
        bucket = bucket.when(installment_count <= upper_bound, index)
    return bucket.when(installment_count.isNotNull(), len(BUCKET_UPPER_BOUNDS) + 1)


def bucket_label(bucket: Column, labels: Sequence[str]) -> Column:
    """Return the label for a :func:`bucket_index` value."""
    return F.get(F.lit(list(labels)), bucket)
