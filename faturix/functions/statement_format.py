"""Expressions for parsing a statement file's name, encoding, records, fields and header.

Spark's CSV source applies one encoding and one column order to a whole scan, but both vary between
statements. These expressions detect them per file, so all files can be read in a single scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faturix.functions.text import strip

FILENAME_PREFIX = "Fatura_"
FILENAME_SUFFIX = ".csv"
FILENAME_GLOB = f"{FILENAME_PREFIX}*{FILENAME_SUFFIX}"

BOM = b"\xef\xbb\xbf"

# Header aliases that issuers use for each canonical field, stripped and lowercased.
HEADER_ALIASES = {
    "data_compra": ("data de compra",),
    "nome_titular": ("nome no cartão", "nome no cartao"),
    "final_cartao": ("final do cartão", "final do cartao"),
    "categoria": ("categoria",),
    "descricao": ("descrição", "descricao"),
    "parcela": ("parcela",),
    "valor_usd": ("valor (em us$)", "valor (em us|", "valor em us$"),
    "cotacao": ("cotação (em r$)", "cotacao (em r$)", "cotação", "cotacao"),
    "valor_brl": ("valor (em r$)", "valor em r$", "valor (em r|"),
}

# Null markers written by spreadsheets and export tools.
MISSING_VALUES = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A quote is special only as a field's first character. All quantifiers are possessive, so matching
# takes linear time and constant stack space regardless of field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT_PATTERN = r"(?:[^;\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+{_UNQUOTED_CONTENT_PATTERN}'
_CLOSED_FIELD_PATTERN = (
    rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){_UNQUOTED_CONTENT_PATTERN}'
)
_NEXT_RECORD_PATTERN = (
    rf"\n(?![ \t]*+(?:\r?\n|\z))({_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+)"
)


def is_statement_filename(filename: Column) -> Column:
    """Return whether ``filename`` matches :data:`FILENAME_GLOB` (case-sensitive)."""
    return filename.startswith(FILENAME_PREFIX) & filename.endswith(FILENAME_SUFFIX)


def parse_statement_date(filename: Column) -> Column:
    """Parse the yyyy-mm-dd date after the filename prefix, returning null if it is missing or invalid."""
    pattern = rf"^{FILENAME_PREFIX}((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})"
    return F.regexp_extract(filename, pattern, 1).try_cast("date")


def is_utf8(content: Column) -> Column:
    """Return whether ``content`` is entirely valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def has_bom(content: Column) -> Column:
    """Return whether ``content`` starts with the UTF-8 byte order mark (BOM)."""
    return F.substring(content, 1, len(BOM)) == F.lit(BOM)


def decode(content: Column) -> Column:
    """Decode a file as UTF-8, dropping any BOM. Fall back to Latin-1 for the whole file if any byte is invalid."""
    without_bom = F.when(
        has_bom(content), F.substr(content, F.lit(len(BOM) + 1))
    ).otherwise(content)
    return F.when(is_utf8(content), without_bom.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def split_records(text: Column) -> Column:
    """Split file text into records, skipping blank lines. An unclosed quote extends to the end of the text."""
    return F.regexp_extract_all(
        F.concat(F.lit("\n"), text), F.lit(_NEXT_RECORD_PATTERN), 1
    )


def first_record(text: Column) -> Column:
    """Return the first record as defined by :func:`split_records`, or an empty string if there is none."""
    return F.regexp_extract(F.concat(F.lit("\n"), text), _NEXT_RECORD_PATTERN, 1)


def has_unclosed_quote(record: Column) -> Column:
    """Return whether the record's last field has an unclosed quote."""
    return record.contains('"') & ~record.rlike(
        rf"\A{_CLOSED_FIELD_PATTERN}(?:;{_CLOSED_FIELD_PATTERN})*+\z"
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(";"), record), F.lit(f";({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ";")
    )


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is kept as is."""
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def missing_as_null(value: Column) -> Column:
    """Convert empty strings and :data:`MISSING_VALUES` to null."""
    return F.when(~value.isin("", *MISSING_VALUES), value)


def canonical_field_name(header: Column) -> Column:
    """Map an unquoted header to its canonical field name, or null if it is not in :data:`HEADER_ALIASES`."""
    alias_pairs = ";".join(
        f"{alias}={field}"
        for field, aliases in HEADER_ALIASES.items()
        for alias in aliases
    )
    return F.try_element_at(
        F.str_to_map(F.lit(alias_pairs), F.lit(";"), F.lit("=")), F.lower(strip(header))
    )


def normalize_header(header: Column) -> Column:
    """Return a header's :func:`canonical_field_name`, falling back to its stripped, lowercased text."""
    return F.coalesce(canonical_field_name(header), F.lower(strip(header)))


def parse_header_record(header_record: Column) -> Column:
    """Return the :func:`canonical_field_name` of each field in a header record, in file order."""
    return F.transform(
        split_fields(header_record), lambda field: canonical_field_name(unquote(field))
    )
