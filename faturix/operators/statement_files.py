"""Parse and profile statement files represented as rows of ``arquivo_origem`` and ``conteudo``."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faturix.functions import statement_format as fmt
from faturix.operators.joins import skew_aware_join, ensure_size_estimate
from faturix.schema import STATEMENT_FIELDS

# Prefix of every error message caused by malformed file content.
MALFORMED_ERROR_PREFIX = "Malformed statement"


def raise_malformed_error(reason: str) -> Column:
    """Return an expression that fails the job with an error naming the row's source file."""
    return F.raise_error(
        F.concat(
            F.lit(f"{MALFORMED_ERROR_PREFIX} "), "arquivo_origem", F.lit(f": {reason}")
        )
    )


@cache
def header_columns() -> tuple[Column, Column]:
    """Derive each standard field's 1-based position (0 if missing) and the field count from column ``names``."""
    positions = F.array(
        *[F.array_position("names", field).cast("int") for field in STATEMENT_FIELDS]
    )
    return positions.alias("places"), F.size("names").alias("width")


@cache
def _line_columns() -> list[Column]:
    return [
        fmt.missing_as_null(F.col(field)).alias(field) for field in STATEMENT_FIELDS
    ]


@cache
def _field_parsing_exprs() -> tuple[Column, Column, Column]:
    record = F.col("record")
    field_count_check = F.when(
        F.size("fields") > F.col("width"),
        raise_malformed_error("a record has more fields than the header"),
    )
    unquoted = F.when(
        record.contains('"'), F.transform("fields", fmt.unquote)
    ).otherwise(F.col("fields"))
    return (
        F.explode(F.array(fmt.split_fields(record))),
        field_count_check.otherwise(True),
        unquoted,
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse rows of ``arquivo_origem``, ``record`` and the file's :func:`header_columns` into raw lines.

    The field count check is a filter so that column pruning cannot remove it. The fields come from
    a single-row explode, which prevents Spark from splitting the record again for that filter.
    """
    fields, field_count_check, unquoted = _field_parsing_exprs()
    tokenized = (
        records.withColumn("fields", fields)
        .where(field_count_check)
        .withColumn("fields", unquoted)
    )
    field_exprs = [
        f"get(fields, places[{index}] - 1) AS {field}"
        for index, field in enumerate(STATEMENT_FIELDS)
    ]
    return tokenized.selectExpr("arquivo_origem", *field_exprs).select(
        "arquivo_origem", *_line_columns()
    )


@cache
def _record_and_header_exprs() -> tuple[Column, Column]:
    return fmt.split_records(fmt.decode(F.col("conteudo"))), fmt.parse_header_record(
        F.get("records", 0)
    )


def _with_records(files: DataFrame) -> DataFrame:
    records, header_names = _record_and_header_exprs()
    return files.withColumn("records", records).withColumn("names", header_names)


def parse_statements(files: DataFrame) -> DataFrame:
    """Parse each file into one raw line per record, mapping columns by the file's own header.

    No shuffle is required. An unclosed quote or a record with more fields than the header fails the job.
    """
    has_unclosed_quote = fmt.has_unclosed_quote(F.try_element_at("records", F.lit(-1)))
    data_records = F.when(
        has_unclosed_quote, raise_malformed_error("a quote is never closed")
    ).otherwise(F.slice("records", 2, F.size("records")))
    with_headers = _with_records(files).select(
        "arquivo_origem", "records", *header_columns()
    )
    return parse_records(
        with_headers.select(
            "arquivo_origem", "places", "width", F.explode(data_records).alias("record")
        )
    )


def describe_headers(files: DataFrame) -> DataFrame:
    """Return one row per header field of each statement, with the standard name it maps to, if any."""
    statements = files.where(fmt.is_statement_filename(F.col("arquivo_origem")))
    with_headers = statements.withColumn(
        "record", fmt.first_record(fmt.decode(F.col("conteudo")))
    )
    header_fields = F.when(F.col("record") != "", fmt.split_fields(F.col("record")))
    return (
        with_headers.select("arquivo_origem", F.posexplode(header_fields))
        .select(
            "arquivo_origem",
            (F.col("pos") + 1).alias("position"),
            fmt.unquote(F.col("col")).alias("header"),
        )
        .withColumn("column_name", fmt.normalize_header(F.col("header")))
        .withColumn("known", fmt.canonical_field_name(F.col("header")).isNotNull())
    )


def profile_files(files: DataFrame) -> DataFrame:
    """Profile each file's encoding, header and record lengths. Malformed content never fails the job."""
    content = F.col("conteudo")
    field_counts = F.transform(
        "records", lambda record: F.size(fmt.split_fields(record))
    )
    missing_fields = F.array_except(
        F.lit(list(STATEMENT_FIELDS)), F.coalesce("names", F.array())
    )
    return (
        _with_records(files)
        .withColumn("widths", field_counts)
        .select(
            "arquivo_origem",
            fmt.is_statement_filename(F.col("arquivo_origem")).alias("name_matches"),
            F.length(content).cast("long").alias("size_bytes"),
            F.when(fmt.is_utf8(content), "utf-8")
            .otherwise("latin-1")
            .alias("encoding"),
            fmt.has_bom(content).alias("has_bom"),
            F.expr("coalesce(get(widths, 0), 0) AS header_fields"),
            F.size(missing_fields).alias("missing_columns"),
            F.expr("greatest(size(widths) - 1L, 0L) AS records"),
            F.expr(
                "bigint(size(filter(widths, width -> width < widths[0]))) AS short_records"
            ),
            F.expr(
                "bigint(size(filter(widths, width -> width > widths[0]))) AS long_records"
            ),
        )
    )


def plan_load(files: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each file's incremental load action and the earlier file it duplicates, if any.

    Contents are compared by SHA-256, so only 32 bytes per file are shuffled instead of the full content.
    """
    is_statement = fmt.is_statement_filename(F.col("arquivo_origem"))
    digest = F.when(is_statement, F.unhex(F.sha2("conteudo", 256)))
    digests = ensure_size_estimate(
        files.select("arquivo_origem", "recebido_em", digest.alias("digest"))
    )
    earliest_file = F.min(F.struct("recebido_em", "arquivo_origem"))["arquivo_origem"]
    originals = digests.groupBy("digest").agg(
        earliest_file.alias("original"), F.count("*").alias("twins")
    )
    fact_counts = facts.groupBy("arquivo_origem").agg(
        F.count("*").alias("stored_facts")
    )
    return (
        skew_aware_join(digests, originals.where("twins > 1"), ["digest"], "left")
        .join(fact_counts, "arquivo_origem", "left")
        .select(
            "arquivo_origem",
            F.when(~is_statement, "ignore")
            .when(F.col("stored_facts") > 0, "skip")
            .otherwise("load")
            .alias("action"),
            F.coalesce("stored_facts", F.lit(0)).alias("stored_facts"),
            F.nullif("original", "arquivo_origem").alias("copy_of"),
        )
    )
