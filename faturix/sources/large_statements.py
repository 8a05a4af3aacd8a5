"""Split-based parsing of statement files too large for one task, such as those of corporate accounts.

A split alone does not show whether it starts inside a quoted field. However, each line preserves,
toggles or sets the quote state, and these transitions compose. Each split is therefore reduced to one
transition, and the transitions are composed in file order to find the start state of every split.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faturix.functions import statement_format as fmt
from faturix.operators.joins import skew_aware_join
from faturix.operators.statement_files import (
    header_columns,
    parse_records,
    raise_malformed_error,
)
from faturix.runtime.scratch import materialize

_SPLIT_KEY = ["arquivo_origem", "split"]


def _cumulative_quote_state(window: WindowSpec) -> dict[str, Column]:
    """Compose quote state transitions over ``window``, up to and including the current row.

    A transition is two flags: whether a quote is open afterwards, given a closed (``from_closed``) or
    open (``from_open``) start state. The result is the last state that was set unconditionally (or the
    start state if none was), inverted once per subsequent toggle.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_closed = F.col("from_closed")
    from_open = F.col("from_open")
    is_toggled = F.count_if(from_closed & ~from_open).over(running_window) % 2 == 1
    base_state = F.last(
        F.when(from_closed == from_open, from_closed != is_toggled), ignorenulls=True
    ).over(running_window)
    return {
        "from_closed": F.coalesce(base_state, F.lit(False)) != is_toggled,
        "from_open": F.coalesce(base_state, F.lit(True)) != is_toggled,
    }


def _with_line_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add each line's cumulative quote state and the number of records ending before it in its split."""
    # Quotes and delimiters are ASCII, so decoding as Latin-1 finds them regardless of the actual encoding.
    text = F.rtrim(F.decode("bytes", "ISO-8859-1"), F.lit("\n"))
    transitions_df = lines_df.withColumns(
        {
            "from_closed": fmt.has_unclosed_quote(text),
            "from_open": ~text.contains('"')
            | fmt.has_unclosed_quote(F.concat(F.lit('"'), text)),
        }
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    cumulative_df = transitions_df.withColumns(_cumulative_quote_state(split_window))
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    return cumulative_df.withColumns(
        {
            "ends_from_closed": F.count_if(~F.col("from_closed")).over(
                preceding_window
            ),
            "ends_from_open": F.count_if(~F.col("from_open")).over(preceding_window),
        }
    )


def _compute_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute whether each split starts inside a quoted field and how many records end before it."""
    summaries_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.max_by("from_closed", "line").alias("from_closed"),
        F.max_by("from_open", "line").alias("from_open"),
        F.count_if(~F.col("from_closed")).alias("ends_from_closed"),
        F.count_if(~F.col("from_open")).alias("ends_from_open"),
    )
    file_window = Window.partitionBy("arquivo_origem").orderBy("split")
    unclosed_at_eof = F.lead("split").over(file_window).isNull() & F.col("from_closed")
    starts_open = F.when(
        unclosed_at_eof, raise_malformed_error("a quote is never closed")
    ).otherwise(F.lag("from_closed", 1, False).over(file_window))
    start_states_df = summaries_df.withColumns(
        _cumulative_quote_state(file_window)
    ).withColumn("starts_open", starts_open)
    records_before = F.sum(_ends_in_quotes()).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return start_states_df.select(
        *_SPLIT_KEY,
        "starts_open",
        F.coalesce(records_before, F.lit(0)).alias("records_before")
    )


def _ends_in_quotes() -> Column:
    return F.when(F.col("starts_open"), F.col("ends_from_open")).otherwise(
        F.col("ends_from_closed")
    )


def _detect_encoding(lines_df: DataFrame) -> DataFrame:
    """Flag each line with whether its entire file is valid UTF-8, and strip the BOM from UTF-8 files."""
    encodings_df = lines_df.groupBy("arquivo_origem").agg(
        F.bool_and(fmt.is_utf8(F.col("bytes"))).alias("utf8")
    )
    has_bom = F.expr("utf8 AND split = 0 AND line = 0") & fmt.has_bom(F.col("bytes"))
    bytes_without_bom = F.substr(
        "bytes", F.when(has_bom, len(fmt.BOM)).otherwise(0) + 1
    )
    return skew_aware_join(
        lines_df, materialize(encodings_df), ["arquivo_origem"]
    ).withColumn("bytes", bytes_without_bom)


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate lines into records, including across split boundaries, and drop blank records."""
    text = F.expr("if(utf8, string(bytes), decode(bytes, 'ISO-8859-1')) AS text")
    sorted_lines = F.array_sort(F.collect_list(F.struct("split", "line", text)))["text"]
    return (
        skew_aware_join(
            lines_df, materialize(_compute_split_start_states(lines_df)), _SPLIT_KEY
        )
        .groupBy(
            "arquivo_origem",
            (F.col("records_before") + _ends_in_quotes()).alias("number"),
        )
        .agg(
            F.regexp_replace(F.array_join(sorted_lines, ""), r"\r?\n\z", "").alias(
                "record"
            )
        )
        .where(F.btrim("record", F.lit(" \t")) != "")
    )


def parse_in_splits(lines_df: DataFrame) -> DataFrame:
    """Parse raw statement lines from the ``bytes`` of each ``line`` in each ``split``, delimited by LF only.

    The result matches parsing each file whole, but no task needs more than one split or record at a time.
    """
    records_df = materialize(
        _assemble_records(
            materialize(_with_line_quote_state(_detect_encoding(materialize(lines_df))))
        )
    )
    headers_df = records_df.groupBy("arquivo_origem").agg(
        F.min("number").alias("header_number"),
        fmt.parse_header_record(F.min_by("record", "number")).alias("names"),
    )
    headers_df = materialize(
        headers_df.select("arquivo_origem", "header_number", *header_columns())
    )
    return parse_records(
        skew_aware_join(records_df, headers_df, ["arquivo_origem"]).where(
            "number > header_number"
        )
    )
