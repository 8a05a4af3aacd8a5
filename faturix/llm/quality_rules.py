"""Quality rules with adaptive thresholds per language and source, using only DataFrame functions.

Metrics are computed once per document. Mergeable quantile sketches estimate the quartiles of each signal per
language and source; they are built per task and merged, so a large source does not become a hot key. A document
fails if a signal lies far outside its group's quartiles (Tukey's fences). Unlike a fixed percentile, this rejects
nothing in a clean source, and it is robust as long as less than a quarter of a group has the same defect.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faturix.llm.columns import evaluate_once, sanitize_text
from faturix.operators.joins import skew_aware_join
from faturix.runtime.scratch import materialize, materialize_result

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# Base rules: shorter or more repetitive documents are rejected regardless of source.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Signal(NamedTuple):
    """A quality signal defined as a ratio of two counts. ``min_spread`` is a floor on its interquartile range."""

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.03),
    Signal("capitals", "n_capitals", "word_chars", 0.06),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.05),
)


@dataclass(frozen=True)
class OutlierConfig:
    """Outlier detection settings. Thresholds lie ``spreads`` interquartile ranges beyond the quartiles.

    They widen for documents shorter than ``steady_words``, whose ratios are noisier. A source with fewer
    than ``min_texts`` documents falls back to its language's thresholds, and a language that small has none.
    The approximate quartiles have a relative rank error of at most ``1 / accuracy``.
    """

    spreads: float = 4.0
    steady_words: int = 100
    min_texts: int = 30
    accuracy: int = 1000
    signals: tuple[Signal, ...] = SIGNALS


def _window_starts(words: Column) -> Column:
    return F.when(
        F.size(words) >= WINDOW_WORDS,
        F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1),
    )


def _sorted_windows(words: Column, hashes: Column) -> Column:
    """Return each window's 64-bit ``hash`` and ``start``, sorted by hash, or null if there are no duplicates."""
    windows = F.arrays_zip(hashes.alias("hash"), _window_starts(words).alias("start"))
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(windows)
    )


def _repeated_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = F.get(windows, index - 1)
        next_window = F.get(windows, index + 1)
        return (prev_window["hash"] == window["hash"]) | (
            next_window["hash"] == window["hash"]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps only once."""
    lengths = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
        ),
    )
    return F.coalesce(
        F.aggregate(lengths, F.lit(0), lambda total, n: total + n), F.lit(0)
    )


def _row_key() -> Column:
    """Build a join key from the id, group and text. Rows with the same key get the same result."""
    return F.struct(
        "doc_id",
        F.xxhash64(F.to_json(F.struct("lang", "source")), "text").alias("content"),
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, a row ``key``, ``lang``, ``source`` and the counts used by the rules for every row.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts words in five-word windows that occur more than once.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    words_and_lines = evaluate_once(
        words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    hashes = F.transform(
        _window_starts(words),
        lambda start: F.xxhash64(F.slice(words, start, WINDOW_WORDS)),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("starts")),
    }
    return (
        docs.select(
            "doc_id",
            _row_key().alias("key"),
            "lang",
            "source",
            sanitize_text("text").alias("text"),
        )
        .select("*", words_and_lines)
        .select("*", evaluate_once(hashes=hashes))
        .select("*", evaluate_once(windows=_sorted_windows(words, F.col("hashes"))))
        .select("*", evaluate_once(starts=_repeated_starts(F.col("windows"))))
        .select(
            "doc_id",
            "key",
            "lang",
            "source",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def _fails_base_rules() -> Column:
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )


def _with_group_key(df: DataFrame) -> DataFrame:
    """Add null-safe ``language`` and ``group`` join keys. Structs match even when their fields are null."""
    return df.withColumns(
        {"language": F.struct("lang"), "group": F.struct("lang", "source")}
    )


def compute_quartiles(
    metrics: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Compute the lower and upper ``quartiles`` of every signal for each ``group`` of language and source.

    Only documents that pass the base rules are included. Quartiles are null if the language has too few of them.
    """
    sketches = [
        F.percentile_approx(signal.value(), [0.25, 0.75], config.accuracy)
        for signal in config.signals
    ]
    quartile_struct = F.struct(
        *(sketch.alias(signal.name) for sketch, signal in zip(sketches, config.signals))
    )
    quartiles = F.when(F.count("*") >= config.min_texts, quartile_struct)
    passing = _with_group_key(metrics.where(~_fails_base_rules()))
    by_source = materialize(
        passing.groupBy("language", "group").agg(quartiles.alias("own"))
    )
    by_language = materialize(
        passing.groupBy("language").agg(quartiles.alias("pooled"))
    )
    return skew_aware_join(by_source, by_language, ["language"]).select(
        "group", F.coalesce("own", "pooled").alias("quartiles")
    )


def _is_outlier(signal: Signal, config: OutlierConfig) -> Column:
    q1, q3 = (F.col("quartiles")[signal.name][index] for index in (0, 1))
    noise_factor = F.sqrt(
        F.greatest(F.try_divide(F.lit(config.steady_words), "n_words"), F.lit(1.0))
    )
    margin = (
        config.spreads * F.greatest(q3 - q1, F.lit(signal.min_spread)) * noise_factor
    )
    return (signal.value() > q3 + margin) | (
        F.lit(signal.two_sided) & (signal.value() < q1 - margin)
    )


def _evaluate_rules(docs: DataFrame, config: OutlierConfig) -> DataFrame:
    metrics = materialize(compute_text_metrics(docs))
    quartiles = materialize(compute_quartiles(metrics, config))
    outliers = [
        F.when(_is_outlier(signal, config), signal.name) for signal in config.signals
    ]
    evaluated = skew_aware_join(
        _with_group_key(metrics), quartiles, ["group"], "left"
    ).withColumns(
        {"base_failed": _fails_base_rules(), "outliers": F.concat_ws(",", *outliers)}
    )
    return evaluated.withColumn("kept", F.expr("NOT base_failed AND outliers = ''"))


def evaluate_quality_rules(
    docs: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return ``doc_id``, :data:`COUNT_COLUMNS`, ``base_failed``, ``kept`` and ``outliers`` (signal names) per row.

    ``docs`` must also have ``lang`` and ``source``, where null is a valid grouping value. Null or empty text has no
    words and fails the base rules. A signal exactly at its threshold passes. Duplicate rows and rows with a null id
    are counted and evaluated normally. Empty input produces empty output.
    """
    return _evaluate_rules(docs, config).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def filter_by_quality_rules(
    docs: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality_rules`, preserving all columns."""
    rejected_keys = materialize_result(
        docs.sparkSession,
        "rules",
        lambda: _evaluate_rules(docs, config)
        .where("NOT kept")
        .select("key")
        .distinct(),
    )
    keyed_docs = docs.select(_row_key().alias("key"), F.struct("*").alias("row"))
    return skew_aware_join(keyed_docs, rejected_keys, ["key"], "left_anti").select(
        "row.*"
    )
