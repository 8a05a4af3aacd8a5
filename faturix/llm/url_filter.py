"""URL filtering using only DataFrame functions.

Explicit allow/block rules take precedence. Other URLs are classified by gradient-boosted trees on lexical features.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faturix.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from faturix.llm.columns import ascii_lower, evaluate_once, sanitize_text
from faturix.operators.joins import skew_aware_join
from faturix.runtime.scratch import materialize, workspace

ALLOW, BLOCK = "allow", "block"

# Pseudo-count (in URLs) used to smooth each suffix's block rate towards the overall rate.
SUFFIX_PRIOR_WEIGHT = 50

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SUFFIX_FEATURES = ("suffix_block_rate", "suffix_share")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, 2)


def host_has_term(url: Column | str, terms: Sequence[str]) -> Column:
    """Check whether any of the lowercase ``terms`` is a whole word in the host. A weak label for unlabelled URLs."""
    return (
        extract_host(url).rlike(
            f"(?<![a-z])(?:{'|'.join(map(re.escape, terms))})(?![a-z])"
        )
        if terms
        else F.lit(False)
    )


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of ``text``, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    return F.when(text == "", 0.0).otherwise(
        F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term)
    )


def _lexical_features() -> dict[str, Column]:
    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count_matches(query, r"[^&;]+"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "suffix_length": F.length("suffix"),
        "extension_length": F.length(F.regexp_extract(path, r"\.([^./]*+)$", 1)),
    }


def _extract_url_features(urls: DataFrame, passthrough: Column) -> DataFrame:
    """Return the components and lexical features of each ``url``, with ``passthrough`` as the ``carried`` column."""
    url_parts = evaluate_once(
        url=sanitize_text("url"), host=extract_host("url"), path=extract_path("url")
    )
    parsed = urls.select(passthrough.alias("carried"), url_parts).withColumn(
        "suffix", F.substring_index("host", ".", -1)
    )
    return parsed.withColumns(_lexical_features())


@dataclass(frozen=True)
class SuffixStatistics:
    """Relative frequency and smoothed block rate of each host suffix (top-level domain) in the labelled URLs."""

    table: DataFrame
    overall_rate: float

    @classmethod
    def of(cls, examples: DataFrame) -> "SuffixStatistics":
        n_urls, n_blocked = examples.agg(F.count("*"), F.count_if("blocked")).first()
        overall_rate = n_blocked / max(n_urls, 1)
        smoothed_rate = (F.count_if("blocked") + SUFFIX_PRIOR_WEIGHT * overall_rate) / (
            F.count("*") + SUFFIX_PRIOR_WEIGHT
        )
        stats = examples.groupBy("suffix").agg(
            smoothed_rate, F.count("*") / max(n_urls, 1)
        )
        return cls(materialize(stats.toDF("suffix", *_SUFFIX_FEATURES)), overall_rate)

    def add_to(self, urls: DataFrame) -> DataFrame:
        defaults = dict(zip(_SUFFIX_FEATURES, (self.overall_rate, 0.0)))
        return skew_aware_join(urls, self.table, ["suffix"], "left").fillna(defaults)


@dataclass(frozen=True)
class UrlModel:
    suffixes: SuffixStatistics
    trees: BoostedTrees


def train_url_model(
    labelled_urls: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train on all rows of ``url`` and a boolean ``blocked`` label. Null labels are dropped; duplicates are kept."""
    examples = _extract_url_features(
        labelled_urls.where("blocked IS NOT NULL"), F.col("blocked")
    )
    examples = examples.withColumnRenamed("carried", "blocked")
    suffix_stats = SuffixStatistics.of(examples)
    feature_columns = [*_lexical_features(), *_SUFFIX_FEATURES]
    with workspace(labelled_urls.sparkSession, "boosting"):
        training_data = materialize(
            suffix_stats.add_to(examples).select("blocked", *feature_columns)
        )
        return UrlModel(
            suffix_stats, fit_trees(training_data, feature_columns, "blocked", config)
        )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    candidates = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {verdict!r}")
        is_match = F.concat(F.lit("."), "host").endswith(
            ascii_lower(F.lit(f".{host}"))
        ) & F.col("path").startswith(path)
        candidates.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each page's ``url``.

    The longest matching rule sets the verdict. If none matches, ``rule`` is null and URLs scoring above
    ``threshold`` are blocked, so a model trained without labels allows everything. A null URL is treated as empty.
    Duplicate rows and rows with a null id are classified normally. Empty input produces empty output.
    """
    scored = model.suffixes.add_to(
        _extract_url_features(pages, F.col("page_id"))
    ).select(
        "carried",
        "host",
        "path",
        evaluate_once(
            rule=_longest_matching_rule(rules), block_score=model.trees.probability()
        ),
    )
    return scored.select(
        F.col("carried").alias("page_id"),
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce(
            "rule.verdict",
            F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW),
        ).alias("verdict"),
        "block_score",
    )
