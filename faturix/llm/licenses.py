"""Detect license notices by diagonal voting, using only native DataFrame functions.

Each word n-gram in a text is hashed and joined to an index of template n-grams on that hash.
Each match votes for a *diagonal*: its position in the text minus its position in the template. An exact copy
puts all votes on one diagonal, while an inserted or deleted word shifts later votes to an adjacent one. Nearby
diagonals are merged into a span, whose words are then verified against the template.

Templates are broadcast and only matches are shuffled, keyed by document, so common notices do not cause skew.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faturix.llm.columns import (
    ascii_lower,
    evaluate_once,
    create_literal_df,
    sanitize_text,
)

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
# Maximum gap between merged diagonals, further capped at a third of the template's length.
MAX_DRIFT = 4


@dataclass(frozen=True)
class Template:
    """A license notice template. A span matches if it covers all of ``marker`` and scores at least ``min_score``.

    The score is the number of matched template words divided by the template or span length, whichever is
    greater. A template without a marker requires an exact phrase match.
    """

    label: str
    text: str
    marker: str | None = None
    min_score: float = 0.6


PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Standard boilerplate from common licenses and their headers.
NOTICES = (
    Template(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        "affero",
        0.5,
    ),
    Template(
        "apache",
        "Licensed under the Apache License, Version 2.0",
        "apache license",
        0.5,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "source and binary forms",
    ),
    Template(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        "attribution",
        0.5,
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc", 0.4),
    Template("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc by nd", 0.4),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa", 0.4),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication", "cc0", 0.4),
    Template(
        "gpl",
        "This work is licensed under the GNU General Public License, version 3",
        "gnu general",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
        "gnu",
    ),
    Template(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        "lesser",
        0.5,
    ),
    Template("mit", "Released under the MIT License", "mit license"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "free of charge",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "mozilla",
        0.4,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
)

TEMPLATES = PHRASES + NOTICES

_ROW_KEY_COLUMNS = ("doc_id", "text_hash")


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _build_template_record(template_id: int, template: Template) -> dict:
    words = _tokenize(template.text)
    marker = _tokenize(template.marker or template.text)
    marker_starts = [
        start
        for start in range(len(words))
        if words[start : start + len(marker)] == marker
    ]
    if not marker or not marker_starts:
        raise ValueError(f"{template} needs words, with its marker among them")
    is_exact = template.marker is None
    return {
        "template": template_id,
        "label": template.label,
        "exact": is_exact,
        "wording": words,
        "marker": list(range(marker_starts[0], marker_starts[0] + len(marker))),
        "width": min(NGRAM_SIZE, len(words)),
        "drift": 0 if is_exact else min(MAX_DRIFT, len(words) // 3),
        "min_score": 1.0 if is_exact else float(template.min_score),
    }


def _match_ngrams(
    docs: DataFrame, templates: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Join text and template n-grams on hash, returning each ``gram``, its ``place`` and template position ``at``."""
    ngram_index = templates.selectExpr(
        "*", "explode(sequence(0, size(wording) - width)) AS at"
    ).selectExpr(
        "xxhash64(slice(wording, at + 1, width)) AS hash", "template", "at", "drift"
    )
    words = F.regexp_extract_all(
        ascii_lower(sanitize_text("text")), F.lit(WORD_PATTERN), 0
    )
    return (
        docs.select("doc_id", evaluate_once(text_hash=F.xxhash64("text"), words=words))
        .select("*", F.explode(F.lit(ngram_sizes)).alias("width"))
        .where("size(words) >= width")
        .selectExpr("*", "explode(sequence(0, size(words) - width)) AS place")
        .selectExpr(
            *_ROW_KEY_COLUMNS, "place", "slice(words, place + 1, width) AS gram"
        )
        .join(F.broadcast(ngram_index), F.xxhash64("gram") == F.col("hash"))
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into spans and collect the ``votes`` for each span."""
    diagonals = votes.groupBy(
        *_ROW_KEY_COLUMNS, "template", "drift", F.expr("place - at AS diagonal")
    ).agg(F.collect_set(F.struct("place", "at", "gram")).alias("votes"))
    window = Window.partitionBy(*_ROW_KEY_COLUMNS, "template").orderBy("diagonal")
    is_new_span = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift")
    with_span_ids = diagonals.withColumn("apart", is_new_span).withColumn(
        "span", F.count_if("apart").over(window)
    )
    return with_span_ids.groupBy(*_ROW_KEY_COLUMNS, "template", "span").agg(
        F.flatten(F.collect_list("votes")).alias("votes")
    )


def _verify_spans(spans: DataFrame, templates: DataFrame) -> DataFrame:
    """Keep spans that cover enough of the template, comparing the actual words to rule out hash collisions."""
    verified_votes = F.expr(
        "filter(votes, vote -> vote.gram = slice(wording, vote.at + 1, width))"
    )
    coverage_columns = evaluate_once(
        covered=F.expr(
            "array_distinct(flatten(transform(proven, vote -> sequence(vote.at, vote.at + width - 1))))"
        ),
        start_word=F.expr("bigint(array_min(proven.place))"),
        end_word=F.expr("bigint(array_max(proven.place) + width)"),
    )
    return (
        spans.join(F.broadcast(templates), "template")
        .select("*", evaluate_once(proven=verified_votes))
        .select("*", coverage_columns)
        .withColumn(
            "score",
            F.expr("size(covered) / greatest(size(wording), end_word - start_word)"),
        )
        .where("score >= min_score AND size(array_except(marker, covered)) = 0")
        .select(*_ROW_KEY_COLUMNS, "label", "exact", "start_word", "end_word", "score")
    )


def _find_matching_spans(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    if not templates:
        raise ValueError("A licence scan needs at least one template")
    records = [
        _build_template_record(template_id, template)
        for template_id, template in enumerate(templates)
    ]
    templates_df = create_literal_df(docs.sparkSession, records)
    ngram_sizes = sorted({record["width"] for record in records})
    return _verify_spans(
        _merge_diagonals(_match_ngrams(docs, templates_df, ngram_sizes)), templates_df
    )


def find_notices(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return one row per notice with its ``doc_id``, ``label``, ``exact`` phrase flag, ``score`` and word range.

    The range is zero-based, from ``start_word`` (inclusive) to ``end_word`` (exclusive). Matching ignores ASCII
    case. Null and empty texts have no notices, and notices in duplicate rows are reported once.
    """
    return _find_matching_spans(docs, templates).drop("text_hash")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Summarize :func:`find_notices` for each row, including duplicates and rows with a null id.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` hold the count, first and last start positions, and
    labels of exact phrase matches. ``labels`` and ``score`` hold the labels and maximum score across all notices.
    Texts without notices, including null or empty ones, get zeros, null positions and empty labels.
    """

    def concat_distinct(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    phrase_start = F.when(F.col("exact"), F.col("start_word"))
    notice_summaries = (
        _find_matching_spans(docs, templates)
        .groupBy(F.struct(*_ROW_KEY_COLUMNS).alias("row"))
        .agg(
            F.count(phrase_start).alias("n_base"),
            F.min(phrase_start).alias("first_word"),
            F.max(phrase_start).alias("last_word"),
            concat_distinct(F.when(F.col("exact"), F.col("label"))).alias(
                "base_labels"
            ),
            concat_distinct(F.col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    word_counts = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row"),
        "doc_id",
        F.regexp_count(sanitize_text("text"), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0}
    return (
        word_counts.join(notice_summaries, "row", "left").drop("row").fillna(defaults)
    )
