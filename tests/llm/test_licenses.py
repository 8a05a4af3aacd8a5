"""Tests for the licence scan: exact phrase matches against a Python reference, and fuzzy notice matching."""

import random
import re

import pytest

from faturix.llm import queries, queries_sql
from faturix.llm.licenses import NOTICES, Template, find_notices, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PYTHON_NODES,
    make_docs_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_rows

PHRASES = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}


def expected_phrase_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = {
        i: label
        for i in range(len(words))
        for label, phrase in PHRASES.items()
        if words[i : i + len(phrase)] == phrase
    }
    labels = ",".join(sorted({*matches.values()}))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_finds_all_phrase_occurrences_in_edge_case_rows(spark):
    rng = random.Random(9)
    parts = [
        "cc",
        "CC by",
        "by",
        "general",
        "Public license",
        "all rights",
        "ALL",
        "reserved",
        "reservéd",
        "x",
    ]
    texts = [
        "".join(part + rng.choice(" -_\n\xa0") for part in rng.choices(parts, k=12))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by " * 20_000,
        generate_prose(rng, 100_000) + " All rights reserved",
        "cc by",
        "cc by",
        "x cc by",
    ]
    ids = [rng.choice([None, 1, i]) for i in range(len(texts) - 3)] + [2] * 3
    docs = with_conflicting_columns(
        make_docs_df(spark, texts, ids), "words", "label", "score", "row", "width"
    )
    expected = [
        (doc_id, *expected_phrase_matches(text)) for doc_id, text in zip(ids, texts)
    ]
    assert_rows(scan_licenses(docs).drop("labels", "score"), expected)


def test_detects_notices_embedded_in_prose_without_false_positives(spark):
    rng = random.Random(10)
    texts = [
        f"{generate_prose(rng, 20)} {notice.text}. {generate_prose(rng, 20)}"
        for notice in NOTICES
    ]
    negatives = [
        "It is subject to the terms of the lease.",
        "Released under the old rules, free of charge.",
    ]
    negatives.append(generate_prose(rng, 999))
    rows = sorted(scan_licenses(make_docs_df(spark, texts + negatives)).collect())
    for row, notice in zip(rows, NOTICES):
        assert {*row.labels.split(",")} == {
            notice.label,
            *row.base_labels.split(","),
        } - {""} and row.score == 1
    assert [(row.labels, row.score) for row in rows[len(texts) :]] == [("", 0)] * len(
        negatives
    )


def test_merges_only_nearby_alignment_diagonals(spark):
    template = Template("own", "a b c d e f g h i j k l", marker="a b", min_score=0.8)
    texts = [
        "x a b c d new e f g h j k l",
        "a b c d e f " + "x " * 9 + "g h i j k l",
        "c d e f g h i j k l",
    ]
    assert_rows(
        find_notices(make_docs_df(spark, texts), [template]),
        [(0, "own", False, 1, 13, 11 / 12)],
    )


def test_template_must_contain_marker(spark):
    with pytest.raises(ValueError, match="marker"):
        find_notices(make_docs_df(spark, []), [Template("own", "a b c", marker="d")])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_docs_df(spark, [])).isEmpty()


def test_full_corpus_matches_sql_without_python_udfs(spark, larger_dir, capsys):
    result_df = queries.license_scan(spark, larger_dir)
    assert_matches_sql(
        result_df.drop("labels", "score"), larger_dir, queries_sql.LICENSE_PHRASES
    )
    result_df.explain()
    assert not PYTHON_NODES.search(capsys.readouterr().out)
