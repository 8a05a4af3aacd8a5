"""Tests for the quality rules: metrics against a Python reference, and per-source thresholds."""

import random
import re
from collections import Counter

from faturix.llm import queries, queries_sql
from faturix.llm.quality_rules import (
    evaluate_quality_rules,
    filter_by_quality_rules,
    compute_text_metrics,
)
from faturix.runtime.frames import create_local_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    PYTHON_NODES,
    make_docs_df,
    generate_junk,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.build import read_table_rows
from tests.support.compare import assert_matches_sql, assert_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return *counts, len(words) < 10 or 100 * n_repeated > 20 * len(words)


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(17)
    parts = ["a ", "a ", "b ", "A\t", "<é>\n", "\n", " \r\n", "a\n"]
    repeated_text = "a b c d e " * 2
    boundary_texts = [
        repeated_text + " ".join(map(str, range(n_unique))) for n_unique in (39, 40)
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_prose(rng, 100_000),
        "x " * 100_000,
        repeated_text,
        repeated_text,
    ]
    ids = [rng.choice([None, 1, i]) for i in range(len(texts))]
    result_df = evaluate_quality_rules(
        with_conflicting_columns(
            make_docs_df(spark, texts, ids), "words", "key", "n_words", "kept", "group"
        )
    )
    assert_rows(
        result_df.drop("kept", "outliers"),
        [
            (doc_id, *expected_quality_metrics(text or ""))
            for doc_id, text in zip(ids, texts)
        ],
    )
    assert result_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(
    spark, no_broadcast
):
    rng = random.Random(18)
    inliers = [
        (generate_prose(rng, 150), lang, "web")
        for lang in ("en", None)
        for _ in range(200)
    ]
    inliers += [(generate_junk(rng, "symbols"), "en", None) for _ in range(40)] + [
        (generate_junk(rng, "symbols"), "rare", "web")
    ]
    outliers = [
        (generate_junk(rng, "symbols"), *group)
        for group in [("en", "web"), (None, "web"), ("en", "tiny")]
    ]
    outliers += [
        (generate_junk(rng, "shouting"), "en", "web"),
        (" ".join(f"{n}" * 20 for n in range(99)), "en", "web"),
    ]
    docs = create_local_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(outliers + inliers)],
        DOCUMENTS_SCHEMA,
    )
    rejected_df = (
        evaluate_quality_rules(docs).where("NOT kept").select("doc_id", "outliers")
    )
    assert_rows(
        rejected_df,
        enumerate([*["word_length,symbols"] * 2, "symbols", "capitals", "word_length"]),
    )


def test_rows_with_duplicate_ids_are_filtered_independently(spark):
    valid_text = generate_prose(random.Random(19), 50)
    docs = with_conflicting_columns(
        make_docs_df(
            spark,
            [valid_text, valid_text, "short", valid_text, None],
            [1, 1, 1, None, None],
        ),
        "key",
        "row",
        "kept",
    )
    filtered_df = filter_by_quality_rules(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(filtered_df, docs.where(docs.text == valid_text).collect())


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality_rules(make_docs_df(spark, [])).isEmpty()


def test_full_corpus_matches_sql_and_labels_without_python_udfs(
    spark, larger_dir, capsys
):
    result_df = queries.quality_verdicts(spark, larger_dir)
    assert_matches_sql(
        result_df.drop("kept", "outliers"), larger_dir, queries_sql.QUALITY_COUNTS
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(larger_dir, "labels")
    }
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in result_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)

    for df in (
        result_df,
        compute_text_metrics(queries.read_corpus_table(spark, larger_dir)),
    ):
        df.explain()
    assert not PYTHON_NODES.search(capsys.readouterr().out)
