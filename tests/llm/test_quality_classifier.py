"""Tests for the quality classifier on held-out documents and edge cases."""

import random
import tracemalloc
import zlib

import numpy as np
import pytest

from faturix.llm import queries
from faturix.llm.quality_classifier import (
    TrainingConfig,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from faturix.runtime.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_junk,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.build import read_table_rows
from tests.support.compare import assert_rows

LABELS_SCHEMA = "doc_id long, quality int"
JUNK_KINDS = ["symbols", "shouting", "menu", "stutter"]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(12)
    return [(generate_prose(rng, 100), 1) for _ in range(120)] + [
        (generate_junk(rng, kind), 0) for kind in JUNK_KINDS * 10
    ]


@pytest.fixture(scope="module")
def train(spark, examples):
    def train_model(
        extra_texts=(), extra_labels=(), settings=TrainingConfig(), partitions=1
    ):
        docs = make_docs_df(
            spark, [*(text for text, _ in examples), *extra_texts]
        ).repartition(partitions)
        labels = create_local_df(
            spark,
            [*enumerate(label for _, label in examples), *extra_labels],
            LABELS_SCHEMA,
        )
        return train_quality_model(
            with_conflicting_columns(docs, "label", "quality", "draw"), labels, settings
        )

    return train_model


def test_classifies_held_out_documents_accurately(spark, larger_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(larger_dir, "labels")
    }
    rows = queries.quality_scores(spark, larger_dir).collect()
    ids = [row["doc_id"] for row in read_table_rows(larger_dir, "documents")]
    assert_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in ids],
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0
    assert all(
        zlib.crc32(b"%d" % row.doc_id) % 3 != 1
        for row in queries.training_labels(spark, larger_dir).collect()
    )


def test_scores_edge_cases_and_does_not_truncate_long_text(spark, train):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 2000) + generate_junk(rng, "symbols") * 1500,
        "twice",
        "twice",
    ]
    rows = score_quality(
        with_conflicting_columns(
            make_docs_df(spark, texts, [None] * len(texts)), "score"
        ),
        train(),
    ).collect()
    assert len(rows) == len(texts) and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert rows[0] == rows[1] and rows[-1] == rows[-2] and rows[-3].predicted == 0


def test_filter_keeps_high_quality_rows_and_preserves_columns(spark, train):
    rng, model = random.Random(14), train()
    texts = [
        generate_prose(rng, 20),
        generate_prose(rng, 900),
        *(generate_junk(rng, kind) for kind in JUNK_KINDS),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, texts), "score")
    assert_rows(
        filter_by_quality_score(docs, model), docs.where("doc_id < 2").collect()
    )
    assert filter_by_quality_score(make_docs_df(spark, []), model).isEmpty()


def test_training_is_unaffected_by_invalid_labels_oversized_texts_and_partitioning(
    train, examples
):
    n = len(examples)
    settings = TrainingConfig(max_bytes=10**6)
    ignored_labels = [
        (None, 0),
        (n, None),
        (n + 1, 0),
        (n + 1, 1),
        (n + 2, 7),
        (n + 3, 0),
        (n + 99, 0),
        (0, 1),
    ]
    model = train(
        ["null", "contradictory", "unknown", "x" * (10**6 + 1)],
        ignored_labels,
        settings,
        partitions=5,
    )
    assert np.array_equal(model.embeddings, train(settings=settings).embeddings)


def test_empty_training_set_keeps_all_documents(spark):
    docs = make_docs_df(spark, EDGE_CASE_TEXTS)
    model = train_quality_model(docs, create_local_df(spark, [], LABELS_SCHEMA))
    assert {row[1:] for row in score_quality(docs, model).collect()} == {(0.5, 1)}


def test_trains_on_null_and_empty_texts(spark):
    docs = make_docs_df(spark, [None, "", "some good words"])
    model = train_quality_model(
        docs, create_local_df(spark, enumerate([0, 0, 1]), LABELS_SCHEMA)
    )
    assert_rows(score_quality(docs, model).drop("score"), enumerate([0, 0, 1]))


def test_training_peak_memory_is_bounded(spark):
    rng = random.Random(15)
    docs = make_docs_df(spark, [generate_prose(rng, 1000) for _ in range(300)])
    labels = create_local_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(300)], LABELS_SCHEMA
    )
    tracemalloc.start()
    try:
        train_quality_model(docs, labels)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 40 << 20
