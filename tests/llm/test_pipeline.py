"""Tests for the corpus pipeline, where each stage runs on the previous stage's output."""

import random

import corpus_pipeline
from faturix.runtime.frames import create_local_df
from faturix.runtime.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_docs_df,
    mutate_text,
    generate_junk,
    generate_prose,
    with_conflicting_columns,
)


def write_corpus(data_dir, docs, labels):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_local_df(
        docs.sparkSession, labels, "doc_id long, quality int"
    ).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    rng = random.Random(20)
    clean = [(n, generate_prose(rng, 200), "en", "web") for n in range(90)]
    clean += [
        (90, generate_prose(rng, 20_000), None, None),
        (None, generate_prose(rng, 200), "en", "web"),
    ]
    junk = [
        (100 + n, generate_junk(rng, kind), "en", "web")
        for n, kind in enumerate(["symbols", "shouting", "menu"] * 10)
    ]
    rule_failures = [
        (200, None, None, None),
        (201, "", "en", "web"),
        (202, "the of it", "en", "web"),
    ]
    rule_failures.append((203, generate_prose(rng, 100) * 2, "en", "web"))
    duplicates = [
        clean[0],
        (300, clean[1][1], "en", "web"),
        (301, mutate_text(rng, clean[2][1], 1), "en", "web"),
    ]
    docs = create_local_df(
        spark, clean + junk + rule_failures + duplicates, DOCUMENTS_SCHEMA
    )
    docs = with_conflicting_columns(
        docs, "score", "kept", "key", "row", "length", "offset", "_salt"
    )
    data_dir = write_corpus(
        tmp_path, docs, [(n, 1) for n in range(60)] + [(n, 0) for n in range(100, 120)]
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(
        filters,
        [clean + rule_failures + duplicates, clean + duplicates, clean],
        strict=True,
    ):
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes, name
        assert sorted((row[:4] for row in filtered_df.collect()), key=repr) == sorted(
            expected, key=repr
        ), name
        docs = filtered_df

    chunks = pack(spark, docs, data_dir).collect()
    assert {row.doc_id for row in chunks} == {row[0] for row in clean}
    assert {row.doc_id for row in chunks if row.piece} == {90}
    assert {
        (row.doc_id, row.ids) for row in corpus_pipeline.run(spark, data_dir).collect()
    } == {(row.doc_id, row.ids) for row in chunks}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, make_docs_df(spark, []), [])
    ).isEmpty()
