"""Tests for operators that materialize rows or assign row IDs, with task failures simulating executor loss."""

import os
import random
import subprocess
import sys
from pathlib import Path

from faturix.llm.language_model import score_texts, train_language_model
from faturix.llm.near_dedup import find_near_duplicates
from faturix.llm.packing import chunk_documents, pack_chunks
from faturix.runtime.session import build_session
from tests.llm.corpus import (
    find_connected_components,
    make_docs_df,
    mutate_text,
    generate_prose,
)
from tests.llm.test_language_model import expected_scores
from tests.llm.test_packing import count_sequences, expected_pieces
from tests.support.compare import assert_rows


def run_with_failing_tasks(checkpoint_dir):
    """Check results when every task reading the documents fails once and returns rows in a different order on retry."""
    spark = build_session(
        "local[4,3]",
        {"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": checkpoint_dir},
    )
    spark.sparkContext.setLogLevel("OFF")

    def reorder_and_fail_once(batches):
        from pyspark import TaskContext

        for batch in batches:
            yield batch.take(random.sample(range(batch.num_rows), batch.num_rows))
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")

    rng = random.Random(22)
    texts = [
        mutate_text(rng, text, rng.randrange(4))
        for text in [generate_prose(rng, 150) for _ in range(20)] * 3
    ]
    docs = make_docs_df(spark, texts)
    docs = docs.mapInArrow(reorder_and_fail_once, docs.schema)

    assert_rows(
        find_near_duplicates(docs).select("doc_id", "component_id"),
        enumerate(find_connected_components(texts, 5, "0.8")),
    )

    chunks = pack_chunks(chunk_documents(docs, capacity=200), capacity=200).collect()
    assert_rows([row[:5] for row in chunks], expected_pieces(enumerate(texts), 200))
    assert count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in chunks], 200
    ) <= len(chunks)

    scores_df = score_texts(docs, train_language_model(docs)).drop("score")
    assert_rows(
        scores_df,
        [
            (doc_id, *expected)
            for doc_id, expected in enumerate(expected_scores(texts, texts))
        ],
    )


def test_task_retries_do_not_drop_or_duplicate_rows(tmp_path):
    # Run in a subprocess because the shared Spark session does not allow task retries.
    script = (
        f"from {__name__} import run_with_failing_tasks as run; run({str(tmp_path)!r})"
    )
    env = {
        **os.environ,
        "PYTHONPATH": os.pathsep.join([str(Path(__file__).parents[2]), *sys.path]),
    }
    subprocess.run([sys.executable, "-c", script], env=env, check=True, timeout=600)
