"""Tests for sequence packing: token IDs, sequence validity and packing efficiency."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faturix.llm import queries
from faturix.llm.packing import chunk_documents, assemble_sequences, pack_chunks
from faturix.llm.packing_plan import linear_groups, plan_packing
from faturix.runtime.frames import create_local_df
from faturix.runtime.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.build import read_table_rows
from tests.support.compare import assert_rows


def expected_pieces(documents, capacity, tokenizer_file="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    for doc_id, text in documents:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_sequences(placements, capacity):
    """Count the sequences in ``(sequence_id, offset, length)`` rows, asserting each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def expand_packing_plan(plan):
    return [
        (first_sequence + i // per_sequence, offset + i % per_sequence * length, length)
        for length, first_rank, end_rank, first_sequence, per_sequence, offset in plan
        for i in range(end_rank - first_rank)
    ]


def test_linear_groups_are_equal_sized_and_round_lengths_up():
    assert linear_groups({9: 1, 8: 3, 5: 1, 4: 1}, 2) == {
        9: {9: 1, 8: 2},
        8: {8: 1, 5: 1, 4: 1},
    }


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.sampled_from([0.1, 0.25, 1 / 3]),
    st.integers(1, 12),
)
def test_plan_assigns_each_chunk_exactly_once(counts, large_share, groups):
    placements = expand_packing_plan(plan_packing(counts, 60, large_share, groups))
    assert Counter(length for _, _, length in placements) == counts
    assert count_sequences(placements, 60) <= sum(counts.values())


def test_configuration_packing_beats_best_fit_on_its_worst_case():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        count_sequences(
            expand_packing_plan(plan_packing(counts, 100, large_share=1, groups=5)), 100
        )
        == 1100
    )
    assert (
        count_sequences(
            expand_packing_plan(plan_packing(counts, 100, large_share=0.2, groups=5)),
            100,
        )
        == 900
    )


def test_plan_for_billions_of_chunks_is_compact_with_little_padding():
    counts = {length: 10**12 // (length + 300) ** 2 for length in range(1, 4097)}
    plan = plan_packing(counts, 4096, 1 / 3, 256)
    n_sequences = max(
        entry.first_sequence + (entry.end_rank - entry.first_rank) // entry.per_sequence
        for entry in plan
    )
    assert len(plan) < 30_000 and sum(
        entry.end_rank - entry.first_rank for entry in plan
    ) == sum(counts.values())
    assert n_sequences * 4096 < 1.001 * sum(length * n for length, n in counts.items())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    parts = [
        *" .,'JjSs9é\n\x01",
        "\N{COMBINING CARON}",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_prose(rng, 60_000),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 3), -1, -1, None]
    docs = with_conflicting_columns(
        make_docs_df(spark, texts, ids), "ids", "piece", "start", "length"
    )
    chunks_df = chunk_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], name), capacity=64
    )
    assert_rows(chunks_df, expected_pieces(zip(ids, texts), 64, name))


def test_full_corpus_sequence_count_is_near_lower_bound(spark, larger_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_table_rows(larger_dir, "documents")
    ]
    rows = queries.packed_pieces(spark, larger_dir).collect()
    assert_rows(
        [row[:5] for row in rows],
        [(*row[:4], zlib.crc32(row[4])) for row in expected_pieces(documents, 4096)],
    )
    n_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert n_sequences <= sum(row.length for row in rows) / 4096 + 2


def test_identical_chunks_get_unique_placements_across_partitions(spark):
    chunks_df = with_conflicting_columns(
        spark.range(9000).select(F.lit(30).alias("length")),
        "offset",
        "rank",
        "stripe",
        "number",
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = (
            pack_chunks(chunks_df, capacity=90)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert (
        count_sequences([(row.sequence_id, row.offset, row.length) for row in rows], 90)
        == 3000
    )
    assert {(row.rank, row.stripe, row.number) for row in rows} == {("unrelated",) * 3}
    assert max(Counter(row.task for row in rows).values()) < 3000


def test_sequences_contain_chunks_at_assigned_offsets(spark):
    packed_df = pack_chunks(
        chunk_documents(make_docs_df(spark, EDGE_CASE_TEXTS), capacity=16), capacity=16
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_empty_input_returns_no_chunks(spark):
    assert pack_chunks(chunk_documents(make_docs_df(spark, []))).isEmpty()


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            create_local_df(spark, [(None,), (0,), (9,), (8,)], "length int"),
            capacity=8,
        )
