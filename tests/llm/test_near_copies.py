"""Tests for fingerprinting and near-duplicate removal against a brute-force pairwise shingle comparison."""

import random
from unittest.mock import DEFAULT, patch

import numpy as np
import pyarrow as pa
import pytest

from faturix.llm import copy_groups, queries, queries_sql
from faturix.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_jaccard,
    cluster_documents,
)
from faturix.llm.minhash import MinHash
from faturix.llm.near_dedup import (
    BBitMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from faturix.runtime.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_docs_df,
    mutate_text,
    jaccard,
    generate_prose,
    get_shingles,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_rows


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def expected_dedup_rows(texts, shingle_size, threshold):
    components = enumerate(find_connected_components(texts, shingle_size, threshold))
    return [
        (i, len(get_shingles(texts[i], shingle_size)), component, i == component)
        for i, component in components
    ]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_shingle_sets_are_deduplicated(size):
    texts = [
        text or ""
        for text in [
            *EDGE_CASE_TEXTS,
            "a A a a a a a",
            "a a",
            "a",
            "",
            "b c " * 40_000,
            "",
        ]
    ]
    for batch in (texts, [""], ["a"]):
        _, offsets = MinHash(size).shingle_sets(pa.array(batch))
        assert np.diff(offsets).tolist() == [
            len(get_shingles(text, size)) for text in batch
        ]


@pytest.mark.parametrize(
    "scheme", [MinHash(), BBitMinHash(bits=1), BBitMinHash()], ids=repr
)
@pytest.mark.parametrize("shift", [0, 20, 100, 400])
def test_estimates_are_unbiased(scheme, shift):
    starts = [1000 * pair + offset for pair in range(60) for offset in (0, shift)]
    texts = [numbered_words(start, start + 200) for start in starts]
    signatures = scheme.signatures(scheme.minima(*scheme.shingle_sets(pa.array(texts))))
    similarity = jaccard(get_shingles(texts[0], 5), get_shingles(texts[1], 5))
    assert scheme.estimate(signatures[::2], signatures[1::2]).mean() == pytest.approx(
        float(similarity), abs=0.04
    )


def test_packed_signature_stores_only_low_bits():
    assert BBitMinHash(bits=2).signatures(np.zeros((3, 256), np.uint32)).shape == (
        3,
        256 * 2 // 8,
    )


def test_fingerprint_depends_only_on_full_text(spark):
    long_text = numbered_words(0, 150_000)
    texts = [
        long_text,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {numbered_words(-15_000, 0)}",
        "one",
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, texts, [None] * len(texts)), "fingerprint"
    )
    hashes = [row.fingerprint for row in fingerprint_documents(docs).collect()]
    assert hashes == [
        row.fingerprint for row in fingerprint_documents(docs.coalesce(1)).collect()
    ]
    assert (
        hashes[0] == hashes[-3] != hashes[-2]
        and hashes[1] == hashes[2] == hashes[3] != hashes[4] == hashes[-1]
    )
    assert fingerprint_documents(make_docs_df(spark, [])).isEmpty()


def test_estimate_jaccard_approximates_exact_similarity(spark):
    pairs = [
        (numbered_words(0, 304), numbered_words(shift, shift + 304))
        for shift in (0, 100, 900)
    ]
    pairs_df = create_local_df(spark, [*pairs, (None, "")], "a string, b string")
    fingerprints_df = pairs_df.select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    assert [
        row[0] for row in fingerprints_df.select(estimate_jaccard("a", "b")).collect()
    ] == [1, pytest.approx(0.5, abs=0.12), 0, 1]


def test_matches_are_verified_exactly_at_the_threshold(spark):
    # 80 of 100 shingles are shared in the first pair, and 79 in the second.
    texts = [
        numbered_words(0, 104),
        numbered_words(0, 84),
        numbered_words(500, 604),
        numbered_words(500, 583),
    ]
    assert_rows(
        cluster_documents(
            with_conflicting_columns(make_docs_df(spark, texts), "class_id")
        ),
        [(0, 0), (1, 0), (2, 2), (3, 3)],
    )


def test_handles_edge_cases_and_transitive_duplicates(spark):
    rng = random.Random(4)
    chain = [numbered_words(start, start + 200) for start in range(0, 120, 10)]
    long_text = generate_prose(rng, 80_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\nwords",
        "école",
        "ÉCOLE",
        *chain,
        long_text,
        mutate_text(rng, long_text, 50),
    ]
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        make_docs_df(spark, texts), "node", "digest", "component_id", "kept"
    )
    assert_rows(
        find_near_duplicates(docs, BBitMinHash(3, 0.85)),
        expected_dedup_rows(texts, 3, "0.85"),
    )


def test_finds_all_duplicates_in_groups_exceeding_block_size(spark, no_broadcast):
    rng = random.Random(5)
    original = generate_prose(rng, 150)
    boilerplate = generate_prose(rng, 130)
    variants = [mutate_text(rng, original, rng.randint(1, 7)) for _ in range(150)]
    indirect_variants = [mutate_text(rng, text, 1) for text in variants[:40]]
    texts = [
        *variants,
        *indirect_variants,
        *[variants[0]] * 30,
        *(boilerplate + generate_prose(rng, 30) for _ in range(60)),
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_docs_df(spark, texts), BBitMinHash(3, 0.85), block_members=8
    )
    assert_rows(result_df, expected_dedup_rows(texts, 3, "0.85"))


def test_duplicates_linked_only_via_original_are_verified_in_one_pass(spark):
    rng = random.Random(21)
    original = numbered_words(0, 150)
    docs = make_docs_df(
        spark, [*(mutate_text(rng, original, 3) for _ in range(3000)), original]
    )
    with patch.object(
        copy_groups, "_confirm", wraps=copy_groups._confirm
    ) as confirm_spy:
        assignment_counts = []
        confirm_spy.side_effect = (
            lambda df, *_: assignment_counts.append(
                df.selectExpr("explode(blocks)").count()
            )
            or DEFAULT
        )
        assert {row.component_id for row in find_near_duplicates(docs).collect()} == {0}
    assert assignment_counts[0] > 3000 and sum(assignment_counts[1:]) == 0


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = numbered_words(0, 200)
    rows = [
        (5, text),
        (5, text),
        (9, text),
        (7, f"{text} more"),
        (None, "no id"),
        (None, "no id"),
        (1, ""),
        (2, None),
    ]
    ids, texts = zip(*rows, (5, " "))
    docs = with_conflicting_columns(
        make_docs_df(spark, texts, ids), "row", "digest", "place", "kept"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(5, text), (5, " "), (None, "no id"), (1, ""), (2, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).isEmpty()


def test_full_corpus_matches_sql(spark, larger_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, larger_dir),
        larger_dir,
        queries_sql.NEAR_DUPLICATES,
    )
