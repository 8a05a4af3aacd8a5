"""Test byte-level BPE against the reference pre-tokenization regex and tiktoken."""

import hashlib
import os
import random
import sys
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from faturix.llm import queries
from faturix.llm.arrays import TokenCache, Words
from faturix.llm.byte_bpe import ByteBpe, Vocabulary, decode_span, encode_documents
from faturix.llm.pretokenizer import pretokenize
from faturix.runtime.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SPLIT_PATTERN,
    make_docs_df,
    generate_prose,
    tiktoken_encoding,
    with_conflicting_columns,
)
from tests.support.build import read_table_rows
from tests.support.compare import assert_rows


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text("'' strevmldS9.\n\t\xa0\x1cé🍋", max_size=12), min_size=1, max_size=12
    )
)
def test_pretokenize_matches_reference_regex(texts):
    pieces = pretokenize(pa.array(["skipped", *texts])[1:])
    actual = [
        piece.decode() for piece in pieces.distinct.take(pieces.codes).to_pylist()
    ]
    assert [actual[start:end] for start, end in pairwise(pieces.bounds)] == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_matches_tiktoken_for_unicode_and_long_pieces(name):
    rng = random.Random(2)
    characters = [
        chr(codepoint)
        for codepoint in range(0, sys.maxunicode // 8, 3)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = ["a".join(characters), " ".join(characters)]
    texts += ["a" * 20_000, "".join(rng.choices("abet", k=20_000)), " " * 999]
    vocabulary = Vocabulary(Path(os.environ["TOKENIZER_DIR"], name).read_bytes())
    token_ids = vocabulary.encode(pa.array(texts)).field("ids")
    assert token_ids.to_pylist() == [
        tiktoken_encoding(name).encode_ordinary(text) for text in texts
    ]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_token_cache_returns_correct_ids_when_full():
    cache_misses = []
    cache = TokenCache(
        lambda words: cache_misses.extend(words) or [[int(word)] for word in words],
        slots=4,
    )
    for _ in range(2):
        assert cache.ids(Words.split(pa.array(["1 2 3", "4 5 1"])))[0].tolist() == [
            1,
            2,
            3,
            4,
            5,
            1,
        ]
    assert cache_misses[:5] == list("12345") and 5 < len(cache_misses) < 10


def test_edge_case_documents_round_trip_with_correct_offsets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(3), 200_000),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 3), -1, -1, None]
    tokenizer = ByteBpe(spark)
    encoding = tiktoken_encoding()
    encoded_df = encode_documents(
        with_conflicting_columns(make_docs_df(spark, texts, doc_ids), "ids", "tokens"),
        tokenizer,
    )
    rows = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    for row, doc_id, text in zip(rows, doc_ids, texts, strict=True):
        assert (row.doc_id, row.ids, row.decoded.decode()) == (
            doc_id,
            encoding.encode_ordinary(text or ""),
            text or "",
        )
        assert [
            row.decoded[start:end] for start, end in pairwise([*row.offsets, None])
        ] == encoding.decode_tokens_bytes(row.ids)


def test_decode_span_recovers_token_range_from_offsets(spark):
    encoded_df = make_docs_df(spark, EDGE_CASE_TEXTS).select(
        "text", ByteBpe(spark).encode("text").alias("tokens")
    )
    for token_ids, span in encoded_df.select(
        "tokens.ids", decode_span("text", "tokens.offsets", F.lit(1), F.lit(4))
    ).collect():
        assert span == tiktoken_encoding().decode_bytes(token_ids[1:4])


def test_invalid_utf8_becomes_replacement_character(spark):
    tokenizer = ByteBpe(spark)
    # The text deliberately contains an invalid UTF-8 byte.
    encoded_df = encode_documents(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text"), tokenizer
    )
    assert (
        encoded_df.select(tokenizer.decode("ids")).first()[0].decode()
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_handles_empty_and_null_input_and_rejects_unknown_ids(spark):
    tokenizer = ByteBpe(spark)
    assert encode_documents(make_docs_df(spark, []), tokenizer).isEmpty()
    assert_rows(
        create_local_df(spark, [(None,)], "ids array<int>").select(
            tokenizer.decode("ids")
        ),
        [(b"",)],
    )
    with pytest.raises(PythonException, match="IndexError"):
        create_local_df(spark, [([10**6],)], "ids array<int>").select(
            tokenizer.decode("ids")
        ).collect()


def test_document_digests_match_reference(spark, sample_dir):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        token_ids = tiktoken_encoding().encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows(queries.byte_bpe_digests(spark, sample_dir), expected)
