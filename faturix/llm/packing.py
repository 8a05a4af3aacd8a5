"""Sequence packing for tokenised documents, splitting only those longer than a training sequence.

The packing plan is built from the histogram of chunk lengths, which has at most ``capacity`` rows regardless
of corpus size; see :mod:`faturix.llm.packing_plan`. Spark ranks the chunks within each length and
joins each rank to its placement in the plan.
"""

import functools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faturix.llm.arrays import TokenCache, Words, binary_array, flatten_bytes
from faturix.llm.packing_plan import Placement, plan_packing
from faturix.llm.workers import map_texts, resolve_tokenizer_path
from faturix.runtime.frames import create_local_df
from faturix.runtime.scratch import materialize
from faturix.runtime.session import get_shuffle_partitions

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
ID_BYTES = 4

_PROBE_TEXT = "One  word, Two\twords.\nThen The 2 next. "
_WORDS_PER_CALL = 2048
_STRIPES_PER_PARTITION = 32
_ROW_OVERHEAD_IDS = 16


def _split_normalized_words(texts: pa.Array) -> Words:
    """Split ``texts`` into words, lowercasing initial capitals and detaching periods and commas to reduce variants.

    Only ASCII letters next to other ASCII characters are affected, as Unicode normalisation never combines those.
    """
    utf8, offsets = flatten_bytes(texts)
    is_lower = (utf8 >= ord("a")) & (utf8 <= ord("z"))
    upper_indices = 1 + np.flatnonzero(
        (utf8[1:-1] >= ord("A")) & (utf8[1:-1] <= ord("Z"))
    )
    lowered = utf8.copy()
    lowered[
        upper_indices[
            (utf8[upper_indices - 1] <= ord(" ")) & is_lower[upper_indices + 1]
        ]
    ] += ord("a") - ord("A")
    punct_indices = 1 + np.flatnonzero(
        is_lower[:-1] & ((utf8[1:] == ord(".")) | (utf8[1:] == ord(",")))
    )
    spaced = binary_array(
        np.insert(lowered, punct_indices, ord(" ")),
        offsets + np.searchsorted(punct_indices, offsets),
    )
    return Words.split(spaced.view(pa.string()))


def _texts_as_single_words(texts: pa.Array) -> Words:
    return Words.encode(texts, np.arange(len(texts) + 1))


class _DocumentTokenizer:
    """A ``tokenizers`` wrapper that caches token ids per word, if that gives the same ids on a probe text."""

    def __init__(self, tokenizer_json: bytes):
        # A task has one core; Spark provides the parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = TokenCache(self._ids)
        (expected,) = self._ids([_PROBE_TEXT])
        splitters = (_split_normalized_words, Words.split, _texts_as_single_words)
        self._split = next(
            fn
            for fn in splitters
            if self._cache.ids(fn(pa.array([_PROBE_TEXT])))[0].tolist() == expected
        )

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    def encode(self, texts: pa.Array, eos_id: int) -> pa.Array:
        ids, offsets = self._cache.ids(self._split(texts))
        return binary_array(
            np.insert(ids, offsets[1:], eos_id).astype("<u4"),
            offsets + np.arange(len(offsets)),
        )


@functools.lru_cache(maxsize=1)
def _load_document_tokenizer(tokenizer_json: bytes) -> _DocumentTokenizer:
    return _DocumentTokenizer(tokenizer_json)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split into chunks of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start`` within the document, ``length``, and
    ``ids`` as little-endian uint32 values. A null or empty text yields one chunk containing only ``eos_id``.
    Duplicate rows and rows with a null id are chunked like any other.
    """
    path = Path(tokenizer_path or resolve_tokenizer_path(DEFAULT_TOKENIZER))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    ids = map_texts(
        lambda texts: _load_document_tokenizer(tokenizer_json.value).encode(
            texts, eos_id
        ),
        "text",
        "binary",
    )
    starts_expr = f"sequence(0L, length(ids) DIV {ID_BYTES} - 1, {capacity})"
    return (
        docs.select("doc_id", ids.alias("ids"))
        .selectExpr("doc_id", "ids", f"posexplode({starts_expr}) AS (piece, start)")
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            f"least({capacity}, length(ids) DIV {ID_BYTES} - start) AS length",
            f"substring(ids, int(start * {ID_BYTES} + 1), {capacity * ID_BYTES}) AS ids",
        )
    )


def _rank_within_length(chunks: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` among chunks of the same length.

    Skewed lengths are salted into stripes, each ranked separately and offset by the row count of earlier stripes.
    There is one stripe per length plus a few per shuffle partition, which bounds the size of both broadcasts.
    """
    spark = chunks.sparkSession
    weights = {length: n * (length + _ROW_OVERHEAD_IDS) for length, n in counts.items()}
    stripe_weight = (
        sum(weights.values())
        // (_STRIPES_PER_PARTITION * get_shuffle_partitions(spark))
        + 1
    )
    stripe_counts = [
        (length, -(-weight // stripe_weight)) for length, weight in weights.items()
    ]
    salted = chunks.join(
        F.broadcast(create_local_df(spark, stripe_counts, "length long, stripes long")),
        "length",
    )
    salted = salted.withColumn("stripe", F.pmod(F.xxhash64("number"), "stripes"))

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - F.col("count")
    offsets = (
        salted.groupBy("length", "stripe")
        .count()
        .select("length", "stripe", rank_offset.alias("earlier"))
    )
    row_num = F.row_number().over(
        Window.partitionBy("length", "stripe").orderBy("number")
    )
    return salted.join(F.broadcast(offsets), ["length", "stripe"]).withColumn(
        "rank", F.col("earlier") + row_num - 1
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    large_share: float = 1 / 3,
    groups: int = 256,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``; sequences are filled contiguously from offset 0.

    Chunks longer than ``large_share`` of the capacity are rounded into ``groups`` sizes for the optimiser.
    Every row gets its own slot, including duplicates, and chunks of equal length are interchangeable. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Empty input gives empty output; a ``length`` that is
    null or outside 1 to ``capacity`` raises ``ValueError``.
    """
    chunks = chunks.drop("sequence_id", "offset")
    length = F.col("length").cast("long")
    indexed_chunks = materialize(
        chunks.select(
            F.struct("*").alias("piece"),
            F.when(length.between(1, capacity), length).alias("length"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    counts = dict(indexed_chunks.groupBy("length").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    schema = ", ".join(f"{field} long" for field in Placement._fields)
    plan = create_local_df(
        chunks.sparkSession, plan_packing(counts, capacity, large_share, groups), schema
    )
    return (
        _rank_within_length(indexed_chunks, counts)
        .join(F.broadcast(plan), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
