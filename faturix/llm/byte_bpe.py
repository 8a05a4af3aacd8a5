"""Byte-level BPE encoding and decoding from a rank file, producing the same token ids as tiktoken.

Both are row-wise transformations and require no shuffle. The rank file is read on the driver and
broadcast, so executors do not need a local copy.
"""

import base64
import functools
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faturix.llm.arrays import (
    TokenCache,
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    struct_array,
)
from faturix.llm.columns import sanitize_text
from faturix.llm.pretokenizer import pretokenize
from faturix.llm.workers import map_slices, map_texts, resolve_tokenizer_path

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_TOKENS_SCHEMA = "ids array<int>, offsets array<int>"


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-tokenized piece as token ids, merging the lowest-rank adjacent pair first (leftmost on ties).

    A heap keeps this at ``O(n log n)`` even when an entire text is a single piece.
    """
    get_rank = ranks.get
    if (token_id := get_rank(piece)) is not None:
        return [token_id]
    size = len(piece)
    # Linked list of parts, indexed by start offset: each part's end (0 once merged away) and the previous part's start.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class Vocabulary:
    """Parsed BPE ranks and merge cache for one Python worker."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        self._cache = TokenCache(
            lambda pieces: (merge_pairs(piece, ranks) for piece in pieces)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.diff(self._cache.ids(pretokenize(texts))[1])

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, row_offsets = self._cache.ids(pretokenize(texts))
        token_starts = lengths_to_offsets(self._lengths[ids])
        offsets = token_starts[:-1] - np.repeat(
            token_starts[row_offsets[:-1]], np.diff(row_offsets)
        )
        return struct_array(
            ids=list_array(ids, row_offsets),
            offsets=list_array(offsets.astype(np.int32), row_offsets),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("An id is null or has no token")
        token_bytes, token_offsets = flatten_bytes(tokens)
        return binary_array(
            token_bytes,
            token_offsets[lengths_to_offsets(pc.list_value_length(ids).to_numpy())],
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self.encode(texts).flatten()
        return struct_array(ids=ids, offsets=offsets, decoded=self.decode(ids))


@functools.lru_cache(maxsize=1)
def _load_vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


class ByteBpe:
    """Byte-level BPE tokenizer for Spark columns. Each line of ``ranks_path`` holds a Base64 token and its rank."""

    def __init__(self, spark: SparkSession, ranks_path: str | None = None):
        self._rank_file = spark.sparkContext.broadcast(
            Path(ranks_path or resolve_tokenizer_path(DEFAULT_RANKS_FILE)).read_bytes()
        )

    def vocabulary(self) -> Vocabulary:
        """Return the worker's cached vocabulary for use inside a task."""
        return _load_vocabulary(self._rank_file.value)

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` as a struct of token ``ids`` and their starting byte ``offsets``.

        Null and empty texts produce no ids. Special token strings are encoded as ordinary text.
        """
        return map_texts(
            lambda texts: self.vocabulary().encode(texts), text, _TOKENS_SCHEMA
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in the same worker, returning the :meth:`encode` struct plus the ``decoded`` bytes."""
        return map_texts(
            lambda texts: self.vocabulary().round_trip(texts),
            text,
            f"{_TOKENS_SCHEMA}, decoded binary",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to bytes. A null array gives empty bytes, and an out-of-vocabulary id raises an error.

        The result is binary because a slice of a text's ids may end inside a multi-byte character.
        """
        return map_slices(
            lambda id_lists: self.vocabulary().decode(id_lists),
            F.coalesce(ids, F.array()),
            "binary",
        )


def encode_documents(
    docs: DataFrame, tokenizer: ByteBpe, decode_again: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``offsets`` for every row, including duplicates and rows with a null ``doc_id``.

    Set ``decode_again`` to add a ``decoded`` column for verifying that the round trip is lossless.
    """
    tokens = tokenizer.round_trip("text") if decode_again else tokenizer.encode("text")
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


def decode_span(
    text: Column | str, offsets: Column | str, start: Column, end: Column
) -> Column:
    """Return the bytes of the tokens in ``[start, end)`` by slicing ``text`` at its stored ``offsets``.

    Equivalent to decoding those ids, but needs no vocabulary or Python worker. Token indices are zero-based.
    """
    text_bytes = sanitize_text(text).cast("binary")
    start_byte, end_byte = (
        F.coalesce(F.get(offsets, index), F.length(text_bytes))
        for index in (start, end)
    )
    return F.substr(text_bytes, start_byte + 1, end_byte - start_byte)
