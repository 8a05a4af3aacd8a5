"""Vectorized helpers for text batches stored as flat arrays, where ``n + 1`` ``offsets`` delimit ``n`` rows."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(utf8, "utf-8").encode("utf-32-le"), "<u4")


def binary_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow binary array from the rows of ``values``, either a flat array with ``offsets`` or a matrix."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. This is ten times as fast as ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def extend_hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Update each 64-bit prefix hash in ``state`` with the next ``value`` of its sequence."""
    mixed = (state * _GOLDEN_RATIO + value) * _GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(32))


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. ``bounds`` holds the row offsets into ``codes``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def encode(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, dropping empty strings."""
        parts = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.binary_length(parts.values).to_numpy() > 0
        return cls.encode(
            parts.values.filter(is_non_empty),
            lengths_to_offsets(is_non_empty)[parts.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        distinct = to_python_list(self.distinct.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.codes]


class TokenCache:
    """Fixed-size, direct-mapped cache of the token ids that ``tokenize`` returns for each word.

    A word's 128-bit hash selects its slot, evicting any existing entry. Words with more than
    ``_IDS_PER_SLOT`` ids are not cached.
    """

    _IDS_PER_SLOT = 8
    _NO_ID = -1

    def __init__(
        self, tokenize: Callable[[list], Iterable[Sequence[int]]], slots: int = 1 << 20
    ):
        self._tokenize = tokenize
        self._hashes = np.zeros((slots, 2), np.uint64)
        self._ids = np.zeros((slots, self._IDS_PER_SLOT), np.int32)

    def _remember(self, slots: np.ndarray, hashes: np.ndarray, ids: pa.Array) -> None:
        cacheable = np.flatnonzero(
            pc.list_value_length(ids).to_numpy() <= self._IDS_PER_SLOT
        )
        to_cache = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        padded = pc.list_slice(
            ids.take(to_cache), 0, self._IDS_PER_SLOT, return_fixed_size_list=True
        ).flatten()
        self._hashes[slots[to_cache]] = hashes[to_cache]
        self._ids[slots[to_cache]] = (
            padded.fill_null(self._NO_ID).to_numpy().reshape(-1, self._IDS_PER_SLOT)
        )

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``words`` in order, and the offsets that delimit each text's ids."""
        digests = map(
            xxhash.xxh3_128_digest,
            to_python_list(words.distinct.cast(pa.large_binary())),
        )
        hashes = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
        slots = hashes[:, 0] % len(self._hashes)
        is_hit = (self._hashes[slots] == hashes).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        cached_ids = self._ids[slots[hits]]
        is_valid = cached_ids != self._NO_ID
        computed_ids = pa.array(
            self._tokenize(to_python_list(words.distinct.take(misses))),
            pa.list_(pa.int32()),
        )
        self._remember(slots[misses], hashes[misses], computed_ids)

        lengths = np.concatenate([is_valid.sum(axis=1), np.diff(computed_ids.offsets)])
        ids_by_word = binary_array(
            np.concatenate([cached_ids[is_valid], computed_ids.values]),
            lengths_to_offsets(lengths),
        )
        id_bytes, word_offsets = flatten_bytes(
            ids_by_word.take(np.argsort(np.concatenate([hits, misses]))[words.codes])
        )
        ids = id_bytes.view(np.int32)
        return ids, word_offsets[words.bounds] // ids.itemsize
