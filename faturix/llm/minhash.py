"""MinHash signatures (Broder, 1997) of word shingles, for a batch of texts at a time."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faturix.llm.arrays import Words, lengths_to_offsets, extend_hash

# The chance that two texts exactly at the threshold share no band; it falls steeply above the threshold.
FALSE_NEGATIVE_RATE = 1e-5
# A pair is confirmed on its full sets unless its estimate lies this many standard errors below the threshold.
PREFILTER_STD_ERRORS = 6

_SEED = 20_240_229
_SHINGLE_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """When two texts are near copies, and how their signatures are made.

    A text's set holds its distinct runs of ``shingle_words`` words, with A-Z in lower case. A shorter text
    has all its words as one shingle, and a text without words has none. Near copies have sets with a
    Jaccard similarity of ``threshold`` or more.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 160

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.permutations < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"{self} needs positive sizes and a threshold above 0 and up to 1"
            )

    @property
    def band_rows(self) -> int:
        """The most minima per band, and so the fewest false candidates, that :data:`MISS_CHANCE` allows."""
        sizes = range(1, self.permutations + 1)
        safe = (
            n
            for n in sizes
            if (1 - self.threshold**n) ** (self.permutations // n)
            <= FALSE_NEGATIVE_RATE
        )
        return max(safe, default=1)

    @property
    def chance_agreement(self) -> float:
        """How often two signatures agree in a place although their minima differ."""
        return 0.0

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The sorted 64-bit hashes of each text's distinct shingles, and their bounds."""
        words = Words.split(pc.ascii_lower(texts))
        # Padding after each text keeps shingles within it and gives a short text its one shingle.
        padding = self.shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for place in range(self.shingle_words):
            hashes = extend_hash(hashes, padded[place : place + len(hashes)])

        n_words = np.diff(words.bounds)
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(n_words - padding, n_words > 0)
        for start, end in zip(starts, ends):
            hashes[start:end].sort()
        fresh = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
        fresh[starts] = True
        sets = [hashes[start:end][fresh[start:end]] for start, end in zip(starts, ends)]
        return np.concatenate(sets), lengths_to_offsets(
            [len(shingles) for shingles in sets]
        )

    def minima(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """A row per set: its least value under each permutation ``a * x + b`` modulo 2³², with odd ``a``."""
        factors, summands = np.random.RandomState(_SEED).randint(
            0, 1 << 32, (2, self.permutations), np.uint32
        )
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        minima = np.full(
            (len(bounds) - 1, self.permutations), np.iinfo(np.uint32).max, np.uint32
        )
        for start, end in pairwise(
            [*range(0, len(keys), _SHINGLE_CHUNK_SIZE), len(keys)]
        ):
            inside = bounds.clip(start, end) - start
            rows = np.flatnonzero(np.diff(inside))
            block, firsts = keys[start:end], inside[rows]
            least = [
                np.minimum.reduceat(block * a + b, firsts)
                for a, b in zip(factors | 1, summands)
            ]
            minima[rows] = np.minimum(minima[rows], np.transpose(least))
        return minima

    def bands(self, minima: np.ndarray) -> np.ndarray:
        """A row of keys per set. Near copies almost surely have a key in common."""
        rows = self.band_rows
        count = self.permutations // rows
        keys = np.arange(1, count + 1, dtype=np.uint64)
        for row in range(rows):
            keys = extend_hash(keys, minima[:, row * count : (row + 1) * count])
        return keys.view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """A row of bytes per set."""
        return minima.astype("<u4").view(np.uint8)

    def agreements(self, signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
        """In how many places ``signatures`` equal ``others``."""
        return (signatures.view("<u4") == others.view("<u4")).sum(axis=-1)

    def estimate(self, signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The Jaccard similarity that the signatures suggest, corrected for agreement by chance."""
        share = self.agreements(signatures, others) / self.permutations
        return ((share - self.chance_agreement) / (1 - self.chance_agreement)).clip(
            0, 1
        )

    def may_reach_threshold(
        self, signatures: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        share = self.chance_agreement + (1 - self.chance_agreement) * self.threshold
        error = math.sqrt(share * (1 - share) / self.permutations) / (
            1 - self.chance_agreement
        )
        return (
            self.estimate(signatures, others)
            >= self.threshold - PREFILTER_STD_ERRORS * error
        )

    def reaches_threshold(self, shared, union):
        """Whether ``shared / union`` reaches the threshold, in whole numbers; for arrays and columns alike."""
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return shared * threshold.denominator >= union * threshold.numerator
