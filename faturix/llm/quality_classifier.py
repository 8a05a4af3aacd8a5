"""A fastText-style quality classifier on subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

A text's words, word bigrams and character n-grams are hashed to rows of an embedding table. Their mean feeds
a softmax layer, and both are trained by stochastic gradient descent on a bounded sample of the labelled
documents. Scoring maps over the full, untruncated texts using a fixed-size broadcast table.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faturix.llm.arrays import (
    Words,
    lengths_to_offsets,
    decode_code_points,
    extend_hash,
    flatten_bytes,
    offsets_to_row_indices,
)
from faturix.llm.columns import sanitize_text
from faturix.llm.workers import map_texts, iter_slices
from faturix.runtime.frames import is_in
from faturix.runtime.scratch import materialize, workspace

NUM_BUCKETS = 1 << 18
CHAR_NGRAM_SIZES = (3, 4)
SCORE_THRESHOLD = 0.5

_NUM_CLASSES = 2
_SPACE_CODE = ord(" ")

# Counting a slice's features needs over 100x its size in memory, which the process would not release afterwards.
_TRAINING_SLICE_BYTES = 32 << 10


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_examples`` untruncated texts and ``max_bytes`` in total.

    Training runs for ``epochs`` epochs, or more if needed to reach ``min_steps`` steps. Embeddings need
    a high learning rate because each feature contributes little to the mean.
    """

    max_examples: int = 6000
    max_bytes: int = 24 << 20
    dimensions: int = 8
    epochs: int = 2
    min_steps: int = 3000
    embedding_rate: float = 16.0
    output_rate: float = 0.01
    seed: int = 0


class _FeatureBag(NamedTuple):
    """One text's distinct hash buckets and their feature counts, with counts in the smallest dtype that fits."""

    buckets: np.ndarray
    counts: np.ndarray


def _word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = Words.split(texts)
    rows = offsets_to_row_indices(words.bounds)
    hashes = words.hashes()
    yield rows, hashes
    # All repeated-word bigrams share one feature, so repetition is detected for unseen words too.
    bigrams = np.where(
        hashes[:-1] == hashes[1:], np.uint64(0), extend_hash(hashes[:-1], hashes[1:])
    )
    same_text = rows[:-1] == rows[1:]
    yield rows[1:][same_text], bigrams[same_text]


def _character_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for the character n-grams of each word, padded with a space on both sides."""
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    code_points = np.insert(
        np.maximum(decode_code_points(flatten_bytes(texts)[0]), _SPACE_CODE),
        offsets,
        _SPACE_CODE,
    )
    rows = offsets_to_row_indices(offsets + np.arange(len(offsets)))
    hashes = extend_hash(code_points[:-1].astype(np.uint64), code_points[1:])
    same_word = np.ones(len(hashes), bool)
    for size in range(3, max(CHAR_NGRAM_SIZES) + 1):
        hashes = extend_hash(hashes[:-1], code_points[size - 1 :])
        same_word = same_word[:-1] & (code_points[size - 2 : -1] != _SPACE_CODE)
        if size in CHAR_NGRAM_SIZES:
            yield rows[: len(hashes)][same_word], hashes[same_word]


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every feature in ``texts``."""
    rows, hashes = map(
        np.concatenate, zip(*_word_features(texts), *_character_features(texts))
    )
    return rows, hashes.view(np.int64) & (NUM_BUCKETS - 1)


def _iter_feature_bags(texts: pa.Array) -> Iterator[_FeatureBag]:
    rows, buckets = _extract_features(texts)
    keys, counts = np.unique(rows * NUM_BUCKETS + buckets, return_counts=True)
    split_indices = np.searchsorted(keys, np.arange(1, len(texts)) * NUM_BUCKETS)
    for row_buckets, row_counts in zip(
        np.split(keys % NUM_BUCKETS, split_indices), np.split(counts, split_indices)
    ):
        yield _FeatureBag(
            row_buckets.astype(np.int32),
            row_counts.astype(np.min_scalar_type(row_counts.max(initial=0))),
        )


def _compact_bags(bags: Iterable[_FeatureBag]) -> list[_FeatureBag]:
    """Copy ``bags`` into one buffer which, unlike thousands of small arrays, is released to the OS after use."""
    buffer, layouts = bytearray(), []
    for array in chain.from_iterable(bags):
        buffer += bytes(-len(buffer) % array.itemsize)
        layouts.append((array.dtype, len(array), len(buffer)))
        buffer += array.tobytes()
    views = [np.frombuffer(buffer, *layout) for layout in layouts]
    return list(map(_FeatureBag, views[::2], views[1::2]))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and a softmax layer over the mean-pooled embeddings."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. A text without words gets the positive class prior."""
        # Mean pooling and the output layer are both linear, so each bucket's logits can be precomputed.
        bucket_logits = SparkSession.active().sparkContext.broadcast(
            (self.embeddings @ self.output).T.copy()
        )
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            rows, buckets = _extract_features(texts)
            logit_sums = [
                np.bincount(rows, logits[buckets], len(texts))
                for logits in bucket_logits.value
            ]
            mean_logits = np.transpose(
                logit_sums / np.bincount(rows, minlength=len(texts)).clip(1)
            )
            return pa.array(_softmax(mean_logits + bias)[:, 1])

        return map_texts(predict_proba, text, "double")


def _fit_adagrad(
    bags: Sequence[_FeatureBag], labels: Sequence[int], config: TrainingConfig
) -> QualityModel:
    """Train on one text per step, using AdaGrad for the embeddings. The bias is fixed by the class frequencies."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((NUM_BUCKETS, config.dimensions), np.float32)
    output = rng.normal(size=(config.dimensions, _NUM_CLASSES)).astype(np.float32)
    bias = np.log(
        np.bincount(np.array(labels, int), minlength=_NUM_CLASSES) + 1, dtype=np.float32
    )
    sum_sq_grads = np.ones(NUM_BUCKETS, np.float32)

    epochs = max(config.epochs, -(-config.min_steps // max(len(bags), 1)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, index in enumerate(order):
        buckets, counts = bags[index]
        weights = np.divide(counts, counts.sum(), dtype=np.float32)
        learning_rate = config.embedding_rate * (1 - step / len(order))
        vectors = embeddings.take(buckets, axis=0)
        pooled = weights @ vectors
        error = _softmax(pooled @ output + bias)
        error[labels[index]] -= 1
        pooled_grad = output @ error
        sum_sq_grads[buckets] += weights**2 * (pooled_grad @ pooled_grad)
        embeddings[buckets] = vectors - np.outer(
            learning_rate * weights / np.sqrt(sum_sq_grads[buckets]), pooled_grad
        )
        output -= config.output_rate * np.outer(pooled, error)
    return QualityModel(embeddings, output, bias)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample ``text`` and ``label`` by smallest id hash (``draw``), within ``max_examples`` and ``max_bytes``."""
    grouped = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id")
    consistent = grouped.agg(
        F.min("quality").alias("label"), F.max("quality").alias("highest")
    ).where("label = highest")
    matched = consistent.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    candidates = matched.select(
        "doc_id", "label", F.xxhash64("doc_id", F.lit(config.seed)).alias("draw")
    )
    with workspace(docs.sparkSession, "sample"):
        sampled_labels = materialize(
            candidates.orderBy("draw").limit(config.max_examples)
        )
        texts = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = materialize(
            texts.groupBy("draw", "label").agg(
                sanitize_text(F.max("text")).alias("text")
            )
        )
        remaining_bytes, excluded_hashes = config.max_bytes, []
        for id_hash, num_bytes in sorted(
            examples.select("draw", F.octet_length("text")).collect()
        ):
            if num_bytes <= remaining_bytes:
                remaining_bytes -= num_bytes
            else:
                excluded_hashes.append(f"{id_hash}L")
        return examples.where(~is_in("draw", excluded_hashes)).toArrow()


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 for good, 0 for bad) from the texts joined on ``doc_id``.

    Null and conflicting labels are dropped. Duplicate ids count once, using ``max(text)``. With no training
    examples the model scores every text 0.5, so nothing is filtered out.
    """
    sample = _sample_training_data(docs, labels, config)
    slices = (
        texts
        for chunk in sample["text"].chunks
        for texts in iter_slices(chunk, _TRAINING_SLICE_BYTES)
    )
    bags = _compact_bags(chain.from_iterable(map(_iter_feature_bags, slices)))
    order = np.argsort(sample["draw"].to_numpy(), kind="stable")
    return _fit_adagrad(
        [bags[index] for index in order],
        sample["label"].to_numpy()[order].tolist(),
        config,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for every row, including duplicates and null ids or texts."""
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )


def filter_by_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows of ``docs`` that score at least :data:`SCORE_THRESHOLD`, preserving all columns."""
    return docs.where(model.score("text") >= SCORE_THRESHOLD)
