"""Score texts with a neural language model trained on the full corpus.

Each text is tokenized into ASCII-lowercased words plus an end token. The vocabulary is open and grows
with the corpus, so a token's probability is factored into:

* the probability of its *class* given the previous two classes, from a log-bilinear model. The most frequent
  words each have their own class, and the rest are bucketed by suffix;
* the probability of the token given its class, from smoothed counts of all training tokens. Each suffix class
  reserves probability mass for out-of-vocabulary words.

Counts are broadcast only for a bounded number of frequent words. This removes the hot keys from the join
that looks up counts for the remaining words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faturix.llm.arrays import (
    Words,
    lengths_to_offsets,
    extend_hash,
    flatten_bytes,
    list_array,
    offsets_to_row_indices,
    struct_array,
)
from faturix.llm.columns import sanitize_text
from faturix.llm.log_bilinear import LogBilinear, Trainer
from faturix.llm.workers import (
    BATCH_BYTES,
    SLICE_BYTES,
    map_texts,
    prepare_workers,
    iter_slices,
)
from faturix.operators.joins import skew_aware_join
from faturix.runtime.scratch import materialize

SMOOTHING = 0.1

_END_CLASS = 0
_SUFFIX_BYTES = 3
_MAX_FREQUENT_WORD_LENGTH = 64
_PARTIAL_SCORES_SCHEMA = "n_tokens long, n_known long, count_score double, class_score double, rare array<string>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for a model with ``word_classes`` single-word classes and ``ending_classes`` suffix classes.

    The corpus is hashed into ``passes`` shards. In each pass, every task trains a model replica on its
    partition of one shard, and the replicas are averaged. Each text is seen ``epochs`` times in total.
    ``frequent_words`` caps the number of word counts that are broadcast.
    """

    word_classes: int = 512
    ending_classes: int = 1024
    dimensions: int = 16
    passes: int = 2
    epochs: int = 1
    learning_rate: float = 0.1
    frequent_words: int = 1 << 17
    seed: int = 0


def _assign_suffix_classes(words: pa.Array, n_classes: int) -> np.ndarray:
    """Hash each word's trailing bytes to a class id from 1 to ``n_classes``."""
    data, offsets = flatten_bytes(words)
    hashes = np.zeros(len(words), np.uint64)
    for offset_from_end in range(1, _SUFFIX_BYTES + 1):
        hashes = extend_hash(
            hashes, data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
        )
    return 1 + (hashes % np.uint64(n_classes)).astype(np.int64)


class _TokenizedBatch(NamedTuple):
    """Texts encoded as model input. ``counts`` has one entry per distinct word, which is 0 for rare words."""

    words: Words
    counts: np.ndarray
    contexts: np.ndarray
    classes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class _Lexicon:
    """Frequent words by descending count. Class ids are ordered: end token, suffix classes, single-word classes."""

    words: pa.Array
    counts: np.ndarray
    word_classes: int
    ending_classes: int

    def tokens(self, texts: pa.Array) -> _TokenizedBatch:
        words = Words.split(pc.ascii_lower(texts))
        ranks = (
            pc.index_in(words.distinct, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        suffix_ids = _assign_suffix_classes(words.distinct, self.ending_classes)
        word_classes = np.where(
            ranks < self.word_classes, 1 + self.ending_classes + ranks, suffix_ids
        )
        classes = np.insert(word_classes[words.codes], words.bounds[1:], _END_CLASS)
        # The end token also pads the context before a text's first word.
        prev1 = np.roll(classes, 1)
        prev2 = np.where(prev1 == _END_CLASS, _END_CLASS, np.roll(classes, 2))
        offsets = words.bounds + np.arange(len(texts) + 1)
        return _TokenizedBatch(
            words,
            np.append(self.counts, 0)[ranks],
            np.stack([prev2, prev1]),
            classes,
            offsets,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``word_counts`` maps each ``word`` to its count ``n``; ``class_masses`` are smoothed counts."""

    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int
    lexicon: _Lexicon
    class_masses: np.ndarray
    network: LogBilinear


def _count_words(
    ending_classes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_slices(batch["text"], BATCH_BYTES):
            words = Words.split(pc.ascii_lower(texts))
            suffix_ids = _assign_suffix_classes(words.distinct, ending_classes)
            yield pa.record_batch(
                {
                    "word": words.distinct,
                    "ending": suffix_ids,
                    "n": np.bincount(words.codes),
                }
            )


def _select_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` short words by descending count, using a histogram (~1,000 rows) to find the cutoff."""
    short_words = counts.where(F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    frequency_bin = F.floor(F.log2("n") * 16)
    running_total, cutoff_bin = 0, -1
    for bin_id, bin_size in sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        running_total += bin_size
        if running_total > limit:
            cutoff_bin = bin_id
            break
    return (
        short_words.where(frequency_bin > cutoff_bin)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )


def _compute_smoothed_class_counts(
    suffix_stats: list, top_words: pa.Table, n_texts: int, ending_classes: int
) -> np.ndarray:
    """Return the total smoothed token count for each class."""
    counts = np.zeros(1 + ending_classes, np.int64)
    vocab_sizes = np.ones(1 + ending_classes, np.int64)
    counts[_END_CLASS] = n_texts
    for suffix_id, n, n_distinct in suffix_stats:
        counts[suffix_id] += n
        vocab_sizes[suffix_id] += n_distinct
    suffix_ids = top_words["ending"].to_numpy()
    top_word_counts = top_words["n"].to_numpy()
    np.subtract.at(counts, suffix_ids, top_word_counts)
    np.subtract.at(vocab_sizes, suffix_ids, 1)
    return np.concatenate(
        [counts + SMOOTHING * vocab_sizes, top_word_counts + SMOOTHING]
    )


def _train_pass(
    texts: DataFrame,
    lexicon: _Lexicon,
    network: LogBilinear,
    learning_rate: float,
    seed: int,
) -> LogBilinear:
    """Train a replica of ``network`` in each task, then average the replicas, weighted by token count."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast((lexicon, network))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_lexicon, initial_network = broadcast_model.value
        trainer = Trainer(
            initial_network,
            learning_rate,
            seed=(seed << 32) + TaskContext.get().partitionId(),
        )
        for batch in batches:
            for tokens in map(
                task_lexicon.tokens, iter_slices(batch["text"], 4 * SLICE_BYTES)
            ):
                trainer.learn(tokens.contexts, tokens.classes)
        if trainer.examples:
            params = trainer.model.flat().astype(np.float64)
            weights = np.full(len(params), trainer.examples)
            yield pa.record_batch(
                {"place": np.arange(len(params)), "value": params, "weight": weights}
            )

    replica_params = texts.mapInArrow(
        train_partition, "place long, value double, weight long"
    )
    mean_params = (
        replica_params.groupBy("place")
        .agg(F.expr("sum(value * weight) / sum(weight) AS value"))
        .toArrow()
    )
    broadcast_model.destroy()
    return (
        network.with_flat(mean_params.sort_by("place")["value"].to_numpy())
        if len(mean_params)
        else network
    )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count words and train a model on the ``text`` column. Nulls are treated as empty, and duplicates are kept.

    Counts are independent of partitioning, but the network varies slightly with it. With empty input, all
    classes are equally likely.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(sanitize_text("text").alias("text"))
    count_words = partial(_count_words, config.ending_classes)
    partial_counts = texts.mapInArrow(count_words, "word string, ending long, n long")
    counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
    )
    suffix_stats = counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    n_texts = texts.count()

    frequent_words = _select_frequent_words(counts, config.frequent_words)
    top_words = frequent_words[: config.word_classes]
    lexicon = _Lexicon(
        frequent_words["word"].combine_chunks(),
        frequent_words["n"].to_numpy(),
        len(top_words),
        config.ending_classes,
    )
    class_counts = _compute_smoothed_class_counts(
        suffix_stats, top_words, n_texts, config.ending_classes
    )

    network = LogBilinear.start(class_counts, config.dimensions, config.seed)
    for pass_index in range(config.passes * config.epochs):
        shard = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(config.passes))
            == pass_index % config.passes
        )
        learning_rate = config.learning_rate / (1 + pass_index) ** 0.5
        network = _train_pass(
            shard, lexicon, network, learning_rate, config.seed + pass_index
        )

    n_tokens = n_texts + sum(n for _, n, _ in suffix_stats)
    n_distinct = (n_texts > 0) + sum(vocab_size for _, _, vocab_size in suffix_stats)
    return LanguageModel(
        counts.drop("ending"),
        n_texts,
        n_tokens,
        n_distinct,
        lexicon,
        class_counts,
        network,
    )


@dataclass(frozen=True)
class _Scorer:
    """The model state broadcast to executors. Its size is bounded by the training config."""

    lexicon: _Lexicon
    network: LogBilinear
    log_normalizers: np.ndarray
    log_masses: np.ndarray
    n_texts: int

    def sums(self, texts: pa.Array) -> pa.Array:
        """Return each text's partial scores and the ``rare`` words whose counts still need to be looked up."""
        words, counts, contexts, classes, offsets = self.lexicon.tokens(texts)
        is_frequent = counts > 0
        is_rare = ~is_frequent[words.codes]
        rare_offsets = lengths_to_offsets(is_rare)[words.bounds]
        count_scores = (np.log10(counts + SMOOTHING) * is_frequent)[words.codes]
        class_scores = self.network.log_probabilities(
            contexts, classes, self.log_normalizers
        )
        end_score = np.log10(self.n_texts + SMOOTHING)
        return struct_array(
            n_tokens=np.diff(offsets),
            n_known=np.diff(words.bounds - rare_offsets) + (self.n_texts > 0),
            count_score=np.bincount(
                offsets_to_row_indices(words.bounds), count_scores, len(texts)
            )
            + end_score,
            class_score=np.add.reduceat(
                class_scores - self.log_masses[classes], offsets[:-1]
            )
            / np.log(10),
            rare=list_array(words.distinct.take(words.codes[is_rare]), rare_offsets),
        )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is the smoothed unigram
    baseline. ``n_known`` counts tokens seen in training. A null or empty text consists of just the end
    token. Duplicate rows and rows with a null id are scored normally. Empty input yields no rows.
    """
    normalizers = model.network.log_normalizers()
    scorer = docs.sparkSession.sparkContext.broadcast(
        _Scorer(
            model.lexicon,
            model.network,
            normalizers,
            np.log(model.class_masses),
            model.n_texts,
        )
    )
    partial_sums = map_texts(
        lambda texts: scorer.value.sums(texts), "text", _PARTIAL_SCORES_SCHEMA
    )
    partial_scores = docs.select("doc_id", partial_sums.alias("sums")).select(
        "doc_id", "sums.*"
    )
    partial_scores = materialize(
        partial_scores.withColumn("number", F.monotonically_increasing_id())
    )

    rare_words = skew_aware_join(
        partial_scores.select("number", F.explode("rare").alias("word")),
        model.word_counts,
        ["word"],
        "left",
    )
    rare_scores = rare_words.groupBy("number").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_score"),
    )
    count_score = F.col("count_score") + F.coalesce("rare_score", F.lit(0))
    smoothed_total = F.lit(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return partial_scores.join(rare_scores, "number", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (count_score - F.col("n_tokens") * F.log10(smoothed_total)).alias("base_score"),
        (count_score + F.col("class_score")).alias("score"),
    )
