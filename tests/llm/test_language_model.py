"""Tests for the language model: token counts, normalisation, gradients and held-out performance."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from faturix.llm import queries
from faturix.llm.language_model import TrainingConfig, score_texts, train_language_model
from faturix.llm.log_bilinear import LogBilinear
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support.build import read_table_rows
from tests.support.compare import assert_rows


def expected_scores(train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        freqs = [counts[token] for token in [*split_words(text), None]]
        yield len(freqs), sum(n > 0 for n in freqs), sum(
            math.log10((n + 0.1) / smoothed_total) for n in freqs
        )


@pytest.fixture
def network():
    initial_model = LogBilinear.start(np.arange(1.0, 7.0), dimensions=3, seed=0)
    return initial_model.with_flat(
        np.random.default_rng(1).normal(0, 0.5, len(initial_model.flat()))
    )


def test_probabilities_sum_to_one_for_every_context(network):
    prev2, prev1, targets = np.indices((6, 6, 6)).reshape(3, -1)
    log_probs = network.log_probabilities(
        np.stack([prev2, prev1]), targets, network.log_normalizers()
    )
    assert np.exp(log_probs).reshape(-1, 6).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_contrastive_loss_gradients_match_finite_differences(network):
    contexts = np.array([[0, 1, 2, 2], [3, 3, 4, 5]])
    targets = np.array([1, 1, 0, 5])
    noise = np.array([[0, 2], [5, 5]])

    def loss(params):
        model, total = network.with_flat(params), 0.0
        for i, (prev2, prev1) in enumerate(contexts.T):
            predicted = (
                model.inputs[prev2] @ model.positions[0]
                + model.inputs[prev1] @ model.positions[1]
            )
            logits = (model.outputs @ predicted + model.bias).astype(float) - math.log(
                2
            )
            total += (
                np.logaddexp(0, -logits[targets[i]])
                + np.logaddexp(0, logits[noise[i // 2]]).sum()
            )
        return total

    steps = 0.01 * np.eye(len(network.flat()))
    numerical_gradients = [
        (loss(network.flat() + step) - loss(network.flat() - step)) / 0.02
        for step in steps
    ]
    gradients = np.concatenate(
        [grad.ravel() for grad in network.gradients(contexts, targets, noise)]
    )
    assert gradients == pytest.approx(numerical_gradients, abs=1e-3)


@pytest.mark.parametrize("frequent_words", [0, 20, 10**6])
def test_counts_are_exact_for_any_broadcast_vocabulary_size(
    spark, no_broadcast, frequent_words
):
    rng = random.Random(15)
    train_texts = [
        *EDGE_CASE_TEXTS[:7],
        *(generate_prose(rng, 100) for _ in range(20)),
        "x" * 500,
        "twice",
        "twice",
    ]
    texts = [*EDGE_CASE_TEXTS, *train_texts, generate_prose(rng, 200_000)]
    ids = [rng.choice([None, 1, i]) for i in range(len(texts))]
    model = train_language_model(
        make_docs_df(spark, train_texts),
        TrainingConfig(10, 30, frequent_words=frequent_words),
    )
    rows = score_texts(
        with_conflicting_columns(
            make_docs_df(spark, texts, ids), "score", "number", "word", "n"
        ),
        model,
    ).collect()
    assert_rows(
        [row[:4] for row in rows],
        [
            (doc_id, *scores)
            for doc_id, scores in zip(ids, expected_scores(train_texts, texts))
        ],
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_vocabulary_unknown_and_eos_probabilities_sum_to_one(spark):
    # An untrained network ignores context, so word probabilities can be recovered from single-word texts.
    model = train_language_model(
        make_docs_df(spark, ["a a a b b c", "d a"]),
        TrainingConfig(2, ending_classes=1, epochs=0),
    )
    eos_prob, *text_probs = (
        10**row.score
        for row in sorted(
            score_texts(make_docs_df(spark, ["", *"abcdz"]), model).collect()
        )
    )
    assert eos_prob + sum(text_probs) / eos_prob == pytest.approx(1)


def test_learns_word_order(spark):
    rng = random.Random(16)
    sentences = [
        f"the {noun} {verb} a {noun} ."
        for noun in ("cat", "dog", "hen")
        for verb in ("sees", "hears")
    ]
    train_df = make_docs_df(
        spark, [" ".join(rng.choices(sentences, k=99)) for _ in range(600)]
    ).coalesce(2)
    test_df = make_docs_df(spark, ["the cat sees a cat .", "cat the a sees . cat"])
    ordered, shuffled = sorted(
        score_texts(test_df, train_language_model(train_df)).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > max(ordered.base_score, shuffled.score) + 4


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(
        make_docs_df(spark, []), TrainingConfig(ending_classes=9)
    )
    (row,) = score_texts(make_docs_df(spark, ["two words"]), model).collect()
    assert row == (0, 3, 0, pytest.approx(0), pytest.approx(-3))
    assert score_texts(make_docs_df(spark, []), model).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_documents(spark, larger_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(larger_dir, "documents")
    }
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 10 == 0}
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    n_train_tokens = sum(len(split_words(text)) + 1 for text in train_texts)
    scores = zip(texts, expected_scores(train_texts, texts.values()))

    rows = queries.language_model_scores(spark, larger_dir).collect()
    expected = [
        (doc_id, doc_id in held_out_ids, n, n_known, n_train_tokens, base_score)
        for doc_id, (n, n_known, base_score) in scores
    ]
    assert_rows([row[:6] for row in rows], expected)
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.1 * sum(
        row.n_tokens for row in held_out_rows
    )
