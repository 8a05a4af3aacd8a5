"""Gradient-boosted trees for binary classification, trained and scored with DataFrame functions only.

Features are discretized into quantile bins, and identical rows are pre-aggregated once. A single aggregation
then builds the gradient histograms for an entire tree level (Chen and Guestrin, 2016). Only the histograms
are collected: at most ``2 ** (depth - 1) * features * bins`` rows. A fitted model is one SQL expression.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faturix.llm.columns import evaluate_once
from faturix.runtime.scratch import materialize


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. Training stops after ``trees`` rounds, or early if no split reduces the loss by ``min_gain``."""

    trees: int = 12
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 0.5
    max_step: float = 4.0


@dataclass
class Tree:
    """Decision tree rooted at node 1. Node ``n`` has left child ``2n`` (value <= threshold) and right child ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    steps: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, leaf_values: dict[int, float], node: int = 1) -> str:
        """Build a SQL expression that routes a row to its leaf and returns the matching entry of ``leaf_values``."""
        if node not in self.splits:
            return f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        return f"if(`{feature}` <= {threshold!r}D, {self.sql(leaf_values, 2 * node)}, {self.sql(leaf_values, 2 * node + 1)})"


@dataclass
class BoostedTrees:
    """A fitted model, consisting of the prior log-odds and an additive ensemble of trees."""

    prior: float
    trees: list[Tree]

    def probability(self) -> Column:
        """Predict the positive-class probability from the feature columns. Null features take the right branch."""
        margin = " + ".join(
            [f"{self.prior!r}D", *(tree.sql(tree.steps) for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({margin})))")


class _GradientStats(NamedTuple):
    gradient: float
    hessian: float

    def gain(self, config: BoostingConfig) -> float:
        return self.gradient**2 / (self.hessian + config.l2) / 2

    def step(self, config: BoostingConfig) -> float:
        newton_step = -self.gradient / (self.hessian + config.l2)
        return config.learning_rate * max(
            -config.max_step, min(config.max_step, newton_step)
        )


class _Split(NamedTuple):
    gain: float
    feature: str
    cut: float
    low: _GradientStats
    high: _GradientStats


def _bin_features(
    train_df: DataFrame, features: Sequence[str], label_col: str, num_bins: int
) -> DataFrame:
    """Map features to their upper bin edges, then count rows and positive labels per distinct combination."""
    probabilities = [i / num_bins for i in range(1, num_bins)]
    quantiles = train_df.agg(
        *(
            F.percentile_approx(F.col(name).cast("double"), probabilities)
            for name in features
        )
    ).first()
    binned_cols = []
    for name, edges in zip(features, quantiles):
        cases = " ".join(
            f"WHEN `{name}` <= {edge!r}D THEN {edge!r}D"
            for edge in sorted(set(edges or [0.0]))
        )
        binned_cols.append(F.expr(f"CASE {cases} ELSE double('inf') END").alias(name))
    return train_df.groupBy(*binned_cols).agg(
        F.count("*").alias("_rows"), F.count_if(label_col).alias("_positives")
    )


def _build_histograms(
    binned_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    tree: Tree,
    level: int,
) -> dict:
    """Sum gradients and hessians per bin for each feature and each leaf at ``level``, sorted by bin edge."""
    leaf_id = F.expr(tree.sql({node: node for node in tree.steps})).cast("int")
    stats_df = (
        binned_df.select("*", evaluate_once(_leaf=leaf_id, _chance=model.probability()))
        .where(F.col("_leaf") >= 1 << level)
        .select("*", F.posexplode(F.array(*features)).alias("_feature", "_edge"))
        .groupBy("_leaf", "_feature", "_edge")
        .agg(
            F.expr("sum(_rows * _chance - _positives)"),
            F.expr("sum(_rows * _chance * (1 - _chance))"),
        )
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature_index, edge, gradient, hessian in sorted(stats_df.collect()):
        histograms[node][features[feature_index]].append(
            (edge, _GradientStats(gradient, hessian))
        )
    return histograms


def _find_best_split(
    histogram: dict[str, list[tuple[float, _GradientStats]]], config: BoostingConfig
) -> _Split | None:
    """Return the highest-gain split above ``min_gain``, if any. Ties within floating-point tolerance keep the first."""
    best_split = None
    for feature, bins in histogram.items():
        total = _GradientStats(
            sum(stats.gradient for _, stats in bins),
            sum(stats.hessian for _, stats in bins),
        )
        left = _GradientStats(0.0, 0.0)
        for edge, stats in bins[:-1]:
            left = _GradientStats(
                left.gradient + stats.gradient, left.hessian + stats.hessian
            )
            right = _GradientStats(
                total.gradient - left.gradient, total.hessian - left.hessian
            )
            gain = left.gain(config) + right.gain(config) - total.gain(config)
            if gain > (best_split.gain * (1 + 1e-9) if best_split else config.min_gain):
                best_split = _Split(gain, feature, edge, left, right)
    return best_split


def _grow_tree(
    binned_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    config: BoostingConfig,
) -> Tree:
    tree = Tree()
    for level in range(config.depth):
        prev_split_count = len(tree.splits)
        for node, histogram in _build_histograms(
            binned_df, features, model, tree, level
        ).items():
            if split := _find_best_split(histogram, config):
                tree.splits[node] = (split.feature, split.cut)
                tree.steps[2 * node], tree.steps[2 * node + 1] = split.low.step(
                    config
                ), split.high.step(config)
        if len(tree.splits) == prev_split_count:
            break
    return tree


def fit_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit a model to the boolean ``label_col``, ignoring null labels. With no labeled rows, it always predicts 0.5."""
    binned_df = materialize(
        _bin_features(
            train_df.where(F.col(label_col).isNotNull()),
            features,
            label_col,
            config.bins,
        )
    )
    num_rows, num_positives = (
        total or 0
        for total in binned_df.agg(F.sum("_rows"), F.sum("_positives")).first()
    )
    model = BoostedTrees(
        math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5)), []
    )
    while (
        len(model.trees) < config.trees
        and (tree := _grow_tree(binned_df, features, model, config)).splits
    ):
        model.trees.append(tree)
    return model
