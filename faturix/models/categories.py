"""Category prediction for transactions that the issuer left uncategorized.

A merchant seen in training gets its most frequent category. Unseen merchants fall back to a naive Bayes
classifier over name tokens, amount magnitude, installments and currency. Both parts are count-based
tables, so training is an aggregation, prediction is a join, and neither table has to fit in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faturix.functions.installments import bucket_index
from faturix.functions.text import extract_normalized_words
from faturix.operators.joins import skew_aware_join, ensure_size_estimate
from faturix.runtime.scratch import materialize, workspace
from faturix.runtime.session import get_shuffle_partitions
from faturix.schema import DEFAULT_CATEGORY
from faturix.sources.table_set import TableSet

# Pseudo-count (in merchants) used to smooth each feature towards the category prior.
SMOOTHING = 1.0

_MERCHANTS_TABLE = "estabelecimentos"
_WEIGHTS_TABLE = "pesos"
_MERCHANT_NAME_COLUMN = "nome_estabelecimento"
_FEATURE_COLUMNS = ("size", "installments", "currency")
_EXAMPLE_KEY_COLUMNS = (_MERCHANT_NAME_COLUMN, *_FEATURE_COLUMNS)
_BIAS_FEATURE = "*"


def is_labelled() -> Column:
    """Check whether the issuer assigned a category to the transaction."""
    return F.col("nome_categoria") != DEFAULT_CATEGORY


def _with_feature_columns(transactions: DataFrame) -> DataFrame:
    features = {
        "size": F.floor(F.log2(F.abs("valor_brl") + 1)),
        "installments": bucket_index(F.col("total_parcelas")),
        "currency": F.when(F.col("valor_usd") != 0, "USD").otherwise("BRL"),
    }
    return transactions.withColumns(
        {
            name: F.concat_ws("=", F.lit(name), features[name])
            for name in _FEATURE_COLUMNS
        }
    )


def _explode_features() -> Column:
    words = F.array_distinct(extract_normalized_words(F.col(_MERCHANT_NAME_COLUMN)))
    return F.explode(
        F.concat(words, F.array(*_FEATURE_COLUMNS, F.lit(_BIAS_FEATURE)))
    ).alias("feature")


def _best_category(score_column: str) -> Column:
    """Return an aggregate expression for the highest-scoring category, breaking ties by ascending name."""
    return F.min(F.struct(-F.col(score_column), "nome_categoria"))["nome_categoria"]


def _compute_weights(examples: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute log weights per feature and category. Unobserved pairs have no row and an implicit weight of 0.

    Sample weights sum to 1 per merchant, because an unseen merchant is more like the many small
    merchants than the few that account for most rows.
    """
    # Use decimals for sample weights and log weights so that sums do not depend on row order.
    sample_weight = F.expr("CAST(count / transactions AS DECIMAL(18, 12)) AS vote")
    counts = materialize(
        skew_aware_join(
            examples,
            merchants.select(_MERCHANT_NAME_COLUMN, "transactions"),
            [_MERCHANT_NAME_COLUMN],
        )
        .select(_explode_features(), "nome_categoria", sample_weight)
        .groupBy("feature", "nome_categoria")
        .agg(F.sum("vote").cast("double").alias("votes"))
    )
    is_prior = F.col("feature") == _BIAS_FEATURE
    prior = F.col("prior")
    priors = counts.where(is_prior).select(
        "nome_categoria", (F.col("votes") / merchants.count()).alias("prior")
    )
    weight = F.when(is_prior, F.log(prior)).otherwise(
        F.log1p(F.col("votes") / (prior * SMOOTHING))
    )
    return skew_aware_join(
        counts, ensure_size_estimate(priors), ["nome_categoria"]
    ).select("feature", "nome_categoria", weight.cast("decimal(8, 5)").alias("weight"))


@dataclass(frozen=True)
class CategoryModel:
    """A trained category classifier. Inputs need a merchant name, BRL and USD amounts and ``total_parcelas``."""

    merchants: DataFrame
    weights: DataFrame

    @classmethod
    def train(cls, transactions: DataFrame, location: str) -> CategoryModel:
        """Train on the labelled ``transactions`` and save the model to ``location``."""
        spark = transactions.sparkSession
        tables = TableSet(spark, location)
        with workspace(spark, "training"):
            examples = (
                _with_feature_columns(transactions.where(is_labelled()))
                .groupBy(*_EXAMPLE_KEY_COLUMNS, "nome_categoria")
                .count()
            )
            examples = materialize(examples)
            merchants = (
                examples.groupBy(_MERCHANT_NAME_COLUMN, "nome_categoria")
                .agg(F.sum("count").alias("count"))
                .groupBy(_MERCHANT_NAME_COLUMN)
                .agg(
                    _best_category("count").alias("usual"),
                    F.sum("count").alias("transactions"),
                )
            )
            merchants = tables.replace(_MERCHANTS_TABLE, merchants)
            weights = tables.replace(
                _WEIGHTS_TABLE, _compute_weights(examples, merchants)
            )
        tables.publish()
        return cls(merchants, weights)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> CategoryModel:
        """Load the most recently trained model from ``location``."""
        tables = TableSet(spark, location)
        return cls(tables.read(_MERCHANTS_TABLE), tables.read(_WEIGHTS_TABLE))

    def predict(self, transactions: DataFrame) -> DataFrame:
        """Add ``seen_merchant`` and ``predicted``. The prediction is null only if the training set was empty."""
        enriched = skew_aware_join(
            _with_feature_columns(transactions),
            self.merchants.select(_MERCHANT_NAME_COLUMN, "usual"),
            [_MERCHANT_NAME_COLUMN],
            "left",
        )
        unseen = (
            enriched.where(F.col("usual").isNull())
            .select(*_EXAMPLE_KEY_COLUMNS)
            .distinct()
        )
        # Each example fans out to one row per feature and category, which Spark cannot anticipate when sizing tasks.
        unseen = unseen.repartition(
            get_shuffle_partitions(unseen.sparkSession), *_EXAMPLE_KEY_COLUMNS
        )
        predictions = (
            skew_aware_join(
                unseen.select(*_EXAMPLE_KEY_COLUMNS, _explode_features()),
                self.weights,
                ["feature"],
            )
            .groupBy(*_EXAMPLE_KEY_COLUMNS, "nome_categoria")
            .agg(F.sum("weight").alias("score"))
            .groupBy(*_EXAMPLE_KEY_COLUMNS)
            .agg(_best_category("score").alias("guess"))
        )
        return skew_aware_join(
            enriched, ensure_size_estimate(predictions), _EXAMPLE_KEY_COLUMNS, "left"
        ).select(
            *transactions.columns,
            F.col("usual").isNotNull().alias("seen_merchant"),
            F.coalesce("usual", "guess").alias("predicted"),
        )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy on labelled transactions, overall and for unseen merchants."""
    is_correct = (F.col("predicted") == F.col("nome_categoria")).cast("int")
    is_unseen = ~F.col("seen_merchant")
    return predictions.where(is_labelled()).agg(
        F.count("*").alias("labelled"),
        F.avg(is_correct).alias("accuracy"),
        F.count_if(is_unseen).alias("labelled_unseen"),
        F.avg(F.when(is_unseen, is_correct)).alias("accuracy_unseen"),
    )
