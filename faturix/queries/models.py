"""Queries that fit models on warehouse data and return their results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faturix.models import businesses, categories, forecast, habits, segments
from faturix.runtime.scratch import new_location
from faturix.schema import CATEGORY, DATE, MERCHANT
from faturix.sources.table_set import TableSet
from faturix.sources.tables import read_star

PREDICTIONS = "previsoes"
ACCURACY = "acuracia"


def predict_categories(
    spark: SparkSession,
    data_dir: str,
    test_start_date: date = date(2026, 4, 1),
    location: str | None = None,
) -> DataFrame:
    """Train and save a category model, then predict categories for uncategorized and held-out facts.

    Facts dated on or after ``test_start_date`` are held out; accuracy on them is written to :data:`ACCURACY`.
    """
    facts = read_star(spark, data_dir).facts_with(DATE, CATEGORY, MERCHANT)
    is_training_row = categories.is_labelled() & (F.col("data") < test_start_date)
    location = location or new_location(spark, "category-model")
    model = categories.CategoryModel.train(facts.where(is_training_row), location)

    columns = ["id_transacao", "nome_categoria", "seen_merchant", "predicted"]
    tables = TableSet(spark, location)
    predictions = tables.replace(
        PREDICTIONS, model.predict(facts.where(~is_training_row)).select(*columns)
    )
    tables.replace(ACCURACY, categories.accuracy(predictions))
    tables.publish()
    return predictions


def segment_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cardholder to one of five spending segments."""
    return segments.segment_holders(read_star(spark, data_dir))


def forecast_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast spend per category for the latest (partial) month and the next two months."""
    return forecast.forecast_category_spend(read_star(spark, data_dir))


def score_unusual_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchase for anomalies against its card's history, with the main reason and a review flag."""
    return habits.score_purchase_anomalies(read_star(spark, data_dir))


def resolve_merchant_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merchant description to a business entity and rank the businesses by spend."""
    return businesses.resolve_businesses(read_star(spark, data_dir))
