"""Monthly spend forecasts per category, using linear regression on past months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faturix.functions import money
from faturix.functions.dates import month_index, month_start
from faturix.operators.star import StarSchema
from faturix.runtime.scratch import materialize
from faturix.schema import CATEGORY, DATE, EXPECTED_YEARS, TOTAL


def forecast_category_spend(
    star: StarSchema, months_ahead: int = 3, years: tuple[int, int] = EXPECTED_YEARS
) -> DataFrame:
    """Forecast spend with a least-squares trend, starting at the latest month, which is treated as incomplete.

    All categories are fitted on the same preceding months, with missing months counted as 0. No forecast
    is produced with fewer than two training months. Negative forecasts are clipped to 0.
    """
    monthly_spend = materialize(
        star.within_years(years)
        .purchases.facts_with(DATE, CATEGORY)
        .groupBy("nome_categoria", month_index(F.col("data")).alias("month"))
        .agg(F.sum("valor_brl").alias("spent"))
    )
    first_month, latest_month = (
        month or 0
        for month in monthly_spend.agg(F.min("month"), F.max("month")).first()
    )
    n = latest_month - first_month

    # Offset from the midpoint of the training period, in half-months. The offsets sum to 0, so the slope
    # needs only one exact sum, and missing months contribute nothing to it.
    offset = 2 * F.col("month") - (first_month + latest_month - 1)
    sum_squares = (n - 1) * n * (n + 1) // 3
    fitted = (
        monthly_spend.where((F.col("month") < latest_month) & F.lit(n >= 2))
        .groupBy("nome_categoria")
        .agg(
            F.sum("spent").cast(TOTAL).alias("total"),
            F.sum(F.col("spent") * offset).cast(TOTAL).alias("moment"),
        )
    )
    trend = money.divide_as_double(
        F.col("total") * sum_squares + F.col("moment") * (offset * n),
        F.lit(n * sum_squares).cast("long"),
    )
    forecast_months = F.lit(list(range(latest_month, latest_month + months_ahead)))
    return fitted.withColumn("month", F.explode(forecast_months)).select(
        "nome_categoria",
        month_start(F.col("month")).alias("periodo"),
        F.greatest(trend, F.lit(0.0)).alias("forecast_brl"),
        F.lit(n).alias("training_months"),
    )
