"""Independent DuckDB SQL reference query for the only exactly reproducible result in :mod:`faturix.queries.models`."""

from faturix.queries.reports_sql import facts_with

FORECAST_CATEGORY_SPEND = f"""
WITH spent AS (
    SELECT nome_categoria, 12 * (ano - 2025) + mes - 1 AS step, sum(valor_brl) AS amount,
           min(step) OVER () AS earliest, max(step) OVER () AS unfinished
    FROM {facts_with("data", "categoria")} WHERE valor_brl > 0 AND ano IN (2025, 2026) GROUP BY nome_categoria, step
), training AS (
    SELECT DISTINCT nome_categoria, unnest(range(earliest, unfinished)) AS step FROM spent WHERE spent.step < unfinished
), lines AS (
    SELECT nome_categoria, count(*)::INT AS training_months, unnest(range(max(step) + 1, max(step) + 4)) AS ahead,
           regr_slope(coalesce(amount, 0), step) AS slope, regr_intercept(coalesce(amount, 0), step) AS intercept
    FROM training LEFT JOIN spent USING (nome_categoria, step) GROUP BY nome_categoria HAVING count(*) >= 2
)
SELECT nome_categoria, (DATE '2025-01-01' + to_months(ahead::INT))::DATE AS periodo,
       greatest(intercept + slope * ahead, 0) AS forecast_brl, training_months
FROM lines"""
