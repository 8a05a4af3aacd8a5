"""Independent DuckDB SQL reference queries for the exact results of :mod:`faturix.queries.analysis`."""

from faturix.queries.cleansing_sql import statement_date_sql
from faturix.queries.reports_sql import (
    PURCHASE_AMOUNT,
    REFUND_AMOUNT,
    facts_with,
    percentage_sql,
    total,
)

_KEYED_PURCHASES = f"""
{facts_with("data")} WHERE valor_brl > 0 AND id_titular IS NOT NULL AND id_estabelecimento IS NOT NULL"""

_PLANS = f"""(
    SELECT id_titular, id_estabelecimento, data, total_parcelas, max(num_parcela) AS last_installment,
           (last_installment - count(*))::INT AS missing_installments, sum(lines - 1)::BIGINT AS repeated_lines,
           {total("amount")} AS billed_brl, arg_max(amount, num_parcela) AS last_amount
    FROM (
        SELECT id_titular, id_estabelecimento, data, total_parcelas, num_parcela,
               max(valor_brl) AS amount, count(*) AS lines
        FROM {_KEYED_PURCHASES} AND total_parcelas BETWEEN 2 AND 99 AND num_parcela BETWEEN 1 AND total_parcelas
        GROUP BY ALL
    ) GROUP BY id_titular, id_estabelecimento, data, total_parcelas
)"""

INSTALLMENT_PLANS = f"""
SELECT * EXCLUDE last_amount, (last_amount * (total_parcelas - last_installment))::DECIMAL(25, 2) AS remaining_brl
FROM {_PLANS}"""

INSTALLMENT_COMMITMENTS = f"""
SELECT nome_titular, (date_trunc('month', data) + to_months(number::INT - 1))::DATE AS periodo,
       count(*) AS installments, {total("last_amount")} AS due_brl
FROM (SELECT *, unnest(generate_series(last_installment + 1, total_parcelas)) AS number FROM {_PLANS})
JOIN dim_titular USING (id_titular) GROUP BY ALL"""

RECURRING_CHARGES = f"""
WITH charges AS (
    SELECT id_titular, id_estabelecimento, if(valor_usd > 0, 'USD', 'BRL') AS currency,
           if(valor_usd > 0, valor_usd, valor_brl) AS price, make_date(ano, mes, 1) AS periodo, valor_brl,
           12 * ano + mes - dense_rank() OVER (
               PARTITION BY id_titular, id_estabelecimento, currency, price ORDER BY ano, mes) AS run
    FROM {_KEYED_PURCHASES} AND total_parcelas = 1
)
SELECT id_titular, id_estabelecimento, currency, price, min(periodo) AS first_month, max(periodo) AS last_month,
       count(DISTINCT periodo)::INT AS months, count(*) AS charges, {total()} AS total_brl
FROM charges GROUP BY id_titular, id_estabelecimento, currency, price, run HAVING count(DISTINCT periodo) >= 3"""

MATCH_REFUNDS = """
WITH dated AS (SELECT * FROM fato_transacao LEFT JOIN dim_data USING (id_data))
SELECT refund.id_transacao, -refund.valor_brl AS refund_brl, purchase.id_transacao AS purchase_id,
       purchase.valor_brl AS purchase_brl, (refund.data - purchase.data)::INT AS days_after
FROM (SELECT * FROM dated WHERE valor_brl < 0) refund
LEFT JOIN dated purchase
  ON purchase.id_titular = refund.id_titular AND purchase.id_estabelecimento = refund.id_estabelecimento
 AND purchase.valor_brl >= -refund.valor_brl AND purchase.data <= refund.data
QUALIFY row_number() OVER (
    PARTITION BY refund.id_transacao ORDER BY purchase.valor_brl, purchase.data DESC, purchase.id_transacao) = 1"""

EXCHANGE_RATE_OUTLIERS = f"""
SELECT id_transacao, data, valor_usd, cotacao, usual / 10000 AS median_rate
FROM (
    SELECT *, (10000 * cotacao)::DOUBLE AS rate,
           median(CASE WHEN rate > 0 THEN rate END) OVER (PARTITION BY data) AS usual
    FROM {facts_with("data")} WHERE valor_usd > 0
) WHERE rate IS NULL OR rate <= 0 OR 20 * abs(rate - usual) > usual"""

SPEND_ROLLUP = f"""
SELECT period, nome_categoria, count(*) AS total_transacoes,
       coalesce({total(PURCHASE_AMOUNT)}, 0) AS compras, coalesce({total(REFUND_AMOUNT)}, 0) AS estornos,
       coalesce({total()}, 0) AS saldo_liquido, count(DISTINCT id_titular) AS cards
FROM (
    SELECT *, unnest([strftime(data, '%Y-%m'), ano || '-T' || trimestre, ano::VARCHAR, 'total']) AS period
    FROM {facts_with("data", "categoria")}
) GROUP BY period, ROLLUP (nome_categoria)"""

HOLDER_MONTHLY_CHANGE = f"""
WITH spent AS (
    SELECT nome_titular, make_date(ano, mes, 1) AS periodo, {total()} AS amount
    FROM {facts_with("data", "titular")} WHERE valor_brl > 0 AND ano IN (2025, 2026) GROUP BY ALL
), months AS (
    SELECT nome_titular, unnest(generate_series(min(periodo), max(periodo), INTERVAL 1 MONTH))::DATE AS periodo
    FROM spent GROUP BY nome_titular
), series AS (
    SELECT nome_titular, periodo, coalesce(amount, 0) AS gasto_brl,
           lag(gasto_brl) OVER (PARTITION BY nome_titular ORDER BY periodo) AS previous
    FROM months LEFT JOIN spent USING (nome_titular, periodo)
)
SELECT nome_titular, periodo, gasto_brl, (gasto_brl - previous)::DECIMAL(25, 2) AS change_brl,
       (10000 * change_brl)::DOUBLE / nullif(100 * previous, 0)::DOUBLE AS change_pct,
       (sum(gasto_brl) OVER (PARTITION BY nome_titular, year(periodo) ORDER BY periodo))::DECIMAL(25, 2)
           AS year_to_date_brl
FROM series"""

TOP_MERCHANTS_PER_HOLDER = f"""
SELECT nome_titular,
       row_number() OVER (PARTITION BY nome_titular ORDER BY sum(valor_brl) DESC, nome_estabelecimento)::INT
           AS position,
       nome_estabelecimento, count(*) AS total_transacoes, {total()} AS gasto_total,
       {percentage_sql("sum(valor_brl)", "sum(sum(valor_brl)) OVER (PARTITION BY nome_titular)")} AS pct_holder
FROM {facts_with("titular", "estabelecimento")} WHERE valor_brl > 0
GROUP BY nome_titular, nome_estabelecimento QUALIFY position <= 10"""

MERCHANT_CONCENTRATION = f"""
SELECT row_number() OVER ranking AS position, nome_estabelecimento, gasto_total_brl,
       (sum(gasto_total_brl) OVER ranking)::DECIMAL(25, 2) AS cumulative_brl,
       (10000 * cumulative_brl)::DOUBLE / (100 * sum(gasto_total_brl) OVER ())::DOUBLE AS cumulative_pct
FROM (
    SELECT nome_estabelecimento, {total()} AS gasto_total_brl
    FROM {facts_with("estabelecimento")} WHERE valor_brl > 0 GROUP BY ALL
) WINDOW ranking AS (ORDER BY gasto_total_brl DESC, nome_estabelecimento)"""

MERCHANT_AFFINITY = f"""
WITH uses AS (
    SELECT DISTINCT id_titular, nome_estabelecimento AS name FROM {facts_with("titular", "estabelecimento")}
    WHERE valor_brl > 0 AND nome_titular <> '' AND nome_estabelecimento <> 'NÃO INFORMADO'
), sized AS (SELECT *, count(*) OVER (PARTITION BY name) AS cards FROM uses)
SELECT a.name AS merchant_a, b.name AS merchant_b, a.cards AS cards_a, b.cards AS cards_b, count(*) AS shared_cards,
       shared_cards * (SELECT count(DISTINCT id_titular) FROM uses) / (cards_a * cards_b) AS lift
FROM sized a JOIN sized b ON a.id_titular = b.id_titular AND a.name < b.name
GROUP BY 1, 2, 3, 4 HAVING shared_cards >= 5"""

SPEND_RESTATEMENTS = f"""
WITH cells AS (
    SELECT date_trunc('month', data)::DATE AS purchase_month,
           date_trunc('month', {statement_date_sql("arquivo_origem")})::DATE AS statement_month,
           count(*) AS facts, coalesce({total()}, 0) AS billed_brl
    FROM {facts_with("data")} WHERE statement_month IS NOT NULL GROUP BY ALL
)
SELECT purchase_month, statement_month, date_diff('month', purchase_month, statement_month)::INT AS lag_months,
       facts, billed_brl,
       (sum(billed_brl) OVER (PARTITION BY purchase_month ORDER BY statement_month))::DECIMAL(25, 2) AS cumulative_brl,
       100 * cumulative_brl::DOUBLE / nullif(sum(billed_brl) OVER (PARTITION BY purchase_month), 0) AS pct_of_latest
FROM cells"""
