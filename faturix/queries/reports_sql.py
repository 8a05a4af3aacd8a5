"""Independent DuckDB SQL reference implementations of :mod:`faturix.queries.reports`."""


def facts_with(*dimensions: str) -> str:
    """Build SQL joining the fact table to ``dimensions``, given without their ``dim_`` prefix."""
    return " ".join(
        [
            "fato_transacao",
            *(f"JOIN dim_{name} USING (id_{name})" for name in dimensions),
        ]
    )


def total(amount: str = "valor_brl") -> str:
    return f"sum({amount})::DECIMAL(25, 2)"


def mean(amount: str = "valor_brl") -> str:
    return f"(10000 * sum({amount}))::DOUBLE / nullif(10000 * count({amount}), 0)"


def percentage_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half up to two decimal places using integer arithmetic."""
    numerator = f"(100 * {numerator})::HUGEINT"
    denominator = f"(100 * {denominator})::HUGEINT"
    return f"(((20000 * {numerator} + {denominator}) // (2 * {denominator}))::INT * 0.01)::DECIMAL(5, 2)"


PURCHASE_AMOUNT = "CASE WHEN valor_brl > 0 THEN valor_brl END"
REFUND_AMOUNT = "CASE WHEN valor_brl < 0 THEN -valor_brl END"
INSTALLMENT_BAND = """CASE WHEN total_parcelas = 1 THEN 1 WHEN total_parcelas <= 3 THEN 2 WHEN total_parcelas <= 6 THEN 3
               WHEN total_parcelas <= 12 THEN 4 ELSE 5 END"""

SPEND_BY_CARD = f"""
SELECT nome_titular, final_cartao, count(*) AS total_transacoes, {total()} AS gasto_total_brl,
       {mean()} AS ticket_medio_brl, min(data) AS primeira_compra, max(data) AS ultima_compra
FROM {facts_with("titular", "data")} WHERE valor_brl > 0
GROUP BY ALL ORDER BY gasto_total_brl DESC, nome_titular, final_cartao"""

SPEND_BY_HOLDER_MONTH = f"""
SELECT nome_titular, ano, mes, nome_mes, count(*) AS total_transacoes, {total()} AS gasto_brl
FROM {facts_with("titular", "data")} WHERE valor_brl > 0 GROUP BY ALL"""

TOP_CATEGORIES = f"""
SELECT nome_categoria, count(*) AS total_transacoes, {total()} AS gasto_total_brl,
       {percentage_sql("sum(valor_brl)", "sum(sum(valor_brl)) OVER ()")} AS pct_total, {mean()} AS ticket_medio
FROM {facts_with("categoria")} WHERE valor_brl > 0
GROUP BY nome_categoria ORDER BY gasto_total_brl DESC, nome_categoria LIMIT 10"""

CATEGORIES_BY_HOLDER = f"""
SELECT nome_titular, nome_categoria, count(*) AS total_transacoes, {total()} AS gasto_total_brl
FROM {facts_with("titular", "categoria")} WHERE valor_brl > 0 GROUP BY ALL"""

MONTHLY_TREND = f"""
SELECT ano, mes, nome_mes, make_date(ano, mes, 1) AS periodo, count(*) AS total_transacoes,
       {total()} AS gasto_total_brl, {mean()} AS ticket_medio, coalesce({total(REFUND_AMOUNT)}, 0) AS total_estornos_brl
FROM {facts_with("data")} GROUP BY ano, mes, nome_mes ORDER BY ano, mes"""

HOLDER_COMPARISON = f"""
SELECT nome_titular, count(*) AS qtd_transacoes, {total()} AS gasto_total_brl, {mean()} AS ticket_medio,
       median((100 * valor_brl)::DOUBLE) / 100 AS mediana_brl,
       max(valor_brl) AS maior_compra, min(valor_brl) AS menor_compra, count(DISTINCT mes) AS meses_ativos,
       count(DISTINCT id_categoria) AS categorias_distintas,
       count(DISTINCT id_estabelecimento) AS estabelecimentos_distintos
FROM {facts_with("titular", "data", "categoria", "estabelecimento")} WHERE valor_brl > 0
GROUP BY ALL ORDER BY gasto_total_brl DESC, nome_titular"""

TOP_MERCHANTS = f"""
SELECT nome_estabelecimento, count(*) AS total_transacoes, {total()} AS gasto_total_brl,
       {mean()} AS ticket_medio, count(DISTINCT id_titular) AS titulares_distintos
FROM {facts_with("estabelecimento")} WHERE valor_brl > 0
GROUP BY ALL ORDER BY gasto_total_brl DESC, nome_estabelecimento LIMIT 15"""

INSTALLMENT_MIX = f"""
SELECT ['À Vista', 'Parcelado 2-3x', 'Parcelado 4-6x', 'Parcelado 7-12x', 'Parcelado 13x+'][band] AS faixa_parcelamento,
       count(*) AS total_transacoes, {total()} AS gasto_total_brl, {mean()} AS ticket_medio,
       {percentage_sql("count(*)", "sum(count(*)) OVER ()")} AS pct_transacoes
FROM (SELECT valor_brl, {INSTALLMENT_BAND} AS band FROM fato_transacao WHERE valor_brl > 0 AND total_parcelas IS NOT NULL)
GROUP BY band ORDER BY band"""

WEEKDAY_PROFILE = f"""
SELECT dia_semana, count(*) AS total_transacoes, {total()} AS gasto_total_brl, {mean()} AS ticket_medio
FROM {facts_with("data")} WHERE valor_brl > 0 GROUP BY dia_semana ORDER BY min(isodow(data))"""

REFUNDS = f"""
SELECT nome_titular, nome_categoria, count(*) AS qtd_estornos, {total(REFUND_AMOUNT)} AS total_estornado_brl,
       min(data) AS primeiro_estorno, max(data) AS ultimo_estorno
FROM {facts_with("titular", "categoria", "data")} WHERE valor_brl < 0
GROUP BY ALL ORDER BY total_estornado_brl DESC, nome_titular, nome_categoria"""

INTERNATIONAL_SPEND = f"""
SELECT nome_titular, nome_categoria, count(*) AS qtd_transacoes, {total("valor_usd")} AS total_usd,
       {total()} AS total_brl, {mean("cotacao")} AS cotacao_media
FROM {facts_with("titular", "categoria")} WHERE valor_usd > 0
GROUP BY ALL ORDER BY total_brl DESC NULLS FIRST, nome_titular, nome_categoria"""

KPIS = f"""
SELECT kpi, valor FROM (
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT count(*) AS total_transacoes, count(DISTINCT id_titular) AS total_titulares,
               count(DISTINCT id_categoria) AS total_categorias,
               count(DISTINCT id_estabelecimento) AS total_estabelecimentos,
               count(DISTINCT id_data) AS dias_com_transacao,
               sum({PURCHASE_AMOUNT}) AS receita_bruta_brl, sum({REFUND_AMOUNT}) AS total_estornos_brl,
               sum(valor_brl) AS saldo_liquido_brl,
               (((2000000 * sum({PURCHASE_AMOUNT}))::HUGEINT + count({PURCHASE_AMOUNT})) // nullif(2 * count({PURCHASE_AMOUNT}), 0))
                   ::DECIMAL(20, 0) * 0.000001 AS ticket_medio_brl,
               max(valor_brl) AS maior_compra_brl, min(data) AS inicio_periodo, max(data) AS fim_periodo
        FROM {facts_with("data")}
    )
) UNPIVOT INCLUDE NULLS (valor FOR kpi IN (COLUMNS(*)))"""

QUARTERLY_ACTIVITY = f"""
SELECT ano, trimestre, count(*) AS total_transacoes, count(DISTINCT nome_titular) AS holders,
       count(DISTINCT nome_estabelecimento) AS merchants, {total()} AS net_brl
FROM {facts_with("titular", "data", "categoria", "estabelecimento")}
WHERE ano IN (2025, 2026) AND nome_categoria <> 'Gás e Galão d''Água' GROUP BY ALL"""

DESCRIBED_FACTS = """
SELECT id_transacao, data, nome_titular, final_cartao, nome_categoria, nome_estabelecimento,
       valor_brl, valor_usd, cotacao, parcela_texto, num_parcela, total_parcelas, arquivo_origem
FROM fato_transacao
LEFT JOIN dim_data USING (id_data) LEFT JOIN dim_titular USING (id_titular)
LEFT JOIN dim_categoria USING (id_categoria) LEFT JOIN dim_estabelecimento USING (id_estabelecimento)"""
