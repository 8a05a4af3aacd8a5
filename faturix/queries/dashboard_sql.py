"""Independent DuckDB SQL reference queries for :mod:`faturix.queries.dashboard`."""

from faturix.queries.reports_sql import (
    INSTALLMENT_BAND,
    PURCHASE_AMOUNT,
    REFUND_AMOUNT,
    facts_with,
    mean,
    total,
)

_SLICES = f"""(
    SELECT * FROM {facts_with("titular", "categoria", "data")}
    JOIN dashboard_filters ON ano BETWEEN ano_inicio AND ano_fim
    WHERE (coalesce(len(titulares), 0) = 0 OR list_contains(titulares, nome_titular))
      AND (coalesce(len(categorias), 0) = 0 OR list_contains(categorias, nome_categoria))
)"""

_TOTALS = f"count(*) AS total_transacoes, {total()} AS gasto_total"

SLICE_TRANSACTIONS = f"""
SELECT id_filtro, id_transacao, data, nome_titular, final_cartao, nome_categoria, valor_brl FROM {_SLICES}"""

SLICE_KPIS = f"""
SELECT id_filtro, count(id_transacao) AS total_transacoes, count(DISTINCT id_titular) AS total_titulares,
       {total(PURCHASE_AMOUNT)} AS receita_bruta, {total(REFUND_AMOUNT)} AS total_estornos, {total()} AS saldo_liquido,
       {mean(PURCHASE_AMOUNT)} AS ticket_medio, max(valor_brl) AS maior_compra,
       count(DISTINCT id_categoria) AS categorias_ativas
FROM dashboard_filters LEFT JOIN {_SLICES} USING (id_filtro) GROUP BY id_filtro"""

SLICE_MONTHLY_TREND = f"""
SELECT id_filtro, make_date(ano, mes, 1) AS periodo, ano, mes, nome_mes, {_TOTALS},
       {total(PURCHASE_AMOUNT)} AS compras, {total(REFUND_AMOUNT)} AS estornos, {mean(PURCHASE_AMOUNT)} AS ticket_medio,
       nome_mes[:3] || strftime(periodo, '/%y') AS label_mes, coalesce(-estornos, 0) AS refund_series
FROM {_SLICES} GROUP BY id_filtro, ano, mes, nome_mes ORDER BY id_filtro, periodo"""

SLICE_CATEGORIES = f"""
SELECT id_filtro, nome_categoria, {_TOTALS} FROM {_SLICES} WHERE valor_brl > 0
GROUP BY ALL ORDER BY id_filtro, gasto_total DESC, nome_categoria"""

SLICE_HOLDERS = f"""
SELECT id_filtro, nome_titular, {_TOTALS}, {mean()} AS ticket_medio FROM {_SLICES} WHERE valor_brl > 0
GROUP BY ALL ORDER BY id_filtro, gasto_total DESC, nome_titular"""

SLICE_WEEKDAYS = f"""
SELECT id_filtro, dia_semana, {_TOTALS} FROM {_SLICES} WHERE valor_brl > 0
GROUP BY id_filtro, dia_semana ORDER BY id_filtro, min(isodow(data))"""

SLICE_TOP_MERCHANTS = f"""
SELECT id_filtro, nome_estabelecimento, {_TOTALS}
FROM {_SLICES} JOIN dim_estabelecimento USING (id_estabelecimento) WHERE valor_brl > 0
GROUP BY id_filtro, top_n, nome_estabelecimento
QUALIFY row_number() OVER (PARTITION BY id_filtro ORDER BY gasto_total DESC, nome_estabelecimento) <= top_n
ORDER BY id_filtro, gasto_total DESC, nome_estabelecimento"""

SLICE_INSTALLMENTS = f"""
SELECT id_filtro, ['1x (À Vista)', '2-3x', '4-6x', '7-12x', '13x+'][{INSTALLMENT_BAND}] AS faixa, {_TOTALS}
FROM {_SLICES} WHERE valor_brl > 0 AND total_parcelas IS NOT NULL
GROUP BY id_filtro, faixa ORDER BY id_filtro, min(total_parcelas)"""

FILTER_DOMAINS = """
SELECT 'titular' AS filter_name, nome_titular AS valor FROM dim_titular
UNION SELECT 'categoria', nome_categoria FROM dim_categoria
UNION SELECT 'ano', ano::VARCHAR FROM dim_data"""

CATEGORY_DISTRIBUTION = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id_filtro ORDER BY gasto_total DESC, nome_categoria)::INT AS position
    FROM ({SLICE_CATEGORIES})
), pie AS (SELECT *, CASE WHEN position <= 8 THEN 100 * gasto_total END AS cents FROM ranked WHERE position <= 10)
SELECT id_filtro, position, nome_categoria, gasto_total,
       (100 * cents)::DOUBLE / (sum(cents) OVER (PARTITION BY id_filtro))::DOUBLE AS pct_top8
FROM pie"""


def _format_brl_sql(amount: str) -> str:
    return f"'R$ ' || coalesce(translate(format('{{:,.2f}}', {amount}::DOUBLE), ',.', '.,'), '—')"


def _format_count_sql(count: str) -> str:
    return f"replace(format('{{:,}}', {count}), ',', '.')"


FORMATTED_KPI_CARDS = f"""
SELECT id_filtro, label, valor FROM (
    SELECT id_filtro, {_format_count_sql("total_transacoes")} AS "Total de Transações",
           {_format_count_sql("total_titulares")} AS "Titulares Ativos", {_format_count_sql("categorias_ativas")} AS "Categorias Ativas",
           {_format_brl_sql("receita_bruta")} AS "Receita Bruta", {_format_brl_sql("ticket_medio")} AS "Ticket Médio",
           {_format_brl_sql("total_estornos")} AS "Total de Estornos", {_format_brl_sql("maior_compra")} AS "Maior Compra",
           {_format_brl_sql("saldo_liquido")} AS "Saldo Líquido"
    FROM ({SLICE_KPIS})
) UNPIVOT (valor FOR label IN (COLUMNS(* EXCLUDE id_filtro)))"""

FORMATTED_DETAIL_TABLES = f"""
SELECT id_filtro, 'Por Titular' AS tab, nome_titular AS label, total_transacoes,
       {_format_brl_sql("gasto_total")} AS gasto_total, {_format_brl_sql("ticket_medio")} AS ticket_medio
FROM ({SLICE_HOLDERS})
UNION ALL
SELECT id_filtro, 'Por Categoria', nome_categoria, total_transacoes, {_format_brl_sql("gasto_total")}, NULL
FROM ({SLICE_CATEGORIES})"""

DASHBOARD_OVERVIEW = " UNION ALL ".join(
    f"SELECT id_filtro, '{panel}' AS panel, {label} AS label, total_transacoes, {amount} AS amount FROM ({query})"
    for panel, label, amount, query in (
        ("kpis", "'total'", "saldo_liquido", SLICE_KPIS),
        (
            "evolucao_mensal",
            "strftime(periodo, '%Y-%m')",
            "gasto_total",
            SLICE_MONTHLY_TREND,
        ),
        ("categorias", "nome_categoria", "gasto_total", SLICE_CATEGORIES),
        ("titulares", "nome_titular", "gasto_total", SLICE_HOLDERS),
        ("dia_semana", "dia_semana", "gasto_total", SLICE_WEEKDAYS),
        ("parcelamento", "faixa", "gasto_total", SLICE_INSTALLMENTS),
        (
            "top_estabelecimentos",
            "nome_estabelecimento",
            "gasto_total",
            SLICE_TOP_MERCHANTS,
        ),
    )
)
