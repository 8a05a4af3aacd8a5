"""Independent DuckDB SQL reference queries for :mod:`faturix.queries.quality`."""

from faturix.queries.cleansing_sql import statement_date_sql

_DIMENSIONS = ("data", "titular", "categoria", "estabelecimento")

ORPHAN_FACTS = " UNION ALL ".join(f"""
SELECT id_transacao, 'id_{name}' AS key_column, id_{name} AS key_value,
       if(id_{name} IS NULL, 'null', 'missing') AS problem, arquivo_origem
FROM fato_transacao ANTI JOIN dim_{name} USING (id_{name})""" for name in _DIMENSIONS)

DUPLICATE_FACT_GROUPS = """
SELECT min(id_transacao) AS first_id, id_data, id_titular, id_estabelecimento, valor_brl, count(*) AS facts,
       count(DISTINCT num_parcela) AS installments, count(DISTINCT arquivo_origem) AS files
FROM fato_transacao GROUP BY ALL HAVING count(*) > 1"""

_ORPHAN_COUNTS = " UNION ALL ".join(
    f"SELECT 'Fato sem id_{name} (FK órfã)', count(*) FROM fato_transacao ANTI JOIN dim_{name} USING (id_{name})"
    for name in _DIMENSIONS
)

QUALITY_REPORT = f"""
WITH expected_zero (check_name, n) AS (
    {_ORPHAN_COUNTS}
    UNION ALL SELECT 'Datas fora do intervalo esperado (2025-2026)', count(*)
              FROM dim_data WHERE ano NOT IN (2025, 2026)
    UNION ALL SELECT 'Duplicatas exatas na fato (mesma data+titular+estabelec+valor)', count(*)
              FROM ({DUPLICATE_FACT_GROUPS})
)
SELECT check_name, n::VARCHAR AS resultado, if(n = 0, 'OK', 'FALHA') AS status FROM expected_zero
UNION ALL
SELECT unnest(['Categoria ''Não Categorizado'' presente', 'Transações com valor_brl zerado ou nulo',
               'Arquivos CSV carregados (distintos)', 'Menor valor_brl em transações positivas (sanidade)']),
       unnest([(count(*) FILTER (nome_categoria = 'Não Categorizado'))::VARCHAR,
               (count(*) FILTER (coalesce(valor_brl, 0) = 0))::VARCHAR,
               count(DISTINCT arquivo_origem)::VARCHAR,
               (min(valor_brl) FILTER (valor_brl > 0))::VARCHAR]),
       'INFO'
FROM fato_transacao LEFT JOIN dim_categoria USING (id_categoria)"""


def load_summary_sql(
    facts: str, dates: str, cards: str, categories: str, merchants: str
) -> str:
    """Build the load summary query from five table names or subqueries."""
    return f"""
SELECT metric, valor FROM (
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT count(*) AS "Total de transações",
               (SELECT count(*) FROM {dates}) AS "Total de datas",
               (SELECT count(*) FROM {cards}) AS "Total de titulares",
               (SELECT count(*) FROM {categories}) AS "Total de categorias",
               (SELECT count(*) FROM {merchants}) AS "Total de estabelecimentos",
               sum(valor_brl) FILTER (valor_brl > 0) AS "Soma valor_brl (R$)",
               sum(valor_brl) FILTER (valor_brl < 0) AS "Total de estornos (R$)",
               (SELECT min(data) FROM {dates}) AS "Período (min data)",
               (SELECT max(data) FROM {dates}) AS "Período (max data)",
               count(*) - count(id_data) AS "Transações sem id_data",
               count(*) - count(id_titular) AS "Transações sem id_titular"
        FROM {facts}
    )
) UNPIVOT INCLUDE NULLS (valor FOR metric IN (COLUMNS(*)))"""


LOAD_SUMMARY = load_summary_sql(
    "fato_transacao", "dim_data", "dim_titular", "dim_categoria", "dim_estabelecimento"
)

QUALITY_BY_FILE = """
SELECT arquivo_origem, count(*) AS facts,
       count(*) FILTER (nome_categoria = 'Não Categorizado') AS uncategorized,
       count(*) FILTER (coalesce(valor_brl, 0) = 0) AS zero_amounts,
       count(*) FILTER (ano NOT IN (2025, 2026)) AS out_of_range,
       count(*) - count(total_parcelas) AS unread_installments,
       min(valor_brl) FILTER (valor_brl > 0) AS smallest_purchase
FROM fato_transacao LEFT JOIN dim_data USING (id_data) LEFT JOIN dim_categoria USING (id_categoria)
GROUP BY arquivo_origem"""

DIMENSION_INTEGRITY = " UNION ALL ".join(
    f"""
SELECT 'dim_{name}' AS dimension, count(*) AS members,
       count(*) - (SELECT count(*) FROM dim_{name} WHERE COLUMNS(*) IS NOT NULL) AS incomplete,
       count(id_{name}) - count(DISTINCT id_{name}) AS repeated_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {natural_key} FROM dim_{name})) AS repeated_keys,
       (SELECT count(*) FROM dim_{name} ANTI JOIN fato_transacao USING (id_{name})) AS unused
FROM dim_{name}"""
    for name, natural_key in zip(
        _DIMENSIONS,
        (
            "data",
            "nome_titular, final_cartao",
            "nome_categoria",
            "nome_estabelecimento",
        ),
    )
)

MISSING_STATEMENTS = f"""
WITH billed AS (
    SELECT nome_titular, final_cartao, date_trunc('month', {statement_date_sql("arquivo_origem")}) AS periodo,
           coalesce(bool_or(valor_brl > 0 AND num_parcela < total_parcelas), false) AS installments_due
    FROM fato_transacao JOIN dim_titular USING (id_titular) WHERE periodo IS NOT NULL GROUP BY ALL
)
SELECT nome_titular, final_cartao, (periodo + INTERVAL 1 MONTH)::DATE AS first_month,
       (date_diff('month', periodo, lead(periodo) OVER card) - 1)::INT AS months, installments_due
FROM billed WINDOW card AS (PARTITION BY nome_titular, final_cartao ORDER BY periodo) QUALIFY months > 0"""

MERCHANT_CATEGORY_CONFLICTS = """
SELECT nome_estabelecimento, count(*) AS categories,
       first(nome_categoria ORDER BY n DESC, nome_categoria) AS usual_category,
       sum(n)::BIGINT AS facts, facts - max(n) AS facts_elsewhere
FROM (
    SELECT nome_estabelecimento, nome_categoria, count(*) AS n
    FROM fato_transacao JOIN dim_categoria USING (id_categoria) JOIN dim_estabelecimento USING (id_estabelecimento)
    WHERE nome_categoria <> 'Não Categorizado' GROUP BY ALL
) GROUP BY nome_estabelecimento HAVING count(*) > 1"""

_MEMBER_OUTCOMES = " UNION ALL ".join(
    f"""
    SELECT 'dim_{name}', id_{name},
           if(id_{name} IN (SELECT id_{name} FROM judged WHERE outcome = 'kept'), 'kept', 'unused') FROM dim_{name}"""
    for name in _DIMENSIONS
)
_FOREIGN_KEYS_VALID = " AND ".join(
    f"id_{name} IN (SELECT id_{name} FROM dim_{name})" for name in _DIMENSIONS
)

REPAIR_OUTCOMES = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN ({_FOREIGN_KEYS_VALID}) IS NOT TRUE THEN 'orphan'
        WHEN id_data NOT IN (SELECT id_data FROM dim_data WHERE ano BETWEEN 2025 AND 2026) THEN 'out_of_range'
        WHEN id_transacao > min(id_transacao) OVER (
            PARTITION BY id_data, id_titular, id_categoria, id_estabelecimento, valor_brl, valor_usd, cotacao,
                         parcela_texto, num_parcela, total_parcelas, arquivo_origem) THEN 'repeat'
        ELSE 'kept' END AS outcome
    FROM fato_transacao
)
SELECT 'fato_transacao' AS table_name, id_transacao AS row_id, outcome FROM judged UNION ALL {_MEMBER_OUTCOMES}"""
