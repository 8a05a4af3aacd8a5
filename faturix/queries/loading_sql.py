"""Independent DuckDB SQL reference queries for the parts of :mod:`faturix.queries.loading` expressible in SQL."""

from faturix.queries.cleansing_sql import WITH_CLEANED_LINES, sum_where_sql
from faturix.queries.quality_sql import load_summary_sql
from faturix.queries.reports_sql import DESCRIBED_FACTS

PLAN_INCREMENTAL_LOAD = """
WITH files AS (
    SELECT *, arquivo_origem GLOB 'Fatura_*.csv' AS fits,
           (SELECT count(*) FROM fato_transacao fact WHERE fact.arquivo_origem = file.arquivo_origem) AS stored_facts
    FROM statement_files file
)
SELECT arquivo_origem, CASE WHEN NOT fits THEN 'ignore' WHEN stored_facts > 0 THEN 'skip' ELSE 'load' END AS action,
       stored_facts, CASE WHEN fits THEN nullif(first(arquivo_origem) OVER twins, arquivo_origem) END AS copy_of
FROM files WINDOW twins AS (PARTITION BY fits, conteudo ORDER BY recebido_em, arquivo_origem)"""

RESOLVE_FACT_KEYS = f"""{WITH_CLEANED_LINES}
SELECT id_data, id_titular, id_categoria, id_estabelecimento, valor_brl, valor_usd, cotacao,
       parcela AS parcela_texto, num_parcela, total_parcelas, arquivo_origem
FROM kept
LEFT JOIN dim_data ON data = data_compra
LEFT JOIN dim_titular USING (nome_titular, final_cartao)
LEFT JOIN dim_categoria ON nome_categoria = categoria
LEFT JOIN dim_estabelecimento ON nome_estabelecimento = descricao"""

SUMMARY_AFTER_BATCH = WITH_CLEANED_LINES + load_summary_sql(
    "(SELECT id_data, id_titular, valor_brl FROM fato_transacao UNION ALL SELECT 0, 0, valor_brl FROM kept)",
    "(SELECT data FROM dim_data UNION SELECT data_compra FROM kept)",
    "(SELECT nome_titular, final_cartao FROM dim_titular UNION SELECT nome_titular, final_cartao FROM kept)",
    "(SELECT nome_categoria FROM dim_categoria UNION SELECT categoria FROM kept)",
    "(SELECT nome_estabelecimento FROM dim_estabelecimento UNION SELECT descricao FROM kept)",
)

REPLACE_REISSUED_STATEMENTS = f"""{WITH_CLEANED_LINES}, moments AS (
    SELECT arquivo_origem, valor_brl, 'before' AS moment FROM fato_transacao
    UNION ALL SELECT arquivo_origem, valor_brl, if(reason IS NULL, 'after', 'dropped') FROM judged
)
SELECT arquivo_origem, if(bool_or(moment = 'before'), 'replaced', 'inserted') AS action,
       count(*) FILTER (moment = 'before') AS facts_before, {sum_where_sql("moment = 'before'")} AS net_before,
       count(*) FILTER (moment = 'after') AS facts_after, {sum_where_sql("moment = 'after'")} AS net_after
FROM moments GROUP BY arquivo_origem HAVING bool_or(moment <> 'before')"""

REISSUED_STATEMENT_CHANGES = f"""{WITH_CLEANED_LINES}, issues AS (
    SELECT * EXCLUDE id_transacao, true AS is_stored FROM ({DESCRIBED_FACTS})
    UNION ALL
    SELECT data_compra, nome_titular, final_cartao, categoria, descricao, valor_brl, valor_usd, cotacao,
           parcela, num_parcela, total_parcelas, arquivo_origem, false
    FROM kept
)
SELECT * EXCLUDE is_stored, count(*) FILTER (is_stored) AS stored, count(*) FILTER (NOT is_stored) AS reissued
FROM issues
WHERE arquivo_origem IN (SELECT arquivo_origem FROM fato_transacao INTERSECT SELECT arquivo_origem FROM statement_lines)
GROUP BY ALL HAVING stored <> reissued"""
