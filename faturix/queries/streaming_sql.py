"""DuckDB SQL for the final results of the :mod:`faturix.queries.streaming` queries with no batch equivalent."""

from faturix.queries.cleansing_sql import statement_date_sql

DUPLICATE_ALERTS = """
SELECT min(id_transacao) AS first_id, max(id_transacao) AS last_id,
       id_data, id_titular, id_estabelecimento, valor_brl, count(*) AS facts
FROM fato_transacao GROUP BY ALL HAVING count(*) > 1"""

DAILY_ARRIVALS = f"""
SELECT arrival_day, count(*) AS files, sum(octet_length(conteudo))::BIGINT AS size_bytes,
       count(*) FILTER (NOT fits) AS ignored_files,
       (max(arrival_day - {statement_date_sql("arquivo_origem")}) FILTER (fits))::INT AS max_delay_days
FROM (
    SELECT *, make_timestamp(epoch_us(recebido_em))::DATE AS arrival_day, arquivo_origem GLOB 'Fatura_*.csv' AS fits
    FROM statement_files
) GROUP BY arrival_day"""
