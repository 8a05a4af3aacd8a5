"""Independent DuckDB SQL reference queries for :mod:`faturix.queries.cleansing`."""

_SPACE = r"[\t-\r\x{85}\pZ]"
_NINE_FIELDS = "data_compra, nome_titular, final_cartao, categoria, descricao, parcela, valor_usd, cotacao, valor_brl"


def _trim_sql(column: str) -> str:
    return f"regexp_replace(coalesce({column}, ''), '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _parse_number_sql(column: str, sql_type: str) -> str:
    stripped = f"regexp_replace({column}, '[^0-9.,-]', '', 'g')"
    normalized = f"""CASE WHEN regexp_matches({stripped}, ',[^.]*$') THEN replace(replace({stripped}, '.', ''), ',', '.')
                     ELSE replace({stripped}, ',', '') END"""
    return f"""CASE WHEN regexp_full_match({normalized}, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                    THEN try_cast({normalized} AS {sql_type}) END"""


def _parse_installment_sql(group_index: int) -> str:
    digits = f"regexp_extract({_trim_sql('parcela')}, '^([0-9]+){_SPACE}*/{_SPACE}*([0-9]+)', {group_index})"
    return f"if(lower({_trim_sql('parcela')}) IN ('', '1', 'única', 'unica'), 1, try_cast({digits} AS INT))"


def calendar_attributes_sql(date_column: str) -> str:
    """Build SQL that derives the six calendar attributes from ``date_column``."""
    return f"""
    day({date_column})::INT AS dia, month({date_column})::INT AS mes, quarter({date_column})::INT AS trimestre, year({date_column})::INT AS ano,
    ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado', 'Domingo']
        [isodow({date_column})] AS dia_semana,
    ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
     'Novembro', 'Dezembro'][month({date_column})] AS nome_mes"""


_DATE = f"""CASE WHEN regexp_full_match({_trim_sql("data_compra")}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                  AND NOT ends_with({_trim_sql("data_compra")}, '0000')
                 THEN try_strptime({_trim_sql("data_compra")}, '%d/%m/%Y')::DATE END"""

_TEXT_COLUMNS = f"""
    {_trim_sql("nome_titular")} AS nome_titular,
    {_trim_sql("final_cartao")} AS final_cartao,
    if({_trim_sql("categoria")} IN ('', '-'), 'Não Categorizado', {_trim_sql("categoria")}) AS categoria,
    if({_trim_sql("descricao")} IN ('', '-'), 'NÃO INFORMADO',
       upper(replace({_trim_sql("descricao")}, 'ß', 'SS'))) AS descricao,
    {_trim_sql("parcela")} AS parcela"""

_AMOUNTS = f"""
    {_parse_number_sql("valor_brl", "DECIMAL(15, 2)")} AS valor_brl,
    {_parse_number_sql("valor_usd", "DECIMAL(15, 2)")} AS valor_usd,
    {_parse_number_sql("cotacao", "DECIMAL(10, 4)")} AS cotacao"""

_INSTALLMENTS = f"{_parse_installment_sql(1)} AS num_parcela, {_parse_installment_sql(2)} AS total_parcelas"


def _rejection_reason_sql(partition_columns: str) -> str:
    return f"""coalesce(early_reason, CASE WHEN coalesce(valor_usd, 0) = 0
        AND bool_or(valor_usd > 0 AND early_reason IS NULL) OVER (PARTITION BY {partition_columns}) THEN 'fx_fee' END)"""


# Shared CTEs: ``judged`` holds every parsed line with its rejection reasons, ``kept`` the valid transactions.
WITH_CLEANED_LINES = f"""
WITH typed AS (
    SELECT arquivo_origem, {_DATE} AS data_compra, {_TEXT_COLUMNS}, {_AMOUNTS}, {_INSTALLMENTS},
           coalesce({_NINE_FIELDS}) IS NULL AS blank, line AS original
    FROM statement_lines line
), screened AS (
    SELECT *, CASE WHEN blank THEN 'blank' WHEN data_compra IS NULL THEN 'bad_date'
                   WHEN contains(descricao, 'INCLUSAO DE PAGAMENTO') THEN 'bill_payment' END AS early_reason
    FROM typed
), judged AS (
    SELECT *, {_rejection_reason_sql("data_compra, descricao")} AS reason,
              {_rejection_reason_sql("data_compra, descricao, nome_titular, final_cartao")} AS reason_per_card,
              {_rejection_reason_sql("data_compra, descricao, arquivo_origem")} AS reason_per_file
    FROM screened
), kept AS (SELECT * FROM judged WHERE reason IS NULL)"""

_TRANSACTION_COLUMNS = f"{_NINE_FIELDS}, arquivo_origem, num_parcela, total_parcelas, {calendar_attributes_sql('data_compra')}"

CLEAN_TRANSACTIONS = f"{WITH_CLEANED_LINES} SELECT {_TRANSACTION_COLUMNS} FROM kept"

DROP_FX_FEES_PER_CARD = f"{WITH_CLEANED_LINES} SELECT {_TRANSACTION_COLUMNS} FROM judged WHERE reason_per_card IS NULL"

DROP_BLANK_ROWS = (
    f"SELECT * FROM statement_lines WHERE coalesce({_NINE_FIELDS}) IS NOT NULL"
)

DROP_BILL_PAYMENTS = "SELECT * FROM statement_lines WHERE coalesce(descricao, '') NOT ILIKE '%inclusao de pagamento%'"

PARSE_PURCHASE_DATES = f"""
SELECT *, {calendar_attributes_sql("data_compra")}
FROM (SELECT arquivo_origem, data_compra AS raw_date, {_DATE} AS data_compra FROM statement_lines)
WHERE data_compra IS NOT NULL"""

NORMALIZE_TEXT_FIELDS = f"SELECT arquivo_origem, {_TEXT_COLUMNS} FROM statement_lines"

NORMALIZE_AMOUNTS = f"""
SELECT arquivo_origem, valor_brl AS raw_brl, valor_usd AS raw_usd, cotacao AS raw_rate, {_AMOUNTS}
FROM statement_lines"""

SPLIT_INSTALLMENTS = f"SELECT arquivo_origem, {_trim_sql('parcela')} AS parcela, {_INSTALLMENTS} FROM statement_lines"

REJECTED_LINES = f"{WITH_CLEANED_LINES} SELECT original.*, reason FROM judged WHERE reason IS NOT NULL"

CLEANSING_AUDIT = f"""{WITH_CLEANED_LINES}
SELECT count(*) AS rows_read,
       count(*) FILTER (reason = 'blank') AS blank_rows,
       count(*) FILTER (reason = 'bad_date') AS bad_dates,
       count(*) FILTER (reason = 'bill_payment') AS bill_payments,
       count(*) FILTER (reason = 'fx_fee') AS fx_fees,
       count(*) FILTER (reason IS NULL) AS rows_kept
FROM judged"""


def statement_date_sql(filename_column: str) -> str:
    """Build SQL that extracts the statement date from ``filename_column``."""
    return f"try_cast(regexp_extract({filename_column}, '^Fatura_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)"


def sum_where_sql(condition: str, column: str = "valor_brl") -> str:
    """Build SQL that sums ``column`` over the rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum({column}) FILTER ({condition}), 0)::DECIMAL(25, 2)"


STATEMENT_TOTALS = f"""{WITH_CLEANED_LINES}
SELECT arquivo_origem, {statement_date_sql("arquivo_origem")} AS statement_date, count(*) AS line_count,
       {sum_where_sql("reason IS NULL AND valor_brl > 0")} AS purchases_brl,
       {sum_where_sql("reason IS NULL AND valor_brl < 0")} AS refunds_brl,
       {sum_where_sql("reason = 'bill_payment'")} AS payments_brl,
       {sum_where_sql("reason = 'fx_fee'")} AS fees_brl,
       {sum_where_sql("reason = 'bad_date'")} AS undated_brl
FROM judged GROUP BY arquivo_origem"""

FEE_DRIFT_BETWEEN_LOADS = f"""{WITH_CLEANED_LINES}
SELECT arquivo_origem,
       count(*) FILTER (reason_per_file IS NULL) AS kept_alone,
       count(*) FILTER (reason IS NULL) AS kept_together,
       kept_alone - kept_together AS drift_lines,
       {sum_where_sql("reason_per_file IS NULL AND reason IS NOT NULL")} AS drift_brl
FROM judged GROUP BY arquivo_origem"""

FOREIGN_PURCHASE_COSTS = f"""{WITH_CLEANED_LINES}
SELECT data_compra, descricao, nome_titular, final_cartao,
       count(*) FILTER (valor_usd > 0) AS foreign_lines,
       {sum_where_sql("valor_usd > 0", "valor_usd")} AS total_usd,
       {sum_where_sql("valor_usd > 0")} AS total_brl,
       count(*) FILTER (coalesce(valor_usd, 0) = 0) AS fee_lines,
       {sum_where_sql("coalesce(valor_usd, 0) = 0")} AS fee_brl,
       (100 * (total_brl + fee_brl))::DOUBLE / nullif(100 * total_usd, 0)::DOUBLE AS effective_rate
FROM judged WHERE early_reason IS NULL
GROUP BY data_compra, descricao, nome_titular, final_cartao HAVING foreign_lines > 0"""

_PARSE_FAILURES = " UNION ALL ".join(
    f"SELECT arquivo_origem, '{field}' AS field, {_trim_sql(f'original.{field}')} AS value FROM typed WHERE {failure_condition}"
    for field, failure_condition in (
        ("data_compra", "data_compra IS NULL"),
        ("parcela", "num_parcela IS NULL OR total_parcelas IS NULL"),
        ("valor_usd", "valor_usd IS NULL"),
        ("cotacao", "cotacao IS NULL"),
        ("valor_brl", "valor_brl IS NULL"),
    )
)

UNREADABLE_VALUES = rf"""{WITH_CLEANED_LINES}
SELECT field, regexp_replace(translate(value, '012345678', '999999999'), '\pL+', 'A', 'g') AS shape,
       count(*) AS lines, count(DISTINCT arquivo_origem) AS files, min(value) AS example
FROM ({_PARSE_FAILURES}) WHERE value <> '' GROUP BY ALL"""

CARRIED_BALANCES = f"""
WITH RECURSIVE dated AS (
    {WITH_CLEANED_LINES}
    SELECT *, {statement_date_sql("arquivo_origem")} AS statement_date FROM judged
    WHERE data_compra IS NOT NULL AND statement_date IS NOT NULL
), cards AS (
    SELECT DISTINCT arquivo_origem, statement_date, nome_titular, final_cartao FROM dated
    WHERE nome_titular <> '' AND final_cartao <> ''
), sharing AS (
    SELECT own.arquivo_origem, other.arquivo_origem AS candidate, count(*) AS shared,
           abs(day(own.statement_date) - day(other.statement_date)) AS apart
    FROM cards own JOIN cards other USING (nome_titular, final_cartao)
    WHERE date_trunc('month', other.statement_date) + INTERVAL 1 MONTH = date_trunc('month', own.statement_date)
    GROUP BY ALL
), statements AS (
    SELECT arquivo_origem, statement_date, previous_file,
           -{sum_where_sql("reason = 'bill_payment'")} AS paid_brl,
           {sum_where_sql("reason IS DISTINCT FROM 'bill_payment'")} AS charges_brl
    FROM dated LEFT JOIN (
        SELECT arquivo_origem, first(candidate ORDER BY shared DESC, apart, candidate) AS previous_file
        FROM sharing GROUP BY ALL
    ) USING (arquivo_origem)
    GROUP BY ALL
), chained AS (
    SELECT *, 0::DECIMAL(25, 2) AS carried_brl FROM statements WHERE previous_file IS NULL
    UNION ALL
    SELECT own.*, (earlier.carried_brl + earlier.charges_brl - own.paid_brl)::DECIMAL(25, 2)
    FROM statements own JOIN chained earlier ON own.previous_file = earlier.arquivo_origem
)
SELECT *, (carried_brl + charges_brl)::DECIMAL(25, 2) AS balance_brl FROM chained"""
