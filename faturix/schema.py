"""Table schemas and the labels stored in the tables.

Table names, column names and labels are in Portuguese to match the source statements.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
ID = LongType()
AMOUNT = DecimalType(15, 2)
TOTAL = DecimalType(25, 2)
RATE = DecimalType(10, 4)

# Default values for statement lines with a missing category or merchant.
DEFAULT_CATEGORY = "Não Categorizado"
DEFAULT_MERCHANT = "NÃO INFORMADO"

# Inclusive range of expected purchase years; dates outside it are suspected data errors.
EXPECTED_YEARS = (2025, 2026)


def _layout(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STATEMENT_FIELDS = (
    "data_compra",
    "nome_titular",
    "final_cartao",
    "categoria",
    "descricao",
    "parcela",
    "valor_usd",
    "cotacao",
    "valor_brl",
)

FACTS = "fato_transacao"
STATEMENT_FILES = "statement_files"
STATEMENT_LINES = "statement_lines"
SELECTIONS = "dashboard_filters"
LOADED_FILES = "arquivos_carregados"


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, surrogate key column and natural key columns."""

    table: str
    id: str
    natural_key: tuple[str, ...]


DATE = Dimension("dim_data", "id_data", ("data",))
CARD = Dimension("dim_titular", "id_titular", ("nome_titular", "final_cartao"))
CATEGORY = Dimension("dim_categoria", "id_categoria", ("nome_categoria",))
MERCHANT = Dimension(
    "dim_estabelecimento", "id_estabelecimento", ("nome_estabelecimento",)
)
DIMENSIONS = (DATE, CARD, CATEGORY, MERCHANT)

# Maps each of the five warehouse tables to its ID column, dimensions first.
STAR_ID_COLUMNS = {
    **{dimension.table: dimension.id for dimension in DIMENSIONS},
    FACTS: "id_transacao",
}

# Fact table columns other than the primary key and the four foreign keys.
FACT_VALUE_COLUMNS = (
    "valor_brl",
    "valor_usd",
    "cotacao",
    "parcela_texto",
    "num_parcela",
    "total_parcelas",
    "arquivo_origem",
)

TABLE_SCHEMAS = {
    STATEMENT_FILES: _layout(
        arquivo_origem=TEXT, recebido_em=TimestampType(), conteudo=BinaryType()
    ),
    STATEMENT_LINES: _layout(
        arquivo_origem=TEXT, **dict.fromkeys(STATEMENT_FIELDS, TEXT)
    ),
    DATE.table: _layout(
        id_data=ID,
        data=DateType(),
        dia=INT,
        mes=INT,
        trimestre=INT,
        ano=INT,
        dia_semana=TEXT,
        nome_mes=TEXT,
    ),
    CARD.table: _layout(id_titular=ID, nome_titular=TEXT, final_cartao=TEXT),
    CATEGORY.table: _layout(id_categoria=ID, nome_categoria=TEXT),
    MERCHANT.table: _layout(id_estabelecimento=ID, nome_estabelecimento=TEXT),
    FACTS: _layout(
        id_transacao=ID,
        id_data=ID,
        id_titular=ID,
        id_categoria=ID,
        id_estabelecimento=ID,
        valor_brl=AMOUNT,
        valor_usd=AMOUNT,
        cotacao=RATE,
        parcela_texto=TEXT,
        num_parcela=INT,
        total_parcelas=INT,
        arquivo_origem=TEXT,
    ),
    LOADED_FILES: _layout(arquivo_origem=TEXT),
    SELECTIONS: _layout(
        id_filtro=ID,
        titulares=ArrayType(TEXT),
        categorias=ArrayType(TEXT),
        ano_inicio=INT,
        ano_fim=INT,
        top_n=INT,
    ),
}
