"""Builders for small test inputs. All names, cards and amounts in the tests are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from faturix.operators.star import StarSchema
from faturix.runtime.frames import create_local_df
from faturix.schema import TABLE_SCHEMAS, STATEMENT_LINES
from tests.support import plain

HEADER = (
    "Data de Compra;Nome no Cartão;Final do Cartão;Categoria;Descrição;Parcela;"
    "Valor (em US$);Cotação (em R$);Valor (em R$)"
)


def make_statement(
    *records: str, header: str = HEADER, encoding: str = "utf-8"
) -> bytes:
    return "".join(f"{record}\n" for record in (header, *records)).encode(encoding)


def write_folder(output_dir: Path, contents: Mapping[str, bytes]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (output_dir / name).write_bytes(content)
    return str(output_dir)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all tables as Parquet and return the directory path. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_archive(data_dir: str) -> dict[str, bytes]:
    return {
        row["arquivo_origem"]: row["conteudo"]
        for row in read_table_rows(data_dir, "statement_files")
    }


def make_line(**overrides: str | None) -> tuple:
    """Build a raw statement line for a typical domestic purchase, with ``overrides`` applied."""
    defaults = {
        "arquivo_origem": "Fatura_2025-02-10.csv",
        "data_compra": "06/01/2025",
        "nome_titular": "ANA LIMA",
        "final_cartao": "0123",
        "categoria": "Mercado",
        "descricao": "Mercado Sol",
        "parcela": "Única",
        "valor_usd": "0",
        "cotacao": "0",
        "valor_brl": "10,00",
    }
    return tuple({**defaults, **overrides}.values())


def make_lines_df(spark: SparkSession, lines: Sequence[tuple]) -> DataFrame:
    return create_local_df(spark, lines, TABLE_SCHEMAS[STATEMENT_LINES])


def fact(
    brl: str | None,
    day: str = "2025-01-06",
    holder: str = "ANA LIMA",
    digits: str = "0123",
    category: str = "Mercado",
    merchant: str = "MERCADO SOL",
    usd: str | None = None,
    rate: str | None = None,
    installment: tuple[int | None, int | None] = (1, 1),
    file: str | None = "Fatura_2025-02-10.csv",
) -> tuple:
    """Build a fact record for :func:`make_star_tables`, with natural keys in place of surrogate keys."""
    amounts = (None if text is None else Decimal(text) for text in (brl, usd, rate))
    natural_keys = (
        (date.fromisoformat(day),),
        (holder, digits),
        (category,),
        (merchant,),
    )
    return natural_keys, (*amounts, "{}/{}".format(*installment), *installment, file)


def make_star_tables(facts: Sequence[tuple]) -> dict[str, list[tuple]]:
    """Build the fact table and four dimension tables, assigning surrogate keys from 1 in order of appearance."""
    key_maps = [{}, {}, {}, {}]
    fact_rows = [
        (
            fact_id,
            *(
                key_map.setdefault(member, len(key_map) + 1)
                for key_map, member in zip(key_maps, members)
            ),
            *values,
        )
        for fact_id, (members, values) in enumerate(facts, start=1)
    ]
    dates, cards, categories, merchants = (
        [(key, *member) for member, key in key_map.items()] for key_map in key_maps
    )
    return {
        "fato_transacao": fact_rows,
        "dim_data": [(key, day, *plain.get_date_attributes(day)) for key, day in dates],
        "dim_titular": cards,
        "dim_categoria": categories,
        "dim_estabelecimento": merchants,
    }


def make_star(spark: SparkSession, facts: Sequence[tuple]) -> StarSchema:
    tables = make_star_tables(facts)
    return StarSchema(
        spark, lambda name: create_local_df(spark, tables[name], TABLE_SCHEMAS[name])
    )


def list_stored_files(location: str) -> set[Path]:
    """List all files under a local path recursively. Used to verify that a run wrote nothing."""
    return {
        path
        for path in Path(location.removeprefix("file:")).rglob("*")
        if path.is_file()
    }
