"""Small test tables dense with edge cases. All data, including the corrupted text, is synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tests.support import plain
from tests.support.plain import HEADERS

HOLDERS = [
    "ANA LIMA",
    "ana lima",
    "ÁGATA SÁ",
    "RUI D'AVILA",
    "",
    "*",
    "=*",
    'O "BOM"; \\',
    "A\r\nB",
    " PAD ",
    "NULL",
]
CATEGORIES = [
    "Não Categorizado",
    "não categorizado",
    "Gás e Galão d'Água",
    "Livros; Papelaria",
    "--",
    "Saúde",
    "Saude",
]
CATEGORIES += [f"Categoria {number}" for number in range(7)]
MERCHANTS = [
    "NÃO INFORMADO",
    "PADARIA CENTRAL",
    "PADARIA-CENTRAL",
    "PADARIA CENTRAU",
    "PADARI CENTRAU",
    "BAR ZÉ",
]
MERCHANTS += ["BAR ZE", "BAR.ZE", "***", "---", "", "商店 ΑΓΟΡΑ 🍋 12", "商店 ΑΓΟΡΑ 13"]
MERCHANTS += ["LOJA " * 250, "LOJA " * 249 + "LOJO"]
MERCHANTS += [f"{letter * 4} {letter * 5}" for letter in "BCDFGHJKLM"]
INSTALLMENTS = [(1, 1)] * 9 + [
    (1, 3),
    (3, 3),
    (2, 6),
    (2, 12),
    (5, 13),
    (7, 4),
    (0, 0),
    (1, 100),
    (None, None),
]

VALID_DATES = [
    "06/01/2025",
    "6/1/2025",
    " 07/01/2025\xa0",
    "29/02/2024",
    "01/01/0001",
    "31/12/9999",
    "15/04/2026",
]
VALID_AMOUNTS = ["1.234,56", "1,234.56", "R$ -5,00", "1,005", "(12,50)"]
RAW_VALUES = {
    "data_compra": VALID_DATES * 3
    + ["29/02/2025", "01/01/0000", "06/01/25", "2025-01-06", "06/01/2025 x", "", None],
    "nome_titular": [*HOLDERS, "\tNOVA PESSOA ", None],
    "final_cartao": ["0123", "123", " 0123", "", None],
    "categoria": ["Saúde", " Saúde", "Saúde", "-", "--", "", "N/A", None],
    "descricao": [
        "Padaria Central",
        " PADARIA CENTRAL\n",
        "straße",
        "café",
        "a;b",
        '"x" y',
        "linha\r\nnova",
        "-",
        None,
    ]
    + ["x Inclusao de Pagamento y", "Inclusão de Pagamento"],
    "parcela": [
        "Única",
        "UNICA",
        "1",
        "",
        None,
        "2/6",
        " 03 / 10 x",
        "7/4",
        "0/0",
        "1/99999999999",
        "2",
        "p 1/2",
    ],
    "valor_usd": ["0", "0,00", None, "abc", "0,004"] * 4 + ["10.00", "0,005", "-3,00"],
    "cotacao": ["0", "5,43215", "1234567.1", None],
    "valor_brl": [*VALID_AMOUNTS, "12,50-", "1.234.567", "9" * 14, "0", "", None],
}


def _ids(rng: random.Random, count: int) -> list[int]:
    """Generate distinct small and large IDs in random order, including the int64 minimum and maximum."""
    pool = {2**63 - 1, -(2**63), 0}
    while len(pool) < count:
        pool.add(
            rng.choice([rng.randrange(1, 4 * count), rng.randrange(-(2**63), 2**63)])
        )
    return rng.sample(sorted(pool), count)


def _with_random_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return [(key, *row) for key, row in zip(_ids(rng, len(rows)), rows, strict=True)]


def _generate_star_tables(rng: random.Random, num_facts: int) -> dict[str, list[tuple]]:
    days = [date(2025, 9, 1) + timedelta(11 * step) for step in range(26)] + [
        date(1970, 1, 1),
        date(2052, 7, 9),
    ]
    cards = [(holder, digits) for holder in HOLDERS for digits in ("0123", "")]
    tables = {
        "dim_data": _with_random_ids(
            rng, [(day, *plain.get_date_attributes(day)) for day in days]
        ),
        "dim_titular": _with_random_ids(rng, cards),
        "dim_categoria": _with_random_ids(rng, [(name,) for name in CATEGORIES]),
        "dim_estabelecimento": _with_random_ids(rng, [(name,) for name in MERCHANTS]),
    }

    def sample_foreign_key(table: str) -> int | None:
        """Sample a key, skewed to the first row (except for dates), never the last, and sometimes null or orphaned."""
        dimension_ids = [row[0] for row in tables[table][:-1]]
        hot_key_weight = 0 if table == "dim_data" else 40
        return rng.choices(
            [
                dimension_ids[0],
                rng.choice(dimension_ids),
                None,
                1000 + rng.randrange(3),
            ],
            [hot_key_weight, 55, 3, 2],
        )[0]

    def sample_decimal(*choices: str | None) -> Decimal | None:
        text = rng.choice(choices)
        return text and Decimal(text)

    facts = []
    for fact_id in _ids(rng, num_facts):
        amount = f"{rng.randrange(1, 30_000) / 100:.2f}"
        brl = sample_decimal(
            amount,
            amount,
            amount,
            f"-{amount}",
            "19.90",
            "19.90",
            "-19.90",
            "0.01",
            "-0.01",
            "0.00",
            None,
        )
        usd = sample_decimal("0.00", "0.00", "0.00", None, None, "9.99", "-9.99")
        rate = sample_decimal(
            "5.0000", "5.0000", "5.2500", "5.2501", "4.7499", "0.0000", None
        )
        installment = rng.choice(INSTALLMENTS)
        dated_file = (
            f"Fatura_2025-{rng.randrange(1, 13):02d}-10_{rng.randrange(60)}.csv"
        )
        source_file = rng.choice([dated_file] * 20 + ["Fatura_0.csv", None])
        facts.append(
            (
                fact_id,
                *map(sample_foreign_key, tables),
                brl,
                usd,
                rate,
                rng.choice(["Única", "", None]),
                *installment,
                source_file,
            )
        )
    return {**tables, "fato_transacao": facts}


def generate_statement_file(rng: random.Random, num_records: int) -> bytes:
    """Generate a well-formed statement CSV with random columns, encoding, line endings and quoting."""
    columns = rng.sample([*HEADERS, "valor_brl", None], rng.randrange(9, 12))

    def format_csv_field(value: str | None) -> str:
        text = value or ""
        needs_quotes = (
            text.startswith('"') or set(text) & set(";\r\n") or rng.random() < 0.1
        )
        return '"{}"'.format(text.replace('"', '""')) if needs_quotes else text

    headers = [
        f" {rng.choice(HEADERS[column]).upper()}" if column else "Observação"
        for column in columns
    ]
    rows = [
        [rng.choice(RAW_VALUES[column or "descricao"]) for column in columns]
        for _ in range(num_records)
    ]
    lines = ["", ";".join(map(format_csv_field, headers)), " \t"]
    lines += [
        ";".join(map(format_csv_field, row[: rng.choice([len(row)] * 9 + [3])]))
        for row in rows
    ]
    text = rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]), errors="replace")


def _generate_archive(rng: random.Random) -> list[tuple]:
    names = [f"Fatura_2026-07-{day:02d}.csv" for day in range(1, 8)]
    names += [
        "Fatura_0.csv",
        "Fatura_.csv",
        "Fatura_2026-02-30 via+2 [1] (a) {b} 100%25 d'x:.csv",
        "fatura_1.csv",
    ]
    contents = {name: generate_statement_file(rng, 25) for name in names}
    contents |= {
        "Fatura_copy.csv": contents[names[0]],
        "Fatura_copy.CSV": contents[names[0]],
    }
    contents |= {
        "Fatura_empty.csv": b"",
        "Fatura_header.csv": b"Categoria\n",
        "Fatura_1.csv.rej": b'a;b\n1;2;3\n"cut',
    }
    start_time = datetime(2026, 7, 3, 22, tzinfo=timezone.utc)
    return [
        (name, start_time + timedelta(hours=rng.randrange(0, 60, 3)), content)
        for name, content in contents.items()
    ]


def generate_tables(
    seed: int = 7, num_facts: int = 1500, num_lines: int = 600
) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    files = [
        "Fatura_0.csv",
        "Fatura_2025-03-10_1.csv",
        "Fatura_2026-07-01.csv",
        "Fatura_2026-02-30.csv",
        "outro",
    ]
    raw_lines = [
        (rng.choice(files), *map(rng.choice, RAW_VALUES.values()))
        for _ in range(num_lines)
    ]
    return {
        **_generate_star_tables(rng, num_facts),
        "statement_lines": [
            *raw_lines,
            *raw_lines[:50],
            ("Fatura_2025-04-10_2.csv", *[None] * 9),
        ],
        "statement_files": _generate_archive(rng),
        "dashboard_filters": [
            (1, None, [], -(2**31), 2**31 - 1, 20),
            (2, [], None, 2026, 2025, 5),
            (3, ["RUI D'AVILA", "RUI D'AVILA", None, ""], [], 2025, 2026, 5),
            (4, [None], [], 2025, 2026, 5),
            (5, ["*"], None, 2025, 2025, 7),
            (6, [], ["Saúde", None, "Saúde", "Gás e Galão d'Água"], 2026, 2052, 6),
            (7, ["ANA LIMA "], [], 2025, 2026, 5),
            (-(2**63), None, [], -(2**31), 2**31 - 1, 20),
        ],
    }
