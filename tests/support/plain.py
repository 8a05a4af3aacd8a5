"""Naive pure-Python reference implementation of statement parsing and cleansing, used to verify the Spark jobs."""

import re
from collections.abc import Iterable, Mapping
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from fnmatch import fnmatchcase

# Weekday and month names, issuer headers and null markers, defined independently of the library under test.
WEEKDAYS = "Segunda-feira Terça-feira Quarta-feira Quinta-feira Sexta-feira Sábado Domingo".split()
MONTHS = "Janeiro Fevereiro Março Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro".split()
HEADERS = {
    "data_compra": ["data de compra"],
    "nome_titular": ["nome no cartão", "nome no cartao"],
    "final_cartao": ["final do cartão", "final do cartao"],
    "categoria": ["categoria"],
    "descricao": ["descrição", "descricao"],
    "parcela": ["parcela"],
    "valor_usd": ["valor (em us$)", "valor (em us|", "valor em us$"],
    "cotacao": ["cotação (em r$)", "cotacao (em r$)", "cotação", "cotacao"],
    "valor_brl": ["valor (em r$)", "valor em r$", "valor (em r|"],
}
MISSING_VALUES = [
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
]
MISSING_VALUES += ["-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

STANDARD_NAMES = {alias: name for name, aliases in HEADERS.items() for alias in aliases}


def decode(content: bytes) -> tuple[str, str]:
    try:
        return content.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        return content.decode("latin-1"), "latin-1"


def split_records(text: str) -> tuple[list[list[str]], bool]:
    """Parse CSV text character by character, returning the records and whether a quote is left unclosed."""
    records = []
    fields = [""]
    state = "start"
    record_start = 0
    pos = 0
    while pos < len(text):
        char = text[pos]
        if state == "quoted":
            if text.startswith('""', pos):
                fields[-1] += '"'
                pos += 1
            elif char == '"':
                state = "plain"
            else:
                fields[-1] += char
        elif char == '"' and state == "start":
            state = "quoted"
        elif char == ";":
            fields.append("")
            state = "start"
        elif char == "\n" or text.startswith("\r\n", pos):
            if text[record_start:pos].strip(" \t"):
                records.append(fields)
            pos += char == "\r"
            fields = [""]
            state = "start"
            record_start = pos + 1
        else:
            fields[-1] += char
            state = "plain"
        pos += 1
    if text[record_start:].strip(" \t"):
        records.append(fields)
    return records, state == "quoted"


def is_statement(name: str) -> bool:
    return fnmatchcase(name, "Fatura_*.csv")


def is_malformed(content: bytes) -> bool:
    records, has_unclosed_quote = split_records(decode(content)[0])
    return has_unclosed_quote or any(
        len(record) > len(records[0]) for record in records
    )


def read_folder(contents: Mapping[str, bytes]) -> list[tuple]:
    lines = []
    for name, content in contents.items():
        records, _ = split_records(decode(content)[0])
        if is_statement(name) and records:
            columns = [
                STANDARD_NAMES.get(header.strip().lower()) for header in records[0]
            ]
            for record in records[1:]:
                values = dict(reversed(list(zip(columns, record))))
                selected_values = (values.get(field, "") for field in HEADERS)
                lines.append(
                    (
                        name,
                        *(
                            None if value in ("", *MISSING_VALUES) else value
                            for value in selected_values
                        ),
                    )
                )
    return lines


def parse_purchase_date(text: str | None) -> date | None:
    match = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", (text or "").strip())
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def parse_amount(
    text: str | None, precision: int = 15, scale: int = 2
) -> Decimal | None:
    numeric_chars = [char for char in text or "" if char in "0123456789.,-"]
    decimal_sep = next((char for char in reversed(numeric_chars) if char in ".,"), ".")
    number = "".join(
        "." if char == decimal_sep else char
        for char in numeric_chars
        if char == decimal_sep or char not in ".,"
    )
    if not re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", number):
        return None
    value = Decimal(number).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=500)
    )
    return value if abs(value) < 10 ** (precision - scale) else None


def parse_installment(text: str) -> tuple[int | None, int | None]:
    normalized = "1/1" if re.fullmatch("[úu]nica|1|", text.lower()) else text
    numbers = re.findall(r"\A([0-9]+)\s*/\s*([0-9]+)", normalized) or [(None, None)]
    return tuple(
        int(number) if number and int(number) < 2**31 else None for number in numbers[0]
    )


def get_date_attributes(day: date) -> tuple:
    return (
        day.day,
        day.month,
        (day.month + 2) // 3,
        day.year,
        WEEKDAYS[day.weekday()],
        MONTHS[day.month - 1],
    )


def expected_facts(lines: Iterable[tuple], per_file: bool = False) -> list[tuple]:
    """Return the fact rows expected from loading ``lines``, with natural keys in place of surrogate keys."""
    candidates = []
    for source_file, day, *text_fields, usd, rate, brl in lines:
        holder, digits, category, merchant, installment = (
            (text or "").strip() for text in text_fields
        )
        category = "Não Categorizado" if category in ("", "-") else category
        merchant = "NÃO INFORMADO" if merchant in ("", "-") else merchant.upper()
        day, usd = parse_purchase_date(day), parse_amount(usd)
        if day and "INCLUSAO DE PAGAMENTO" not in merchant:
            values = (
                parse_amount(brl),
                usd,
                parse_amount(rate, 10, 4),
                installment,
                *parse_installment(installment),
                source_file,
            )
            fee_group = (day, merchant, per_file and source_file)
            candidates.append(
                (fee_group, usd, (day, holder, digits, category, merchant, *values))
            )
    usd_purchase_groups = {
        fee_group for fee_group, usd, _ in candidates if usd and usd > 0
    }
    return [
        row
        for fee_group, usd, row in candidates
        if usd or fee_group not in usd_purchase_groups
    ]


def groups_of(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
