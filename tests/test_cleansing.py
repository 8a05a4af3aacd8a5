"""Test field conversion edge cases and the four line rejection rules."""

import random
import sys
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from faturix.functions import money, text
from faturix.functions.dates import purchase_date
from faturix.operators import cleansing, reconciliation
from faturix.runtime.frames import create_local_df
from faturix.runtime.session import session_settings
from faturix.schema import RATE
from tests.support import plain
from tests.support.build import make_line, make_lines_df
from tests.support.compare import assert_rows
from tests.support.traffic import count_shuffled_and_written_rows


def apply_conversion(spark, convert, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", convert(F.col("value"))).collect())


def test_purchase_dates(spark):
    valid = {
        "1/2/2025": date(2025, 2, 1),
        "\xa001/02/2025\t\n": date(2025, 2, 1),
        "29/02/2024": date(2024, 2, 29),
        "01/01/0001": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid = [
        "31/02/2025",
        "29/02/1900",
        "01/01/0000",
        "01/02/25",
        "2025-02-01",
        "01/02/2025 x",
        "001/02/2025",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "1/2/20251", "١/2/2025", "0/1/2025", "", None]
    )
    assert apply_conversion(spark, purchase_date, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts(spark, ansi):
    valid = {
        "1.234,56": "1234.56",
        "1,234.56": "1234.56",
        "R$ -5,00": "-5.00",
        "1.234": "1.23",
        "1,005": "1.01",
        "-1,005": "-1.01",
        "(12,50)": "12.50",
        "1e3": "13.00",
        ",75": "0.75",
        "75.": "75.00",
        "−3,00": "3.00",
        "9999999999999,994": "9999999999999.99",
        "0" * 50 + "1," + "4" * 50: "1.44",
    }
    invalid = [
        "1.234.567",
        "1,234,567",
        "1,2.3,4",
        "12,50-",
        "--1",
        "-",
        ".",
        "abc",
        "",
        "9999999999999,995",
        None,
    ]
    expected = {key: Decimal(value) for key, value in valid.items()} | dict.fromkeys(
        invalid
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_conversion(spark, money.parse_amount, expected) == expected


def test_parse_amount_matches_reference_on_random_input(spark):
    rng = random.Random(1)
    values = {
        "".join(rng.choices("0159059..,,-- R", k=rng.randrange(14)))
        for _ in range(5_000)
    }
    assert apply_conversion(spark, money.parse_amount, values) == {
        value: plain.parse_amount(value) for value in values
    }
    rates = apply_conversion(
        spark, lambda value: money.parse_amount(value, RATE), values
    )
    assert rates == {value: plain.parse_amount(value, 10, 4) for value in values}


def test_installments(spark):
    expected = dict.fromkeys(["Única", "ÚNICA", "unica", " 1 ", "", None], (1, 1)) | {
        "3/10": (3, 10),
        "03\xa0/ 10 x": (3, 10),
        "5/3": (5, 3),
        "0/0": (0, 0),
        "1/2147483648": (1, None),
        **dict.fromkeys(
            ["2", "-", "p 1/2", "1/", "U\N{COMBINING ACUTE ACCENT}nica"], (None, None)
        ),
    }
    raw_df = make_lines_df(
        spark, [make_line(parcela=value) for value in expected]
    ).withColumn("written", F.col("parcela"))
    parsed_df = cleansing.split_installments(cleansing.normalize_text_fields(raw_df))
    assert {
        row.written: (row.num_parcela, row.total_parcelas)
        for row in parsed_df.collect()
    } == expected


def test_categories_and_merchants(spark):
    categories = dict.fromkeys(["", " - ", None], "Não Categorizado") | {
        "--": "--",
        " casa\t": "casa",
    }
    merchants = dict.fromkeys(["", "-", None], "NÃO INFORMADO") | {
        "café  bom": "CAFÉ  BOM",
        "straße": "STRASSE",
    }
    assert apply_conversion(spark, text.category_name, categories) == categories
    assert apply_conversion(spark, text.merchant_name, merchants) == merchants


def test_whitespace_matches_unicode_definition():
    ascii_separators = set("\x1c\x1d\x1e\x1f")
    python_whitespace = set(filter(str.isspace, map(chr, range(sys.maxunicode))))
    assert set(text.WHITESPACE) == python_whitespace - ascii_separators


def test_text_normalization_is_idempotent(spark, odd_dir):
    normalized_df = cleansing.normalize_text_fields(
        spark.read.parquet(f"{odd_dir}/statement_lines.parquet")
    )
    assert_rows(cleansing.normalize_text_fields(normalized_df), normalized_df.collect())


def get_rejection_reasons(spark, lines, **options):
    classified_df = cleansing.classify_lines(make_lines_df(spark, lines), **options)
    reason_by_line = {
        tuple(row.original): row.reason for row in classified_df.collect()
    }
    return [reason_by_line[line] for line in lines]


def test_rejection_reason_is_first_matching_rule(spark):
    lines = [
        ("Fatura_1.csv", *[None] * 9),
        ("Fatura_1.csv", " ", *[None] * 8),
        make_line(data_compra="31/02/2025", descricao="Inclusao de Pagamento"),
        make_line(descricao="x inclusao de pagamento y", valor_usd="5"),
        make_line(descricao="x inclusao de pagamento y"),
        make_line(descricao="Inclusão de Pagamento"),
        make_line(valor_brl=None),
    ]
    assert get_rejection_reasons(spark, lines) == [
        "blank",
        "bad_date",
        "bad_date",
        "bill_payment",
        "bill_payment",
        None,
        None,
    ]


def test_fee_group_keys_scope_fx_fee_detection(spark):
    lines = [
        make_line(valor_usd="10.00"),
        make_line(descricao=" mercado sol", valor_usd=None),
        make_line(nome_titular="RUI", valor_brl="-3,00"),
        make_line(arquivo_origem="Fatura_2.csv", valor_usd="0,004"),
        make_line(valor_usd="-10.00"),
        make_line(data_compra="07/01/2025"),
    ]
    fee = cleansing.FX_FEE
    assert get_rejection_reasons(spark, lines) == [None, fee, fee, fee, None, None]
    assert get_rejection_reasons(
        spark, lines, fee_group=cleansing.FEE_GROUP_KEYS_PER_CARD
    ) == [None, fee, None, fee, None, None]
    assert get_rejection_reasons(
        spark, lines, fee_group=cleansing.FEE_GROUP_KEYS_PER_FILE
    ) == [None, fee, fee, None, None, None]


def test_usd_refund_does_not_trigger_fx_fee_rule(spark):
    assert get_rejection_reasons(
        spark, [make_line(valor_usd="-10.00"), make_line()]
    ) == [None, None]


def test_brazilian_number_formatting(spark):
    amounts = {
        1234567.891: "R$ 1.234.567,89",
        -5.5: "R$ -5,50",
        2.675: "R$ 2,67",
        0.125: "R$ 0,12",
        None: "R$ —",
    }
    counts = {1234: "1.234", 0: "0", None: "—"}
    assert apply_conversion(spark, money.format_money, amounts, "double") == amounts
    assert apply_conversion(spark, money.format_count, counts, "long") == counts


def test_percentage_is_rounded_only_once(spark):
    expected = {
        Decimal("12344999999999.99"): Decimal("12.34"),
        Decimal("12345000000000.00"): Decimal("12.35"),
    }
    assert (
        apply_conversion(
            spark,
            lambda amount: money.percentage(amount, F.lit(10**14)),
            expected,
            "decimal(25,2)",
        )
        == expected
    )


def test_mean_rounds_to_nearest_double(spark):
    totals = [Decimal(cents) / 100 for cents in range(1, 3_000)] + [
        Decimal("987654321098765432.10")
    ]
    means = apply_conversion(
        spark,
        lambda total: money.divide_as_double(total, F.lit(6)),
        totals,
        "decimal(25,2)",
    )
    assert means == {total: int(total * 100) / 600 for total in totals}


def test_fee_drift_shuffles_only_candidate_fee_lines(spark, no_broadcast):
    domestic_lines = [
        make_line(arquivo_origem="a", descricao=f"Loja {number}")
        for number in range(3_000)
    ]
    other_lines = [
        make_line(arquivo_origem="a", valor_usd="5"),
        make_line(arquivo_origem="a", valor_brl="1,00"),
        *[make_line(arquivo_origem="b", valor_brl="2,00")] * 2,
        make_line(arquivo_origem="b", valor_brl=None, valor_usd=None),
        make_line(arquivo_origem="b", valor_usd="-5"),
        make_line(arquivo_origem="c", data_compra="Total"),
    ]
    raw_df = make_lines_df(spark, domestic_lines + other_lines)
    expected = [("a", 3_001, 3_001, 0, 0), ("b", 4, 1, 3, 4), ("c", 0, 0, 0, 0)]
    assert (
        0
        < count_shuffled_and_written_rows(
            spark,
            lambda: assert_rows(reconciliation.compute_fee_drift(raw_df), expected),
        )
        < len(domestic_lines) / 10
    )
