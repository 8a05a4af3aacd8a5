"""Test the cleansing audit and carried-forward statement balances."""

import random

from faturix.queries import cleansing, cleansing_sql
from faturix.schema import STATEMENT_LINES
from faturix.sources.table_set import TableSet
from tests.support.build import make_line, write_tables
from tests.support.compare import assert_matches_sql


def test_clean_transactions_writes_audit_table(spark, odd_dir, tmp_path):
    cleansing.clean_transactions(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        TableSet(spark, str(tmp_path)).read(cleansing.AUDIT),
        odd_dir,
        cleansing_sql.CLEANSING_AUDIT,
    )


def test_carried_balances_with_long_chains_ties_and_skewed_card(spark, tmp_path):
    rng, lines = random.Random(12), []
    for month in range(20):
        for number in range(12):
            name = f"Fatura_{2025 + month // 12}-{month % 12 + 1:02d}-{rng.choice([5, 10, 15]):02d}_{number}.csv"
            cards = [
                *rng.sample("ABCDEFG", rng.randrange(4)),
                "FROTA" if rng.random() < 0.8 else "",
            ]
            lines += [
                make_line(
                    arquivo_origem=name,
                    nome_titular=card,
                    valor_brl=str(rng.randrange(99)),
                )
                for card in cards
            ]
            lines.append(
                make_line(
                    arquivo_origem=name,
                    nome_titular="",
                    descricao="Inclusao de Pagamento",
                    valor_brl="-80",
                )
            )
    data_dir = write_tables(tmp_path, {STATEMENT_LINES: lines})
    assert_matches_sql(
        cleansing.carry_statement_balances(spark, data_dir),
        data_dir,
        cleansing_sql.CARRIED_BALANCES,
    )
