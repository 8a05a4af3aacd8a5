"""Test approximate aggregations against their error bounds, and graph and matching jobs against brute force."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from faturix.operators.affinity import merchant_affinity
from faturix.queries import analysis, analysis_sql
from faturix.queries.reports_sql import facts_with
from faturix.sources.table_set import TableSet
from faturix.sources.tables import read_star
from tests.support import plain
from tests.support.build import fact, make_star_tables, read_table_rows, write_tables
from tests.support.compare import assert_matches_sql, assert_rows, run_sql
from tests.support.traffic import count_shuffled_and_written_rows


@pytest.fixture(params=["larger_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def write_one_purchase_per_merchant(folder, merchants):
    return write_tables(
        folder, make_star_tables([fact("1.00", merchant=name) for name in merchants])
    )


def test_spend_rollup_overwrites_existing_table(spark, tmp_path):
    location = str(tmp_path / "rollup")
    for merchants in (["A"], ["A", "B"]):
        analysis.spend_rollup(
            spark,
            write_one_purchase_per_merchant(tmp_path / str(len(merchants)), merchants),
            location,
        )
    periods = ("2025-01", "2025-T1", "2025", "total")
    expected = [
        (period, category, 2, 2, 0, 2, 1)
        for period in periods
        for category in ("Mercado", None)
    ]
    assert_rows(TableSet(spark, location).read("resumo_de_gastos"), expected)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT period, count(*), count(DISTINCT id_titular), count(DISTINCT id_estabelecimento)
            FROM (SELECT *, unnest([strftime(data, '%Y-%m'), ano::VARCHAR, 'total']) AS period
                  FROM {facts_with("data")})
            GROUP BY period ORDER BY period""",
    )
    estimates = sorted(analysis.approx_distinct_counts(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimates, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = f"SELECT nome_categoria, list(valor_brl) FROM {facts_with('categoria')} WHERE valor_brl > 0 GROUP BY ALL"
    amounts = dict(run_sql(data_dir, sql))
    rows = analysis.approx_ticket_quantiles(spark, data_dir).collect()
    assert sorted(row.nome_categoria for row in rows) == sorted(amounts)
    for row in rows:
        values = amounts[row.nome_categoria]
        assert (row.total_transacoes, row.menor_compra, row.maior_compra) == (
            len(values),
            min(values),
            max(values),
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * len(values) - 1
            )


def assert_frequent_merchants(spark, data_dir):
    sql = f"SELECT nome_estabelecimento, count(*) FROM {facts_with('estabelecimento')} WHERE valor_brl > 0 GROUP BY ALL"
    exact = dict(run_sql(data_dir, sql))
    total = sum(exact.values())
    rows = analysis.approx_frequent_merchants(spark, data_dir).collect()
    assert {name for name, count in exact.items() if count >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for name, estimate, reported_total in rows:
        assert reported_total == total and exact[name] >= 0.004 * total
        assert abs(estimate - exact[name]) <= 0.001 * total


def test_frequent_merchants(spark, data_dir):
    assert_frequent_merchants(spark, data_dir)


def test_frequent_merchants_with_high_cardinality(spark, tmp_path):
    names = (
        [f"RARE {number}" for number in range(59_000)]
        + ["AT THE BAR"] * 300
        + ["BELOW"] * 239
        + ["HOT"] * 461
    )
    random.Random(8).shuffle(names)
    assert_frequent_merchants(spark, write_one_purchase_per_merchant(tmp_path, names))


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    prefix_len = next(
        (index for index, (a, b) in enumerate(zip(shorter, longer)) if a != b),
        len(shorter),
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def sum_spend_by(data_dir, key):
    spend_by_key = Counter()
    for row in read_table_rows(data_dir, "fato_transacao"):
        spend_by_key[row[key]] += max(row["valor_brl"] or 0, 0)
    return spend_by_key


def assert_name_clusters(spark, data_dir):
    names = dict(run_sql(data_dir, "SELECT * FROM dim_estabelecimento"))
    normalized_names = {
        key: "".join(c for c in name if c.isalpha() or c.isdecimal())
        for key, name in names.items()
    }
    edges = [
        (a, b)
        for (a, first), (b, second) in combinations(normalized_names.items(), 2)
        if first == second != ""
        or (min(len(first), len(second)) >= 8 and is_one_edit_apart(first, second))
    ]
    spend_by_merchant = sum_spend_by(data_dir, "id_estabelecimento")
    expected = [
        (
            key,
            names[key],
            min(cluster),
            len(cluster),
            sum(spend_by_merchant[member] for member in cluster),
        )
        for key, cluster in plain.groups_of(names, edges).items()
    ]
    assert_rows(analysis.merchant_name_clusters(spark, data_dir), expected)


def test_name_clusters_match_brute_force(spark, data_dir):
    assert_name_clusters(spark, data_dir)


def test_name_clusters_with_many_near_duplicates(spark, tmp_path, no_broadcast):
    rng = random.Random(9)
    prefixes = ["", "X" * 56, "𠀀" * 70]
    names = {
        rng.choice(prefixes) + "".join(rng.choices("AÇ𠀀", k=rng.randrange(7, 10)))
        for _ in range(1_200)
    }
    assert_name_clusters(
        spark, write_one_purchase_per_merchant(tmp_path, sorted(names))
    )


def test_card_groups_match_brute_force(spark, data_dir):
    holders = {
        row["id_titular"]: row["nome_titular"]
        for row in read_table_rows(data_dir, "dim_titular")
    }
    cards_by_statement = defaultdict(set)
    for row in read_table_rows(data_dir, "fato_transacao"):
        if row["arquivo_origem"] is not None and holders.get(row["id_titular"]):
            cards_by_statement[row["arquivo_origem"]].add(row["id_titular"])
    edges = [
        pair for cards in cards_by_statement.values() for pair in combinations(cards, 2)
    ]
    spend_by_card = sum_spend_by(data_dir, "id_titular")
    expected = [
        (card, min(group), len(group), sum(spend_by_card[member] for member in group))
        for card, group in plain.groups_of(holders, edges).items()
    ]
    assert_rows(analysis.linked_card_groups(spark, data_dir), expected)


def test_refund_matching_with_skewed_card_and_merchant(spark, tmp_path):
    rng = random.Random(10)
    cents = [
        1,
        2,
        3,
        255,
        256,
        257,
        10**15 - 1,
        *(rng.randrange(1, 10 ** rng.randrange(1, 15)) for _ in range(300)),
    ]
    facts = [
        fact(
            f"{rng.choice('+-')}{rng.choice(cents)}E-2",
            day=str(date(1969, 12, 1) + timedelta(rng.randrange(200))),
        )
        for _ in range(2_000)
    ]
    data_dir = write_tables(tmp_path, make_star_tables(facts))
    assert_matches_sql(
        analysis.match_refunds(spark, data_dir), data_dir, analysis_sql.MATCH_REFUNDS
    )


@pytest.mark.parametrize("busy_merchants", [3, 12])
def test_affinity_skew_handling_preserves_pairs_and_counts(
    spark, tmp_path, busy_merchants
):
    rng = random.Random(9)
    visits = [
        (card, merchant)
        for card in range(25)
        for merchant in rng.sample(range(30), rng.choice([2, 6, 10, 28]))
    ]
    data_dir = write_tables(
        tmp_path,
        make_star_tables(
            [fact("1.00", holder=f"H{c}", merchant=f"M{m}") for c, m in visits]
        ),
    )
    pairs_df = merchant_affinity(
        read_star(spark, data_dir), busy_merchants=busy_merchants
    )
    assert not pairs_df.isEmpty()
    assert_matches_sql(pairs_df, data_dir, analysis_sql.MERCHANT_AFFINITY)


def test_affinity_does_not_shuffle_or_write_low_support_pairs(spark, tmp_path):
    rng = random.Random(10)
    visits = [
        (card, merchant)
        for card in range(60)
        for merchant in ["chain", "market", *rng.sample(range(2000), 200)]
    ]
    visits += [("fleet", merchant) for merchant in range(0, 2000, 5)]
    data_dir = write_tables(
        tmp_path,
        make_star_tables(
            [fact("1.00", holder=f"H{c}", merchant=f"M{m}") for c, m in visits]
        ),
    )

    def assert_affinity_matches_sql():
        assert_matches_sql(
            merchant_affinity(read_star(spark, data_dir)),
            data_dir,
            analysis_sql.MERCHANT_AFFINITY,
        )

    assert (
        len(visits)
        < count_shuffled_and_written_rows(spark, assert_affinity_matches_sql)
        < 25 * len(visits)
    )
