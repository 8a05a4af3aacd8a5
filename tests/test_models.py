"""Tests that evaluate the models on holdout data and synthetic cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from faturix.models.businesses import resolve_businesses
from faturix.models.categories import CategoryModel
from faturix.models.forecast import forecast_category_spend
from faturix.models.habits import score_purchase_anomalies
from faturix.models.segments import fit_centroids, segment_holders
from faturix.queries import models
from faturix.queries.reports_sql import facts_with
from faturix.runtime.frames import create_local_df
from faturix.runtime.session import session_settings
from faturix.schema import CATEGORY, FACTS, MERCHANT, DEFAULT_CATEGORY, DEFAULT_MERCHANT
from faturix.sources.table_set import TableSet
from faturix.sources.tables import read_star
from tests.support.build import fact, make_star, read_table_rows
from tests.support.compare import assert_rows, run_sql


@pytest.fixture(params=["larger_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def most_frequent(counts):
    return min(counts, key=lambda name: (-counts[name], name))


def test_category_predictions_beat_most_frequent_baseline(spark, larger_dir, tmp_path):
    tables = facts_with("data", "categoria", "estabelecimento")
    counts_by_merchant = defaultdict(Counter)
    category_counts = Counter()
    holdout = {}
    facts = run_sql(
        larger_dir,
        f"SELECT id_transacao, data, nome_estabelecimento, nome_categoria FROM {tables}",
    )
    for transaction_id, day, merchant, category in facts:
        if category != DEFAULT_CATEGORY and day < date(2026, 4, 1):
            counts_by_merchant[merchant][category] += 1
            category_counts[category] += 1
        else:
            holdout[transaction_id] = merchant, category

    rows = models.predict_categories(
        spark, larger_dir, location=str(tmp_path)
    ).collect()
    expected = [
        (transaction_id, category, name in counts_by_merchant)
        for transaction_id, (name, category) in holdout.items()
    ]
    assert_rows([row[:3] for row in rows], expected)
    assert {row.predicted for row in rows} <= set(category_counts)

    def compute_accuracy_gain(eval_rows):
        baseline_labels = [
            most_frequent(
                counts_by_merchant.get(holdout[row.id_transacao][0], category_counts)
            )
            for row in eval_rows
        ]
        baseline_correct = sum(
            label == row.nome_categoria
            for row, label in zip(eval_rows, baseline_labels)
        )
        return (
            sum(row.predicted == row.nome_categoria for row in eval_rows)
            - baseline_correct
        ) / len(eval_rows)

    labelled_rows = [row for row in rows if row.nome_categoria != DEFAULT_CATEGORY]
    reported_accuracy = (
        TableSet(spark, str(tmp_path)).read(models.ACCURACY).first().accuracy
    )
    assert reported_accuracy == pytest.approx(
        sum(row.predicted == row.nome_categoria for row in labelled_rows)
        / len(labelled_rows)
    )
    assert compute_accuracy_gain(labelled_rows) >= 0
    assert (
        compute_accuracy_gain([row for row in labelled_rows if not row.seen_merchant])
        >= 0.3
    )


def test_saved_model_classifies_new_merchants_without_label_columns(
    spark, tmp_path, no_broadcast
):
    def make_transactions_df(pairs):
        facts = [
            fact(None if "?" in name else "20.00", merchant=name, category=category)
            for name, category in pairs
        ]
        return make_star(spark, facts).facts_with(CATEGORY, MERCHANT)

    training_pairs = [
        ("FARMÁCIA SOL", "Saúde"),
        ("FARMÁCIA LUA", "Saúde"),
        ("FARMÁCIA MAR", DEFAULT_CATEGORY),
    ]
    training_pairs += [(f"POSTO {name}", "Carro") for name in ("SUL", "NORTE", "LESTE")]
    training_pairs += [("POSTO DE SAÚDE", "Saúde"), ("PNEUS", "Carro")]
    CategoryModel.train(make_transactions_df(training_pairs), str(tmp_path))

    expected = [
        ("FARMACIA MAR", False, "Saúde"),
        ("POSTO 9", False, "Carro"),
        ("POSTO DE SAÚDE", True, "Saúde"),
        ("?", False, "Carro"),
    ]
    unlabelled_df = make_transactions_df(
        [(name, DEFAULT_CATEGORY) for name, _, _ in expected]
    ).drop("nome_categoria", CATEGORY.id)
    predictions_df = CategoryModel.load(spark, str(tmp_path)).predict(unlabelled_df)
    assert_rows(
        predictions_df.select("nome_estabelecimento", "seen_merchant", "predicted"),
        expected,
    )


def test_prediction_is_null_without_training_rows(spark, tmp_path):
    unlabelled_df = make_star(
        spark, [fact("5.00", category=DEFAULT_CATEGORY)]
    ).facts_with(CATEGORY, MERCHANT)
    predictions_df = CategoryModel.train(unlabelled_df, str(tmp_path)).predict(
        unlabelled_df
    )
    assert_rows(predictions_df.select("seen_merchant", "predicted"), [(False, None)])


def test_segmentation_converges_and_reports_distance_to_centroid(spark, data_dir):
    tables = facts_with("titular", "categoria")
    sql = f"SELECT nome_titular, nome_categoria, sum(valor_brl) FROM {tables} WHERE valor_brl > 0 GROUP BY ALL"
    spend_rows = run_sql(data_dir, sql)
    categories = sorted({category for _, category, _ in spend_rows})
    spend_by_holder = defaultdict(dict)
    for holder, category, amount in spend_rows:
        spend_by_holder[holder][category] = amount

    rows = models.segment_holders(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in rows],
        [
            (holder, sum(amounts.values()))
            for holder, amounts in spend_by_holder.items()
        ],
    )
    profiles = np.array(
        [
            [
                float(spend_by_holder[row[0]].get(name, 0) / row[1])
                for name in categories
            ]
            for row in rows
        ]
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))

    centroids = [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    distances = np.array(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids]
    )
    assigned_distances = distances[segments, np.arange(len(rows))]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances > distances.min(axis=0) + 1e-9).sum() <= 0.01 * len(rows)


def test_segments_do_not_depend_on_partitioning(spark, sample_dir):
    star = read_star(spark, sample_dir)
    expected = sorted(segment_holders(star).collect())
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert (
            sorted(
                segment_holders(
                    star.replacing({FACTS: star.facts.repartition(5)})
                ).collect()
            )
            == expected
        )


def test_equal_profiles_share_a_segment(spark):
    facts = [
        fact(amount, holder="A", category=name)
        for name, amount in (("X", "0.10"), ("Y", "0.20"))
    ]
    facts += [
        fact(amount, holder="B", category=name)
        for name, amount in (("X", "7.00"), ("Y", "14.00"))
    ]
    rows = sorted(
        segment_holders(
            make_star(spark, [*facts, fact("1.00", holder="C", category="X")])
        ).collect()
    )
    assert rows[0].segment == rows[1].segment != rows[2].segment
    assert [row.distance for row in rows] == pytest.approx([0, 0, 0], abs=1e-9)


def test_empty_cluster_is_reinitialized(spark):
    rows = [({"Y": 1.0},), ({"X": 0.25, "Y": 0.75},), ({"X": 1.0},)]
    profiles_df = create_local_df(spark, rows, "profile map<string, double>")
    _, centroids = fit_centroids(profiles_df, seeds=[{"X": 0.5, "Y": 0.5}, {"Z": 1.0}])
    assert centroids == [{"X": 0.125, "Y": 0.875}, {"X": 1.0}]


def test_outlier_holder_gets_its_own_segment(spark):
    similar_rows = [
        (f"H{n}", name, f"{10**6 + n * weight}.00")
        for n in range(1000)
        for weight, name in enumerate("XY")
    ]
    facts = [
        fact(amount, holder=holder, category=name)
        for holder, name, amount in [*similar_rows, ("ALONE", "Z", "1.00")]
    ]
    segments = {
        row.nome_titular: row.segment
        for row in segment_holders(make_star(spark, facts)).collect()
    }
    assert Counter(segments.values())[segments["ALONE"]] == 1


def test_segmentation_handles_high_cardinality_categories(spark):
    facts = [
        fact("1.00", holder=f"H{number % 3}", category=f"C{number}")
        for number in range(10_002)
    ]
    rows = segment_holders(make_star(spark, facts)).collect()
    assert sorted(row.segment for row in rows) == [0, 1, 2]
    assert [row.distance for row in rows] == pytest.approx([0, 0, 0], abs=1e-9)


def test_forecast_extrapolates_linear_trend_and_clamps_at_zero(spark):
    facts = [
        fact("10.00", day="2025-11-05", category="Rising"),
        fact("20.00", day="2025-12-05", category="Rising"),
        fact("30.00", day="2025-11-05", category="Gone"),
        fact("999.00", day="2026-01-05", category="Too new"),
    ]
    forecasts = {"Rising": (30.0, 40.0, 50.0), "Gone": (0.0, 0.0, 0.0)}
    expected = [
        (name, date(2026, step + 1, 1), forecasts[name][step], 2)
        for name in forecasts
        for step in range(3)
    ]
    assert_rows(forecast_category_spend(make_star(spark, facts)), expected)
    assert forecast_category_spend(make_star(spark, facts[:3])).isEmpty()


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(11)
    mondays = [str(date(2025, 1, 6) + timedelta(weeks=week)) for week in range(50)]
    baseline_facts = [
        fact(f"{rng.uniform(40, 60):.2f}", day, name)
        for day in mondays
        for name in ("ANA LIMA", "RUI")
    ]
    anomalies = {
        "amount": fact("5000.00"),
        "merchant": fact("50.00", merchant="MERCADO NOVO"),
        "category": fact("50.00", category="Viagens"),
        "timing": fact("50.00", day="2025-01-12"),
    }
    new_holder_fact = fact("50.00", holder="NOVA")
    rows = sorted(
        score_purchase_anomalies(
            make_star(spark, [*anomalies.values(), new_holder_fact, *baseline_facts])
        ).collect()
    )

    assert [row.main_reason for row in rows[:4]] == list(anomalies)
    assert min(row.score for row in rows[:4]) > 2 * max(row.score for row in rows[4:])
    assert [row.id_transacao for row in rows if row.needs_review] == [1]


def test_installment_purchase_scores_same_as_single_payment(spark):
    mondays = [str(date(2025, 1, 6) + timedelta(weeks=week)) for week in range(50)]
    baseline_facts = [
        fact(f"{40 + week % 20}.00", day, name)
        for week, day in enumerate(mondays)
        for name in ("ANA", "RUI")
    ]
    installments = [
        fact("500.00", holder="RUI", merchant="JOIAS", installment=(number, 10))
        for number in range(1, 11)
    ]
    star = make_star(
        spark,
        [
            fact("5000.00", holder="ANA", merchant="JOIAS"),
            *installments,
            *baseline_facts,
        ],
    )
    flagged = score_purchase_anomalies(star).where("needs_review").collect()
    assert sorted(row.id_transacao for row in flagged) == list(range(1, 12))
    assert len({row.score for row in flagged}) == 1


def test_new_merchant_is_not_anomalous_for_card_without_repeat_merchants(spark):
    star = make_star(
        spark, [fact("50.00", merchant=f"POSTO {number}") for number in range(500)]
    )
    assert_rows(score_purchase_anomalies(star).agg(F.max("score")), [(0.0,)])


def test_every_purchase_gets_a_score_and_few_need_review(spark, data_dir):
    rows = models.score_unusual_purchases(spark, data_dir).collect()
    purchases = run_sql(
        data_dir, "SELECT id_transacao FROM fato_transacao WHERE valor_brl > 0"
    )
    assert_rows([row[:1] for row in rows], purchases)
    assert all(math.isfinite(row.score) and row.score >= 0 for row in rows)
    assert sum(row.needs_review for row in rows) <= 0.01 * len(rows)


def test_entity_resolution_merges_name_variants_but_not_similar_businesses(spark):
    businesses = [
        (
            "Padaria",
            [
                "PADARIA ESTRELA DALVA",
                "PADARIA ESTRELA DALVA 02",
                "PAD. ESTRELA DALVA LTDA",
                "PAY*ESTRELA DALVA",
            ],
        ),
        ("Padaria", ["PADARIA VILA NOVA", "PADARIA VILA-NOVAA", "PAY *VILA NOVA"]),
        (
            "Carro",
            [
                "POSTO VILA NOVA",
                "POSTO VILA NOVA FILIAL 3",
                "POSTO VILA NOVA, LOJA 3 02",
            ],
        ),
        ("Saúde", ["FARMÁCIA SÃO JOSÉ", "FARMACIA SAO JOSE ME"]),
        ("Lazer", ["PAY*CIRCO VOADOR"]),
        ("Carro", ["VELOZ *CORRIDAS"]),
        ("Lazer", ["JOQUEI *CORRIDAS"]),
        ("Casa", ["COMERCIAL MARTINS"]),
        ("Casa", ["COMERCIAL MACHADO"]),
        ("Casa", ["COMERCIAL MA"]),
        ("Carro", ["99 TAXI"]),
        ("Carro", ["TAXI 24"]),
        ("Casa", ["123"]),
        ("Casa", ["456"]),
    ]
    facts = [
        fact(
            f"{1000 - 50 * rank if index == 0 else 1}.00",
            merchant=name,
            category=category,
        )
        for rank, (category, names) in enumerate(businesses)
        for index, name in enumerate(names)
    ]
    resolved_df = resolve_businesses(make_star(spark, facts))
    expected = [
        (
            name,
            names[0],
            category,
            len(names),
            1000 - 50 * rank + len(names) - 1,
            rank + 1,
        )
        for rank, (category, names) in enumerate(businesses)
        for name in names
    ]
    columns = [
        "nome_estabelecimento",
        "business_name",
        "nome_categoria",
        "spellings",
        "business_spend_brl",
        "position",
    ]
    assert_rows(resolved_df.select(*columns), expected)


def test_brand_is_not_treated_as_payment_processor_and_default_merchant_is_unranked(
    spark,
):
    category_by_merchant = {
        "UBER": "Carro",
        "UBER *TRIP": "Carro",
        "UBER *EATS": "Comida",
        "UBER *ONE": "Assinaturas",
    }
    category_by_merchant |= {
        "GOOGLE *ONE": "Serviços",
        "GOOGLE *CLOUD": "Serviços",
        "GOOGLE *PLAY": "Lazer",
        DEFAULT_MERCHANT: "Casa",
    }
    star = make_star(
        spark,
        [
            fact("1.00", merchant=name, category=category)
            for name, category in category_by_merchant.items()
        ],
    )
    expected = [(1, 1)] * 4 + [(5, 2)] * 3 + [(8, None)]
    assert_rows(
        resolve_businesses(star).orderBy(MERCHANT.id).select("business_id", "position"),
        expected,
        ordered=True,
    )


def test_every_merchant_belongs_to_one_ranked_business(spark, odd_dir):
    resolved_df = models.resolve_merchant_businesses(spark, odd_dir)
    assert_rows(
        resolved_df.select(MERCHANT.id),
        [(row[MERCHANT.id],) for row in read_table_rows(odd_dir, MERCHANT.table)],
    )

    aggregations = [F.min(MERCHANT.id), F.sum("gasto_total_brl"), F.count("*")]
    named_merchants_df = resolved_df.where(
        F.col("nome_estabelecimento") != DEFAULT_MERCHANT
    )
    per_business = named_merchants_df.groupBy(
        "position", "business_id", "business_spend_brl", "spellings"
    )
    ranked = sorted(per_business.agg(*aggregations).collect())
    assert [row.position for row in ranked] == list(range(1, len(ranked) + 1))
    assert all(row[1:4] == row[4:] for row in ranked)
    assert ranked == sorted(ranked, key=lambda row: -row.business_spend_brl)
