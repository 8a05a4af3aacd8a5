"""Tests for the operators that mitigate data skew by distributing hot keys across tasks."""

import random
import statistics
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from faturix.operators.components import connected_components
from faturix.operators.joins import find_missing_rows, skew_aware_join
from faturix.operators.ranking import exact_median, with_running_total
from faturix.runtime.frames import create_local_df
from faturix.runtime.session import session_settings
from tests.support import plain
from tests.support.compare import assert_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit", ["10m", "100k", "-1"], ids=["small table", "few rows", "both large"]
)
def test_skew_aware_join_matches_standard_join_for_all_strategies(spark, how, limit):
    key_expr = "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(0, 3_000, numPartitions=6).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 100_000, 2).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert_rows(
            skew_aware_join(skewed_df, lookup_df, ["key"], how),
            skewed_df.join(lookup_df, "key", how).collect(),
        )


@pytest.mark.parametrize(
    "limit", ["10m", "100k", "-1"], ids=["small table", "few candidates", "both large"]
)
def test_find_missing_rows_returns_unmatched_keys_for_all_strategies(spark, limit):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert_rows(
            find_missing_rows(spark.range(100_000), spark.range(-2, 9)), [(-2,), (-1,)]
        )


@pytest.mark.parametrize("hot_key", ["7L", "NULL"])
def test_identical_hot_key_rows_are_distributed_across_partitions(
    spark, no_broadcast, hot_key
):
    skewed_df = spark.range(0, 64_000, numPartitions=32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(64_000).selectExpr("id AS key", "id AS value")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = (
            skew_aware_join(skewed_df, lookup_df, ["key"], "left")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 64_000 / 4


def test_skew_aware_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="outer"):
        skew_aware_join(spark.range(1), spark.range(1), ["id"], "outer")


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = {
        "one": [Decimal("5.00")],
        "far apart": [Decimal("0.01"), Decimal("9999999999999.99")],
        "all equal": [Decimal("19.90")] * 50,
        "one band": [Decimal(1_000_000 + step) / 100 for step in range(100)],
        **{
            f"{size} values": [
                Decimal(rng.randrange(1, 900)) / 100 for _ in range(size)
            ]
            for size in range(2, 200)
        },
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    medians_df = exact_median(
        create_local_df(spark, rows, "name string, value decimal(15,2)"),
        ["name"],
        "value",
    )
    assert_rows(
        medians_df,
        [(name, 2 * statistics.median(values)) for name, values in groups.items()],
    )


def test_running_totals_continue_across_ranges_and_ties(spark):
    rng = random.Random(4)
    rows = [
        (f"{number:04d}", rng.choice([5, rng.randrange(100)]))
        for number in range(2_000)
    ]
    ranked_df = with_running_total(
        create_local_df(spark, rows, "name string, value long"),
        [F.desc("value"), "name"],
        "value",
    )

    rows.sort(key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(value for _, value in rows))
    assert_rows(
        ranked_df,
        [
            (*row, index + 1, totals[index], totals[-1])
            for index, row in enumerate(rows)
        ],
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    nodes = [rng.randrange(-(2**63), 2**63) for _ in range(900)]
    edges = [*pairwise(nodes[:300]), *((nodes[300], leaf) for leaf in nodes[301:600])]
    edges += [
        (rng.choice(nodes[600:]), rng.choice(nodes[600:])) for _ in range(150)
    ] + edges[:9]

    component_by_node = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    for node, expected_nodes in plain.groups_of(nodes, edges).items():
        assert component_by_node.get(node, node) in expected_nodes
        assert component_by_node.get(node, node) == component_by_node.get(
            min(expected_nodes), min(expected_nodes)
        )
