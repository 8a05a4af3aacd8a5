"""Tests for URL rules on edge cases and boosted trees on held-out rows. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from faturix.llm.boosting import BoostingConfig, fit_trees
from faturix.llm.url_filter import (
    Rule,
    entropy,
    host_has_term,
    classify_urls,
    train_url_model,
)
from faturix.runtime.frames import create_local_df
from tests.llm.corpus import PYTHON_NODES, with_conflicting_columns
from tests.support.compare import assert_rows

PAGES_SCHEMA = "page_id long, url string"


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(
        create_local_df(
            spark, [("http://a.example/", None)], "url string, blocked boolean"
        )
    )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    rules = [
        Rule("block", "net"),
        Rule("allow", "example.net", "/en/"),
        Rule("allow", "tie"),
        Rule("block", "tie"),
    ]
    cases = {
        "HTTP://WWW.Example.NET/en/A?x#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?q=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "a://É.tie/b://c\n/d#e": ("É.tie", "/b://c\n/d", "tie/", "block"),
        ":///" + "x" * 200_000: ("", "/" + "x" * 200_000, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    pages = with_conflicting_columns(
        create_local_df(spark, rows, PAGES_SCHEMA), "host", "rule", "suffix", "carried"
    )
    assert_rows(
        classify_urls(pages, untrained, rules),
        [(page_id, *cases[url], 0.5) for page_id, url in rows],
    )


def test_empty_input_returns_no_rows(spark, untrained):
    assert classify_urls(create_local_df(spark, [], PAGES_SCHEMA), untrained).isEmpty()


def test_entropy_and_host_terms(spark):
    texts_df = create_local_df(
        spark, [("",), ("aaaa",), ("ab🍋",), ("aabc",)], "text string"
    )
    assert_rows(
        texts_df.select(entropy(F.col("text"))),
        [(0.0,), (0.0,), (math.log2(3),), (1.5,)],
        ordered=True,
    )
    urls_df = create_local_df(
        spark,
        enumerate(["http://my-BET9.example/", "http://alphabet.example/bet", None]),
        PAGES_SCHEMA,
    )
    assert_rows(
        urls_df.select(host_has_term("url", ["bet"])),
        [(True,), (False,), (False,)],
        ordered=True,
    )


def test_trees_learn_xor_feature_interaction(spark):
    grid_df = spark.range(4000).selectExpr(
        "id % 20 AS x", "id DIV 20 % 20 AS y", "(x < 6) <> (y < 13) AS label"
    )
    model = fit_trees(grid_df, ["x", "y"], "label", BoostingConfig(trees=3, depth=2))
    assert grid_df.where((model.probability() > 0.5) != F.col("label")).isEmpty()


def test_classifies_held_out_urls_by_lexical_features_without_python_udfs(
    spark, capsys
):
    rng = random.Random(11)

    def generate_url(kind):
        name = "".join(rng.choices(["ta", "ro", "mi", "sen"], k=3))
        host = f"{rng.getrandbits(60):x}" if kind == "generated" else name
        query_string = "&".join(
            [f"p={name}"]
            * (rng.randint(5, 9) if kind == "tracking" else rng.randint(0, 2))
        )
        return f"https://{host}.{'test' if kind == 'suffix' else rng.choice(['home', 'corp'])}/{name}?{query_string}"

    kinds = rng.choices(
        ["plain", "generated", "tracking", "suffix"], [7, 1, 1, 1], k=2500
    )
    rows = [
        (page_id, generate_url(kind), kind != "plain")
        for page_id, kind in enumerate(kinds)
    ]
    pages = create_local_df(spark, rows, f"{PAGES_SCHEMA}, blocked boolean")
    result_df = classify_urls(
        pages.where("page_id < 500"),
        train_url_model(pages.where("page_id >= 500"), BoostingConfig(trees=4)),
    )
    assert (
        sum(
            (row.verdict == "block") == rows[row.page_id][2]
            for row in result_df.collect()
        )
        >= 490
    )
    result_df.explain()
    assert not PYTHON_NODES.search(capsys.readouterr().out)
