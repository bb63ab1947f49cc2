"""Tests for URL allow/block rules and the URL classifier. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import array, col

from holdfast.llm.urls import UrlClassifier, entropy, classify_urls, lexical_features
from holdfast.sources.tables import create_small_table
from tests.llm.texts import evaluate_column, prose

RULES = {"org/": "allow", "example.org/es/": "block", "a.example.org/es/1": "allow"}


def create_labelled_urls(spark, examples):
    return create_small_table(spark, examples, "url string, blocked boolean")


def test_lexical_features_match_expected_values(spark):
    features = lexical_features(col("text"))
    selected = array(
        *(features[name] for name in ("host_depth", "path_depth", "parameters"))
    )
    assert evaluate_column(spark, ["http://a.b.c/d/e/?f=1&g#h&i", ""], selected) == [
        [3, 2, 2],
        [0] * 3,
    ]
    texts = ["", "aaaa", "ab🙂.", "aabc"]
    assert evaluate_column(spark, texts, entropy(col("text"))) == pytest.approx(
        [0, 0, 2, 1.5]
    )


@pytest.mark.parametrize(
    "examples, otherwise", [([], "allow"), ([("x", True)], "block")]
)
def test_longest_matching_rule_takes_precedence(spark, examples, otherwise):
    expected = {
        None: ("", "", None, otherwise),
        "example.org/es/": ("", "", None, otherwise),
        "http://example.org": ("example.org", "", None, otherwise),
        "http://example.org?/es/": ("example.org", "", None, otherwise),
        "http://example.org:80/": ("example.org:80", "/", None, otherwise),
        "x://É.EXAMPLE.org/es/\nA#b://c": (
            "É.example.org",
            "/es/\nA",
            "example.org/es/",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://a.example.org/es/12": (
            "a.example.org",
            "/es/12",
            "a.example.org/es/1",
            "allow",
        ),
    }
    pages_df = create_small_table(spark, zip(expected), "url string")
    classified_df = classify_urls(
        pages_df, RULES, UrlClassifier.fit(create_labelled_urls(spark, examples))
    )
    assert {
        r.url: (r.host, r.path, r.rule, r.verdict) for r in classified_df.collect()
    } == expected


def test_classifier_generalizes_to_unseen_hosts(spark):
    rng = random.Random(0)

    def make_example(seed):
        name, page = prose(seed, 2, 10**7).split()
        return rng.choice(
            [
                (f"https://{name}.example/{page}/{seed}", False),
                (f"https://www.{name}.invalid/{page}?page=2", False),
                (f"https://{name}.localhost/{page}/{seed}", True),
                (f"https://{name}-{seed}.example/{page}?a=1&b=2&c=3", True),
            ]
        )

    examples = [make_example(seed) for seed in range(600)]
    train_df = create_labelled_urls(
        spark, [*examples[:400] * 2, (None, True), ("x", None)]
    )
    classifier = UrlClassifier.fit(train_df, iterations=5)
    edge_cases = [(None, None), ("", None), ("http://" + "é%" * 50_000, None)]
    pages_df = create_labelled_urls(spark, examples[400:] + edge_cases)
    pages_df = pages_df.selectExpr(
        "*", "1 AS features", "2 AS fold", "3 AS block_score", "4 AS `a.b`"
    )
    actual = classify_urls(pages_df, {}, classifier).toPandas()
    assert ((actual.verdict == "block") == actual.blocked).sum() >= 196
    assert (
        len(actual) == 203
        and actual.block_score.between(0, 1).all()
        and all(actual.fold == 2)
    )
