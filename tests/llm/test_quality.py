"""Test text counts against brute force, and learned rules against synthetic and held-out labels."""

import re
from collections import Counter

import numpy as np
import pandas as pd

from holdfast.llm import jobs
from holdfast.llm.decision_list import Condition, DecisionList
from holdfast.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
    text_counts,
)
from holdfast.sources.tables import read_table
from tests.llm.texts import EDGE_CASE_TEXTS, evaluate_column, create_documents, prose


def compute_reference_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
    }


def test_counts_match_brute_force(spark, sample_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \n \na\na \na\r\na",
        "a a a a",
        "a b",
        "c a b c",
        *sample_texts,
    ]
    expected = [compute_reference_counts(text or "") for text in texts]
    assert evaluate_column(spark, texts, text_counts("text")) == expected


def test_recovers_known_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((4_000, 4)), columns=list("abcd"))
    true_labels = (features.a > 0.9) | ((features.b <= 0.3) & (features.c > 0.6))
    noisy_labels = true_labels ^ (rng.random(len(features)) < 0.03)
    rules = DecisionList.learn(features[:3_000], noisy_labels[:3_000])
    test_df = spark.createDataFrame(features[3_000:].assign(truth=true_labels))
    misclassified_df = test_df.where(
        rules.first_match(test_df).isNotNull() != test_df["truth"]
    )
    assert misclassified_df.count() <= 15 and len(rules.rules) <= 5


def test_single_class_labels_produce_no_rules():
    features = pd.DataFrame({"a": np.arange(20.0)})
    for label in (True, False):
        assert DecisionList.learn(features, [label] * 20).rules == ()


def test_base_thresholds_take_precedence_and_rules_apply_in_order(spark):
    symbols = Condition("symbols_per_word", True, 0.5)
    words = Condition("words", True, 55)
    rules = DecisionList(((symbols,), (words,)))
    texts = [
        None,
        prose(0, 49),
        prose(0, 50),
        prose(0, 60),
        prose(0, 60) + "#" * 31,
        "a " * 50,
    ]
    docs_df = create_documents(spark, texts).selectExpr(
        "*", "'mine' AS kept", "'mine' AS n_words"
    )
    assert [
        (r.base_failed, r.rule, r.kept)
        for r in evaluate_quality(docs_df, rules).collect()
    ] == [
        (True, None, False),
        (True, None, False),
        (False, None, True),
        (False, "words > 55", False),
        (False, "symbols_per_word > 0.5", False),
        (True, None, False),
    ]
    assert (
        filter_by_quality(docs_df, rules).collect()
        == docs_df.where("doc_id = 2").collect()
    )


def test_rules_generalize_to_held_out_documents(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 3 > 0"))
    held_out = (
        evaluate_quality(docs_df, rules)
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    held_out = held_out[~held_out.base_failed]
    assert (held_out.kept == held_out.quality).mean() >= 0.96


def test_report_rejects_documents_that_fail_base_thresholds(result, small_dir):
    report = result(jobs.quality_verdicts, small_dir)
    failed = (report.n_words < 50) | (2 * report.n_repeat_words > report.n_words)
    assert report.base_failed.equals(failed)
    assert report.kept.equals(~failed & report.rule.isna())
