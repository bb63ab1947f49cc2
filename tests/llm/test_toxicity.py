"""Test that FTRL learns sparse weights and the toxicity model generalizes to held-out documents."""

import zlib

import numpy as np
import pandas as pd
import pytest

from holdfast.llm import jobs
from holdfast.llm.ftrl import Ftrl
from holdfast.llm.toxicity import fit_toxicity
from holdfast.sources.tables import create_small_table
from tests.llm.texts import EDGE_CASE_TEXTS, evaluate_column, create_documents, prose


def fit(spark, texts, labels, **options):
    labels_df = create_small_table(spark, enumerate(labels), "doc_id long, toxic int")
    docs_df = create_documents(spark, texts).selectExpr(
        "*", "1 AS label", "1 AS toxic", "0 AS draw"
    )
    return fit_toxicity(docs_df.union(docs_df), labels_df.union(labels_df), **options)


def test_l1_penalty_zeroes_noise_feature_weights():
    features = np.random.default_rng(0).random((600, 100)) < 0.2
    examples = [np.flatnonzero(row) for row in features]
    labels = features[:, 7].astype(int)
    weights, bias = Ftrl(alpha=0.5, l1=20, epochs=3).fit(examples, labels, np.ones(100))
    assert np.flatnonzero(weights).tolist() == [7]
    assert bias < 0 < bias + weights[7]


def test_learns_skip_bigrams_when_unigrams_are_uninformative(spark):
    # The synthetic toxic phrase is two harmless words with at most one word between them.
    def make_text(seed, is_toxic):
        filler = prose(seed + 5_000, seed // 4 % 2 if is_toxic else 6)
        return f"{prose(seed, 30)} soggy {filler} biscuit {prose(seed + 9_000, 30)}"

    labels = [int(seed % 4 == 0) for seed in range(400)]
    texts = [make_text(*example) for example in enumerate(labels)]
    model = fit(spark, texts[:300], labels[:300])
    texts = [
        *texts[300:],
        prose(0, 50_000, 10) + " SOGGY, old biscuit!",
        *EDGE_CASE_TEXTS,
    ]
    scores = np.array(evaluate_column(spark, texts, model.score("text")))
    assert (scores >= 0.5).tolist() == [*labels[300:], 1] + [0] * len(EDGE_CASE_TEXTS)
    assert len(model.weights) < 30


@pytest.mark.parametrize("toxic", [[], [0, 0, None], [1, 1, 7]])
def test_scores_are_constant_without_both_classes(spark, toxic):
    model = fit(spark, ["a b c", "a b d", None], toxic)
    scores = set(evaluate_column(spark, ["a b c", "other", None], model.score("text")))
    assert len(scores) == 1 and (scores.pop() >= 0.5) == (1 in toxic)


def test_recall_and_false_positive_rate_on_held_out_documents(result, medium_dir):
    report = result(jobs.toxicity_scores, medium_dir)
    assert report.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in report.doc_id
    ]
    assert (
        report.score.between(0, 1).all()
        and (report.predicted == (report.score >= 0.5)).all()
    )
    held_out = report[report.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.6
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.03
