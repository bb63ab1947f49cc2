"""Tests for count-based classification metrics against known values and MLlib evaluators."""

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from holdfast.operators.evaluation import evaluate, ranking_auc, with_metrics
from holdfast.sources.tables import create_small_table


@pytest.mark.parametrize(
    "counts, metrics",
    [
        ((3, 1, 2, 9), (0.75, 0.8, 50 / 63)),
        (
            (442, 85, 140, 1431),
            (0.8516907851190961, 0.8927550047664442, 0.8910510116355512),
        ),
        (
            (482, 126, 94, 1447),
            (0.8783519195451014, 0.8976268031642625, 0.8984842224472432),
        ),
        ((3 * 10**12, 10**12, 2 * 10**12, 9 * 10**12), (0.75, 0.8, 50 / 63)),
        ((0, 0, 0, 4), (None, 1.0, 1.0)),
        ((0, 4, 0, 0), (None, 0.0, 0.0)),
        ((0, 0, 0, 0), (None, None, None)),
    ],
)
def test_metrics_match_known_values(spark, counts, metrics):
    df = create_small_table(
        spark, [counts], "tp bigint, fp bigint, fn bigint, tn bigint"
    )
    assert with_metrics(df).first()[4:] == pytest.approx(metrics, abs=1e-12)


def test_metrics_match_mllib_evaluators(spark):
    df = spark.range(2000).selectExpr(
        "int(id % 4 = 0) AS label",
        "double(pmod(hash(id), 40) + 15 * label) AS score",
        "double(score > 30) AS prediction",
    )
    metrics = evaluate(df, label="label").first()
    for name in ("accuracy", "f1"):
        evaluator = MulticlassClassificationEvaluator(metricName=name)
        assert metrics[name] == pytest.approx(evaluator.evaluate(df))

    def compute_mllib_auc(column):
        return BinaryClassificationEvaluator(
            rawPredictionCol=column, numBins=0
        ).evaluate(df)

    assert metrics.auc == pytest.approx(compute_mllib_auc("prediction"))
    ranking_metrics = ranking_auc(df, "score", label="label").first()
    assert ranking_metrics.auc == pytest.approx(compute_mllib_auc("score"))
