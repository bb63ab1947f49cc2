"""Test decision tree training on packed partitions of merged examples."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from holdfast.models import learners
from holdfast.models.examples import Examples
from holdfast.models.trees import read_trees
from holdfast.operators.rebalancing import class_balance
from tests.support import rows


def make_noisy_training_data(spark, num_rows):
    """Generate noisy labels with four low-cardinality, one high-cardinality and one constant feature."""
    return spark.range(num_rows).selectExpr(
        "string(id) AS customer_id",
        "array(id % 4D, id div 4 % 3D, pmod(hash(id), 7), pmod(hash(id, 1), 2),"
        " pmod(hash(id, 2), 400), 1D) AS features",
        "int(pmod(xxhash64(id), 900) < features[4] + 200 * (features[2] % 3)) AS churn_value",
    )


@pytest.mark.parametrize(
    "size, nominal, max_bins", [(40_000, True, 20), (40_000, False, 32), (900, True, 4)]
)
def test_packed_tree_matches_mllib_without_calling_mllib_fit(
    spark, monkeypatch, size, nominal, max_bins
):
    monkeypatch.setattr("holdfast.models.examples.MERGED_PARTITION", size // 3)
    df = make_noisy_training_data(spark, size)
    examples = Examples.compact(df, nominal=nominal, merge_above=0)
    estimator = learners.build_tree_estimator(10, max_bins).setParams(
        **examples.weighting
    )
    expected = estimator.fit(examples.for_trees(max_bins, 1))

    monkeypatch.setattr(DecisionTreeClassifier, "fit", Mock(side_effect=AssertionError))
    tree = learners.fit_decision_tree(examples, 10, max_bins)
    assert read_trees(spark, tree.fitted) == read_trees(spark, expected)
    assert np.allclose(tree.fitted.featureImportances, expected.featureImportances)
    assert rows(tree.predict(df)) == rows(learners.TreeClassifier(expected).predict(df))


def test_class_balance_counts_distinct_vectors_by_array_equality(spark):
    vectors = [[0.0, 1.0], [-0.0, 1.0], [0.0], [0.0, None], [], None]
    df = spark.createDataFrame(
        zip(vectors, [1] * 6), "features array<double>, churn_value int"
    )
    assert rows(class_balance({"none": df}, 3)) == [("none", 1, 6, 4, 3)]
