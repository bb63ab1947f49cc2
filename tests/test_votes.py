"""Tests for single-pass prediction with multiple trained tree models."""

from collections import Counter

from holdfast.models import comparison, learners
from holdfast.models.examples import Examples
from tests.support import get_physical_plan
from tests.test_packed_trees import make_noisy_training_data


def test_tree_predictions_match_mllib_without_shuffle_or_broadcast(spark):
    train_df = make_noisy_training_data(spark, 3000)
    nominal, ordinal = (
        Examples.compact(train_df, nominal=flag, merge_above=0)
        for flag in (True, False)
    )
    models = {
        (learners.DECISION_TREE, "nominal"): learners.fit_decision_tree(nominal),
        (learners.DECISION_TREE, "leaf"): learners.fit_decision_tree(
            ordinal, max_depth=0
        ),
        (learners.RANDOM_FOREST, "nominal"): learners.fit_random_forest(nominal, 7),
        (learners.RANDOM_FOREST, "ordered"): learners.fit_random_forest(ordinal, 3, 3),
    }
    unseen_rows = [
        (None, [4.0, 3.0, 7.0, 2.0, float(value), 2.0], 1)
        for value in range(0, 401, 20)
    ]
    edge_cases = [
        *unseen_rows,
        ("between", [-0.0, 0.5, 2.5, -1.0, 199.5, 1.0], 0),
        *[("twice", None, 0)] * 2,
    ]
    test_df = train_df.union(
        spark.createDataFrame(
            edge_cases, "id string, features array<double>, label int"
        )
    )

    predictions_df = comparison.predict_with_all(models, test_df)
    assert "Exchange" not in get_physical_plan(predictions_df)
    expected = Counter(
        (row.customer_id, row.churn_value, *key, row.probability, row.prediction)
        for key, model in models.items()
        for row in model.predict(test_df).collect()
    )
    assert Counter(map(tuple, predictions_df.collect())) == expected
