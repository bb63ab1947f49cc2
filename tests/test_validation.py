"""Tests for evaluating tree models on a held-out fold of compacted examples."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from holdfast.models import learners, tuning
from holdfast.models.examples import FOLD, TARGET, Examples
from holdfast.models.validation import count_predictions
from holdfast.operators.evaluation import evaluate
from holdfast.operators.sampling import assign_fold
from tests.support import rows
from tests.test_packed_trees import make_noisy_training_data


@pytest.fixture(scope="module")
def examples(spark):
    return Examples.compact(
        make_noisy_training_data(spark, 6000),
        nominal=True,
        fold=assign_fold(),
        merge_above=0,
    )


@pytest.mark.parametrize(
    "sizes", [[(1, 0)], [(1, 2), (1, 8)], [(2, 7), (5, 1), (5, 7)]]
)
def test_prediction_counts_match_mllib_model(examples, sizes):
    num_trees, max_depth = sizes[-1]
    model = learners.fit_trees(
        examples.without_fold(1), num_trees, 20, max_depth=max_depth
    )
    validation_df = examples.for_trees(20, num_trees).filter(col(FOLD) == 1)
    per_row_df = tuning.predict_truncated(model.fitted, validation_df, sizes)
    counts_df = count_predictions(
        model, examples, 1, examples.nominal_codes(20, num_trees), sizes
    )
    metrics = [
        evaluate(df, ["pos"], TARGET, copies=examples.copies)
        for df in (counts_df, per_row_df)
    ]
    assert rows(metrics[0]) == rows(metrics[1])


def test_grid_search_on_compacted_examples_skips_per_row_predictions(
    examples, monkeypatch
):
    monkeypatch.setattr(tuning, "predict_truncated", Mock(side_effect=AssertionError))
    assert (
        tuning.tune(examples, tuning.parameter_grid(max_depth=(0, 2))).best.max_depth
        == 2
    )
