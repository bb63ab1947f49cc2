"""Tests that the study avoids redundant per-row computation."""

from pyspark.sql.functions import col

from holdfast.models.comparison import compare_models
from holdfast.operators.rebalancing import class_balance
from holdfast.operators.sampling import train_test_split
from tests.support import assert_same_table
from tests.test_models import make_rule_labeled_data


def test_class_balance_of_compacted_examples_matches_full_training_sets(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("holdfast.models.examples.MERGE_ABOVE", 0)
    monkeypatch.setattr("holdfast.models.examples.LEAST_MERGED", 100)
    result = compare_models(
        train_test_split(make_rule_labeled_data(spark)), str(tmp_path), families=[]
    )
    assert (
        result.counted_sets["none"].count() < result.training_sets["none"].count() / 5
    )
    weighted_balance_df = class_balance(
        result.counted_sets, result.ratio, col("copies")
    )
    assert_same_table(
        weighted_balance_df, class_balance(result.training_sets, result.ratio)
    )
