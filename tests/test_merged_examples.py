"""Tests for fitting and tuning on weighted examples built by merging duplicate rows."""

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, udf

from holdfast.models import comparison, histograms, learners, tuning
from holdfast.models.examples import VECTOR, Examples
from holdfast.models.forests import fit_forest
from holdfast.models.trees import read_trees
from holdfast.operators.sampling import train_test_split
from holdfast.plans import modelling, study
from tests.support import rows
from tests.test_models import make_rule_labeled_data


@pytest.fixture
def merging(monkeypatch):
    """Enable duplicate-row merging for small tables, with multiple output partitions."""
    for name, value in {
        "MERGE_ABOVE": 0,
        "MERGED_PARTITION": 250,
        "LEAST_MERGED": 100,
    }.items():
        monkeypatch.setattr(f"holdfast.models.examples.{name}", value)


def test_large_cv_dataset_merges_duplicates_and_preserves_total_weight(spark):
    df = spark.range(1_000_000).selectExpr(
        "string(id) AS customer_id",
        "array(id % 4D, 1D) AS features",
        "int(id % 2) AS churn_value",
    )
    examples = tuning.build_cv_examples(df, nominal=True)
    assert examples.table.count() < 101_000 and examples.code_counts == (4, 2)
    assert (
        examples.rows
        == examples.table.agg(F.sum(examples.copies)).first()[0]
        == 1_000_000
    )


def test_merging_does_not_change_tree_grid_search_results(spark, request):
    df = make_rule_labeled_data(spark, flipped_one_in=3, noise_codes=12)
    grid = tuning.parameter_grid(max_depth=(1, 3, 6))
    unmerged = tuning.tune(tuning.build_cv_examples(df, nominal=True), grid)
    request.getfixturevalue("merging")
    merged = tuning.tune(tuning.build_cv_examples(df, nominal=True), grid)
    assert (merged.mean_f1, merged.train_rows) == (unmerged.mean_f1, 3000)
    assert read_trees(spark, merged.model.fitted) == read_trees(
        spark, unmerged.model.fitted
    )


@pytest.mark.parametrize("nominal, max_bins", [(True, 32), (False, 32), (True, 4)])
def test_merged_forest_matches_mllib_without_sampling(
    spark, merging, monkeypatch, nominal, max_bins
):
    df = make_rule_labeled_data(spark, flipped_one_in=3, noise_codes=12)
    estimator = learners.build_tree_estimator(6, max_bins, num_trees=2)
    estimator.setParams(bootstrap=False, featureSubsetStrategy="all")
    expected = estimator.fit(Examples.of(df, nominal=nominal).for_trees(max_bins, 2))

    monkeypatch.setattr(
        histograms, "bootstrap", lambda weights, num_trees, *_: [weights] * num_trees
    )
    monkeypatch.setattr(
        histograms, "features_to_try", lambda n, *_: np.tile([0, 1, 2], (n, 1))
    )
    forest = learners.fit_random_forest(
        Examples.compact(df, nominal=nominal), 2, 6, max_bins
    )
    assert read_trees(spark, forest.fitted) == read_trees(spark, expected)
    assert np.allclose(forest.fitted.featureImportances, expected.featureImportances)
    assert rows(forest.predict(df)) == rows(
        learners.TreeClassifier(expected).predict(df)
    )


def test_merged_forest_bootstraps_per_row_regardless_of_order_and_partitioning(
    spark, merging
):
    df = make_rule_labeled_data(spark, flipped_one_in=5)
    input_dfs = [df, df.orderBy(desc("customer_id")).repartition(7)]
    first, second = (
        fit_forest(Examples.compact(data), 200, 1, 32, seed=42) for data in input_dfs
    )
    sample_sizes = [root.stayers + root.churners for root in first]
    assert first == second and np.mean(sample_sizes) == pytest.approx(3000, rel=0.01)
    # Sampling whole merged examples (up to 30 rows each) would give about 25 times this variance.
    assert np.var(sample_sizes) == pytest.approx(3000, rel=0.3)


def test_reusing_one_forest_per_fold_matches_separate_fit_scores(
    spark, merging, monkeypatch
):
    df = make_rule_labeled_data(spark, flipped_one_in=3, noise_codes=12)
    examples = tuning.build_cv_examples(df, folds=2, nominal=True)
    grid = [tuning.Candidate(2, 3, 32), tuning.Candidate(9, 1, 32)]
    expected = {
        params: tuning.tune(examples, [params]).mean_f1[params] for params in grid
    }
    monkeypatch.setattr(tuning, "fit_trees", Mock(wraps=tuning.fit_trees))
    search = tuning.tune(examples, grid)
    assert search.mean_f1 == expected and len(set(expected.values())) == 2
    assert tuning.fit_trees.call_count == 3
    assert search.model.fitted.getNumTrees == search.best.num_trees


def test_model_comparison_merges_training_sets_without_row_loss(
    spark, merging, monkeypatch, tmp_path
):
    monkeypatch.setattr(learners, "fit_trees", Mock(wraps=learners.fit_trees))
    split = train_test_split(make_rule_labeled_data(spark))
    result = comparison.compare_models(
        split, str(tmp_path), families=[learners.DECISION_TREE]
    )
    for (examples,), _ in learners.fit_trees.call_args_list:
        assert examples.table.count() < examples.rows / 5
    expected = [
        (name, df.count(), 1.0) for name, df in sorted(result.training_sets.items())
    ]
    assert rows(result.scores.select("resampler", "train_rows", "f1")) == expected


@pytest.mark.parametrize("huge", [False, True])
def test_prediction_runs_once_per_distinct_feature_vector(spark, request, huge):
    train_df = make_rule_labeled_data(spark, flipped_one_in=5)
    tree = learners.fit_decision_tree(Examples.of(train_df))
    calls = spark.sparkContext.accumulator(0)
    edge_cases = [(None, [-0.0, 1.0, 2.0], 1), ("twice", None, 0), ("twice", None, 0)]
    test_df = train_df.union(
        spark.createDataFrame(
            edge_cases, "id string, features array<double>, label int"
        )
    )
    if huge:
        request.getfixturevalue("as_if_huge")

    @udf("array<double>")
    def count_calls(vector):
        calls.add(1)
        return vector

    model = Mock(
        predict=lambda df: tree.predict(
            df.withColumn("features", count_calls("features"))
        )
    )
    actual_df = comparison.predict_with_all(
        {(learners.DECISION_TREE, "none"): model}, test_df
    )
    actual_df = actual_df.where("model = 'decision_tree' AND resampler = 'none'").drop(
        "model", "resampler"
    )
    assert Counter(actual_df.collect()) == Counter(
        tree.predict(test_df).drop("features").collect()
    )
    assert calls.value == 4 * 3 * 3


def test_churn_study_row_counts_reconcile_after_merging(
    spark, merging, monkeypatch, small_dir
):
    monkeypatch.setattr(
        Examples, "of", Mock(side_effect=AssertionError("Rows were not merged."))
    )
    summary = study.churn_study(spark, small_dir).toPandas()
    (test_rows,) = set(summary.tp + summary.fp + summary.fn + summary.tn)
    baseline = summary[summary.resampler == "none"]
    assert len(summary) == 14 and set(baseline.train_rows + test_rows) == set(
        summary.clean_rows
    )


def test_kmeans_centers_and_class_mapping_are_weighted_by_row_count(spark, merging):
    df = spark.range(1200).selectExpr(
        "array(id % 2 * 1000D, if(id < 1000, 0D, id / 100)) AS features",
        "int((id % 2 = 0) = (id < 1000)) AS churn_value",
    )
    merged_model = learners.fit_kmeans(Examples.compact(df))
    assert merged_model.predict(df).where("prediction = churn_value").count() == 1000
    unmerged_model = learners.fit_kmeans(Examples.of(df))
    assert np.allclose(sorted(merged_model.centers), sorted(unmerged_model.centers))


def test_merged_trees_support_more_categories_than_bins(spark, merging):
    df = spark.range(3000).selectExpr(
        "array(id % 300D, 0D) AS features", "int(id % 300 >= 150) AS churn_value"
    )
    examples = Examples.compact(df, nominal=True)
    for model in learners.fit_decision_tree(examples), learners.fit_random_forest(
        examples, 3
    ):
        assert model.predict(df).where("prediction != churn_value").isEmpty()


def test_merging_does_not_change_tree_tuning_job_scores(
    spark, monkeypatch, small_dir, request
):
    expected = rows(modelling.tune_decision_tree(spark, small_dir))
    request.getfixturevalue("merging")
    monkeypatch.setattr(
        Examples, "of", Mock(side_effect=AssertionError("Rows were not merged."))
    )
    assert rows(modelling.tune_decision_tree(spark, small_dir)) == expected


def test_kmeans_distinct_vector_check_short_circuits(spark, monkeypatch):
    calls = spark.sparkContext.accumulator(0)

    @udf("array<double>")
    def count_calls(row_id):
        calls.add(1)
        return [float(row_id)]

    df = spark.range(4000, numPartitions=20).select(
        array_to_vector(count_calls("id")).alias(VECTOR)
    )
    mock_model = Mock(clusterCenters=lambda: np.array([[1000.0], [3000.0]]))
    monkeypatch.setattr(learners.KMeans, "fit", Mock(return_value=mock_model))
    model = learners.fit_kmeans(Examples(df, {1: 4000}, ()), align=False)
    assert model.centers == [[1000], [3000]] and calls.value < 1000
