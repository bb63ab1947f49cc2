"""Tests for model fitting and tuning on synthetic data labeled by a known rule."""

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from holdfast.models import learners, tuning
from holdfast.models.examples import FOLD, TARGET, Examples
from holdfast.models.explain import cluster_profile, feature_importance, tree_nodes
from holdfast.models.tuning import Candidate
from tests.support import rows

FEATURE_NAMES = ["a", "b", "noise"]


def make_rule_labeled_data(spark, flipped_one_in=10**9, noise_codes=3):
    """Generate rows labeled as churn if a > 1 and b > 0, flipping about 1 in `flipped_one_in`."""
    return spark.range(3000).selectExpr(
        "string(id) AS customer_id",
        f"array(id % 4D, id div 4 % 3D, pmod(hash(id), {noise_codes})) AS features",
        "int((features[0] > 1 AND features[1] > 0)"
        f" != (pmod(xxhash64(id), {flipped_one_in}) = 0)) AS churn_value",
    )


@pytest.mark.parametrize(
    "fit", [learners.fit_decision_tree, learners.fit_random_forest]
)
def test_tree_models_learn_labeling_rule(spark, fit):
    df = make_rule_labeled_data(spark)
    model = fit(Examples.of(df))
    assert model.predict(df).filter("prediction != churn_value").isEmpty()
    assert (
        feature_importance(spark, model, FEATURE_NAMES).collect()[-1].feature == "noise"
    )


@pytest.mark.parametrize("far_class", [0, 1])
def test_kmeans_maps_clusters_to_classes(spark, far_class):
    df = spark.range(200).selectExpr(
        "array(id % 2 * 100D, id % 5D) AS features",
        f"int(id % 2 = {far_class}) AS churn_value",
    )
    model = learners.fit_kmeans(Examples.of(df))
    assert model.predict(df).filter("prediction != churn_value").isEmpty()
    assert np.allclose(sorted(model.centers), [[0, 2], [100, 2]])


def test_identical_vectors_form_one_cluster_predicting_majority_class(spark):
    df = spark.range(9).selectExpr(
        "array(1D, 2D) AS features", "int(id > 2) AS churn_value"
    )
    model = learners.fit_kmeans(Examples.of(df))
    assert rows(cluster_profile(df, model)) == [(0, [1, 2], 9, 6, 6 / 9, 0)]
    assert rows(model.predict(df).select("prediction").distinct()) == [(1,)]


def test_forest_is_independent_of_row_order_and_partitioning(spark):
    df = make_rule_labeled_data(spark, flipped_one_in=5)
    input_dfs = [df, df.orderBy(desc("customer_id")).repartition(7)]
    first, second = (
        learners.fit_random_forest(Examples.of(data)).predict(df) for data in input_dfs
    )
    assert rows(first) == rows(second)


def test_large_input_keeps_all_rows_and_duplicate_vectors_do_not_skew_partitions(spark):
    df = spark.range(1_100_000).selectExpr(
        "id", "array(id % 2D) AS features", "1 AS label"
    )
    examples = Examples.of(df, "label")
    sizes = [
        row[1] for row in examples.table.groupBy(spark_partition_id()).count().collect()
    ]
    assert examples.rows == sum(sizes) == 1_100_000 and max(sizes) < 1.1 * min(sizes)


def test_single_nominal_split_isolates_middle_category(spark):
    df = make_rule_labeled_data(spark).withColumn(
        "churn_value", expr("int(features[0] = 2)")
    )

    def fit_stump_split(nominal, max_bins):
        tree = learners.fit_decision_tree(Examples.of(df, nominal=nominal), 1, max_bins)
        return tree_nodes(spark, tree, FEATURE_NAMES).first()["left_codes"]

    assert fit_stump_split(nominal=True, max_bins=4) == [0, 1, 3]
    # No threshold gives either child a churn majority, so a stump on ordinal features stays a leaf.
    assert (
        fit_stump_split(nominal=False, max_bins=4)
        is fit_stump_split(nominal=True, max_bins=2)
        is None
    )


@pytest.mark.parametrize("label", [0, 1])
def test_tree_trained_on_single_class_always_predicts_that_class(spark, label):
    df = make_rule_labeled_data(spark).withColumn("churn_value", lit(label))
    predictions_df = learners.fit_decision_tree(Examples.of(df)).predict(df)
    assert rows(predictions_df.select("probability", "prediction").distinct()) == [
        (label, label)
    ]


@pytest.mark.parametrize(
    "grid, nominal",
    [
        (tuning.parameter_grid(max_depth=(1, 6), max_bins=(3, 20, 30)), False),
        (tuning.parameter_grid(max_depth=(1, 6), max_bins=(3, 20, 30)), True),
        (tuning.RANDOM_FOREST_GRID, True),
    ],
)
def test_tuning_scores_match_mllib_cross_validator(spark, grid, nominal):
    df = make_rule_labeled_data(spark, flipped_one_in=3, noise_codes=12)
    examples = tuning.build_cv_examples(df, nominal=nominal)
    estimator = learners.build_tree_estimator(num_trees=grid[0].num_trees)
    expected = {}
    evaluator = MulticlassClassificationEvaluator(
        predictionCol=estimator.getPredictionCol(), labelCol=TARGET
    )

    def build_param_map(candidate):
        forest_params = (
            {estimator.numTrees: candidate.num_trees} if candidate.num_trees > 1 else {}
        )
        return forest_params | {
            estimator.maxDepth: candidate.max_depth,
            estimator.maxBins: bins,
        }

    for bins in {candidate.max_bins for candidate in grid}:
        candidates = [candidate for candidate in grid if candidate.max_bins == bins]
        validator = CrossValidator(
            estimator=estimator,
            estimatorParamMaps=list(map(build_param_map, candidates)),
            evaluator=evaluator,
            foldCol="fold",
            parallelism=9,
        )
        train_df = examples.for_trees(bins, grid[0].num_trees)
        cv_model = validator.fit(train_df.withColumn("fold", col(FOLD) - 1))
        expected |= dict(zip(candidates, cv_model.avgMetrics))
    search = tuning.tune(examples, grid)
    assert search.mean_f1 == pytest.approx(expected, abs=1e-12)
    assert (
        search.best == max(grid, key=expected.get) and len(set(expected.values())) > 2
    )


def test_tuning_selects_simplest_candidate_on_ties(spark):
    search = tuning.tune(
        tuning.build_cv_examples(make_rule_labeled_data(spark)),
        tuning.DECISION_TREE_GRID[::-1],
    )
    assert set(search.mean_f1.values()) == {1.0} and search.best == Candidate(1, 2, 10)
    assert search.model.fitted.getMaxDepth() == 2
