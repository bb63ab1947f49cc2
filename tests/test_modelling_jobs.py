"""Invariant tests for the modelling jobs, whose exact outputs are not specified."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql.functions import col, lit, when

from holdfast.models.scorer import ChurnScorer
from holdfast.operators.encoding import FeatureEncoder
from holdfast.operators.sampling import assign_split
from holdfast.plans import features, inputs, modelling, quality, resampling, subscribers
from holdfast.schema import MODEL_FEATURES


@pytest.fixture(scope="module")
def customers(result, medium_dir):
    """Return prepared customers with their train/test split and rule-based baseline prediction."""
    prepared = result(features.prepare_features, medium_dir)
    df = prepared.merge(result(resampling.train_test_split, medium_dir))
    return df.assign(rule=(df.churn_score == df.churn_score.max()).astype(int))


def auc(labels, scores):
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def weighted_f1(labels, predictions):
    correct = labels[labels == predictions]
    support = labels.value_counts()
    f1 = 2 * correct.value_counts() / (support + predictions.value_counts())
    return (f1 * support).sum() / len(labels)


def gini_decrease(labels, left_mask):
    def impurity(subset):
        return 2 * subset.sum() * (1 - subset.mean()) if len(subset) else 0

    return impurity(labels) - impurity(labels[left_mask]) - impurity(labels[~left_mask])


def best_split_gini_decrease(df, feature, min_rows=0):
    left_masks = [df[feature] <= code for code in df[feature].unique()]
    valid_masks = [
        mask for mask in left_masks if min_rows <= mask.sum() <= len(df) - min_rows
    ]
    return max((gini_decrease(df.churn_value, mask) for mask in valid_masks), default=0)


def join_and_split_predictions(predictions, customers):
    df = predictions.merge(customers, validate="one_to_one")
    assert len(df) == len(predictions) == len(customers)
    return df, df[df.split == "train"], df[df.split == "test"]


def assert_scored_on_the_test_rows(scores, customers):
    test = customers[customers.split == "test"]
    assert set(scores.tp + scores.fn) == {(test.churn_value == 1).sum()}
    assert set(scores.fp + scores.tn) == {(test.churn_value == 0).sum()}


def test_kmeans_assigns_nearest_centers_and_maps_clusters_to_classes(
    result, medium_dir, customers
):
    df, train, _ = join_and_split_predictions(
        result(modelling.kmeans_predictions, medium_dir), customers
    )
    centroids = train.groupby("cluster")[list(MODEL_FEATURES)].mean().to_numpy()
    nearest = np.linalg.norm(np.stack(df.features)[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert len(centroids) == 2 and (nearest == df.cluster).mean() >= 0.97
    assert (df.prediction == df.cluster).nunique() == 1
    assert (train.prediction == train.churn_value).mean() >= 0.5


def test_cluster_profiles_match_member_statistics(result, medium_dir, customers):
    clusters = result(modelling.kmeans_centers, medium_dir).sort_values("cluster")
    vectors = np.stack(customers.features)
    squared_distances = ((vectors[:, None] - np.stack(clusters.center)) ** 2).sum(
        axis=2
    )
    assert list(clusters.cluster) == [0, 1]
    for row in clusters.itertuples():
        members = squared_distances.argmin(axis=1) == row.cluster
        assert (row.customers, row.churned) == (
            members.sum(),
            customers.churn_value[members].sum(),
        )
        assert row.squared_error == pytest.approx(
            squared_distances[members, row.cluster].sum()
        )
        assert np.abs(vectors[members].mean(axis=0) - row.center).max() <= 0.15


@pytest.mark.parametrize(
    "job", [modelling.decision_tree_predictions, modelling.random_forest_predictions]
)
def test_tree_models_meet_baseline_within_tolerance(result, medium_dir, customers, job):
    df, _, test = join_and_split_predictions(result(job, medium_dir), customers)
    labels = test.churn_value
    assert (df.prediction == (df.probability > 0.5)).all()
    assert df.groupby(list(MODEL_FEATURES)).probability.nunique().max() == 1
    assert (test.prediction == labels).mean() >= (test.rule == labels).mean() - 0.04
    assert auc(labels, test.probability) >= auc(labels, test.churn_score) - 0.03


def test_tree_probability_equals_leaf_churn_rate(result, medium_dir, customers):
    _, train, _ = join_and_split_predictions(
        result(modelling.decision_tree_predictions, medium_dir), customers
    )
    churn_rates = train.groupby("probability").churn_value.mean()
    assert len(churn_rates) <= 32 and np.allclose(churn_rates, churn_rates.index)


def test_forest_roc_curve_counts_test_rows_at_or_above_threshold(
    result, medium_dir, customers
):
    _, _, test = join_and_split_predictions(
        result(modelling.random_forest_predictions, medium_dir), customers
    )
    expected = (
        pd.crosstab(test.probability, test.churn_value)
        .sort_index(ascending=False)
        .cumsum()
    )
    curve = result(modelling.forest_roc_curve, medium_dir).sort_values(
        "threshold", ascending=False
    )
    assert np.array_equal(curve[["threshold", "fp", "tp"]], expected.reset_index())


def test_tree_nodes_match_routed_rows_and_maximize_gini_gain(
    result, medium_dir, customers
):
    nodes = result(modelling.decision_tree_nodes, medium_dir).sort_values("node_id")
    rows_by_node = {1: customers}
    for node in nodes.itertuples():
        df = rows_by_node.pop(node.node_id)
        assert (node.customers, node.churned) == (len(df), df.churn_value.sum())
        assert node.prediction == (df.churn_value.mean() > 0.5)
        assert 2**node.depth <= node.node_id < 2 ** (node.depth + 1) <= 64
        if node.feature is not None:
            left_mask = df[node.feature].isin(node.left_codes)
            best_gain = max(
                best_split_gini_decrease(df, f, len(customers) / 100)
                for f in MODEL_FEATURES
            )
            assert gini_decrease(df.churn_value, left_mask) >= best_gain - 1e-9
            rows_by_node |= {
                2 * node.node_id: df[left_mask],
                2 * node.node_id + 1: df[~left_mask],
            }
    assert not rows_by_node


def test_segment_rules_partition_customers_by_category_subsets(
    result, medium_dir, customers
):
    rules = result(modelling.nominal_tree_rules, medium_dir).sort_values(
        ["segment_id", "step"]
    )
    category_names = (
        result(features.category_index, medium_dir)
        .set_index(["column_name", "code"])
        .category
    )

    def best_subset_gini_decrease(df):
        """Return the best Gini decrease from splitting categories at a churner-count threshold."""
        churn_counts = {
            f: df.groupby(f).churn_value.transform("sum") for f in MODEL_FEATURES
        }
        return max(
            best_split_gini_decrease(df.assign(**churn_counts), f)
            for f in MODEL_FEATURES
        )

    assigned_ids = []
    for segment_id, steps in rules.groupby("segment_id"):
        df = customers
        assert list(steps.step) == list(range(1, segment_id.bit_length()))
        for step in steps.itertuples():
            rule_mask = df[step.feature].isin(step.codes)
            assert (
                gini_decrease(df.churn_value, rule_mask)
                >= best_subset_gini_decrease(df) - 1e-9
            )
            df = df[rule_mask]
            assert list(step.codes) == sorted(df[step.feature].unique())
            if step.feature in category_names:
                assert list(step.categories) == list(
                    category_names[step.feature].loc[step.codes]
                )
            else:
                assert step.categories is None
        assert (step.customers, step.churned) == (len(df), df.churn_value.sum())
        assigned_ids += list(df.customer_id)
    assert sorted(assigned_ids) == sorted(customers.customer_id)


def test_strongest_feature_ranks_in_top_three_by_importance(
    result, medium_dir, customers
):
    ranking = result(modelling.forest_feature_importance, medium_dir).sort_values(
        "importance_rank"
    )
    strongest = max(
        MODEL_FEATURES, key=lambda feature: best_split_gini_decrease(customers, feature)
    )
    assert sorted(ranking.feature) == sorted(MODEL_FEATURES)
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1) and strongest in list(
        ranking.feature[:3]
    )


def test_twelve_models_are_compared_on_same_test_set(
    spark, medium_dir, customers, tmp_path
):
    scores = modelling.compare_models(spark, medium_dir, str(tmp_path)).toPandas()
    assert_scored_on_the_test_rows(scores, customers)
    min_auc = auc(customers.churn_value, customers.rule) - 0.1
    assert len(scores) == 12 and scores[scores.model != "kmeans"].auc.min() >= min_auc

    predictions = pd.read_parquet(tmp_path / "predictions").groupby(
        ["model", "resampler"]
    )
    for row in scores.itertuples():
        model_preds = predictions.get_group((row.model, row.resampler))
        assert row.auc == pytest.approx(
            auc(model_preds.churn_value, model_preds.prediction)
        )
        assert row.f1 == pytest.approx(
            weighted_f1(model_preds.churn_value, model_preds.prediction)
        )


def test_models_are_ranked_by_auc_of_stored_probabilities(
    spark, medium_dir, customers, tmp_path
):
    ranking = modelling.compare_models_by_probability(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert_scored_on_the_test_rows(ranking, customers)
    assert list(ranking.model_rank) == [*range(1, 9)]
    assert ranking.ranking_auc.is_monotonic_decreasing
    assert (ranking.ranking_auc >= ranking.auc - 0.02).all()
    forests = ranking[ranking.model == "random_forest"]
    assert (
        forests.ranking_auc.min()
        >= auc(customers.churn_value, customers.churn_score) - 0.04
    )
    predictions = pd.read_parquet(tmp_path / "predictions").groupby(
        ["model", "resampler"]
    )
    for row in ranking.itertuples():
        model_preds = predictions.get_group((row.model, row.resampler))
        assert row.ranking_auc == pytest.approx(
            auc(model_preds.churn_value, model_preds.probability)
        )


def test_leak_free_encoder_is_unaffected_by_test_rows(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(modelling.comparison, "compare_models", Mock())
    cleaned_df = inputs.cleaned_extract(spark, small_dir)
    is_test = assign_split() == "test"
    changes = {"contract": lit("Decade"), "cltv": col("cltv") + 10**6}
    changes = {
        name: when(is_test, expr).otherwise(col(name)) for name, expr in changes.items()
    }
    encoders = []
    for name, df in {
        "same": cleaned_df,
        "changed": cleaned_df.withColumns(changes),
    }.items():
        df.write.parquet(f"{tmp_path}/{name}/churn_extract.parquet")
        modelling.compare_models_leak_free(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}"
        )
        encoders.append(FeatureEncoder.load(spark, f"{tmp_path}/{name}/encoder"))
    assert encoders[0] == encoders[1] and "churn_score" not in encoders[0].feature_names


def test_large_table_code_paths_produce_same_tree(spark, small_dir, request):
    expected = modelling.decision_tree_nodes(spark, small_dir).collect()
    request.getfixturevalue("as_if_huge")
    assert modelling.decision_tree_nodes(spark, small_dir).collect() == expected


def test_leak_free_models_meet_contract_baseline_within_tolerance(
    result, medium_dir, customers
):
    scores = result(modelling.compare_models_leak_free, medium_dir)
    assert_scored_on_the_test_rows(scores, customers)
    cleaned_df = result(quality.clean_customers, medium_dir)
    balanced_scores = scores[
        (scores.model != "kmeans") & scores.resampler.str.endswith("sample")
    ]
    assert len(scores) == 12 and len(balanced_scores) == 4
    baseline_auc = auc(cleaned_df.churn_value, cleaned_df.contract == "Month-to-Month")
    assert balanced_scores.auc.min() >= baseline_auc - 0.06
    assert scores.auc.max() < auc(customers.churn_value, customers.rule)


def test_report_includes_best_tree_and_best_forest(
    spark, result, medium_dir, customers, tmp_path
):
    report = modelling.best_model_report(spark, medium_dir, str(tmp_path)).toPandas()
    train = customers[customers.split == "train"]
    assert_scored_on_the_test_rows(report, customers)
    assert set(report.train_rows) == {len(train)}
    assert report.mean_f1.min() >= weighted_f1(train.churn_value, train.rule) - 0.04
    assert report.f1.min() >= weighted_f1(customers.churn_value, customers.rule) - 0.06

    tuning_jobs = {
        "decision_tree": (
            modelling.tune_decision_tree,
            DecisionTreeClassificationModel,
        ),
        "random_forest": (
            modelling.tune_random_forest,
            RandomForestClassificationModel,
        ),
    }
    for name, (job, model_class) in tuning_jobs.items():
        candidates = result(job, medium_dir)
        (best,) = (
            candidates[candidates.is_best]
            .merge(report[report.model == name])
            .itertuples()
        )
        assert len(candidates) == 9 and best.mean_f1 == candidates.mean_f1.max()
        scorer = ChurnScorer.load(spark, str(tmp_path / name / "scorer"))
        assert isinstance(scorer.model.fitted, model_class)
        assert scorer.model.fitted.getMaxDepth() == best.max_depth
        scored_df = scorer.score(
            inputs.deduplicated_requests(spark, medium_dir)
        ).toPandas()
        assert scored_df.prediction.notna().equals(scored_df.outcome == "ok")
        assert 0 < scored_df.prediction.mean() < 1


def test_request_scores_are_consistent_with_observed_churn_rates(
    result, medium_dir, customers
):
    encoded = result(features.encode_scoring_requests, medium_dir)
    scores = result(modelling.score_requests, medium_dir).merge(
        encoded, validate="one_to_one"
    )
    valid_df = scores[scores.outcome == "ok"]
    assert len(valid_df) < len(scores) == len(encoded)
    assert scores.probability.count() == scores.prediction.count() == len(valid_df)
    assert (valid_df.prediction == (valid_df.probability > 0.5)).all()
    codes = np.stack(valid_df.features)[:, MODEL_FEATURES.index("churn_score")]
    observed_rates = customers.groupby("churn_score").churn_value.mean()
    assert (
        valid_df.groupby(codes).probability.mean() - observed_rates
    ).abs().max() <= 0.2


def test_backtest_predicts_latest_quarter(result, medium_dir):
    customers_df = result(subscribers.assemble_customers, medium_dir)
    labelled = customers_df[customers_df.churn_label.isin(["Yes", "No"])]
    latest = labelled[labelled.fiscal_quarter == labelled.fiscal_quarter.max()]
    test = result(modelling.latest_quarter_backtest, medium_dir).merge(
        latest, how="outer"
    )
    assert len(test) == len(latest) and test.probability.between(0, 1).all()
    labels = test.churn_value
    assert (
        auc(labels, test.probability)
        >= auc(labels, test.contract == "Month-to-Month") - 0.02
    )


def test_forecast_is_calibrated_and_meets_contract_baseline(result, medium_dir):
    customers_df = result(subscribers.assemble_customers, medium_dir)
    quarters = sorted(customers_df.fiscal_quarter.unique())
    next_quarter_labels = customers_df[["customer_id"]].assign(
        fiscal_quarter=customers_df.fiscal_quarter.map(
            dict(zip(quarters[1:], quarters))
        ),
        outcome=customers_df.churn_label.map({"Yes": 1, "No": 0}),
    )
    retained = customers_df[customers_df.churn_label == "No"].merge(
        next_quarter_labels, how="left"
    )
    forecast = result(modelling.next_quarter_value_at_risk, medium_dir)
    df = forecast.merge(retained, validate="one_to_one")
    assert len(df) == len(forecast) == len(retained) and df.left_next.equals(df.outcome)
    assert df.probability.between(0, 1).all()
    assert np.allclose(df.expected_loss, df.probability * df.cltv, equal_nan=True)
    train = df.dropna(subset="left_next")
    assert train.probability.mean() == pytest.approx(train.left_next.mean(), abs=0.002)
    is_monthly = train.contract == "Month-to-Month"
    assert auc(train.left_next, train.probability) >= auc(train.left_next, is_monthly)


def test_backtest_scores_rows_with_missing_values(result, odd_dir):
    predictions = result(modelling.latest_quarter_backtest, odd_dir)
    assert len(predictions) and predictions.probability.between(0, 1).all()


@pytest.mark.parametrize(
    "job",
    [
        resampling.rebalance_training_sets,
        modelling.kmeans_centers,
        modelling.decision_tree_nodes,
        modelling.compare_models,
        modelling.score_requests,
        modelling.latest_quarter_backtest,
        modelling.nominal_tree_rules,
        modelling.compare_models_by_probability,
        modelling.next_quarter_value_at_risk,
    ],
)
def test_empty_input_produces_empty_output(result, empty_dir, job):
    assert result(job, empty_dir).empty


def test_best_model_report_has_null_scores_for_empty_input(result, empty_dir):
    report = result(modelling.best_model_report, empty_dir)
    assert len(report) == 2 and report[["mean_f1", "f1"]].isna().all(axis=None)
