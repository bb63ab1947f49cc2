"""Jobs that fit, explain, compare, tune and apply the churn models."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from holdfast.functions.predicates import parse_yes_no
from holdfast.models import comparison, explain, forecast, tuning
from holdfast.models.examples import Examples
from holdfast.models.learners import (
    DECISION_TREE,
    MAX_BINS,
    RANDOM_FOREST,
    ChurnModel,
    fit_decision_tree,
    fit_kmeans,
    fit_random_forest,
)
from holdfast.models.scorer import ChurnScorer
from holdfast.operators import sampling
from holdfast.operators.encoding import FeatureEncoder
from holdfast.operators.evaluation import CONFUSION, METRICS, ranking_auc, roc_curve
from holdfast.operators.sections import (
    METADATA_COLUMNS,
    QUARTER,
    QUARTER_KEY,
    assemble_customers,
)
from holdfast.operators.smote import TOWARD
from holdfast.plans.inputs import (
    labelled_vectors,
    output_folder,
    prepared_split,
    source_sections,
    materialize_customers,
    study_split,
    deduplicated_requests,
)
from holdfast.schema import (
    CATEGORICAL_FEATURES,
    CONTINUOUS_FEATURES,
    CUSTOMER_ID,
    FEATURES,
    LABEL,
    MODEL_FEATURES,
    STAYER,
)
from holdfast.sources.scratch import materialize, scratch_scope
from holdfast.sources.tables import write_table


def kmeans_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=2) on the training set, map clusters to classes, and score all customers."""
    return _fit_and_predict(spark, data_dir, fit_kmeans)


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on the training set and predict churn probability for all customers."""
    return _fit_and_predict(spark, data_dir, fit_decision_tree)


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and predict churn probability for all customers."""
    return _fit_and_predict(spark, data_dir, fit_random_forest)


def forest_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's test-set ROC curve, to compare threshold tuning with resampling."""
    predictions = random_forest_predictions(spark, data_dir)
    return roc_curve(predictions.filter(col("split") == sampling.TEST), "probability")


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on all customers and profile the two clusters."""
    customers = labelled_vectors(spark, data_dir)
    return explain.cluster_profile(
        customers, fit_kmeans(Examples.compact(customers), align=False)
    )


@scratch_scope()
def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on all customers and return a table of its split and leaf nodes."""
    tree = fit_decision_tree(
        Examples.compact(labelled_vectors(spark, data_dir), nominal=True)
    )
    return explain.tree_nodes(spark, tree, MODEL_FEATURES)


@scratch_scope()
def nominal_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers with a decision tree and return the rules with decoded category names."""
    cleaned = materialize_customers(spark, data_dir)
    encoder = FeatureEncoder.fit(cleaned)
    customers = encoder.encode_stored(cleaned, [CUSTOMER_ID, LABEL])
    examples = Examples.compact(customers, nominal=True)
    tree = fit_decision_tree(examples, max_bins=max([MAX_BINS, *examples.code_counts]))
    return explain.segment_rules(customers, tree, encoder)


@scratch_scope()
def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on all customers and rank the 16 features by importance."""
    forest = fit_random_forest(
        Examples.compact(labelled_vectors(spark, data_dir), nominal=True)
    )
    return explain.feature_importance(spark, forest, MODEL_FEATURES)


@scratch_scope()
def compare_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare three models across four resampling strategies and write the predictions."""
    _, split = prepared_split(spark, data_dir)
    return comparison.compare_models(split, output_folder(spark, output)).scores


def compare_models_by_probability(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the eight tree and forest models by the AUC of their predicted probabilities.

    Resampling mostly shifts the decision threshold, which improves hard-label AUC but not
    ranking AUC. Also writes the test-set probabilities.
    """
    output = output_folder(spark, output)
    key = comparison.MODEL_KEY
    with scratch_scope():
        _, split = prepared_split(spark, data_dir)
        result = comparison.compare_models(
            split, output, families=(DECISION_TREE, RANDOM_FOREST)
        )
    aucs = ranking_auc(result.predictions, "probability", key)
    scores = result.scores.join(
        aucs.select(*key, col("auc").alias("ranking_auc")), key, "left"
    )
    rank = (
        row_number().over(Window.orderBy(desc("ranking_auc"), *key)).alias("model_rank")
    )
    return scores.select(*key, rank, "ranking_auc", "auc", "train_rows", *CONFUSION)


@scratch_scope()
def compare_models_leak_free(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the models without data leakage, to estimate performance on unseen customers.

    ``churn_score`` is excluded because it is another churn model's output. Category codes and bin
    edges are fitted on training rows only. SMOTE interpolates, and clusters are mapped to classes.
    """
    continuous = [name for name in CONTINUOUS_FEATURES if name != "churn_score"]
    customers = materialize_customers(
        spark, data_dir, [*CATEGORICAL_FEATURES, *continuous]
    )
    encoder = FeatureEncoder.fit(
        sampling.train_test_split(customers).train, continuous=continuous
    )
    split = study_split(encoder, customers)
    output = output_folder(spark, output)
    encoder.save(spark, f"{output}/encoder")
    return comparison.compare_models(split, output, TOWARD, align_clusters=True).scores


def tune_decision_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune tree depth and bin count with 3-fold cross-validation and save the best model."""
    return _run_grid_search(spark, data_dir, tuning.DECISION_TREE_GRID, output).drop(
        "num_trees"
    )


def tune_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune tree count and depth with 3-fold cross-validation and save the best model."""
    return _run_grid_search(spark, data_dir, tuning.RANDOM_FOREST_GRID, output).drop(
        "max_bins"
    )


@scratch_scope()
def best_model_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run both grid searches, save the best models, and report hyperparameters and test metrics."""
    encoder, split = prepared_split(spark, data_dir)
    best_models = comparison.tune_models(
        split, ChurnScorer(encoder), output_folder(spark, output)
    )
    tuning_columns = ["max_depth", "max_bins", "num_trees", "mean_f1", "train_rows"]
    return best_models.scores.select("model", *tuning_columns, *CONFUSION, *METRICS)


@scratch_scope()
def score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload the churn model, then score the requests and write the results."""
    output = output_folder(spark, output)
    ChurnScorer.fit(materialize_customers(spark, data_dir)).save(
        spark, f"{output}/scorer"
    )
    scores = ChurnScorer.load(spark, f"{output}/scorer").score(
        deduplicated_requests(spark, data_dir)
    )
    return write_table(scores, f"{output}/scores")


def latest_quarter_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on oversampled earlier quarters and predict the latest quarter.

    Status columns would leak the label, so only demographics, services and population are used.
    """
    df, features = _quarterly_rows(spark, data_dir)
    df = df.filter(col(LABEL).isNotNull())
    is_latest = col(QUARTER) == lit(df.agg(F.max(QUARTER)).first()[0])
    train = df.filter(~is_latest)
    test = df.filter(is_latest)
    return forecast.predict_rare_churn(train, test, features, LABEL)


def next_quarter_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-quarter churn probability and expected CLTV loss for each active customer.

    Satisfaction and churn scores are known before the next quarter, so they do not leak the label.
    """
    score_columns = ["satisfaction_score", "churn_score"]
    df, features = _quarterly_rows(spark, data_dir, "cltv", *score_columns)
    next_labels = forecast.next_quarter_values(df, LABEL).withColumnRenamed(
        LABEL, "left_next"
    )
    active = materialize(
        sampling.filter_class(df, STAYER).join(next_labels, QUARTER_KEY, "left")
    )
    train = active.filter(col("left_next").isNotNull())
    scored = forecast.predict_rare_churn(
        train, active, features + score_columns, "left_next"
    )
    scored = materialize(
        scored.select(*QUARTER_KEY, "cltv", "left_next", "probability")
    )
    expected_loss = col("probability") * col("cltv")
    return forecast.calibrate(scored, "left_next").withColumn(
        "expected_loss", expected_loss
    )


def _quarterly_rows(
    spark: SparkSession, data_dir: str, *status_columns: str
) -> tuple[DataFrame, list[str]]:
    """Join the source sections and return the materialized, labelled rows and feature names."""
    sections = source_sections(spark, data_dir)
    candidates = [
        *sections.demographics.columns,
        *sections.services.columns,
        "population",
    ]
    features = [
        name for name in candidates if name not in (*QUARTER_KEY, *METADATA_COLUMNS)
    ]
    label = parse_yes_no(col("churn_label")).alias(LABEL)
    df = assemble_customers(sections).select(
        *QUARTER_KEY, label, *status_columns, *features
    )
    return materialize(df), features


def _fit_and_predict(
    spark: SparkSession, data_dir: str, fit: Callable[[Examples], ChurnModel]
) -> DataFrame:
    customers = labelled_vectors(spark, data_dir)
    model = fit(
        Examples.compact(sampling.train_test_split(customers).train, nominal=True)
    )
    inputs = customers.select(
        CUSTOMER_ID, sampling.assign_split().alias("split"), LABEL, FEATURES
    )
    return model.predict(inputs).drop(FEATURES)


@scratch_scope()
def _run_grid_search(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[tuning.Candidate],
    output: str | None,
) -> DataFrame:
    encoder, split = prepared_split(spark, data_dir)
    result = tuning.tune(tuning.build_cv_examples(split.train, nominal=True), grid)
    result.save(spark, output_folder(spark, output), ChurnScorer(encoder))
    return result.to_table(spark)
