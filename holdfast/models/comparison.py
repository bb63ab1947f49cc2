"""Compare model families and resampling strategies on a shared held-out test set."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    get,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from holdfast.models import learners
from holdfast.models.examples import Examples
from holdfast.models.learners import ChurnModel, ClusterClassifier, TreeClassifier
from holdfast.models.scorer import ChurnScorer
from holdfast.models.tuning import (
    DECISION_TREE_GRID,
    RANDOM_FOREST_GRID,
    TuningResult,
    build_cv_examples,
    tune,
)
from holdfast.models.votes import churn_probabilities
from holdfast.operators.evaluation import CONFUSION, METRICS, evaluate
from holdfast.operators.joins import join_lookup
from holdfast.operators.rebalancing import NONE, RESAMPLERS, SMOTE, resample
from holdfast.operators.sampling import Split, class_sizes
from holdfast.operators.smote import AWAY
from holdfast.schema import CUSTOMER_ID, FEATURES, LABEL
from holdfast.session import map_concurrently
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import create_small_table, write_table

GRIDS = {
    learners.DECISION_TREE: DECISION_TREE_GRID,
    learners.RANDOM_FOREST: RANDOM_FOREST_GRID,
}
FAMILIES = (learners.KMEANS, *GRIDS)

# A model is identified by its family and the resampler applied to its training set.
MODEL_KEY = ["model", "resampler"]
_PREDICTION_SCHEMA = (
    "struct<model: string, resampler: string, probability: double, prediction: int>"
)


@dataclass(frozen=True)
class ComparisonResult:
    """The imbalance ratio, training sets, test predictions and one row of metrics per model.

    ``counted_sets`` holds the training sets as used for fitting; see ``Examples.counted_rows``.
    """

    ratio: int
    training_sets: dict[str, DataFrame]
    predictions: DataFrame
    scores: DataFrame
    counted_sets: dict[str, DataFrame]


@dataclass(frozen=True)
class TunedModels:
    """Both hyperparameter search results, with test predictions and metrics for each best model."""

    searches: dict[str, TuningResult]
    predictions: DataFrame
    scores: DataFrame


class _Trial(NamedTuple):
    """A resampled training set, its examples and the fitted model for each family."""

    rows: DataFrame
    examples: Examples
    models: dict[str, ChurnModel]


def compare_models(
    split: Split,
    output: str,
    direction: str = AWAY,
    align_clusters: bool = False,
    families: Sequence[str] = FAMILIES,
) -> ComparisonResult:
    """Fit each family on four training sets and write test ``predictions`` under ``output``.

    Each training set is prepared once and reused, and all fits run concurrently. If a class is
    missing from the training data, rebalancing is impossible and no models are fitted.
    """
    spark = split.train.sparkSession
    class_counts = class_sizes(split.train)
    trainers = {
        learners.KMEANS: partial(learners.fit_kmeans, align=align_clusters),
        learners.DECISION_TREE: learners.fit_decision_tree,
        learners.RANDOM_FOREST: learners.fit_random_forest,
    }

    def run_trial(resampler: str) -> _Trial:
        resampled_df = resample(
            split.train, resampler, class_counts.imbalance_ratio, direction
        )
        # SMOTE produces fractional category codes, so they must be treated as continuous features.
        examples = Examples.compact(resampled_df, nominal=resampler != SMOTE)
        families_to_fit = families if class_counts.has_both else []
        fitted_models = map_concurrently(
            spark, lambda family: trainers[family](examples), families_to_fit
        )
        return _Trial(resampled_df, examples, fitted_models)

    trials = map_concurrently(spark, run_trial, RESAMPLERS)
    models = {
        (family, resampler): model
        for resampler, trial in trials.items()
        for family, model in trial.models.items()
    }
    metadata_rows = [
        (family, name, trials[name].examples.rows) for family, name in models
    ]
    training_sets = {resampler: trial.rows for resampler, trial in trials.items()}

    predictions = write_table(
        predict_with_all(models, split.test), f"{output}/predictions"
    )
    metadata_df = create_small_table(
        spark, metadata_rows, "model string, resampler string, train_rows bigint"
    )
    scores = _with_scores(metadata_df, predictions)
    label_type = split.train.schema[LABEL].dataType
    counted_sets = {
        name: trial.examples.counted_rows(label_type) for name, trial in trials.items()
    }
    return ComparisonResult(
        class_counts.imbalance_ratio, training_sets, predictions, scores, counted_sets
    )


def tune_models(split: Split, scorer: ChurnScorer, output: str) -> TunedModels:
    """Tune the tree and forest on shared folds, and save the best models and their predictions.

    Each best model is saved in a copy of ``scorer``, which holds the feature encoder.
    """
    spark = split.train.sparkSession
    examples = build_cv_examples(split.train, nominal=True)

    def tune_and_save(family: str) -> TuningResult:
        result = tune(examples, GRIDS[family])
        result.save(spark, f"{output}/{family}", scorer)
        return result

    searches = map_concurrently(spark, tune_and_save, GRIDS)
    models = {(family, NONE): result.model for family, result in searches.items()}
    predictions = write_table(
        predict_with_all(models, split.test), f"{output}/predictions"
    )
    metadata_rows = [
        (family, NONE, *result.best, result.mean_f1[result.best], result.train_rows)
        for family, result in searches.items()
    ]
    schema = (
        "model string, resampler string, num_trees int, max_depth int, max_bins int, "
        "mean_f1 double, train_rows bigint"
    )
    scores = _with_scores(create_small_table(spark, metadata_rows, schema), predictions)
    return TunedModels(searches, predictions, scores)


def predict_with_all(
    models: Mapping[tuple[str, str], ChurnModel], test_df: DataFrame
) -> DataFrame:
    """Return one prediction per test row and model.

    Cluster models and trees with ``roots`` score rows directly, which is cheaper than a shuffle.
    Other models score each distinct feature vector once, and the predictions are joined back.
    """
    cluster_models = {}
    tree_models = {}
    other_models = {}
    for idx, model in enumerate(models.values()):
        if isinstance(model, ClusterClassifier):
            cluster_models[idx] = model
        elif isinstance(model, TreeClassifier) and model.roots:
            tree_models[idx] = model
        else:
            other_models[idx] = model

    df = test_df.select(CUSTOMER_ID, LABEL, FEATURES)
    df = _with_predictions(
        cluster_models,
        _with_predictions_via_lookup(other_models, df) if other_models else df,
    )
    if tree_models:
        df = df.withColumn(
            "_shares", churn_probabilities(list(tree_models.values()), FEATURES)
        )
        probabilities = {
            idx: col("_shares")[position] for position, idx in enumerate(tree_models)
        }
        df = df.withColumns(
            {f"_probability{idx}": prob for idx, prob in probabilities.items()}
            | {
                f"_prediction{idx}": (prob > 0.5).cast("int")
                for idx, prob in probabilities.items()
            }
        )
    prediction_structs = [
        struct(*map(lit, key), f"_probability{idx}", f"_prediction{idx}").cast(
            _PREDICTION_SCHEMA
        )
        for idx, key in enumerate(models)
    ]
    return df.select(
        CUSTOMER_ID,
        LABEL,
        inline(array(*prediction_structs).cast(f"array<{_PREDICTION_SCHEMA}>")),
    )


def _with_predictions(models: Mapping[int, ChurnModel], rows: DataFrame) -> DataFrame:
    """Add ``_probability`` and ``_prediction`` columns for each model, suffixed with its index."""
    for idx, model in models.items():
        scored_df = model.predict(rows)
        probability = (
            col("probability") if "probability" in scored_df.columns else lit(None)
        )
        rows = scored_df.select(
            *rows.columns,
            probability.cast("double").alias(f"_probability{idx}"),
            when(col(FEATURES).isNotNull(), col("prediction")).alias(
                f"_prediction{idx}"
            ),
        )
    return rows


def _with_predictions_via_lookup(
    models: Mapping[int, ChurnModel], rows: DataFrame
) -> DataFrame:
    """Like :func:`_with_predictions`, but score each distinct feature vector only once."""
    num_features = rows.agg(F.max(array_size(FEATURES))).first()[0] or 1
    feature_cols = [f"_slot{i}" for i in range(num_features)]
    keyed_df = rows.withColumns(
        {name: get(FEATURES, i) for i, name in enumerate(feature_cols)}
    )
    distinct_df = (
        keyed_df.filter(col(FEATURES).isNotNull()).select(*feature_cols).distinct()
    )
    vectors_df = distinct_df.withColumn(FEATURES, array(*feature_cols))
    lookup_df = materialize(_with_predictions(models, vectors_df).drop(FEATURES))

    # Spark may use a sort-merge join; a hash as the first join key avoids comparing full vectors.
    hashed_dfs = (
        df.withColumn("_hash", xxhash64(*feature_cols)) for df in (keyed_df, lookup_df)
    )
    return join_lookup(*hashed_dfs, ["_hash", *feature_cols]).drop(
        "_hash", *feature_cols
    )


def _with_scores(metadata_df: DataFrame, predictions: DataFrame) -> DataFrame:
    metrics_df = metadata_df.join(evaluate(predictions, MODEL_KEY), MODEL_KEY, "left")
    return metrics_df.fillna(0, list(CONFUSION)).select(
        *metadata_df.columns, *CONFUSION, *METRICS
    )
