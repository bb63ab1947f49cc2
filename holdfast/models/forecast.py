"""Training on customers' past quarters, to backtest on a later one or forecast the next."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from holdfast.models.examples import Examples
from holdfast.models.learners import TreeClassifier, fit_random_forest
from holdfast.operators.encoding import FeatureEncoder
from holdfast.operators.joins import join_lookup
from holdfast.operators.profiling import text_columns
from holdfast.operators.quantiles import RANK_ERROR
from holdfast.operators.sampling import class_sizes, oversample
from holdfast.operators.sections import QUARTER, QUARTER_KEY
from holdfast.schema import CUSTOMER_ID, FEATURES
from holdfast.sources.scratch import materialize

# Bin numeric features into deciles: quarterly churn is rare and concentrated in narrow ranges.
BINS = 10

_PROBABILITY_DIGITS = 3


def next_quarter_values(df: DataFrame, column: str) -> DataFrame:
    """Return each customer's ``column``, keyed by the preceding quarter across all of ``df``."""
    prev_quarter = lag(QUARTER).over(Window.orderBy(QUARTER)).alias("before")
    quarters_df = materialize(
        df.select(QUARTER).distinct().select(QUARTER, prev_quarter).dropna()
    )
    joined_df = join_lookup(
        df.select(*QUARTER_KEY, column), quarters_df, [QUARTER], "inner"
    )
    return joined_df.select(CUSTOMER_ID, col("before").alias(QUARTER), column)


def predict_rare_churn(
    train: DataFrame, scoring_df: DataFrame, features: list[str], label: str
) -> DataFrame:
    """Replace the ``features`` of ``scoring_df`` with a forest's probability and prediction.

    The forest is fitted on ``train`` with churners oversampled; otherwise hardly any leaf would
    predict churn. Missing and unseen values get their own codes, so no rows are dropped. Both
    outputs are null unless ``train`` contains both classes.
    """
    text_cols = text_columns(train.select(*features))
    numeric_cols = [name for name in features if name not in text_cols]
    encoder = FeatureEncoder.fit(train, text_cols, numeric_cols, BINS, RANK_ERROR)
    forest = TreeClassifier(None)
    class_counts = class_sizes(train, label)
    if class_counts.has_both:
        encoded_df = encoder.encode_stored(train, [*QUARTER_KEY, label])
        balanced_df = oversample(encoded_df, class_counts.imbalance_ratio, label)
        forest = fit_random_forest(Examples.compact(balanced_df, label))
    return forest.predict(encoder.encode(scoring_df).drop(*features)).drop(FEATURES)


def calibrate(scored_df: DataFrame, label: str) -> DataFrame:
    """Scale the odds by a constant so the labelled rows' mean ``probability`` is their churn rate.

    This corrects for oversampling and preserves the ranking. ``scored_df`` is read twice.
    """
    probability = col("probability")
    grouped = scored_df.dropna(subset=["probability", label]).groupBy(
        F.round(probability, _PROBABILITY_DIGITS).alias("level")
    )
    histogram = sorted(grouped.agg(count("*"), F.sum(label)).collect())
    if not histogram:
        return scored_df
    probs, row_counts, churners = np.array(histogram).T
    factors = np.geomspace(1e-9, 1e3, 2000)[:, None]
    expected_churners = (factors * probs / (factors * probs + 1 - probs)) @ row_counts
    factor = float(np.interp(churners.sum(), expected_churners, factors.ravel()))
    scaled = factor * probability
    return scored_df.withColumn("probability", scaled / (scaled + (1 - probability)))
