"""Candidate split thresholds for the ordered features of trees trained on merged examples."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, rand

from holdfast.models.examples import COPIES, VECTOR, Examples
from holdfast.operators.neighbors import kernels

# As in MLlib, the minimum sample size for estimating the quantile thresholds of ordered features.
THRESHOLD_SAMPLE_ROWS = 10_000


def forest_thresholds(examples: Examples, max_bins: int, seed: int) -> list[np.ndarray]:
    """Return the midpoints between each feature's distinct sampled values.

    Features with more than ``max_bins`` values are reduced to roughly equal-frequency bins.
    """
    fraction = min(max(max_bins**2, THRESHOLD_SAMPLE_ROWS) / examples.rows, 1.0)
    sample_count = floor(F.col(COPIES) * fraction + rand(seed)).alias("rows")
    sample_df = examples.table.select(VECTOR, sample_count).filter("rows > 0")
    vectors, weights = (
        sample_df.select(vector_to_array(VECTOR), "rows").toArrow().columns
    )

    thresholds = []
    for column in kernels.to_matrix(vectors).T:
        values, inverse = np.unique(column, return_inverse=True)
        splits = (values[:-1] + values[1:]) / 2
        if len(values) > max_bins:
            cumulative = np.bincount(inverse, weights.to_numpy()).cumsum()
            targets = np.arange(1, max_bins) * cumulative[-1] / max_bins
            splits = splits[
                np.unique(
                    np.searchsorted((cumulative[:-2] + cumulative[1:-1]) / 2, targets)
                )
            ]
        thresholds.append(splits)
    return thresholds


def tree_thresholds(examples: Examples, max_bins: int, seed: int) -> list[np.ndarray]:
    """Return the per-feature thresholds MLlib uses for a single tree with these settings."""
    bins = min(max_bins, examples.size)
    fraction = min(max(bins**2, THRESHOLD_SAMPLE_ROWS) / examples.size, 1.0)
    sample_df = _seeded_sample(examples.table.select(VECTOR, COPIES), fraction, seed)
    vectors, weights = (
        sample_df.select(vector_to_array(VECTOR), COPIES).toArrow().columns
    )
    columns = kernels.to_matrix(vectors).T
    return [
        _equal_frequency_thresholds(
            col, weights.to_numpy(), fraction * examples.rows, bins
        )
        for col in columns
    ]


def _seeded_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Reproduce an MLlib estimator's sample. ``DataFrame.sample`` differs for the same seed."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, df._jdf.schema()), spark
    )


def _equal_frequency_thresholds(
    column: np.ndarray, row_weights: np.ndarray, expected_rows: float, bins: int
) -> np.ndarray:
    """Return thresholds that split a sampled column into equal-frequency bins.

    The weight of zero is inferred as ``expected_rows`` minus the weight of all nonzero values.
    """
    samples = column[column != 0]
    weights = row_weights[column != 0]
    if (zero_weight := expected_rows - weights.sum()) > 100 * len(samples) * np.finfo(
        float
    ).eps:
        samples = np.append(samples, 0.0)
        weights = np.append(weights, zero_weight)
    values, inverse = np.unique(samples, return_inverse=True)
    splits = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return splits
    cumulative = np.bincount(inverse, weights).cumsum().tolist()
    target = expected_rows / bins
    thresholds = []
    for split, before, after in zip(splits, cumulative, cumulative[1:]):
        if abs(before - target) < abs(after - target):
            thresholds.append(split)
            target += expected_rows / bins
    return np.array(thresholds)
