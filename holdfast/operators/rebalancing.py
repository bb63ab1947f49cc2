"""The study's four class rebalancing strategies: none, oversampling, undersampling and SMOTE."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    get,
    lit,
    when,
    xxhash64,
)

from holdfast.operators.reshape import union_all
from holdfast.operators.sampling import filter_class, oversample, undersample
from holdfast.operators.smote import AWAY, Smote
from holdfast.schema import CHURNER, CUSTOMER_ID, FEATURES, LABEL
from holdfast.sources.scratch import materialize

NONE = "none"
OVERSAMPLE = "oversample"
UNDERSAMPLE = "undersample"
SMOTE = "smote"
RESAMPLERS = (NONE, OVERSAMPLE, UNDERSAMPLE, SMOTE)


def resample(
    train: DataFrame, resampler: str, ratio: int, direction: str = AWAY
) -> DataFrame:
    """Resample a training set's ids, features and labels. ``direction`` applies only to SMOTE."""
    df = train.select(CUSTOMER_ID, FEATURES, LABEL)
    if resampler == NONE:
        return df
    if resampler == OVERSAMPLE:
        return oversample(df, ratio)
    if resampler == UNDERSAMPLE:
        return undersample(df, ratio)
    if resampler == SMOTE:
        # Raw exports can repeat an id with different features, but each anchor needs a unique key.
        keyed = df.withColumn(
            "profile", concat_ws(" ", CUSTOMER_ID, xxhash64(FEATURES))
        )
        synthetic = Smote("profile", direction=direction).synthesize(
            filter_class(keyed, CHURNER)
        )
        return union_all(df, materialize(synthetic.select(*df.columns)))
    raise ValueError(f"The resampler must be one of {RESAMPLERS}: {resampler!r}")


def class_balance(
    training_sets: Mapping[str, DataFrame], ratio: int, weight: Column | int = 1
) -> DataFrame:
    """Count rows and distinct vectors per training set and class, and add the imbalance ratio.

    Each row is counted ``weight`` times.
    """
    tagged = [
        df.select(
            lit(name).alias("resampler"), FEATURES, LABEL, lit(weight).alias("_rows")
        )
        for name, df in training_sets.items()
    ]
    combined = union_all(*tagged)
    size = array_size(FEATURES)
    # Spark groups by scalar columns several times faster than by an array.
    dim = sum(row[0] or 0 for row in combined.select(size).take(1))
    elements = [get(FEATURES, index) for index in range(dim)]
    oversized_vector = when(size > dim, col(FEATURES))
    groups = combined.groupBy(
        "resampler", LABEL, size.alias("_size"), *elements, oversized_vector
    )
    vector_counts = groups.agg(F.sum("_rows").alias("count"))
    return (
        vector_counts.groupBy("resampler", LABEL)
        .agg(F.sum("count").alias("n_rows"), count("_size").alias("distinct_vectors"))
        .withColumn("ratio", lit(ratio).cast("bigint"))
    )
