"""Box plot statistics: quartiles, whiskers and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from holdfast.functions.numbers import is_finite
from holdfast.operators.joins import join_lookup
from holdfast.operators.quantiles import QUARTILES, interpolated_quartiles
from holdfast.sources.scratch import materialize

# Tukey fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5
# Prevents floating-point error from flagging a value on a fence as an outlier.
FENCE_TOLERANCE = 1e-9


def box_stats(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute the count, quartiles, whiskers and outlier count of each group's finite values."""
    counts_df = materialize(_value_counts(df, group_cols, column))
    joined_df = join_lookup(
        counts_df, _compute_fences(counts_df, group_cols, column), group_cols, "inner"
    )
    is_inlier = _outlier_side(column).isNull()
    return joined_df.groupBy(*group_cols, "n", *QUARTILES).agg(
        F.min(when(is_inlier, col(column))).alias("whisker_low"),
        F.max(when(is_inlier, col(column))).alias("whisker_high"),
        F.sum(when(is_inlier, 0).otherwise(col("rows"))).alias("outliers"),
    )


def box_outliers(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Return each group's outlier rows, with their ``side`` and the ``fence`` they exceed."""
    fences_df = _compute_fences(
        _value_counts(df, group_cols, column), group_cols, column
    )
    joined_df = join_lookup(
        df.filter(is_finite(col(column))), fences_df, group_cols, "inner", frequency="n"
    )
    fence = when(col("side") == "low", col("low_fence")).otherwise(col("high_fence"))
    outliers_df = joined_df.withColumn("side", _outlier_side(column)).filter(
        col("side").isNotNull()
    )
    return outliers_df.select(*df.columns, "side", fence.alias("fence"))


def _value_counts(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    return (
        df.filter(is_finite(col(column)))
        .groupBy(*group_cols, column)
        .agg(count("*").alias("rows"))
    )


def _compute_fences(
    counts_df: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    fences = {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}
    return materialize(
        interpolated_quartiles(counts_df, group_cols, column, "rows").withColumns(
            fences
        )
    )


def _outlier_side(column: str) -> Column:
    is_below = col("low_fence") - col(column) > FENCE_TOLERANCE
    is_above = col(column) - col("high_fence") > FENCE_TOLERANCE
    return when(is_below, "low").when(is_above, "high")
