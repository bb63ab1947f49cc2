"""Feature drift detection between new customers and the model's training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, log, try_divide, when

from holdfast.operators.encoding import UNSEEN_CODE, FeatureEncoder
from holdfast.operators.joins import join_lookup
from holdfast.sources.scratch import materialize

PSI_THRESHOLD = 0.25
# Lower bound on proportions, which keeps the PSI term finite when a code is absent.
MIN_PROPORTION = 0.0001


def feature_drift(
    encoder: FeatureEncoder, training_df: DataFrame, current_df: DataFrame, by: str
) -> DataFrame:
    """Compute the population stability index (``psi``) for each ``by`` group and feature.

    ``n_rows``, ``missing_rows`` and ``unseen_rows`` count rows in ``current_df``. Missing values
    are excluded from the PSI, and unseen categories share one code. The PSI is null if either
    dataset has no values.
    """

    def count_codes(df: DataFrame, *keys: str) -> DataFrame:
        codes = encoder.encode_observed(df).unpivot(
            keys, encoder.feature_names, "feature", "code"
        )
        return materialize(
            codes.groupBy(*keys, "feature", "code").agg(count("*").alias("n"))
        )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    code = col("code")
    proportion = col("n") / max(training_df.count(), 1)
    expected = (
        count_codes(training_df)
        .dropna()
        .select("feature", "code", proportion.alias("q"))
    )
    observed = count_codes(current_df, by)
    totals = observed.groupBy(by, "feature").agg(
        count_where(code.isNotNull()).alias("filled")
    )

    # Compute a baseline PSI with every code absent, then adjust it for the codes each group has.
    # This avoids a cross join of groups and codes.
    absent_term = _psi_term(lit(0), col("q"))
    baseline = expected.groupBy("feature").agg(F.sum(absent_term).alias("start"))
    observed_term = _psi_term(try_divide("n", "filled"), col("q"))
    correction = when(code.isNotNull(), observed_term - absent_term)
    joined = join_lookup(
        observed.join(totals, [by, "feature"]), expected, ["feature", "code"]
    )
    group_stats = joined.groupBy(by, "feature").agg(
        F.sum("n").alias("n_rows"),
        count_where(code.isNull()).alias("missing_rows"),
        count_where(code == UNSEEN_CODE).alias("unseen_rows"),
        F.sum(correction).alias("psi"),
    )
    psi = F.abs(col("start") + col("psi"))
    psi_df = (
        join_lookup(group_stats, baseline, ["feature"])
        .withColumn("psi", psi)
        .drop("start")
    )
    return psi_df.withColumn("drifted", col("psi") > PSI_THRESHOLD)


def _psi_term(observed: Column, expected: Column) -> Column:
    p, q = (
        greatest(proportion, lit(MIN_PROPORTION)) for proportion in (observed, expected)
    )
    return (p - q) * log(p / q)
