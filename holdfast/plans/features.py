"""Feature encoding, correlation and drift analysis jobs for cleaned customer data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.operators import categories, correlation
from holdfast.operators.drift import feature_drift
from holdfast.operators.encoding import FeatureEncoder
from holdfast.operators.quantiles import (
    approximate_splits,
    describe_splits,
    exact_splits,
)
from holdfast.operators.reshape import feature_names
from holdfast.plans.inputs import (
    cleaned_extract,
    coded_customers,
    output_folder,
    prepared_customers,
    materialize_customers,
    deduplicated_requests,
)
from holdfast.schema import (
    CONTINUOUS_FEATURES,
    CUSTOMER_ID,
    FEATURES,
    LABEL,
    MODEL_FEATURES,
    PREFERRED_COLUMNS,
    TEXT_COLUMNS,
)
from holdfast.sources.scratch import scratch_scope
from holdfast.sources.tables import write_table


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category-to-code mapping for each string column."""
    return categories.build_category_index(
        cleaned_extract(spark, data_dir), TEXT_COLUMNS
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the cleaned customers' string columns as category codes, keeping the column names."""
    return coded_customers(spark, data_dir)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the raw extract as labelled vectors of eleven category and five quartile codes."""
    return prepared_customers(spark, data_dir).select(
        CUSTOMER_ID, *MODEL_FEATURES, FEATURES, LABEL
    )


@scratch_scope()
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of candidate features, flagging pairs used by the models."""
    encoded = coded_customers(spark, data_dir)
    return correlation.correlation_matrix(encoded, _candidates(encoded), MODEL_FEATURES)


@scratch_scope()
def prune_correlated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep one feature per correlated group, write the table, and report the replacements."""
    encoded = coded_customers(spark, data_dir)
    result = correlation.prune_correlated(
        encoded, _candidates(encoded), prefer=PREFERRED_COLUMNS
    )
    write_table(result.table, f"{output_folder(spark, output)}/customers")
    return result.report


@scratch_scope()
def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with the churn label to find strong predictors and target leakage."""
    encoded = coded_customers(spark, data_dir)
    return correlation.label_correlation(encoded, _candidates(encoded), LABEL)


@scratch_scope()
def quartile_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartile boundaries used by the models and the row count below each."""
    customers = materialize_customers(spark, data_dir, CONTINUOUS_FEATURES)
    splits = exact_splits(customers, CONTINUOUS_FEATURES)
    return describe_splits(customers, splits).withColumnRenamed("split_no", "quartile")


@scratch_scope()
def quartile_splits_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartile boundaries from sketches, counting rows below each to show the error."""
    customers = materialize_customers(spark, data_dir, CONTINUOUS_FEATURES)
    splits = approximate_splits(customers, CONTINUOUS_FEATURES)
    return describe_splits(customers, splits).withColumnRenamed("split_no", "quartile")


def encode_scoring_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload the encoder, then encode scoring requests and flag invalid ones."""
    path = f"{output_folder(spark, output)}/encoder"
    FeatureEncoder.fit(materialize_customers(spark, data_dir)).save(spark, path)
    return FeatureEncoder.load(spark, path).encode_checked(
        deduplicated_requests(spark, data_dir)
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift between requests and training data to signal when to retrain."""
    training = materialize_customers(spark, data_dir)
    requests = deduplicated_requests(spark, data_dir, "requested_at")
    dated_requests = requests.withColumn(
        "request_day", col("requested_at").cast("date")
    )
    drift = feature_drift(
        FeatureEncoder.fit(training), training, dated_requests, "request_day"
    )
    return drift.withColumnRenamed("n_rows", "requests")


def _candidates(encoded: DataFrame) -> list[str]:
    return feature_names(encoded, LABEL, exclude=[CUSTOMER_ID])
