"""Jobs for train/test splitting and class balancing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from holdfast.operators import sampling
from holdfast.operators.encoding import assemble_features
from holdfast.operators.neighbors.search import PIVOTS
from holdfast.operators.ranking import sample_one_per_group
from holdfast.operators.rebalancing import RESAMPLERS, class_balance, resample
from holdfast.operators.smote import AWAY, TOWARD, Smote
from holdfast.plans.inputs import (
    EXTRACT,
    cleaned_extract,
    labelled_embeddings,
    labelled_vectors,
    output_folder,
    prepared_split,
)
from holdfast.schema import CATEGORICAL_FEATURES, CHURNER, CUSTOMER_ID, FEATURES, LABEL
from holdfast.session import map_concurrently
from holdfast.sources.tables import read_table, create_small_table, write_table

# Continuous features that can be meaningfully interpolated between customers.
AMOUNT_COLUMNS = ("monthly_charges", "total_charges", "churn_score", "cltv")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the cleaned customers to a reproducible, random 70/30 train/test split."""
    split = sampling.assign_split().alias("split")
    return cleaned_extract(spark, data_dir).select(CUSTOMER_ID, LABEL, split)


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training customers to the three cross-validation folds used for grid search."""
    fold = when(col("split") == sampling.TRAIN, sampling.assign_fold())
    return train_test_split(spark, data_dir).withColumn("fold", fold)


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class counts and imbalance ratio of the training set."""
    sizes = sampling.class_sizes(
        sampling.train_test_split(cleaned_extract(spark, data_dir)).train
    )
    row = (*sizes, sizes.imbalance_ratio)
    return create_small_table(
        spark, [row], "stayers bigint, churners bigint, ratio bigint"
    )


def oversample_churners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by replicating each churner according to the imbalance ratio."""
    customers = labelled_vectors(spark, data_dir)
    ratio = sampling.class_sizes(customers).imbalance_ratio
    balanced = sampling.oversample(customers, ratio).select(
        CUSTOMER_ID, "copy_no", FEATURES, LABEL
    )
    return balanced.withColumn("ratio", lit(ratio).cast("bigint"))


def undersample_stayers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by keeping all churners and a random sample of the stayers."""
    customers = labelled_vectors(spark, data_dir)
    ratio = sampling.class_sizes(customers).imbalance_ratio
    return sampling.undersample(customers, ratio).withColumn(
        "ratio", lit(ratio).cast("bigint")
    )


def smote_extrapolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two batches of synthetic churners by extrapolating away from nearest neighbours."""
    return Smote(direction=AWAY).enlarge(
        labelled_vectors(spark, data_dir), minority=CHURNER
    )


def smote_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample minority-class embeddings by interpolating toward nearest neighbours."""
    smote = Smote("vec_id", direction=TOWARD, method=PIVOTS)
    return smote.enlarge(labelled_embeddings(spark, data_dir), "label")


def smote_mixed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic churners, interpolating numeric features and copying categorical ones."""
    churners = sampling.filter_class(cleaned_extract(spark, data_dir), CHURNER)
    vectors = assemble_features(churners, AMOUNT_COLUMNS)
    synthetic = Smote(direction=TOWARD).synthesize(
        vectors.select(CUSTOMER_ID, FEATURES, *CATEGORICAL_FEATURES, LABEL),
        CATEGORICAL_FEATURES,
    )
    amounts = [
        col(FEATURES)[index].alias(name) for index, name in enumerate(AMOUNT_COLUMNS)
    ]
    lineage_columns = [
        col(CUSTOMER_ID).alias("anchor_id"),
        "batch",
        "neighbor_id",
        "gap",
    ]
    return synthetic.select(*lineage_columns, *amounts, *CATEGORICAL_FEATURES, LABEL)


def rebalance_training_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the test set and four training sets, and report each training set's class balance.

    The report is empty if a class is absent from the training rows, as resampling requires both.
    """
    output = output_folder(spark, output)
    _, (train, test) = prepared_split(spark, data_dir)
    sizes = sampling.class_sizes(train)

    def write_dataset(name: str) -> DataFrame:
        df = (
            test
            if name == sampling.TEST
            else resample(train, name, sizes.imbalance_ratio)
        )
        return write_table(df, f"{output}/{name}")

    datasets = map_concurrently(spark, write_dataset, [sampling.TEST, *RESAMPLERS])
    balance = class_balance(
        {name: datasets[name] for name in RESAMPLERS}, sizes.imbalance_ratio
    )
    return balance.filter(lit(sizes.has_both))


def random_churner_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of one churner per city for follow-up calls."""
    churners = sampling.filter_class(read_table(spark, data_dir, EXTRACT), CHURNER)
    sampled = sample_one_per_group(churners, ["city"], CUSTOMER_ID)
    return sampled.withColumnRenamed("choices", "churners")
