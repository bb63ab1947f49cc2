"""Input tables shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, forall, size

from holdfast.functions.numbers import is_finite
from holdfast.operators.categories import CategoryCodes
from holdfast.operators.cleaning import clean_table
from holdfast.operators.encoding import FeatureEncoder
from holdfast.operators.sampling import Split, train_test_split
from holdfast.operators.sections import LOADED_AT, QUARTER_KEY, Sections, current_rows
from holdfast.schema import (
    CHURNER,
    CUSTOMER_ID,
    FEATURES,
    LABEL,
    MODEL_FEATURES,
    REQUEST_ID,
    STAYER,
    TEXT_COLUMNS,
)
from holdfast.sources.csv_exports import restore_files
from holdfast.sources.scratch import (
    create_application_folder,
    materialize,
    create_scratch_folder,
)
from holdfast.sources.tables import read_table

EXTRACT = "churn_extract"
CSV_LINES = "churn_csv_lines"
REQUESTS = "scoring_requests"
DEMOGRAPHICS = "subscriber_demographics"
LOCATIONS = "subscriber_locations"
POPULATION = "zip_population"
SERVICES = "subscriber_services"
STATUS = "subscriber_status"
EMBEDDINGS = "embeddings"

EMBEDDING_WIDTH = 64


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the output directory for tables and models, defaulting to a scratch directory."""
    return output or create_application_folder(spark)


def csv_location(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV exports from their archived lines and return the directory path."""
    export_dir = f"{create_scratch_folder(spark)}/exports"
    restore_files(read_table(spark, data_dir, CSV_LINES), export_dir)
    return export_dir


def labelled_customers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the deduplicated ID, label and ``columns`` of extract rows with a valid label."""
    extract = read_table(spark, data_dir, EXTRACT).filter(
        col(LABEL).isin(STAYER, CHURNER)
    )
    return extract.select(CUSTOMER_ID, LABEL, *columns).distinct()


def cleaned_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned extract without materializing it."""
    return clean_table(read_table(spark, data_dir, EXTRACT))


def materialize_customers(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Materialize the ID, label and ``columns`` of the cleaned customers for repeated scans."""
    return materialize(
        cleaned_extract(spark, data_dir).select(CUSTOMER_ID, LABEL, *columns)
    )


def coded_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned customers with string columns encoded as category codes."""
    cleaned = materialize(cleaned_extract(spark, data_dir))
    return CategoryCodes.fit(cleaned, TEXT_COLUMNS).encode(cleaned)


def prepared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned customers with the 16 encoded model features as columns and a vector."""
    cleaned = materialize_customers(spark, data_dir)
    return FeatureEncoder.fit(cleaned).encode(cleaned)


def labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, feature vector and label of each prepared customer."""
    return prepared_customers(spark, data_dir).select(CUSTOMER_ID, FEATURES, LABEL)


def study_split(encoder: FeatureEncoder, cleaned: DataFrame) -> Split:
    """Return a train/test split of IDs, labels and vectors, materialized for reuse across fits."""
    return train_test_split(encoder.encode_stored(cleaned, [CUSTOMER_ID, LABEL]))


def prepared_split(spark: SparkSession, data_dir: str) -> tuple[FeatureEncoder, Split]:
    """Fit an encoder on all cleaned customers and return it with their :func:`study_split`."""
    cleaned = materialize_customers(spark, data_dir)
    encoder = FeatureEncoder.fit(cleaned)
    return encoder, study_split(encoder, cleaned)


def deduplicated_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return IDs, raw features and ``columns`` of scoring requests, deduplicated by request ID."""
    requests = read_table(spark, data_dir, REQUESTS)
    projected = requests.select(REQUEST_ID, CUSTOMER_ID, *MODEL_FEATURES, *columns)
    return projected.dropDuplicates([REQUEST_ID])


def source_sections(spark: SparkSession, data_dir: str) -> Sections:
    """Read the five source tables."""
    table_names = (DEMOGRAPHICS, LOCATIONS, POPULATION, SERVICES, STATUS)
    return Sections(*(read_table(spark, data_dir, name) for name in table_names))


def current_section(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Return the keys and ``columns`` of the current rows in the status or services table."""
    section = read_table(spark, data_dir, table).select(
        *QUARTER_KEY, LOADED_AT, *columns
    )
    return current_rows(section).drop(LOADED_AT)


def labelled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``vec_id``, vector and ``label`` for labelled, full-length, finite embeddings."""
    is_valid = (size("embedding") == EMBEDDING_WIDTH) & forall("embedding", is_finite)
    valid_df = read_table(spark, data_dir, EMBEDDINGS).filter(
        col("label").isNotNull() & is_valid
    )
    vector = col("embedding").cast("array<double>")
    return valid_df.select("vec_id", vector.alias(FEATURES), "label")
