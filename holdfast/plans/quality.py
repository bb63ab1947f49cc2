"""Jobs that profile and clean the customer extract and audit the dropped rows."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, split, when

from holdfast.functions.numbers import parse_number
from holdfast.functions.predicates import all_of, parse_yes_no
from holdfast.operators import cleaning, profiling
from holdfast.operators.reshape import unpivot_columns
from holdfast.plans.inputs import EXTRACT, cleaned_extract, output_folder
from holdfast.schema import CUSTOMER_ID, LABEL
from holdfast.sources.tables import read_table, create_small_table, write_table

# Coordinates have six decimal places, so allow a rounding error of half a unit in the last place.
COORDINATE_TOLERANCE = 5e-7

logger = logging.getLogger(__name__)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or blank values in each column."""
    return profiling.missing_profile(read_table(spark, data_dir, EXTRACT))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify constant columns, which have no predictive value."""
    return profiling.constant_columns(read_table(spark, data_dir, EXTRACT))


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count to detect IDs and high-cardinality categoricals."""
    return profiling.column_cardinality(read_table(spark, data_dir, EXTRACT))


def redundant_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose ``churn_label`` or ``lat_long`` conflicts with the label or coordinates.

    Cleaning drops both columns as redundant, which is lossless only for customers not listed here.
    """
    parts = split("lat_long", ",")

    def part_matches(index: int, coordinate: str) -> Column:
        parsed = parse_number(get(parts, index), padded=True)
        return F.abs(parsed - col(coordinate)) <= COORDINATE_TOLERANCE

    def get_mismatch(
        name: str, reference_columns: list[str], is_match: Column
    ) -> Column:
        is_comparable = all_of(col(column).isNotNull() for column in reference_columns)
        return when(is_comparable & ~is_match.eqNullSafe(True), col(name))

    labels_match = parse_yes_no(col("churn_label")) == col(LABEL)
    coords_match = (
        (size(parts) == 2) & part_matches(0, "latitude") & part_matches(1, "longitude")
    )
    mismatches = {
        "churn_label": get_mismatch("churn_label", [LABEL], labels_match),
        "lat_long": get_mismatch("lat_long", ["latitude", "longitude"], coords_match),
    }
    extract = read_table(spark, data_dir, EXTRACT)
    unpivoted = unpivot_columns(
        extract, [CUSTOMER_ID], mismatches, "column_name", "found_text"
    )
    return unpivoted.filter(col("found_text").isNotNull()).distinct()


def clean_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned extract for modelling and report row counts before and after cleaning."""
    output = output_folder(spark, output)
    cleaned = write_table(cleaned_extract(spark, data_dir), f"{output}/customers")
    counts = read_table(spark, data_dir, EXTRACT).count(), cleaned.count()
    logger.info("The extract has %d rows before cleaning and %d after.", *counts)
    report = create_small_table(
        spark, [counts], "rows_before bigint, rows_after bigint"
    )
    write_table(report, f"{output}/row_counts")
    return cleaned


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows before and after cleaning, and how many each step removes."""
    return cleaning.audit_cleaning(read_table(spark, data_dir, EXTRACT))


def dropped_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer dropped by cleaning, with the ID it merged into or its invalid columns."""
    return cleaning.dropped_rows(read_table(spark, data_dir, EXTRACT))
