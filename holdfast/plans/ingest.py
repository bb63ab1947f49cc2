"""Ingestion jobs for the raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.inputs import CSV_LINES, csv_location, output_folder
from holdfast.sources.csv_exports import (
    CsvLoad,
    audit_lines,
    infer_schema,
    validate_lines,
    load_files,
)
from holdfast.sources.tables import read_repartitioned


def load_customer_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into a typed, persisted table and quarantine malformed lines."""
    table_path = f"{output_folder(spark, output)}/load"
    return load_files(spark, csv_location(spark, data_dir), table_path).accepted.drop(
        "file_name"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types from all lines to detect schema drift in the exports."""
    return infer_schema(read_repartitioned(spark, data_dir, CSV_LINES))


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, skipped and rejected lines in each export, broken down by reason."""
    return audit_lines(read_repartitioned(spark, data_dir, CSV_LINES))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected lines with their file name and line number so they can be fixed upstream."""
    return CsvLoad(
        validate_lines(read_repartitioned(spark, data_dir, CSV_LINES))
    ).quarantine
