"""Streaming jobs that process all available files in a table and then stop.

When rerun with the same ``output``, each job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.scorer import ChurnScorer
from holdfast.operators.cleaning import categories_first
from holdfast.operators.encoding import FeatureEncoder
from holdfast.plans.inputs import (
    CSV_LINES,
    EXTRACT,
    REQUESTS,
    STATUS,
    output_folder,
    materialize_customers,
)
from holdfast.schema import TEXT_COLUMNS
from holdfast.sources.csv_exports import CsvLoad
from holdfast.sources.folders import commit_once
from holdfast.sources.tables import stream_table
from holdfast.streaming import customers, movement, requests


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append incoming CSV lines to a typed table exactly once and quarantine invalid lines."""
    lines = stream_table(spark, data_dir, CSV_LINES)
    return CsvLoad(
        customers.ingest_lines(lines, output_folder(spark, output)).drain()
    ).accepted


def stream_clean_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the cleaned customer table, deduplicating across micro-batches."""
    extract_stream = stream_table(spark, data_dir, EXTRACT)
    return customers.maintain_clean_table(
        extract_stream, output_folder(spark, output)
    ).drain()


def stream_churn_rate_by_city(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the churn rate per city as customer rows arrive."""
    extract_stream = stream_table(spark, data_dir, EXTRACT)
    return customers.track_churn_rate(
        extract_stream, output_folder(spark, output)
    ).drain()


def stream_quarterly_movement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the joined, stayed and churned counts per quarter, applying status corrections."""
    status_stream = stream_table(spark, data_dir, STATUS)
    return movement.track_quarterly_movement(
        status_stream, output_folder(spark, output)
    ).drain()


def stream_score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming request once. The model is fitted and saved on the first run only."""
    output = output_folder(spark, output)

    def fit_and_save(path: str) -> None:
        ChurnScorer.fit(materialize_customers(spark, data_dir)).save(spark, path)

    scorer = ChurnScorer.load(spark, commit_once(spark, output, "scorer", fit_and_save))
    return requests.score_requests(
        stream_table(spark, data_dir, REQUESTS), scorer, output
    ).drain()


def stream_daily_request_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor incoming requests for missing values and unseen categories, by day and column."""
    output = output_folder(spark, output)

    @categories_first()
    def fit_and_save(path: str) -> None:
        cleaned = materialize_customers(spark, data_dir, TEXT_COLUMNS)
        FeatureEncoder.fit(cleaned, TEXT_COLUMNS, continuous=[]).save(spark, path)

    codes = FeatureEncoder.load(
        spark, commit_once(spark, output, "encoder", fit_and_save)
    ).codes
    request_stream = stream_table(spark, data_dir, REQUESTS)
    return requests.track_request_quality(request_stream, codes, output).drain()
